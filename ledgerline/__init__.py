"""Bank ledger marts on Spark: detail-layer loads, daily turnover and balances,
the monthly trial balance and its CSV round trip, as DataFrame plans."""

__version__ = "0.1.0"
