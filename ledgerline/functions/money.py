"""Exact decimal arithmetic for amounts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import AMOUNT, RATE


def amount(col: Column | str) -> Column:
    """Cast to the mart amount type, decimal(23,8)."""
    return F.col(col).cast(AMOUNT) if isinstance(col, str) else col.cast(AMOUNT)


def rate_or_one(rate: Column | str) -> Column:
    """A missing rate counts as 1; the literal keeps the rate type so products stay exact."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))


def rate_in_force() -> Column:
    """Rate of a row joined with ``rate_lookup``: 1 where none applies. Several rates in
    force for the row's currency and day fail the job."""
    several = F.raise_error(F.concat_ws(" ", F.lit("several exchange rates in force on"), F.col("on_date").cast("string")))
    return F.when(F.col("rate_matches") > 1, several.cast(RATE)).otherwise(rate_or_one("reduced_cource"))


def to_roubles(value: Column | str, rate: Column | str) -> Column:
    """value x rate, exact as decimal(38,16), rounded half away from zero to 8 places."""
    value = F.col(value) if isinstance(value, str) else value
    rate = F.col(rate) if isinstance(rate, str) else rate
    return (value.cast(AMOUNT) * rate.cast(RATE)).cast(AMOUNT)


def zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def signed_delta(char_type: Column | str, debet: Column, credit: Column) -> Column:
    """Balance change for one day: debit minus credit for an asset, the reverse for a
    liability, NULL for any other type. Only the exact Cyrillic letters count."""
    from ledgerline.schemas import ASSET, LIABILITY

    char_type = F.col(char_type) if isinstance(char_type, str) else char_type
    return (
        F.when(char_type == F.lit(ASSET), debet - credit)
        .when(char_type == F.lit(LIABILITY), credit - debet)
    )
