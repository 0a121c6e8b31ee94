"""Account activity from daily summaries that can be merged over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.temporal import sized_broadcast

REGISTER_BITS = 12  # distinct counts: a standard error of 1.6%
QUANTILE_SIZE = 400  # quantiles: a rank error under 1%


def daily_summaries(postings: DataFrame) -> DataFrame:
    """Per day and account: legs, a sketch of its counterparties and one of its amounts."""
    side = lambda own, other: F.struct(
        F.col(f"{own}_account_rk").alias("account_rk"), F.col(f"{other}_account_rk").alias("other"), F.col(f"{own}_amount").cast("double").alias("moved")
    )
    legs = postings.select(F.col("oper_date").alias("on_date"), F.inline(F.array(side("debet", "credit"), side("credit", "debet"))))
    return legs.groupBy("on_date", "account_rk").agg(
        F.count(F.lit(1)).alias("legs"), F.hll_sketch_agg("other", REGISTER_BITS).alias("counterparties"),
        F.kll_sketch_agg_double("moved", QUANTILE_SIZE).alias("amounts"),
    )


def account_profiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Legs, distinct counterparties and typical amounts per account and period (from_date, to_date)."""
    inside = F.col("on_date").between(F.col("from_date"), F.col("to_date"))
    merged = summaries.join(sized_broadcast(periods), inside).groupBy("from_date", "to_date", "account_rk").agg(
        F.sum("legs").alias("legs"), F.hll_union_agg("counterparties").alias("others"), F.kll_merge_agg_double("amounts").alias("amounts")
    )
    # The quantiles of nothing would be an error.
    quantile = lambda q: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    return merged.select(
        "from_date", "to_date", "account_rk", "legs", F.hll_sketch_estimate("others").alias("counterparties"),
        quantile(0.5).alias("amount_p50"), quantile(0.95).alias("amount_p95"),
    )
