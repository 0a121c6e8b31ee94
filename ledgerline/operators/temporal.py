"""Effective-dated lookups: versions in force on a day, rates by day, day grids,
and overlap checks on validity intervals.

Account versions are valid on both ends of [data_actual_date, data_actual_end_date];
rates on [data_actual_date, data_actual_end_date), so a rate whose end is NULL or
equal to its start never applies, and a day between two rate intervals has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.schemas import RATE

# Upper bound on rows of a lookup that may be copied to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def lit_date(day: str | dt.date) -> Column:
    return F.lit(as_date(day))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; beyond ``max_rows`` it is joined by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, size: int, per_task: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together in one task, in so many tasks that each gets at most about
    ``per_task`` of ``size``. What one task can take stays as it is.

    The number of tasks is always named, since adaptive execution merges the partitions of an unnamed
    one by their compressed bytes, and few bytes can hold many rows.
    """
    tasks = -(-size // per_task)
    if tasks <= 1:
        return df
    spark = df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(max(tasks, usual), *keys)


def accounts_valid_on(accounts: DataFrame, day: str | dt.date) -> DataFrame:
    d = lit_date(day)
    return accounts.where((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") >= d))


def rates_valid_on(rates: DataFrame, day: str | dt.date) -> DataFrame:
    d = lit_date(day)
    return rates.where((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") > d))


def close_superseded(accounts: DataFrame) -> DataFrame:
    """Account versions of which each ends, at the latest, the day before the next one starts."""
    next_start = F.lead("data_actual_date").over(Window.partitionBy("account_rk").orderBy("data_actual_date"))
    end = F.col("data_actual_end_date")
    return accounts.withColumn("data_actual_end_date", F.when(end >= next_start, F.date_sub(next_start, 1)).otherwise(end))


def clipped_days(lo: Column, hi: Column, start, end) -> Column:
    """Days of [lo, hi] inside [start, end], as an array (empty when they do not meet)."""
    a = F.greatest(lo, lit_date(start))
    b = F.least(hi, lit_date(end))
    # greatest/least skip NULLs, so an open bound must be ruled out explicitly.
    usable = lo.isNotNull() & hi.isNotNull() & (a <= b)
    return F.when(usable, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))


def daily_rates(rates: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """(currency_rk, on_date, reduced_cource, matches) for every day of [start, end] that
    some rate interval covers. Two intervals of one currency on one day fail the job."""
    grouped = matched_rates(rates, start, end)
    checked = F.when(
        F.col("matches") > 1,
        F.raise_error(F.concat(F.lit("several exchange rates in force for currency "),
                               F.col("currency_rk").cast("string"), F.lit(" on "), F.col("on_date").cast("string"))),
    ).otherwise(F.col("rate"))
    return grouped.select("currency_rk", "on_date", checked.cast(RATE).alias("reduced_cource"), "matches")


def matched_rates(rates: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """(currency_rk, on_date, matches, rate): how many intervals cover a day, and a rate of theirs."""
    days = clipped_days(F.col("data_actual_date"), F.date_sub(F.col("data_actual_end_date"), 1), start, end)
    expanded = rates.where(F.col("data_actual_end_date").isNotNull()).select(
        "currency_rk", F.explode(days).alias("on_date"), "reduced_cource"
    )
    return expanded.groupBy("currency_rk", "on_date").agg(
        F.count(F.lit(1)).alias("matches"), F.first("reduced_cource", ignorenulls=False).alias("rate")
    )


def rate_lookup(rates: DataFrame, start, end) -> DataFrame:
    """Daily rates for [start, end] to join on currency and day, broadcast behind a row-count
    check. ``rate_in_force`` reads the rate and fails only on rows that have several."""
    found = matched_rates(rates, start, end)
    return sized_broadcast(found.select(
        "currency_rk", "on_date", F.col("rate").cast(RATE).alias("reduced_cource"), F.col("matches").alias("rate_matches")
    ))


def account_day_grid(accounts: DataFrame, start, end) -> DataFrame:
    """One row per version and day of [start, end] on which it is valid."""
    return accounts.select(
        F.explode(clipped_days(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end)).alias("on_date"),
        "account_rk",
        "char_type",
        "currency_code",
    )


def interval_overlaps(df: DataFrame, key: str, start: Column, last: Column, start_name: str) -> DataFrame:
    """Pairs of rows of one key whose closed day intervals [start, last] share a day.

    With rows of a key ranked by start, the rows overlapping row ``a`` from later
    in the order are exactly those ranked after it whose start is on or before
    ``a``'s last day: a contiguous run of ranks. Its upper end is the running count
    of starts at ``a``'s last day, found with one window over the key's start and
    end events. Each row then expands only into its real partners, which are
    fetched by an equi-join on (key, rank); no non-overlapping pair is formed.
    """
    rows = df.select(F.col(key), start.alias("s"), last.alias("e")).where(F.col("e") >= F.col("s"))
    ranked = rows.withColumn("rk", F.row_number().over(Window.partitionBy(key).orderBy("s", "e")))
    events = ranked.select(key, F.col("s").alias("t"), F.lit(0).alias("probe"), "rk", "s", "e").unionByName(
        ranked.select(key, F.col("e").alias("t"), F.lit(1).alias("probe"), "rk", "s", "e")
    )
    running = Window.partitionBy(key).orderBy("t", "probe").rowsBetween(Window.unboundedPreceding, 0)
    reach = events.withColumn("reach", F.sum(1 - F.col("probe")).over(running)).where(F.col("probe") == 1)
    firsts = reach.where(F.col("reach") > F.col("rk")).select(
        key, F.col("s").alias("a_s"), F.col("e").alias("a_e"),
        F.explode(F.sequence(F.col("rk") + 1, F.col("reach"))).alias("rk"),
    )
    pairs = firsts.join(ranked, [key, "rk"]).where(F.col("a_s") < F.col("s"))
    return pairs.select(
        F.col(key),
        F.col("a_s").alias(f"first_{start_name}"),
        F.col("s").alias(f"second_{start_name}"),
        (F.datediff(F.least(F.col("a_e"), F.col("e")), F.col("s")) + 1).cast("int").alias("overlap_days"),
    )
