"""Daily debit and credit turnover per account, raw and converted to roubles.

Each posting is split into its two legs in one scan, and both sides are summed in
one aggregation keyed by (day, account), so that a busy account is spread over its
days. A large ledger is summed in more tasks, not in larger ones. The account's currency for a day comes from that day's balance
snapshot; the snapshots are folded into the same aggregation instead of being
joined, so the whole mart costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import amount, rate_in_force, to_roubles, zero
from ledgerline.operators.temporal import lit_date, rate_lookup, sized_broadcast, spread
from ledgerline.schemas import AMOUNT

# Legs of postings that one task sums.
LEGS_PER_TASK = 2_000_000


def posting_legs(postings: DataFrame) -> DataFrame:
    """Two rows per posting: side 'D' for the debited account, 'C' for the credited one."""
    legs = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("D").alias("side"), F.col("debet_amount").alias("amount")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("C").alias("side"), F.col("credit_amount").alias("amount")),
    )
    return postings.select("oper_date", F.inline(legs))


def sum_credit(postings: DataFrame) -> DataFrame:
    return postings.groupBy("oper_date", "credit_account_rk").agg(amount(F.sum("credit_amount")).alias("credit_amount"))


def sum_debit(postings: DataFrame) -> DataFrame:
    return postings.groupBy("oper_date", "debet_account_rk").agg(amount(F.sum("debet_amount")).alias("debet_amount"))


def postings_in(postings: DataFrame, start, end) -> DataFrame:
    return postings.where(F.col("oper_date").between(lit_date(start), lit_date(end)))


def _leg_rows(postings: DataFrame) -> DataFrame:
    """Legs as (on_date, account_rk, credit, debet) with the other side NULL."""
    legs = F.array(
        F.struct(
            F.col("debet_account_rk").alias("account_rk"),
            F.lit(None).cast(AMOUNT).alias("credit"),
            F.col("debet_amount").cast(AMOUNT).alias("debet"),
        ),
        F.struct(
            F.col("credit_account_rk").alias("account_rk"),
            F.col("credit_amount").cast(AMOUNT).alias("credit"),
            F.lit(None).cast(AMOUNT).alias("debet"),
        ),
    )
    return postings.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def _spread_legs(legs: DataFrame) -> DataFrame:
    """In a large ledger most accounts have one posting a day, so there is little to sum before the
    shuffle. Tasks that did so would hold every account of their part of the file in memory."""
    return spread(legs, legs.count(), LEGS_PER_TASK, "on_date", "account_rk")


def turnover_amounts(postings: DataFrame, start=None, end=None) -> DataFrame:
    """Raw daily sums per account for days of [start, end] (default: all) with postings:
    (on_date, account_rk, credit_amount, debet_amount); a side with no non-NULL
    amount is NULL."""
    legs = _spread_legs(_leg_rows(postings if start is None else postings_in(postings, start, end)))
    return legs.groupBy("on_date", "account_rk").agg(
        amount(F.sum("credit")).alias("credit_amount"),
        amount(F.sum("debet")).alias("debet_amount"),
    )


def turnover(postings: DataFrame, snapshots: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """The turnover mart for every day of [start, end]: one row per day and account
    with postings that day, raw and converted at the day's rate of the currency in
    the account's snapshot of that day (rate 1 when any of these is missing)."""
    return turnover_of_sums(_leg_rows(postings_in(postings, start, end)), snapshots, rates, start, end)


def turnover_of_sums(sums: DataFrame, snapshots: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """The turnover mart from partial sums (on_date, account_rk, credit, debet) of days in
    [start, end]; a day and account may have several."""
    legs = sums.select(
        "on_date", "account_rk", "credit", "debet",
        F.lit(1).alias("legs"), F.lit(None).cast("long").alias("currency_rk"),
    )
    snaps = snapshots.where(F.col("on_date").between(lit_date(start), lit_date(end))).select(
        "on_date", "account_rk",
        F.lit(None).cast(AMOUNT).alias("credit"), F.lit(None).cast(AMOUNT).alias("debet"),
        F.lit(0).alias("legs"), F.col("currency_rk"),
    )
    daily = (
        _spread_legs(legs.unionByName(snaps))
        .groupBy("on_date", "account_rk")
        .agg(
            amount(F.sum("credit")).alias("credit_amount"),
            amount(F.sum("debet")).alias("debet_amount"),
            F.sum("legs").alias("legs"),
            F.max("currency_rk").alias("currency_rk"),
        )
        .where(F.col("legs") > 0)
    )
    return convert_turnover(daily, rate_lookup(rates, start, end))


def convert_turnover(daily: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Add the converted columns to (on_date, account_rk, credit_amount, debet_amount, currency_rk)."""
    joined = daily.join(day_rates, ["currency_rk", "on_date"], "left")
    rate = rate_in_force()
    return joined.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_roubles(F.coalesce(F.col("credit_amount"), zero()), rate).alias("credit_amount_rub"),
        "debet_amount",
        to_roubles(F.coalesce(F.col("debet_amount"), zero()), rate).alias("debet_amount_rub"),
    )


def turnover_day(postings: DataFrame, snapshots: DataFrame, rates: DataFrame, day) -> DataFrame:
    return turnover(postings, snapshots, rates, day, day)


def period_turnover(turnover_rows: DataFrame, start, end) -> DataFrame:
    """Converted debit and credit totals per account over [start, end]."""
    return (
        turnover_rows.where(F.col("on_date").between(lit_date(start), lit_date(end)))
        .groupBy("account_rk")
        .agg(
            amount(F.sum("debet_amount_rub")).alias("debet_amount_rub"),
            amount(F.sum("credit_amount_rub")).alias("credit_amount_rub"),
        )
    )


def postings_in_roubles(postings: DataFrame, snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Every posting with the currency and rouble value of both legs: debet_currency_rk,
    debet_rub, credit_currency_rk, credit_rub. Currency and rate are those of the daily
    turnover; a NULL amount is worth 0."""
    first, last = postings.agg(F.min("oper_date"), F.max("oper_date")).first()
    if first is None:
        first = last = "1970-01-01"
    known = (
        snapshots.where(F.col("on_date").between(lit_date(first), lit_date(last)))
        .groupBy("on_date", "account_rk").agg(F.max("currency_rk").alias("currency_rk"))
        .join(rate_lookup(rates, first, last), ["currency_rk", "on_date"], "left")
    )
    known = sized_broadcast(known)
    rows = postings.withColumnRenamed("oper_date", "on_date")
    for side in ("debet", "credit"):
        joined = rows.join(known.withColumnRenamed("account_rk", f"{side}_account_rk"), ["on_date", f"{side}_account_rk"], "left")
        rows = joined.select(
            *rows.columns, F.col("currency_rk").alias(f"{side}_currency_rk"),
            to_roubles(F.coalesce(f"{side}_amount", zero()), rate_in_force()).alias(f"{side}_rub"),
        )
    return rows.withColumnRenamed("on_date", "oper_date")


def ledger_correspondence(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly turnover between ledger accounts: which were debited against which credited.

    Takes the rows of ``postings_in_roubles``. An account's ledger is the number prefix of
    its version valid on the day, the latest one if several are, and NULL if none is.
    """
    pairs = postings.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("debet_rub").alias("debet"), F.sum("credit_rub").alias("credit")
    )
    version = F.struct("data_actual_date", "data_actual_end_date", F.substring("account_number", 1, 5).alias("ledger"))
    versions = sized_broadcast(accounts.groupBy("account_rk").agg(F.sort_array(F.collect_list(version), asc=False).alias("versions")))
    for side in ("debet", "credit"):
        valid = F.filter("versions", lambda v: F.col("oper_date").between(v["data_actual_date"], v["data_actual_end_date"]))
        pairs = pairs.join(versions.withColumnRenamed("account_rk", f"{side}_account_rk"), f"{side}_account_rk", "left").select(
            *pairs.columns, F.get(valid, F.lit(0))["ledger"].alias(f"{side}_ledger")
        )
    return pairs.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger", "credit_ledger").agg(
        F.sum("postings").alias("postings"),
        amount(F.sum("debet")).alias("debet_amount_rub"),
        amount(F.sum("credit")).alias("credit_amount_rub"),
    )
