"""Data-quality reports over the detail layer and the marts.

None of these change data; they list the rows that the marts treat in a
surprising way (repeated postings, orphan keys, overlapping intervals, unknown
account types, missing rates) so that a person can act on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import amount, zero
from ledgerline.functions.text import code_points
from ledgerline.operators.report import ledger_prefix_number
from ledgerline.operators.temporal import clipped_days, daily_rates, interval_overlaps, lit_date, sized_broadcast, spread
from ledgerline.schemas import ASSET, LIABILITY, LOCAL_CODES

POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
# Postings that one task compares.
POSTINGS_PER_TASK = 1_000_000


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Distinct postings that occur more than once (NULLs grouped together)."""
    return postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def daily_posting_totals(postings: DataFrame) -> DataFrame:
    return postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        amount(F.sum("debet_amount")).alias("debet_total"),
        amount(F.sum("credit_amount")).alias("credit_total"),
        (F.count_if(F.col("debet_amount").isNull()) + F.count_if(F.col("credit_amount").isNull())).alias("null_amounts"),
    )


def account_currency_day(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("on_date", "account_rk", "currency_rk").distinct()


def currency_class(accounts: DataFrame, local_codes=LOCAL_CODES) -> DataFrame:
    return accounts.select(
        "account_rk", "data_actual_date", "currency_code",
        F.coalesce(F.col("currency_code").isin(*local_codes), F.lit(False)).alias("is_rouble"),
    )


def unknown_char_types(accounts: DataFrame) -> DataFrame:
    ct = F.col("char_type")
    return accounts.where(ct.isNull() | ~ct.isin(ASSET, LIABILITY)).select(
        "account_rk", "data_actual_date", "char_type", code_points(ct).alias("code_points")
    )


def orphan_posting_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account keys named by postings but absent from the account table. A posting
    naming the same account on both sides counts once."""
    legs = postings.select(
        "oper_date",
        F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"),
    )
    per_account = legs.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("postings"), F.min("oper_date").alias("first_day"), F.max("oper_date").alias("last_day")
    )
    known = accounts.select("account_rk").distinct()
    return per_account.join(known, "account_rk", "left_anti")


def accounts_without_ledger(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    prefix = F.substring("account_number", 1, 5)
    led = sized_broadcast(ledger.select("ledger_account").distinct())
    acc = accounts.select(
        "account_rk", "data_actual_date", prefix.alias("prefix"),
        F.when(prefix.rlike("^[0-9]{5}$"), prefix.cast("int")).alias("ledger_account"),
    )
    return acc.join(led, "ledger_account", "left_anti").select("account_rk", "data_actual_date", "prefix")


def ledger_version_conflicts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    versions = ledger.groupBy("ledger_account").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
    acc = accounts.select("account_rk", ledger_prefix_number(F.col("account_number")).alias("ledger_account"))
    counts = acc.join(sized_broadcast(versions.select("ledger_account")), "ledger_account").groupBy("ledger_account").agg(
        F.countDistinct("account_rk").alias("accounts")
    )
    return versions.join(counts, "ledger_account", "left").select(
        "ledger_account", "versions", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")
    )


def snapshot_currency_mismatch(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshots whose currency is NULL or differs from the account version valid
    that day. The join is an equi-join on account_rk with the validity range as a
    condition; an account has a handful of versions."""
    s = snapshots.select("on_date", "account_rk", F.col("currency_rk").alias("snapshot_currency_rk"))
    a = accounts.select(
        "account_rk", "data_actual_date", "data_actual_end_date", F.col("currency_rk").alias("account_currency_rk")
    )
    joined = s.join(a, "account_rk").where(
        (F.col("data_actual_date") <= F.col("on_date")) & (F.col("data_actual_end_date") >= F.col("on_date"))
    )
    return joined.where(
        F.col("snapshot_currency_rk").isNull() | (F.col("snapshot_currency_rk") != F.col("account_currency_rk"))
    ).select("on_date", "account_rk", "snapshot_currency_rk", "account_currency_rk")


def account_version_overlaps(accounts: DataFrame) -> DataFrame:
    return interval_overlaps(accounts, "account_rk", F.col("data_actual_date"), F.col("data_actual_end_date"), "start")


def rate_interval_overlaps(rates: DataFrame) -> DataFrame:
    return interval_overlaps(
        rates.where(F.col("data_actual_end_date").isNotNull()),
        "currency_rk", F.col("data_actual_date"), F.date_sub(F.col("data_actual_end_date"), 1), "start",
    )


def daily_rate_grid(rates: DataFrame, start, end) -> DataFrame:
    """Rate of every currency on every day of [start, end]; 1 where none applies."""
    days = F.sequence(lit_date(start), lit_date(end))
    grid = rates.select("currency_rk").distinct().select("currency_rk", F.explode(days).alias("on_date"))
    found = daily_rates(rates, start, end)
    joined = grid.join(found, ["currency_rk", "on_date"], "left")
    return joined.select(
        "on_date", "currency_rk",
        F.coalesce("reduced_cource", F.lit(1).cast("decimal(14,8)")).alias("rate"),
        F.col("reduced_cource").isNotNull().alias("covered"),
    )


def rate_coverage_gaps(accounts: DataFrame, rates: DataFrame, start, end, local_codes=LOCAL_CODES) -> DataFrame:
    """Days on which a foreign currency used by valid accounts has no usable rate."""
    used = accounts.where(~F.col("currency_code").isin(*local_codes)).select(
        "account_rk", "currency_rk",
        F.explode(clipped_days(F.col("data_actual_date"), F.col("data_actual_end_date"), start, end)).alias("on_date"),
    )
    per_day = used.groupBy("on_date", "currency_rk").agg(F.countDistinct("account_rk").alias("accounts"))
    usable = rates.where(F.col("reduced_cource").isNotNull()).select(
        "currency_rk",
        F.explode(clipped_days(F.col("data_actual_date"), F.date_sub(F.col("data_actual_end_date"), 1), start, end)).alias("on_date"),
    ).distinct()
    return per_day.join(sized_broadcast(usable), ["currency_rk", "on_date"], "left_anti").select(
        "on_date", "currency_rk", "accounts"
    )


def report_excluded_accounts(postings: DataFrame, accounts: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """Accounts posted to in [start, end] that contribute to no report row, and why."""
    posted = postings.where(F.col("oper_date").between(lit_date(start), lit_date(end))).select(
        F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")
    ).distinct()
    led = sized_broadcast(ledger.select("ledger_account").distinct().withColumn("has_ledger", F.lit(1)))
    s = lit_date(start)
    versions = accounts.select(
        "account_rk",
        ((F.col("data_actual_date") <= s) & (F.col("data_actual_end_date") >= s)).cast("int").alias("valid_first"),
        F.when(F.substring("account_number", 1, 5).rlike("^[0-9]{5}$"), F.substring("account_number", 1, 5).cast("int")).alias("ledger_account"),
    ).join(led, "ledger_account", "left")
    status = versions.groupBy("account_rk").agg(
        F.max("valid_first").alias("valid_first"),
        F.max(F.when(F.col("valid_first") == 1, F.coalesce("has_ledger", F.lit(0)))).alias("reported"),
    )
    joined = posted.join(status, "account_rk", "left")
    reason = (
        F.when(F.col("valid_first").isNull(), F.lit("no_account"))
        .when(F.col("valid_first") == 0, F.lit("not_valid_on_first_day"))
        .when(F.coalesce(F.col("reported"), F.lit(0)) == 0, F.lit("no_ledger"))
    )
    return joined.select("account_rk", reason.alias("reason")).where(F.col("reason").isNotNull())


def balance_snapshot_diff(runs: DataFrame, snapshots: DataFrame, start, end) -> DataFrame:
    """Snapshots beside the balance computed for their day. ``runs`` come from ``balance_runs`` over
    the same snapshots, where every day with a snapshot begins a run."""
    s = snapshots.where(F.col("on_date").between(lit_date(start), lit_date(end))).select(
        "on_date", "account_rk", F.col("balance_out").alias("supplied")
    )
    b = runs.select("on_date", "account_rk", F.col("balance_out").alias("computed"))
    joined = s.join(b, ["on_date", "account_rk"])
    return joined.select(
        "on_date", "account_rk", "computed", "supplied",
        amount(F.col("supplied") - F.col("computed")).alias("difference"),
    )


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days whose postings differ as multisets between two posting tables."""
    marked = old.select(*POSTING_COLUMNS, F.lit(1).alias("old_n"), F.lit(0).alias("new_n")).unionByName(
        new.select(*POSTING_COLUMNS, F.lit(0).alias("old_n"), F.lit(1).alias("new_n"))
    )
    # Few postings have copies, so counting them before the shuffle would only hold each file's postings in memory.
    marked = spread(marked, marked.count(), POSTINGS_PER_TASK, *POSTING_COLUMNS)
    copies = marked.groupBy(*POSTING_COLUMNS).agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n"))
    per_day = copies.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.sum("old_n").alias("old_rows"),
        F.sum("new_n").alias("new_rows"),
        F.max((F.col("old_n") != F.col("new_n")).cast("int")).alias("changed"),
    ).where(F.col("changed") == 1)
    # Changed days are at most the days of the span, so one window over them is small.
    first = F.min("on_date").over(Window.partitionBy(F.lit(1)))
    return per_day.withColumn("first_day", first).select(
        "on_date",
        F.col("old_rows").cast("long").alias("old_rows"),
        F.col("new_rows").cast("long").alias("new_rows"),
        (F.col("on_date") == F.col("first_day")).alias("earliest"),
    )


def open_close_balances(accounts: DataFrame, opening: DataFrame, closing: DataFrame, start, end, eve) -> DataFrame:
    versions = accounts.where(
        (F.col("data_actual_date") <= lit_date(start)) & (F.col("data_actual_end_date") >= lit_date(start))
    ).select("account_rk", "data_actual_date")
    o = opening.where(F.col("on_date") == lit_date(eve)).select("account_rk", F.col("balance_out_rub").alias("balance_in"))
    c = closing.where(F.col("on_date") == lit_date(end)).select("account_rk", F.col("balance_out_rub").alias("balance_out"))
    return versions.join(o, "account_rk", "left").join(c, "account_rk", "left").select(
        "account_rk", "data_actual_date", "balance_in", "balance_out"
    )


def posting_balance_check(postings: DataFrame) -> DataFrame:
    """Debit against credit legs in roubles per day and leg currency, and how many postings
    with a leg in that currency have two sides of different value. Takes the rows of
    ``turnover.postings_in_roubles``."""
    differs = F.col("debet_rub") != F.col("credit_rub")
    # A posting with both legs in one currency counts once there.
    second = differs & ~F.col("debet_currency_rk").eqNullSafe(F.col("credit_currency_rk"))
    legs = F.array(
        F.struct(F.col("debet_currency_rk").alias("currency_rk"), F.col("debet_rub").alias("debet"),
                 zero().alias("credit"), differs.cast("long").alias("unbalanced")),
        F.struct(F.col("credit_currency_rk").alias("currency_rk"), zero().alias("debet"),
                 F.col("credit_rub").alias("credit"), second.cast("long").alias("unbalanced")),
    )
    return postings.select("oper_date", F.inline(legs)).groupBy("oper_date", "currency_rk").agg(
        amount(F.sum("debet")).alias("debet_rub"),
        amount(F.sum("credit")).alias("credit_rub"),
        amount(F.sum("debet") - F.sum("credit")).alias("difference"),
        F.sum("unbalanced").alias("unbalanced_postings"),
    )
