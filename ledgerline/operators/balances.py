"""Daily closing balances.

The day-by-day recurrence ``b[d] = coalesce(b[d-1], 0) + signed turnover[d]`` is
computed for a whole date range in one plan:

* every input the recurrence needs (account versions, the day's raw turnover,
  the seed balances of the day before the range, and the day's snapshot
  currency) is brought together by one shuffle on ``account_rk``, in more tasks
  the more accounts there are;
* a balance only changes on days with turnover or a new version, so these are the
  only days sorted and summed. ``balance_runs`` returns them with the last day on
  which each balance stands; the account x day grid is laid out from them at the
  very end and is never sorted;
* per account in date order, the balance restarts from 0 when the day before has
  no row or a NULL balance; so it is the running sum of the signed turnover less
  that sum as it stood before the last restart, both from one window;
* conversion uses the day's rate of the snapshot currency, looked up in a
  broadcast day table whose size is counted first.

A window partition holds one account, with at most one row per day, so a busy
account cannot skew it: its postings were already summed per day.

``balance_periods`` runs several independent periods (each with its own seed, for
instance every month of a year seeded from its eve) in the same single shuffle,
keyed by (account, period); ``balance_range`` is its one-period case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import amount, rate_in_force, signed_delta, to_roubles, zero
from ledgerline.operators.temporal import accounts_valid_on, lit_date, rate_lookup, sized_broadcast, spread
from ledgerline.schemas import AMOUNT, ASSET, LIABILITY

# Accounts whose days with changes one task sorts.
ACCOUNTS_PER_TASK = 25_000


def opening_balances(snapshots: DataFrame, rates: DataFrame, day) -> DataFrame:
    """Snapshots of ``day`` converted at that day's rate of their own currency."""
    day = as_date(day)
    snaps = snapshots.where(F.col("on_date") == lit_date(day))
    joined = snaps.join(rate_lookup(rates, day, day), ["currency_rk", "on_date"], "left")
    return joined.select(
        "on_date",
        "account_rk",
        amount("balance_out").alias("balance_out"),
        to_roubles("balance_out", rate_in_force()).alias("balance_out_rub"),
    )


def opening_balances_on(snapshots: DataFrame, rates: DataFrame, days) -> DataFrame:
    """Opening balances for several seed days at once."""
    days = sorted({as_date(x) for x in days})
    snaps = snapshots.where(F.col("on_date").isin(days))
    joined = snaps.join(rate_lookup(rates, days[0], days[-1]), ["currency_rk", "on_date"], "left")
    return joined.select(
        "on_date",
        "account_rk",
        amount("balance_out").alias("balance_out"),
        to_roubles("balance_out", rate_in_force()).alias("balance_out_rub"),
    )


def balance_day(accounts: DataFrame, prior: DataFrame, turnover_rows: DataFrame, snapshots: DataFrame,
                rates: DataFrame, day) -> DataFrame:
    """Closing balance on ``day`` of every account version valid that day, from the
    stored balances of the day before (``prior``) and the day's turnover. Plain
    left-join semantics: overlapping versions give one row each."""
    day = as_date(day)
    eve = day - dt.timedelta(days=1)
    acc = accounts_valid_on(accounts, day).select("account_rk", "char_type")
    pb = prior.where(F.col("on_date") == lit_date(eve)).select("account_rk", F.col("balance_out").alias("prior"))
    t = turnover_rows.where(F.col("on_date") == lit_date(day)).select("account_rk", "debet_amount", "credit_amount")
    ac = snapshots.where(F.col("on_date") == lit_date(day)).select("account_rk", "currency_rk")
    r = rate_lookup(rates, day, day).select("currency_rk", "on_date", "reduced_cource", "rate_matches")
    joined = (
        acc.join(pb, "account_rk", "left")
        .join(t, "account_rk", "left")
        .join(ac, "account_rk", "left")
        .join(r, "currency_rk", "left")
    )
    delta = signed_delta("char_type", F.coalesce("debet_amount", zero()), F.coalesce("credit_amount", zero()))
    bal = F.coalesce(F.col("prior"), zero()) + delta
    return joined.select(
        lit_date(day).alias("on_date"),
        "account_rk",
        amount(bal).alias("balance_out"),
        to_roubles(bal, rate_in_force()).alias("balance_out_rub"),
    )


def _rows(df: DataFrame, **cols) -> DataFrame:
    base = {
        "account_rk": F.lit(None).cast("long"),
        "on_date": F.lit(None).cast("date"),
        "valid_until": F.lit(None).cast("date"),
        "sign": F.lit(None).cast("int"),
        "credit": F.lit(None).cast(AMOUNT),
        "debet": F.lit(None).cast(AMOUNT),
        "seed": F.lit(None).cast(AMOUNT),
        "currency_rk": F.lit(None).cast("long"),
    }
    base.update(cols)
    return df.select(*[c.alias(n) for n, c in base.items()])


def overlapping_accounts(accounts: DataFrame, start, end) -> DataFrame:
    """Versions in [start, end] flagged ``bad`` when their account has two versions
    valid on one day of the range (clipped intervals compared in start order)."""
    s, e = lit_date(start), lit_date(end)
    versions = accounts.where((F.col("data_actual_date") <= e) & (F.col("data_actual_end_date") >= s)).select(
        "account_rk", "char_type",
        F.greatest("data_actual_date", s).alias("lo"),
        F.least("data_actual_end_date", e).alias("hi"),
    )
    by_start = Window.partitionBy("account_rk").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    flagged = versions.withColumn("overlap", (F.col("lo") <= F.max("hi").over(by_start)).cast("int"))
    return flagged.withColumn(
        "bad", F.coalesce(F.max("overlap").over(Window.partitionBy("account_rk")), F.lit(0))
    ).drop("overlap")


def _period_of(day: Column, periods) -> Column:
    """The starts of the periods containing ``day``, as an array."""
    starts = [F.when(day.between(lit_date(p[0]), lit_date(p[1])), lit_date(p[0])) for p in periods]
    return F.filter(F.array(*starts), lambda x: x.isNotNull())


def period_versions(accounts: DataFrame, periods) -> DataFrame:
    """Account versions clipped to each period's quarantine window, flagged ``bad``
    when two versions of the account are valid on one day of that window."""
    clipped = F.array(*[
        F.struct(
            lit_date(p[0]).alias("period"),
            F.greatest("data_actual_date", lit_date(p[2])).alias("lo"),
            F.least("data_actual_end_date", lit_date(p[1])).alias("hi"),
        )
        for p in periods
    ])
    bounded = accounts.where(F.col("data_actual_date").isNotNull() & F.col("data_actual_end_date").isNotNull())
    versions = bounded.select("account_rk", "char_type", F.inline(clipped)).where(F.col("lo") <= F.col("hi"))
    per = ["account_rk", "period"]
    by_start = Window.partitionBy(*per).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    flagged = versions.withColumn("overlap", (F.col("lo") <= F.max("hi").over(by_start)).cast("int"))
    return flagged.withColumn(
        "bad", F.coalesce(F.max("overlap").over(Window.partitionBy(*per)), F.lit(0))
    ).drop("overlap")


def balance_runs(accounts: DataFrame, seeds: DataFrame, turnover_raw: DataFrame, snapshots: DataFrame,
                 rates: DataFrame, periods, with_eve: bool = False, only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Balances as runs of days on which they stand still, for the arguments of ``balance_periods``.

    Returns (period, account_rk, on_date, until, balance_out, reduced_cource, rate_matches) and
    the quarantine (period, account_rk). A run holds from ``on_date`` to ``until``; the rate, if
    any, is that of its first day. Every day with a snapshot begins a run. ``with_eve`` adds the
    seeds, as runs of the day before their period. With ``only`` (distinct account_rk), the runs are
    those of these accounts.
    """
    periods = [(as_date(p[0]), as_date(p[1]), as_date(p[2]) if len(p) > 2 and p[2] else as_date(p[0]))
               for p in periods]
    lo_all = min(p[0] for p in periods)
    hi_all = max(p[1] for p in periods)
    versions = period_versions(accounts, periods)
    quarantine = versions.where(F.col("bad") == 1).select("period", "account_rk").distinct()
    starts = F.col("period")

    in_range = versions.where((F.col("hi") >= starts) & (F.col("bad") == 0))
    parts = [
        _rows(
            in_range,
            account_rk=F.col("account_rk"), period=F.col("period"),
            on_date=F.greatest(F.col("lo"), starts), valid_until=F.col("hi"),
            # A number, not the type's letter: text would force a sort-based aggregation.
            sign=F.when(F.col("char_type") == ASSET, 1).when(F.col("char_type") == LIABILITY, -1).otherwise(0),
        ),
        _rows(
            turnover_raw.where(F.col("on_date").between(lit_date(lo_all), lit_date(hi_all))).select(
                "*", F.explode(_period_of(F.col("on_date"), periods)).alias("period")
            ),
            account_rk=F.col("account_rk"), period=F.col("period"), on_date=F.col("on_date"),
            credit=F.col("credit_amount").cast(AMOUNT), debet=F.col("debet_amount").cast(AMOUNT),
        ),
        _rows(
            seeds,
            account_rk=F.col("account_rk"), period=F.col("period"),
            on_date=F.date_sub(F.col("period"), 1), seed=F.col("balance_out").cast(AMOUNT),
        ),
        _rows(
            snapshots.where(F.col("on_date").between(lit_date(lo_all), lit_date(hi_all))).select(
                "*", F.explode(_period_of(F.col("on_date"), periods)).alias("period")
            ),
            account_rk=F.col("account_rk"), period=F.col("period"), on_date=F.col("on_date"),
            currency_rk=F.col("currency_rk"),
        ),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if only is not None:
        rows = rows.join(sized_broadcast(only), "account_rk", "left_semi")

    by_day = Window.partitionBy("account_rk", "period").orderBy("on_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    is_eve = F.col("on_date") < F.col("period")
    days = (
        spread(rows.repartition("account_rk"), accounts.count(), ACCOUNTS_PER_TASK, "account_rk")
        .groupBy("account_rk", "period", "on_date")
        .agg(
            F.max("valid_until").alias("valid_until"),
            F.max("sign").alias("sign"),
            # Kept at the mart's width, so that the running sums below stay exact.
            amount(F.sum("credit")).alias("credit"),
            amount(F.sum("debet")).alias("debet"),
            F.max("seed").alias("seed"),
            F.max("currency_rk").alias("currency_rk"),
        )
        # Versions do not overlap here, so the latest one to begin is the one that may be valid.
        .withColumn("valid_until", F.when(is_eve, F.col("on_date")).otherwise(F.last("valid_until", True).over(so_far)))
        .withColumn("sign", F.last("sign", True).over(so_far))
        .where(F.col("on_date") <= F.col("valid_until"))
    )

    net = F.coalesce("debet", zero()) - F.coalesce("credit", zero())
    delta = F.when(is_eve, F.coalesce(F.col("seed"), zero())).otherwise(
        F.when(F.col("sign") == 1, net).when(F.col("sign") == -1, -net)
    )
    step = days.withColumn("delta", delta).withColumn(
        "restarts",
        F.lag("on_date").over(by_day).isNull()
        | (F.lag("valid_until").over(by_day) < F.date_sub("on_date", 1))
        | F.lag("delta").over(by_day).isNull(),
    ).withColumn("until", F.least("valid_until", F.date_sub(F.lead("on_date").over(by_day), 1)))
    step = step.withColumn("total", F.sum(F.coalesce("delta", zero())).over(so_far))
    before_restart = F.when(F.col("restarts"), F.col("total") - F.coalesce("delta", zero()))
    step = step.withColumn("base", F.last(before_restart, ignorenulls=True).over(so_far))
    runs = (
        step.withColumn("balance", F.when(F.col("delta").isNotNull(), F.col("total") - F.col("base")))
        .where(F.lit(with_eve) | ~is_eve)
        .join(rate_lookup(rates, lo_all, hi_all), ["currency_rk", "on_date"], "left")
        .select("period", "account_rk", "on_date", "until", amount("balance").alias("balance_out"), "reduced_cource", "rate_matches")
    )
    return runs, quarantine


def _on_days(runs: DataFrame, day: Column) -> DataFrame:
    """Every run on the days that ``day`` gives for it, in the columns of ``balance_periods``."""
    days = runs.withColumnRenamed("on_date", "first").withColumn("on_date", day)
    # The rate goes with the snapshot of the first day only.
    begins = F.col("on_date") == F.col("first")
    for name in ("reduced_cource", "rate_matches"):
        days = days.withColumn(name, F.when(begins, F.col(name)))
    return days.select(
        "period", "on_date", "account_rk", "balance_out", to_roubles("balance_out", rate_in_force()).alias("balance_out_rub")
    )


def days_of(runs: DataFrame) -> DataFrame:
    """One row per day of every run, in the columns of ``balance_periods``."""
    return _on_days(runs, F.explode(F.sequence("first", "until")))


def closing_balances(runs: DataFrame, periods) -> DataFrame:
    """The rows of ``balance_periods`` on the last day of each (start, end) in ``periods``; no other day is laid out."""
    last_days = F.create_map(*[lit_date(day) for p in periods for day in p[:2]])
    return _on_days(runs.where(F.col("until") == F.element_at(last_days, F.col("period"))), F.col("until"))


def balance_periods(accounts: DataFrame, seeds: DataFrame, turnover_raw: DataFrame, snapshots: DataFrame,
                    rates: DataFrame, periods) -> tuple[DataFrame, DataFrame]:
    """Balances for several independent periods in one plan.

    ``periods`` is a list of (start, end, quarantine_from); each period is carried
    from its own seed: ``seeds`` holds (period, account_rk, balance_out), where
    ``period`` is the period's start and the balance is that of the day before.
    ``turnover_raw`` holds (on_date, account_rk, credit_amount, debet_amount).
    Returns (period, on_date, account_rk, balance_out, balance_out_rub) and the
    quarantine (period, account_rk).
    """
    runs, quarantine = balance_runs(accounts, seeds, turnover_raw, snapshots, rates, periods)
    return days_of(runs), quarantine


def balance_range(accounts: DataFrame, seed: DataFrame, turnover_raw: DataFrame, snapshots: DataFrame,
                  rates: DataFrame, start, end, quarantine_from=None) -> tuple[DataFrame, DataFrame]:
    """Balances for every day of [start, end] and the quarantined accounts.

    ``seed`` holds (account_rk, balance_out) of the day before ``start``;
    ``turnover_raw`` (on_date, account_rk, credit_amount, debet_amount).
    Accounts with two versions valid on one day of [quarantine_from, end]
    (default: the range itself) are left out and returned as the quarantine.
    """
    start, end = as_date(start), as_date(end)
    seeds = seed.select(lit_date(start).alias("period"), "account_rk", "balance_out")
    balances, quarantine = balance_periods(
        accounts, seeds, turnover_raw, snapshots, rates, [(start, end, quarantine_from or start)]
    )
    return balances.drop("period"), quarantine.select("account_rk")


def average_balances(balances: DataFrame) -> DataFrame:
    """Mean daily balance per account and calendar month over the days that have one."""
    # With at most 31 days, three places beyond the eighth decide the rounding rightly.
    days = F.count("balance_out").cast("decimal(2,0)")
    mean = lambda c: amount(F.try_divide(F.sum(F.when(F.col("balance_out").isNotNull(), F.col(c))), days))
    return balances.groupBy(F.trunc("on_date", "month").alias("month"), "account_rk").agg(
        F.count("balance_out").alias("days"),
        mean("balance_out").alias("average_balance"),
        mean("balance_out_rub").alias("average_balance_rub"),
    )


def currency_position(runs: DataFrame, accounts: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Asset less liability balances per day and currency of the account, also in roubles.

    ``runs`` are those of ``balance_runs``. They meet the account versions before they are laid
    out in days, and no run spans two versions.
    """
    versions = accounts.select("account_rk", "currency_rk", "char_type", "data_actual_date", "data_actual_end_date")
    owned = runs.join(versions, "account_rk").where(F.col("on_date").between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    days = owned.select("currency_rk", "char_type", "balance_out", F.explode(F.sequence("on_date", "until")).alias("on_date"))
    total = lambda kind: amount(F.coalesce(F.sum(F.when(F.col("char_type") == kind, F.col("balance_out"))), zero()))
    sums = days.groupBy("on_date", "currency_rk").agg(total(ASSET).alias("assets"), total(LIABILITY).alias("liabilities"))
    position = amount(F.col("assets") - F.col("liabilities"))
    return sums.join(rate_lookup(rates, start, end), ["currency_rk", "on_date"], "left").select(
        "on_date", "currency_rk", "assets", "liabilities", position.alias("position"),
        to_roubles(position, rate_in_force()).alias("position_rub"),
    )
