"""What daily balances tell over time: the age of the money in an account, and how much of a
foreign balance's change in roubles is revaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.money import amount, to_roubles, zero
from ledgerline.operators.checks import daily_rate_grid
from ledgerline.operators.temporal import lit_date, sized_broadcast


def by_day() -> WindowSpec:
    return Window.partitionBy("account_rk").orderBy("on_date")


def with_changes(runs: DataFrame) -> DataFrame:
    """Runs of equal balances (on_date to until) with ``held``, NULL read as 0, and its ``change`` since
    the day before. A day without a row is one without money."""
    held = runs.select("on_date", "until", "account_rk", "balance_out", F.coalesce("balance_out", zero()).alias("held"))
    eve = F.lag("until").over(by_day()) == F.date_sub("on_date", 1)
    return held.withColumn("change", F.col("held") - F.when(eve, F.lag("held").over(by_day())).otherwise(zero()))


def month_ends(first: Column, last: Column) -> Column:
    """The last days of months among the days from ``first`` to ``last``."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return F.filter(F.transform(months, F.last_day), lambda day: day <= last)


def balance_age(runs: DataFrame, start) -> DataFrame:
    """How old the money of every positive month-end balance from ``start`` on is, first in, first out.

    ``runs`` of equal balances begin with the day before ``start``. What is left on a day are the latest inflows
    that add up to its balance. With all inflows laid end to end, they begin at the running total
    less the balance; one pass over an account finds the inflow that lies there.
    """
    number = lambda day: F.datediff(day, F.lit("1970-01-01").cast("date"))
    inflow = F.greatest("change", zero())
    # Types wide enough for money times days, and narrow enough for Spark to keep all eight places.
    timed = lambda money, days: (amount(money) * days.cast("decimal(5,0)")).cast("decimal(28,8)")
    day = number(F.col("on_date"))
    rows = with_changes(runs).select(
        "on_date", "until", "account_rk", "balance_out", day.alias("day"), inflow.alias("inflow"),
        F.sum(inflow).over(by_day()).alias("total"), F.sum(timed(inflow, day)).over(by_day()).cast("decimal(30,8)").alias("weighted"),
    )
    # Every run once for its inflow, without an end, and once for each month end that asks for its oldest one.
    ends = F.filter(month_ends(F.col("on_date"), F.col("until")), lambda end: end >= lit_date(start))
    is_inflow = F.col("end").isNull()
    places = rows.withColumn("end", F.explode(F.concat(F.array(F.lit(None).cast("date")), ends))).where(
        F.when(is_inflow, F.col("inflow") > 0).otherwise(F.col("balance_out") > 0)
    ).withColumn("place", F.col("total") - F.when(is_inflow, zero()).otherwise(F.col("balance_out")))
    # An inflow ends at its place, so the one asked for is the next beyond, and not one that ends here.
    back = Window.partitionBy("account_rk").orderBy(F.desc("place"), is_inflow).rowsBetween(Window.unboundedPreceding, 0)
    oldest = F.last(F.when(is_inflow, F.struct("on_date", "day", "total", "weighted")), True).over(back)
    found = places.withColumn("oldest", oldest).where(~is_inflow)
    part = F.col("oldest.total") - F.col("place")
    money_days = F.col("weighted") - F.col("oldest.weighted") + timed(part, F.col("oldest.day"))
    return found.select(
        F.col("end").alias("on_date"), "account_rk", "balance_out", F.col("oldest.on_date").alias("oldest_inflow"),
        ((timed(F.col("balance_out"), number(F.col("end"))) - money_days).cast("double") / F.col("balance_out").cast("double")).alias("average_age"),
    )


def latest_rates(rates: DataFrame, first, last) -> DataFrame:
    """Rate of every currency and day: that of the latest covered day up to it, else 1."""
    order = Window.partitionBy("currency_rk").orderBy("on_date")
    known = F.last(F.when(F.col("covered"), F.col("rate")), True).over(order)
    return daily_rate_grid(rates, first, last).select("currency_rk", "on_date", F.coalesce(known, F.lit(1).cast("decimal(14,8)")).alias("rate"))


def foreign_versions(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Account versions in a currency that has exchange rates."""
    return accounts.join(sized_broadcast(rates.select("currency_rk").distinct()), "currency_rk", "left_semi")


def currency_revaluation(runs: DataFrame, foreign: DataFrame, rates: DataFrame, start: dt.date, end: dt.date, rates_from) -> DataFrame:
    """Monthly change in roubles of foreign accounts, split into money moved and rate differences.

    ``runs`` of equal balances cover the day before ``start`` to ``end``; accounts that only have that first day
    are left out. An account's currency is that of its last day, and ``foreign`` holds the versions of
    ``foreign_versions``. The runs are gone through once, as they are the costly part.
    """
    eve = start - dt.timedelta(days=1)
    of_account = Window.partitionBy("account_rk")
    rows = with_changes(runs).withColumn("next_on", F.lead("on_date").over(by_day())).withColumn(
        "last_day", F.max(F.when(F.col("on_date") >= lit_date(start), F.col("until"))).over(of_account)
    )
    versions = foreign.select("account_rk", "currency_rk", "data_actual_date", "data_actual_end_date")
    owned = rows.join(versions, "account_rk").where(F.col("last_day").between(F.col("data_actual_date"), F.col("data_actual_end_date")))

    entry = lambda day, moved, held: F.struct(day.alias("on_date"), amount(moved).alias("moved"), amount(held).alias("held"))
    next_day = F.date_add("until", 1)
    gone = F.coalesce(F.col("next_on") != next_day, F.lit(True))
    # A balance whose next day has no row leaves on that day. In between, only month ends ask for it.
    left = F.when(gone & (next_day <= lit_date(end)), F.array(entry(next_day, -F.col("held"), zero())))
    here = F.array(entry(F.col("on_date"), F.col("change"), F.col("held")))
    later = F.filter(month_ends(F.col("on_date"), F.col("until")), lambda day: day > F.col("on_date"))
    stands = F.transform(later, lambda day: entry(day, zero(), F.col("held")))
    none = F.array().cast(rows.select(here).schema[0].dataType)
    money = F.filter(F.concat(here, stands, F.coalesce(left, none)), lambda e: (e["moved"] != 0) | (e["held"] != 0))
    # Every month gets a row, also one without money; the account's last run brings them.
    months = F.transform(F.sequence(lit_date(start), lit_date(end), F.expr("interval 1 month")), lambda m: entry(m, zero(), zero()))
    every_month = F.when(F.col("until") == F.col("last_day"), months).otherwise(none)
    entries = owned.select("account_rk", "currency_rk", F.inline(F.concat(money, every_month)))

    valued = entries.join(sized_broadcast(latest_rates(rates, rates_from, end)), ["currency_rk", "on_date"]).select(
        "account_rk", "currency_rk", "on_date", F.trunc("on_date", "month").alias("month"),
        to_roubles("moved", "rate").alias("moved"), to_roubles("held", "rate").alias("held"),
    )
    closing = F.sum(F.when(F.col("on_date") == F.last_day("on_date"), F.col("held")))
    sums = valued.groupBy("account_rk", "currency_rk", "month").agg(amount(F.sum("moved")).alias("movement_rub"), amount(F.coalesce(closing, zero())).alias("closing_rub"))
    by_month = Window.partitionBy("account_rk").orderBy("month")
    opened = F.coalesce(F.lag("closing_rub").over(by_month), zero())
    return sums.withColumn("opening_rub", opened).where(F.col("month") > lit_date(eve)).select(
        "month", "account_rk", "currency_rk", "opening_rub", "movement_rub",
        amount(F.col("closing_rub") - F.col("opening_rub") - F.col("movement_rub")).alias("revaluation_rub"), "closing_rub",
    )
