"""Runnable jobs: each takes a Spark session and the folder the detail tables were
delivered in (one ``<table>.parquet`` each), and returns its result DataFrame.

Jobs that write keep their tables in a fresh warehouse under the session's
shared checkpoint folder (``spark.checkpoint.dir``), unless one is passed in.
Dates default to the standard period: the seed day 2017-12-31, January 2018 for
daily runs, the report run on 2018-02-01 and the data span to 2018-06-30.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.audit import run_logged
from ledgerline.functions.dates import as_date, period_bound_columns, report_period
from ledgerline.functions.money import rate_in_force, to_roubles, zero
from ledgerline.operators import balance_history as H
from ledgerline.operators import balances as B
from ledgerline.operators import checks as C
from ledgerline.operators import flows, profiles
from ledgerline.operators import report as R
from ledgerline.operators import temporal as TM
from ledgerline.operators import turnover as T
from ledgerline.operators.extracts import EXTRACTS, LoadRejected, check, typed, violations
from ledgerline.plans import history
from ledgerline.plans import loads as L
from ledgerline.plans.marts import BALANCES, REPORT, SUMMARIES, TURNOVER, Marts
from ledgerline.plans.report_files import round_trip, write_report_csv
from ledgerline.schemas import DETAIL_TABLES
from ledgerline.sources.detail import read_detail, read_extract
from ledgerline.warehouse import Warehouse, new_warehouse_root

SEED_DAY = dt.date(2017, 12, 31)
RANGE_START = dt.date(2018, 1, 1)
RANGE_END = dt.date(2018, 1, 31)
RUN_DAY = dt.date(2018, 1, 1)
REPORT_DATE = dt.date(2018, 2, 1)
SPAN_START = dt.date(2017, 12, 1)
SPAN_END = dt.date(2018, 6, 30)
BALANCE_SPAN = (dt.date(2018, 1, 1), dt.date(2018, 6, 30))
REPORT_MONTHS = tuple(dt.date(2018, m, 1) for m in range(2, 8))

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]


def _detail(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_detail(spark, source_dir, name)


def warehouse(spark: SparkSession, label: str, root: str | None = None, source_dir: str | None = None) -> Warehouse:
    return Warehouse(spark, root or new_warehouse_root(spark, label), source_dir)


# ----------------------------------------------------------------- lookups
def snapshots_in_roubles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every balance snapshot converted at the rate in force on its own day."""
    snaps = _detail(spark, source_dir, "ft_balance_f")
    rates = _detail(spark, source_dir, "md_exchange_rate_d")
    bounds = snaps.agg(F.min("on_date"), F.max("on_date")).first()
    day_rates = TM.rate_lookup(rates, bounds[0] or SEED_DAY, bounds[1] or SEED_DAY)
    joined = snaps.join(day_rates, ["currency_rk", "on_date"], "left")
    return joined.select(
        "on_date", "account_rk", "currency_rk", "balance_out",
        to_roubles("balance_out", rate_in_force()).alias("balance_out_rub"),
    )


def account_day_grid(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return TM.account_day_grid(_detail(spark, source_dir, "md_account_d"), start, end)


def currency_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.currency_class(_detail(spark, source_dir, "md_account_d"))


def accounts_valid_on(spark: SparkSession, source_dir: str, day=RUN_DAY) -> DataFrame:
    return TM.accounts_valid_on(_detail(spark, source_dir, "md_account_d"), day)


def rates_valid_on(spark: SparkSession, source_dir: str, day=RUN_DAY) -> DataFrame:
    return TM.rates_valid_on(_detail(spark, source_dir, "md_exchange_rate_d"), day).select(
        "currency_rk", "reduced_cource", "data_actual_date"
    )


def daily_rates(spark: SparkSession, source_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return C.daily_rate_grid(_detail(spark, source_dir, "md_exchange_rate_d"), start, end)


def account_ledger_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.account_ledger_map(_detail(spark, source_dir, "md_account_d"), _detail(spark, source_dir, "md_ledger_account_s"))


def period_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    days = _detail(spark, source_dir, "ft_posting_f").select(F.col("oper_date").alias("run_date")).distinct()
    return days.select("run_date", *period_bound_columns(F.col("run_date")))


# ---------------------------------------------------------------- postings
def posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.posting_legs(_detail(spark, source_dir, "ft_posting_f")).select("oper_date", "account_rk", "side", "amount")


def sum_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.sum_credit(_detail(spark, source_dir, "ft_posting_f"))


def sum_debit(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.sum_debit(_detail(spark, source_dir, "ft_posting_f"))


def posting_bursts(spark: SparkSession, source_dir: str, gap: int = 7) -> DataFrame:
    """Periods of activity per account, separated by more than ``gap`` days without postings."""
    return flows.posting_bursts(posting_legs(spark, source_dir), gap)


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts that depend on each other for most of their turnover."""
    return flows.linked_accounts(_detail(spark, source_dir, "ft_posting_f"))


def money_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rings of two or three accounts through which about the same money returns within a month."""
    return flows.money_rings(_detail(spark, source_dir, "ft_posting_f"))


def correction_postings(spark: SparkSession, source_dir: str, booking_day=dt.date(2018, 7, 2), root: str | None = None) -> DataFrame:
    """Book a corrected delivery as reversals and new postings on ``booking_day``, leaving every
    stored posting as it is, and return them. A rejected delivery is logged and books nothing."""
    wh = warehouse(spark, "correction_postings", root, source_dir)
    return L.book_corrections(wh, read_extract(spark, source_dir, "posting_extract_clean"), booking_day).select(
        "oper_date", "entry", "original_date", *C.POSTING_COLUMNS[1:]
    )


PROFILE_PERIODS = tuple(
    (dt.date(2018, first, 1), dt.date(2018, last + 1, 1) - dt.timedelta(days=1))
    for first, last in [*((m, m) for m in range(1, 7)), (1, 3), (4, 6), (1, 6)]
)


def account_profiles(spark: SparkSession, source_dir: str, periods=PROFILE_PERIODS, root: str | None = None) -> DataFrame:
    """Activity of each account over months, quarters and the half-year, from one stored summary
    per account and day."""
    m = Marts(warehouse(spark, "account_profiles", root), source_dir)
    m.summaries(min(first for first, _ in periods), max(last for _, last in periods))
    return profiles.account_profiles(m.mart(SUMMARIES), spark.createDataFrame(list(periods), "from_date date, to_date date"))


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.duplicate_postings(_detail(spark, source_dir, "ft_posting_f"))


def daily_posting_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.daily_posting_totals(_detail(spark, source_dir, "ft_posting_f"))


def account_currency_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.account_currency_day(_detail(spark, source_dir, "ft_balance_f"))


# ------------------------------------------------------------ data quality
def account_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.account_version_overlaps(_detail(spark, source_dir, "md_account_d"))


def rate_interval_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rate_interval_overlaps(_detail(spark, source_dir, "md_exchange_rate_d"))


def rate_coverage_gaps(spark: SparkSession, source_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return C.rate_coverage_gaps(
        _detail(spark, source_dir, "md_account_d"), _detail(spark, source_dir, "md_exchange_rate_d"), start, end
    )


def orphan_posting_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.orphan_posting_accounts(_detail(spark, source_dir, "ft_posting_f"), _detail(spark, source_dir, "md_account_d"))


def accounts_without_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.accounts_without_ledger(_detail(spark, source_dir, "md_account_d"), _detail(spark, source_dir, "md_ledger_account_s"))


def unknown_char_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.unknown_char_types(_detail(spark, source_dir, "md_account_d"))


def snapshot_currency_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.snapshot_currency_mismatch(_detail(spark, source_dir, "ft_balance_f"), _detail(spark, source_dir, "md_account_d"))


def ledger_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.ledger_version_conflicts(_detail(spark, source_dir, "md_ledger_account_s"), _detail(spark, source_dir, "md_account_d"))


def report_excluded_accounts(spark: SparkSession, source_dir: str, run_date=REPORT_DATE) -> DataFrame:
    start, end, _ = report_period(run_date)
    return C.report_excluded_accounts(
        _detail(spark, source_dir, "ft_posting_f"), _detail(spark, source_dir, "md_account_d"),
        _detail(spark, source_dir, "md_ledger_account_s"), start, end,
    )


# ----------------------------------------------------------------- marts
def turnover_day(spark: SparkSession, source_dir: str, day=RUN_DAY, root: str | None = None) -> DataFrame:
    """Turnover of one day, written to its day of the turnover mart."""
    m = Marts(warehouse(spark, "turnover_day", root), source_dir)
    m.turnover(day, day)
    return m.mart(TURNOVER, day).select(*TURNOVER_COLUMNS)


def turnover_range(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                   root: str | None = None) -> DataFrame:
    """Turnover of every day of a range in one job, written day by day to the mart."""
    m = Marts(warehouse(spark, "turnover_range", root), source_dir)
    m.turnover(start, end)
    return m.mart(TURNOVER, start, end).select(*TURNOVER_COLUMNS)


def opening_balances(spark: SparkSession, source_dir: str, day=SEED_DAY, root: str | None = None) -> DataFrame:
    m = Marts(warehouse(spark, "opening_balances", root), source_dir)
    m.seed(day)
    return m.mart(BALANCES, day).select(*BALANCE_COLUMNS)


def balance_day(spark: SparkSession, source_dir: str, day=RUN_DAY, seed_day=SEED_DAY,
                root: str | None = None) -> DataFrame:
    """Balance of one day from the stored day before: the mart is seeded on
    ``seed_day`` and carried forward to the eve of ``day`` first."""
    day, seed_day = as_date(day), as_date(seed_day)
    m = Marts(warehouse(spark, "balance_day", root), source_dir)
    m.seed(seed_day)
    eve = day - dt.timedelta(days=1)
    if eve > seed_day:
        m.turnover(seed_day + dt.timedelta(days=1), eve)
        m.balances(seed_day + dt.timedelta(days=1), eve)
    m.turnover(day, day)
    m.balance_day(day)
    return m.mart(BALANCES, day).select(*BALANCE_COLUMNS)


def balance_range(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                  root: str | None = None) -> DataFrame:
    """Seed the eve of ``start``, then turnover and balances for the whole range."""
    start, end = as_date(start), as_date(end)
    m = Marts(warehouse(spark, "balance_range", root), source_dir)
    m.seed(start - dt.timedelta(days=1))
    m.turnover(start, end)
    m.balances(start, end)
    return m.mart(BALANCES, start, end).select(*BALANCE_COLUMNS)


def account_statement(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                      root: str | None = None) -> DataFrame:
    """Per account and day: opening, raw and converted turnover, closing. The
    turnover feeds both the balances and the statement, so it is written once to
    the job's staging area instead of aggregating the postings twice. More accounts
    make more tasks, not larger ones."""
    start, end = as_date(start), as_date(end)
    eve = start - dt.timedelta(days=1)
    snaps = _detail(spark, source_dir, "ft_balance_f")
    rates = _detail(spark, source_dir, "md_exchange_rate_d")
    postings = _detail(spark, source_dir, "ft_posting_f")
    accounts = _detail(spark, source_dir, "md_account_d")
    n_accounts = accounts.count()
    together = lambda df, *keys: TM.spread(df, n_accounts, B.ACCOUNTS_PER_TASK, *keys)
    seed = B.opening_balances(snaps, rates, eve)
    tv = warehouse(spark, "account_statement", root).stage(T.turnover(postings, snaps, rates, start, end))
    bal, _ = B.balance_range(
        accounts, seed.select("account_rk", "balance_out"),
        tv.select("on_date", "account_rk", "credit_amount", "debet_amount"), snaps, rates, start, end,
    )
    days = bal.select("on_date", "account_rk", "balance_out", "balance_out_rub", F.lit(1).alias("_in")).unionByName(
        seed.select("on_date", "account_rk", "balance_out", "balance_out_rub", F.lit(0).alias("_in"))
    )
    w = Window.partitionBy("account_rk").orderBy("on_date")
    prev_day = F.lag("on_date").over(w)
    opened = together(days, "account_rk").withColumn(
        "opening", F.when(prev_day == F.date_sub("on_date", 1), F.lag("balance_out").over(w))
    ).where(F.col("_in") == 1)
    joined = together(opened, "on_date", "account_rk").join(together(tv, "on_date", "account_rk"), ["on_date", "account_rk"], "left")
    return joined.select(
        "on_date", "account_rk", "opening",
        F.col("debet_amount").alias("debet"), F.col("credit_amount").alias("credit"),
        F.coalesce("debet_amount_rub", zero()).alias("debet_rub"),
        F.coalesce("credit_amount_rub", zero()).alias("credit_rub"),
        F.col("balance_out").alias("closing"), F.col("balance_out_rub").alias("closing_rub"),
    )


def period_turnover(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    tv = T.turnover(
        _detail(spark, source_dir, "ft_posting_f"), _detail(spark, source_dir, "ft_balance_f"),
        _detail(spark, source_dir, "md_exchange_rate_d"), start, end,
    )
    return T.period_turnover(tv, start, end)


def _report_inputs(spark: SparkSession, source_dir: str | None, run_dates, wh: Warehouse | None = None):
    """Opening balances, turnover and closing balances for the report periods of
    ``run_dates``, each period seeded from the snapshots of its eve. With a
    warehouse, its detail tables are read, and the turnover is written once to its
    staging area so that the balances and the report share one aggregation of the postings."""
    detail = wh.read if wh is not None else lambda name: _detail(spark, source_dir, name)
    bounds = [report_period(d) for d in run_dates]
    lo, hi = min(s for s, _, _ in bounds), max(e for _, e, _ in bounds)
    snaps = detail("ft_balance_f")
    rates = detail("md_exchange_rate_d")
    accounts = detail("md_account_d")
    opening = B.opening_balances_on(snaps, rates, [o for _, _, o in bounds])
    tv = T.turnover(detail("ft_posting_f"), snaps, rates, lo, hi)
    if wh is not None:
        tv = wh.stage(tv)
    seeds = opening.select(F.date_add("on_date", 1).alias("period"), "account_rk", "balance_out")
    periods = [(s, e) for s, e, _ in bounds]
    runs, _ = B.balance_runs(
        accounts, seeds, tv.select("on_date", "account_rk", "credit_amount", "debet_amount"), snaps, rates, periods
    )
    return accounts, opening, tv, B.closing_balances(runs, periods)


def open_close_balances(spark: SparkSession, source_dir: str, run_date=REPORT_DATE) -> DataFrame:
    start, end, eve = report_period(run_date)
    accounts, opening, _, closing = _report_inputs(spark, source_dir, [run_date])
    return C.open_close_balances(accounts, opening, closing.drop("period"), start, end, eve)


def trial_balance_rows(spark: SparkSession, source_dir: str, run_date=REPORT_DATE,
                       wh: Warehouse | None = None, run_dates=None) -> DataFrame:
    """The report rows of one or several periods as a single plan (nothing written)."""
    detail = wh.read if wh is not None else lambda name: _detail(spark, source_dir, name)
    rows = None
    for dates in _distinct_starts(run_dates or [run_date]):
        accounts, opening, tv, closing = _report_inputs(spark, source_dir, dates, wh)
        report = R.trial_balance_periods(accounts, detail("md_ledger_account_s"), opening, closing, tv, dates)
        rows = report if rows is None else rows.unionByName(report)
    return rows


def _distinct_starts(run_dates) -> list[list[dt.date]]:
    """Run dates in groups whose periods start on different days, as one plan needs. After a
    short month two run dates can share a start: 30 and 31 March both begin on 28 February."""
    groups: list[dict[dt.date, dt.date]] = []
    for day in dict.fromkeys(as_date(d) for d in run_dates):
        start = report_period(day)[0]
        group = next((g for g in groups if start not in g), None)
        if group is None:
            groups.append(group := {})
        group[start] = day
    return [list(g.values()) for g in groups]


def _write_reports(wh: Warehouse, rows: Callable[[], DataFrame], run_dates) -> None:
    bounds = [report_period(d) for d in run_dates]
    scope = None
    for s, e, _ in bounds:
        one = (F.col("from_date") == TM.lit_date(s)) & (F.col("to_date") == TM.lit_date(e))
        scope = one if scope is None else scope | one
    try:
        # The rows are planned inside the logged step, so a failure while staging is logged too.
        run_logged(wh, REPORT, lambda: wh.replace_partitions(REPORT, rows(), scope))
    finally:
        wh.cleanup()


def trial_balance(spark: SparkSession, source_dir: str, run_date=REPORT_DATE, root: str | None = None) -> DataFrame:
    """Form 101 for the month before ``run_date``, written to its report period."""
    wh = warehouse(spark, "trial_balance", root, source_dir)
    _write_reports(wh, lambda: trial_balance_rows(spark, source_dir, run_date, wh=wh), [run_date])
    return Marts(wh, source_dir).report_rows(run_date)


def trial_balance_months(spark: SparkSession, source_dir: str, run_dates=REPORT_MONTHS,
                         root: str | None = None) -> DataFrame:
    """One report per month of the data span, each by its own rules (accounts valid
    on its first day, balances seeded on its eve), computed as one plan."""
    return stored_reports(warehouse(spark, "trial_balance_months", root, source_dir), run_dates)


def stored_reports(wh: Warehouse, run_dates=REPORT_MONTHS) -> DataFrame:
    """Write the reports of ``run_dates`` from the warehouse's detail tables and return them."""
    _write_reports(wh, lambda: trial_balance_rows(wh.spark, None, wh=wh, run_dates=run_dates), run_dates)
    first, _, _ = report_period(run_dates[0])
    _, last, _ = report_period(run_dates[-1])
    return wh.read(REPORT).where(F.col("from_date").between(TM.lit_date(first), TM.lit_date(last)))


MONTH_CLOSE_COLUMNS = [
    "from_date", "to_date", "chapter", "ledger_account", "characteristic",
    "balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total",
]


def month_close(spark: SparkSession, source_dir: str, run_date=REPORT_DATE, root: str | None = None) -> DataFrame:
    """Seed, daily turnover, daily balances and the report for one month."""
    m = Marts(warehouse(spark, "month_close", root), source_dir)
    return m.month_close(run_date).select(*MONTH_CLOSE_COLUMNS)


def balance_quarantine(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """Accounts a balance range over [start, end] leaves out because two of their
    versions are valid on one day, with how many versions the range sees."""
    versions = B.period_versions(_detail(spark, source_dir, "md_account_d"), [(as_date(start), as_date(end), as_date(start))])
    return versions.where(F.col("bad") == 1).groupBy("account_rk").agg(F.count(F.lit(1)).alias("versions")).select(
        "account_rk", TM.lit_date(start).alias("from_date"), TM.lit_date(end).alias("to_date"), "versions"
    )


def _span_runs(spark: SparkSession, source_dir: str, start, end, with_eve: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Balances over [start, end] as runs of equal days, seeded from the snapshots of the day before."""
    start, end = as_date(start), as_date(end)
    snaps = _detail(spark, source_dir, "ft_balance_f")
    rates = _detail(spark, source_dir, "md_exchange_rate_d")
    seeds = B.opening_balances(snaps, rates, start - dt.timedelta(days=1)).select(
        TM.lit_date(start).alias("period"), "account_rk", "balance_out"
    )
    raw = T.turnover_amounts(_detail(spark, source_dir, "ft_posting_f"), start, end)
    return B.balance_runs(_detail(spark, source_dir, "md_account_d"), seeds, raw, snaps, rates, [(start, end)], with_eve, only)[0]


def balance_age(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """How long the money in each account has been there at every month end, first in, first out."""
    return H.balance_age(_span_runs(spark, source_dir, start, end, with_eve=True), start)


def currency_revaluation(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """Monthly change in roubles of foreign-currency accounts: money moved and rate differences."""
    foreign = H.foreign_versions(_detail(spark, source_dir, "md_account_d"), _detail(spark, source_dir, "md_exchange_rate_d"))
    return H.currency_revaluation(
        _span_runs(spark, source_dir, start, end, with_eve=True, only=foreign.select("account_rk").distinct()), foreign,
        _detail(spark, source_dir, "md_exchange_rate_d"), as_date(start), as_date(end), SPAN_START,
    )


def average_balances(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """Average daily balance per account and month, the base for interest and reserves."""
    return B.average_balances(B.days_of(_span_runs(spark, source_dir, start, end)))


def currency_position(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """Open position per day and currency: what assets exceed liabilities by."""
    return B.currency_position(
        _span_runs(spark, source_dir, start, end), _detail(spark, source_dir, "md_account_d"),
        _detail(spark, source_dir, "md_exchange_rate_d"), start, end,
    )


def _postings_in_roubles(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.postings_in_roubles(*[_detail(spark, source_dir, n) for n in ("ft_posting_f", "ft_balance_f", "md_exchange_rate_d")])


def posting_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the two sides of postings disagree in roubles, per day and currency."""
    return C.posting_balance_check(_postings_in_roubles(spark, source_dir))


def ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover matrix of debited against credited ledger accounts."""
    return T.ledger_correspondence(_postings_in_roubles(spark, source_dir), _detail(spark, source_dir, "md_account_d"))


def balance_snapshot_diff(spark: SparkSession, source_dir: str, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1]) -> DataFrame:
    """Computed balances beside the snapshots supplied for the same days. More accounts make more tasks, not larger ones."""
    n_accounts = _detail(spark, source_dir, "md_account_d").count()
    together = lambda df: TM.spread(df, n_accounts, B.ACCOUNTS_PER_TASK, "on_date", "account_rk")
    return C.balance_snapshot_diff(
        together(_span_runs(spark, source_dir, start, end)), together(_detail(spark, source_dir, "ft_balance_f")), start, end
    )


# ------------------------------------------------------------------ report
def report_export(spark: SparkSession, source_dir: str, run_date=REPORT_DATE, root: str | None = None) -> DataFrame:
    """Write the report as one sorted CSV file; return its rows with their position."""
    wh = warehouse(spark, "report_export", root)
    report = trial_balance(spark, source_dir, run_date, root=wh.root)
    return write_report_csv(report, f"{wh.root}/files/dm_f101_round_f_export.csv")


def report_adjust(spark: SparkSession, source_dir: str, run_date=REPORT_DATE) -> DataFrame:
    return R.adjust_first(trial_balance_rows(spark, source_dir, run_date))


def report_round_trip(spark: SparkSession, source_dir: str, run_date=REPORT_DATE, root: str | None = None) -> DataFrame:
    wh = warehouse(spark, "report_round_trip", root)
    report = trial_balance(spark, source_dir, run_date, root=wh.root)
    return round_trip(wh, report)


def report_compare(spark: SparkSession, source_dir: str, run_date=REPORT_DATE, root: str | None = None) -> DataFrame:
    wh = warehouse(spark, "report_compare", root)
    report = trial_balance(spark, source_dir, run_date, root=wh.root)
    copy = round_trip(wh, report)
    return R.compare(report, copy)


def report_consistency(spark: SparkSession, source_dir: str, run_date=REPORT_DATE) -> DataFrame:
    return R.consistency(trial_balance_rows(spark, source_dir, run_date))


# ------------------------------------------------------------------- loads
def _load_job(spark: SparkSession, source_dir: str, target: str, extract: str, label: str,
              root: str | None = None) -> DataFrame:
    wh = warehouse(spark, label, root, source_dir)
    try:
        L.LOADERS[target](wh, read_extract(spark, source_dir, extract))
    except LoadRejected:
        pass  # logged with count 0; the target keeps its previous contents
    return wh.read(target)


def load_balances(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _load_job(spark, source_dir, "ft_balance_f", "balance_extract", "load_balances", root)


def load_balances_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The corrected balance delivery merged into the snapshots."""
    return _load_job(spark, source_dir, "ft_balance_f", "balance_extract_clean", "load_balances_clean", root)


def load_postings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _load_job(spark, source_dir, "ft_posting_f", "posting_extract", "load_postings", root)


def load_accounts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _load_job(spark, source_dir, "md_account_d", "account_extract", "load_accounts", root)


def load_currencies(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _load_job(spark, source_dir, "md_currency_d", "currency_extract", "load_currencies", root)


def load_rates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _load_job(spark, source_dir, "md_exchange_rate_d", "rate_extract", "load_rates", root)


def load_ledger_accounts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    out = _load_job(spark, source_dir, "md_ledger_account_s", "ledger_extract", "load_ledger_accounts", root)
    return out.select("ledger_account", "start_date", "chapter", "ledger1_account", "ledger_account_name", "end_date")


def account_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The corrected account delivery merged, with every superseded version ended the day
    before its successor starts."""
    wh = warehouse(spark, "account_history", root, source_dir)
    L.load_account_history(wh, read_extract(spark, source_dir, "account_extract_clean"))
    return wh.read("md_account_d")


def load_file(spark: SparkSession, source_dir: str, table: str, file: str, encoding: str = "UTF-8",
              root: str | None = None) -> DataFrame:
    """Load one delimited file into its detail table and return the table. A broken file is
    logged and raises."""
    wh = warehouse(spark, "load_file", root, source_dir)
    L.load_file(wh, L.ExtractFile(file, table, file, encoding))
    return wh.read(table)


def rebuild(wh: Warehouse, files, start=BALANCE_SPAN[0], end=BALANCE_SPAN[1], run_dates=REPORT_MONTHS) -> DataFrame:
    """Empty all layers, load the detail tables from ``files``, write both daily marts for
    [start, end] and every report of ``run_dates``; returns the reports."""
    wh.reset()
    L.load_files(wh, files)
    m = Marts(wh)
    m.seed(as_date(start) - dt.timedelta(days=1))
    m.turnover(start, end)
    m.balances(start, end)
    return stored_reports(wh, run_dates)


def corrected_delivery(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The extracts of a corrected delivery; the chart of accounts has one delivery only."""
    return {
        name: read_extract(spark, source_dir, name if name == "ledger_extract" else f"{name}_clean") for _, name in L.LOAD_ORDER
    }


def restated_reports(spark: SparkSession, source_dir: str, run_dates=REPORT_MONTHS, root: str | None = None) -> DataFrame:
    """Every figure of the monthly reports that a corrected delivery changes."""
    wh = warehouse(spark, "restated_reports", root, source_dir)
    # Reports are bounded by the chart of accounts; the old ones are kept beside the new.
    old = stored_reports(wh, run_dates)
    before = f"{wh.root}/files/reports_before"
    old.write.mode("overwrite").parquet(before)
    L.load_detail_layer(wh, corrected_delivery(spark, source_dir))
    changed = R.compare(spark.read.parquet(before), stored_reports(wh, run_dates))
    return changed.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def report_as_known_on(spark: SparkSession, source_dir: str, known_on=(dt.date(2018, 7, 31), dt.date(2018, 8, 1)),
                       given=dt.date(2018, 7, 1), delivered=dt.date(2018, 8, 1), run_dates=REPORT_MONTHS,
                       root: str | None = None) -> DataFrame:
    """The monthly reports as they stood at the end of each day of ``known_on``.

    The tables as given are known from the day ``given``; a corrected delivery is loaded on the
    day ``delivered``. Days before ``given`` have no rows.
    """
    wh = warehouse(spark, "report_as_known_on", root, source_dir)
    for name in DETAIL_TABLES:
        # What was given, even if an earlier run has loaded the delivery since.
        history.record(wh, name, Warehouse(spark, f"{wh.root}/given", source_dir).read(name), as_date(given))
    L.load_detail_layer(wh, corrected_delivery(spark, source_dir))
    history.record_all(wh, as_date(delivered))
    out = None
    for day in map(as_date, known_on):
        report = stored_reports(history.KnownOn(wh, day), run_dates).select(TM.lit_date(day).alias("known_on"), "*")
        out = report if out is None else out.unionByName(report)
    return out


def _detail_layer(spark: SparkSession, source_dir: str, wh: Warehouse) -> list[tuple[str, int, bool]]:
    return L.load_detail_layer(wh, {name: read_extract(spark, source_dir, name) for _, name in L.LOAD_ORDER})


def load_detail_layer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    wh = warehouse(spark, "load_detail_layer", root, source_dir)
    outcome = _detail_layer(spark, source_dir, wh)
    return spark.createDataFrame(outcome, "table_name string, rows_read long, failed boolean")


def load_audit_log(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    wh = warehouse(spark, "load_audit_log", root, source_dir)
    _detail_layer(spark, source_dir, wh)
    return wh.read("data_load_log").select(
        "file_name", "count_row", F.col("error_message").isNotNull().alias("failed")
    )


def extract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name, spec in EXTRACTS.items():
        v = violations(read_extract(spark, source_dir, name), spec)
        out = v if out is None else out.unionByName(v)
    return out


def parsed_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected posting delivery parsed as its load does; fails on any broken field."""
    spec = EXTRACTS["posting_extract"]
    extract = read_extract(spark, source_dir, "posting_extract_clean")
    check(extract, spec)
    return typed(extract, spec).drop("line_no")


def changed_posting_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.changed_days(_detail(spark, source_dir, "ft_posting_f"), parsed_postings(spark, source_dir))


def refresh_from_date(spark: SparkSession, source_dir: str, start=RANGE_START, end=RANGE_END,
                      root: str | None = None) -> DataFrame:
    """Marts over the stored postings, then a postings reload, then a rewrite of the
    turnover and balance days from the earliest changed day. A rejected reload
    leaves the postings, and so every day, as they were."""
    start, end = as_date(start), as_date(end)
    wh = warehouse(spark, "refresh_from_date", root, source_dir)
    # Postings this warehouse already holds are about to be replaced, so they are set aside.
    old = wh.read("ft_posting_f")
    old = wh.stage(old) if wh.exists("ft_posting_f") else old
    m = Marts(wh)
    m.seed(start - dt.timedelta(days=1))
    m.turnover(start, end)
    m.balances(start, end)
    try:
        L.load_postings(wh, read_extract(spark, source_dir, "posting_extract_clean"))
        m.refresh_from(old, start, end)
    except LoadRejected:
        pass  # logged; postings and marts unchanged
    return m.mart(BALANCES, start, end).select(*BALANCE_COLUMNS)
