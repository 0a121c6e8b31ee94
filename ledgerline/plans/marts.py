"""Stored marts: seed, daily turnover, daily balances and the report, each
written to the warehouse by replacing its days or period, each logged.

``Marts`` reads the detail tables from the warehouse when a load has written
them there, and otherwise from the folder the data was delivered in. Every step
is idempotent: rerunning it replaces exactly the days or period it owns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.audit import run_logged
from ledgerline.functions.dates import as_date, report_period
from ledgerline.operators import balances as B
from ledgerline.operators import report as R
from ledgerline.operators import turnover as T
from ledgerline.operators.profiles import daily_summaries
from ledgerline.operators.temporal import lit_date, sized_broadcast
from ledgerline.schemas import JOB_STEPS
from ledgerline.sources.detail import read_detail
from ledgerline.warehouse import Warehouse

BALANCES = "dm_account_balance_f"
TURNOVER = "dm_account_turnover_f"
REPORT = "dm_f101_round_f"
SUMMARIES = "dm_account_day_summary"


ONE_DAY = dt.timedelta(days=1)


class Marts:
    def __init__(self, wh: Warehouse, source_dir: str | None = None):
        self.wh = wh
        self.spark = wh.spark
        self.source_dir = source_dir

    # ------------------------------------------------------------ detail data
    def ds(self, name: str) -> DataFrame:
        if self.wh.exists(name) or self.source_dir is None:
            return self.wh.read(name)
        return read_detail(self.spark, self.source_dir, name)

    def mart(self, name: str, start=None, end=None) -> DataFrame:
        df = self.wh.read(name)
        if start is not None:
            df = df.where(F.col("on_date").between(lit_date(start), lit_date(end if end is not None else start)))
        return df

    # ------------------------------------------------------------------ steps
    def seed(self, day) -> int:
        """Replace ``day`` of the balance mart with that day's converted snapshots."""
        day = as_date(day)
        rows = B.opening_balances(self.ds("ft_balance_f"), self.ds("md_exchange_rate_d"), day)
        return run_logged(self.wh, BALANCES, lambda: self.wh.replace_partitions(
            BALANCES, rows, F.col("on_date") == lit_date(day)))

    def turnover(self, start, end) -> int:
        """Replace the days of [start, end] of the turnover mart; days without postings end empty."""
        start, end = as_date(start), as_date(end)
        if start > end:
            return 0
        rows = T.turnover(self.ds("ft_posting_f"), self.ds("ft_balance_f"), self.ds("md_exchange_rate_d"), start, end)
        return run_logged(self.wh, TURNOVER, lambda: self.wh.replace_partitions(
            TURNOVER, rows, F.col("on_date").between(lit_date(start), lit_date(end))))

    def turnover_on(self, days: list[dt.date], sums: DataFrame | None = None) -> int:
        """Replace single days of the turnover mart, from the stored postings or from partial
        sums (on_date, account_rk, credit, debet) of these days."""
        first, last = min(days), max(days)
        if sums is None:
            make, rows = T.turnover, self.wh.read("ft_posting_f").where(F.col("oper_date").isin(days))
        else:
            make, rows = T.turnover_of_sums, sums
        new = make(rows, self.ds("ft_balance_f"), self.ds("md_exchange_rate_d"), first, last)
        return run_logged(self.wh, TURNOVER, lambda: self.wh.replace_partitions(TURNOVER, new, F.col("on_date").isin(days)))

    def summaries(self, start, end) -> int:
        """Replace the days of [start, end] of the daily account summaries."""
        rows = daily_summaries(T.postings_in(self.ds("ft_posting_f"), start, end))
        return run_logged(self.wh, SUMMARIES, lambda: self.wh.replace_partitions(
            SUMMARIES, rows, F.col("on_date").between(lit_date(start), lit_date(end))))

    def balances(self, start, end, quarantine_from=None) -> int:
        """Replace the days of [start, end] of the balance mart, carried from the stored
        day before ``start``; accounts with overlapping versions are quarantined."""
        start, end = as_date(start), as_date(end)
        if start > end:
            return 0
        q_from = as_date(quarantine_from) if quarantine_from else start
        seed = self.mart(BALANCES, start - ONE_DAY).select("account_rk", "balance_out")
        raw = self.mart(TURNOVER, start, end).select("on_date", "account_rk", "credit_amount", "debet_amount")
        rows, quarantine = B.balance_range(
            self.ds("md_account_d"), seed, raw, self.ds("ft_balance_f"), self.ds("md_exchange_rate_d"),
            start, end, quarantine_from=q_from,
        )

        def job() -> int:
            self.wh.replace_partitions(
                "dm_balance_quarantine",
                quarantine.select("account_rk", lit_date(q_from).alias("from_date"), lit_date(end).alias("to_date")),
                (F.col("from_date") == lit_date(q_from)) & (F.col("to_date") == lit_date(end)),
            )
            return self.wh.replace_partitions(BALANCES, rows, F.col("on_date").between(lit_date(start), lit_date(end)))

        return run_logged(self.wh, BALANCES, job)

    def balances_for(self, touched: DataFrame, start, end, quarantine_from) -> int:
        """Rewrite the days of [start, end] after postings of the accounts in
        ``touched`` (one column, account_rk) changed: only those accounts are
        recomputed, every other account's stored rows are carried over, and each
        day partition is replaced whole. The quarantine is left as the full run
        wrote it, since account versions did not change. When half of the accounts or
        more changed, all are recomputed: that costs less than to read and match every
        stored day, and gives the others the same rows."""
        start, end = as_date(start), as_date(end)
        if start > end:
            return 0
        keys = touched.select("account_rk").distinct()
        if 2 * keys.count() >= self.ds("md_account_d").select("account_rk").distinct().count():
            return self.balances(start, end, quarantine_from=quarantine_from)
        keys = sized_broadcast(keys)

        def only(df: DataFrame) -> DataFrame:
            return df.join(keys, "account_rk", "left_semi")

        seed = only(self.mart(BALANCES, start - ONE_DAY).select("account_rk", "balance_out"))
        raw = only(self.mart(TURNOVER, start, end).select("on_date", "account_rk", "credit_amount", "debet_amount"))
        rows, _ = B.balance_range(
            only(self.ds("md_account_d")), seed, raw, only(self.ds("ft_balance_f")), self.ds("md_exchange_rate_d"),
            start, end, quarantine_from=quarantine_from,
        )
        kept = self.mart(BALANCES, start, end).join(keys, "account_rk", "left_anti").select(*rows.columns)
        scope = F.col("on_date").between(lit_date(start), lit_date(end))
        return run_logged(self.wh, BALANCES, lambda: self.wh.replace_partitions(BALANCES, kept.unionByName(rows), scope))

    def balance_day(self, day) -> int:
        """One day of the balance mart from the stored day before and the stored turnover."""
        day = as_date(day)
        rows = B.balance_day(
            self.ds("md_account_d"), self.mart(BALANCES, day - ONE_DAY), self.mart(TURNOVER, day),
            self.ds("ft_balance_f"), self.ds("md_exchange_rate_d"), day,
        )
        return run_logged(self.wh, BALANCES, lambda: self.wh.replace_partitions(
            BALANCES, rows, F.col("on_date") == lit_date(day)))

    def report(self, run_date) -> int:
        """Replace the report period of ``run_date`` from the stored marts."""
        start, end, _ = report_period(run_date)
        bal = self.wh.read(BALANCES)
        rows = R.trial_balance(
            self.ds("md_account_d"), self.ds("md_ledger_account_s"), bal, bal, self.wh.read(TURNOVER), run_date
        )
        scope = (F.col("from_date") == lit_date(start)) & (F.col("to_date") == lit_date(end))
        return run_logged(self.wh, REPORT, lambda: self.wh.replace_partitions(REPORT, rows, scope))

    def report_rows(self, run_date) -> DataFrame:
        start, end, _ = report_period(run_date)
        return self.wh.read(REPORT).where(
            (F.col("from_date") == lit_date(start)) & (F.col("to_date") == lit_date(end))
        )

    # -------------------------------------------------------- restartable runs
    def _done_steps(self, job: str, run_key: str) -> set[str]:
        """Steps finished since the latest start of ``job`` for ``run_key``."""
        steps = self.wh.read("job_steps").where((F.col("job") == job) & (F.col("run_key") == run_key))
        rows = steps.select("step", "finished_at").collect()
        begun = max((r.finished_at for r in rows if r.step == "begin"), default=None)
        if begun is None:
            return set()
        return {r.step for r in rows if r.finished_at >= begun and r.step != "begin"}

    def mark_step(self, job: str, run_key: str, step: str) -> None:
        row = (job, run_key, step, dt.datetime.now())
        self.wh.append("job_steps", self.spark.createDataFrame([row], JOB_STEPS))

    def month_close(self, run_date, restart: bool = False) -> DataFrame:
        """Seed, turnover, balances and report for the month before ``run_date``.

        Each finished step is recorded. A normal run starts afresh and replaces
        every day and period it owns. With ``restart`` the run continues the latest
        one: finished steps are skipped, an interrupted balance step continues
        from its last complete day, and a partial turnover or report step is
        rewritten, since every step replaces what it owns.
        """
        start, end, eve = report_period(run_date)
        key = as_date(run_date).isoformat()
        done = self._done_steps("month_close", key) if restart else set()
        if not restart or not self._has_begun("month_close", key):
            self.mark_step("month_close", key, "begin")
        if "seed" not in done:
            self.seed(eve)
            self.mark_step("month_close", key, "seed")
        if "turnover" not in done:
            self.turnover(start, end)
            self.mark_step("month_close", key, "turnover")
        if "balances" not in done:
            # Days left by an earlier run were carried from older turnover, so they go before
            # the step counts as begun; whatever a restart then finds was written by this attempt.
            if "balances_begun" in done:
                self.resume_balances(start, end)
            else:
                scope = F.col("on_date").between(lit_date(start), lit_date(end))
                if self.wh.exists(BALANCES):
                    self.wh.replace_partitions(BALANCES, self.mart(BALANCES, start, end).limit(0), scope)
                self.mark_step("month_close", key, "balances_begun")
                self.balances(start, end)
            self.mark_step("month_close", key, "balances")
        if "report" not in done:
            self.report(run_date)
            self.mark_step("month_close", key, "report")
        return self.report_rows(run_date)

    def _has_begun(self, job: str, run_key: str) -> bool:
        steps = self.wh.read("job_steps").where(
            (F.col("job") == job) & (F.col("run_key") == run_key) & (F.col("step") == "begin")
        )
        return steps.limit(1).count() > 0

    def complete_days(self, start, end) -> list[dt.date]:
        """Days of [start, end] whose stored balance rows number exactly the accounts
        expected that day (valid versions, quarantine excluded)."""
        start, end = as_date(start), as_date(end)
        versions = B.overlapping_accounts(self.ds("md_account_d"), start, end).where(F.col("bad") == 0)
        # Expected rows per day from +1/-1 events at each version's first and after its last day.
        events = versions.select(F.col("lo").alias("on_date"), F.lit(1).alias("d")).unionByName(
            versions.select(F.date_add("hi", 1).alias("on_date"), F.lit(-1).alias("d"))
        ).groupBy("on_date").agg(F.sum("d").alias("d"))
        expected_changes = {r.on_date: r.d for r in events.collect()}
        stored = {
            r.on_date: r["count"]
            for r in self.mart(BALANCES, start, end).groupBy("on_date").count().collect()
        }
        days, running, day = [], 0, start
        for change_day in sorted(d for d in expected_changes if d < start):
            running += expected_changes[change_day]
        while day <= end:
            running += expected_changes.get(day, 0)
            if stored.get(day, 0) == running:
                days.append(day)
            day += ONE_DAY
        return days

    def resume_balances(self, start, end) -> int:
        """Continue a balance run over [start, end] after the last complete day.

        Days start..k that are complete are kept and day k is the prior of k+1;
        the partial day and every later one are rewritten. With nothing stored
        this is a full run.
        """
        start, end = as_date(start), as_date(end)
        complete = set(self.complete_days(start, end))
        day = start
        while day <= end and day in complete:
            day += ONE_DAY
        if day > end:
            return 0
        return self.balances(day, end, quarantine_from=start)

    def refresh_from(self, old_postings: DataFrame, start, end) -> dt.date | None:
        """After postings were reloaded, rewrite turnover and balance days from the
        earliest day whose postings changed; earlier days are untouched."""
        from ledgerline.operators.checks import changed_days

        first = changed_days(old_postings, self.ds("ft_posting_f")).agg(F.min("on_date")).first()[0]
        start, end = as_date(start), as_date(end)
        if first is None or first > end:
            return None
        begin = max(first, start)
        self.turnover(begin, end)
        self.balances(begin, end, quarantine_from=start)
        return first
