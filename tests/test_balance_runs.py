"""Balances are worked out per change, not per day. All rows are made up for the tests."""

import datetime as dt
import re
from decimal import Decimal as D

from ledger_fixture import frames, write_source
from ledgerline import schemas as S
from ledgerline.operators import balance_history as H
from ledgerline.operators import balances as B
from ledgerline.operators import checks as C
from ledgerline.operators import report as R
from ledgerline.operators import turnover as T
from ledgerline.plans import jobs
from ledgerline.plans.marts import BALANCES, Marts
from ledgerline.warehouse import Warehouse

d = dt.date
EVE, START, END = d(2017, 12, 31), d(2018, 1, 1), d(2018, 6, 30)


def _runs(spark, f, start, end, with_eve=False):
    seeds = B.opening_balances(f["ft_balance_f"], f["md_exchange_rate_d"], EVE).selectExpr(
        f"DATE'{start}' AS period", "account_rk", "balance_out")
    raw = T.turnover_amounts(f["ft_posting_f"], start, end)
    return B.balance_runs(f["md_account_d"], seeds, raw, f["ft_balance_f"], f["md_exchange_rate_d"], [(start, end)], with_eve)[0]


def _quiet_account(spark):
    """One account with 100 on the eve and a single posting of 20 in March."""
    f = frames(spark)
    f["md_account_d"] = spark.createDataFrame([(START, END, 1, "30102643000000000001", "А", 1, "643")], S.MD_ACCOUNT_D)
    f["ft_balance_f"] = spark.createDataFrame([(EVE, 1, 1, D(100))], S.FT_BALANCE_F)
    f["ft_posting_f"] = spark.createDataFrame([(d(2018, 3, 10), 9, 1, D(20), D(20))], S.FT_POSTING_F)
    return f


def test_a_quiet_account_has_one_row_per_change(spark):
    runs = _runs(spark, _quiet_account(spark), START, END)
    got = sorted((r.on_date, r.until, r.balance_out) for r in runs.collect())
    assert got == [(START, d(2018, 3, 9), D(100)), (d(2018, 3, 10), END, D(120))]
    days = B.days_of(runs).collect()
    assert len({r.on_date for r in days}) == len(days) == 181


def test_month_ends_inside_a_run_are_answered(spark):
    runs = _runs(spark, _quiet_account(spark), START, END, with_eve=True)
    got = {r.on_date: (r.balance_out, r.oldest_inflow, round(r.average_age, 6)) for r in H.balance_age(runs, START).collect()}
    assert len(got) == 6
    assert got[d(2018, 2, 28)] == (D(100), EVE, 59)
    assert got[d(2018, 3, 31)] == (D(120), EVE, round((100 * 90 + 20 * 21) / 120, 6))


def test_only_closing_days_are_laid_out(spark):
    f, periods = frames(spark), [(START, d(2018, 1, 2)), (d(2018, 1, 3), d(2018, 1, 31))]
    seeds = spark.createDataFrame([(START, 1, D(1000)), (START, 2, D(10))], "period date, account_rk long, balance_out decimal(23,8)")
    raw = T.turnover_amounts(f["ft_posting_f"])
    runs, _ = B.balance_runs(f["md_account_d"], seeds, raw, f["ft_balance_f"], f["md_exchange_rate_d"], periods)
    closing = B.closing_balances(runs, periods)
    last_days = {end for _, end in periods}
    want = sorted(str(r) for r in B.days_of(runs).collect() if r.on_date in last_days)
    assert sorted(map(str, closing.collect())) == want != []
    assert "explode" not in closing._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[0]


def test_revaluation_goes_through_the_balances_once(spark, scratch):
    source = write_source(spark, scratch)
    rows = jobs.currency_revaluation(spark, source, START, d(2018, 1, 31))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS restarts") == 1
    assert {r.account_rk for r in rows.collect()} == {2}


def test_more_accounts_make_more_tasks_and_the_same_rows(spark, monkeypatch):
    days = lambda: _runs(spark, frames(spark), START, d(2018, 1, 31))
    want = sorted(map(str, B.days_of(days()).collect()))
    monkeypatch.setattr(B, "ACCOUNTS_PER_TASK", 1)
    monkeypatch.setattr(T, "LEGS_PER_TASK", 1)
    assert days().rdd.getNumPartitions() == frames(spark)["md_account_d"].count()
    assert sorted(map(str, B.days_of(days()).collect())) == want


def test_tasks_are_not_merged_into_larger_ones(spark, monkeypatch):
    days = lambda: _runs(spark, frames(spark), START, d(2018, 1, 31))
    want = sorted(map(str, B.days_of(days()).collect()))
    # Fewer tasks than the session's shuffle partitions, which adaptive execution would merge into one.
    monkeypatch.setattr(B, "ACCOUNTS_PER_TASK", 3)
    monkeypatch.setattr(T, "LEGS_PER_TASK", 3)
    assert days().rdd.getNumPartitions() >= 3
    assert sorted(map(str, B.days_of(days()).collect())) == want != []


def test_a_batch_that_names_most_accounts_recomputes_all(spark, scratch, monkeypatch):
    m = Marts(Warehouse(spark, f"{scratch}/wh"), write_source(spark, f"{scratch}/src"))
    last = d(2018, 1, 3)
    m.seed(EVE)
    m.turnover(START, last)
    ranges, whole = [], m.balances
    monkeypatch.setattr(m, "balances", lambda *days, **more: ranges.append(days) or whole(*days, **more))
    rows = []
    for named in ([1, 2, 3, 4, 5, 6, 7], [1]):
        m.balances_for(spark.createDataFrame([(rk,) for rk in named], "account_rk long"), START, last, START)
        rows.append(sorted(map(str, m.mart(BALANCES, START, last).collect())))
    assert ranges == [(START, last)]
    assert rows[0] == rows[1] != []


def test_statement_makes_more_tasks_for_more_accounts(spark, scratch, monkeypatch):
    source = write_source(spark, scratch)
    statement = lambda: jobs.account_statement(spark, source, START, d(2018, 1, 31))
    want = sorted(map(str, statement().collect()))
    monkeypatch.setattr(B, "ACCOUNTS_PER_TASK", 1)
    rows = statement()
    assert rows.rdd.getNumPartitions() == frames(spark)["md_account_d"].count()
    assert sorted(map(str, rows.collect())) == want != []


def test_snapshots_meet_balances_in_more_tasks_for_more_accounts(spark, scratch, monkeypatch):
    source = write_source(spark, scratch)
    want = sorted(map(str, jobs.balance_snapshot_diff(spark, source).collect()))
    monkeypatch.setattr(B, "ACCOUNTS_PER_TASK", 1)
    rows = jobs.balance_snapshot_diff(spark, source)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [on_date") == 2
    assert sorted(map(str, rows.collect())) == want != []


def test_reports_sum_turnover_where_its_account_is(spark, scratch, monkeypatch):
    source = write_source(spark, scratch)
    want = sorted(map(str, jobs.trial_balance_rows(spark, source).collect()))
    monkeypatch.setattr(R, "ACCOUNTS_PER_TASK", 1)
    rows = jobs.trial_balance_rows(spark, source)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression \[account_rk#\w+, period", plan)) == 2
    assert sorted(map(str, rows.collect())) == want != []


def test_changed_days_are_found_in_more_tasks_for_more_postings(spark, monkeypatch):
    old = frames(spark)["ft_posting_f"]
    new = old.where("oper_date <> DATE'2018-01-02'")
    want = sorted(map(str, C.changed_days(old, new).collect()))
    monkeypatch.setattr(C, "POSTINGS_PER_TASK", 1)
    days = C.changed_days(old, new)
    assert "RepartitionByExpression [oper_date" in days._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, days.collect())) == want != []
