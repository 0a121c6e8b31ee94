"""Shapes of the physical plans: built-in operators only, filters at the scan,
and a plan whose size does not grow with the date range."""

import datetime as dt

import ledger_fixture as L
from ledgerline.operators import balances as B
from ledgerline.operators import report as R
from ledgerline.operators import turnover as T
from ledgerline.sources.detail import Detail

d = dt.date


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _balances(detail, start, end):
    seed = B.opening_balances(detail.ft_balance_f, detail.md_exchange_rate_d, start - dt.timedelta(days=1))
    raw = T.turnover_amounts(detail.ft_posting_f, start, end)
    bal, _ = B.balance_range(
        detail.md_account_d, seed.select("account_rk", "balance_out"), raw,
        detail.ft_balance_f, detail.md_exchange_rate_d, start, end,
    )
    return bal


def test_core_plans_use_builtin_operators_only(spark, scratch):
    detail = Detail(spark, L.write_source(spark, f"{scratch}/source"))
    tv = T.turnover(detail.ft_posting_f, detail.ft_balance_f, detail.md_exchange_rate_d, d(2018, 1, 1), d(2018, 1, 31))
    bal = _balances(detail, d(2018, 1, 1), d(2018, 1, 31))
    seed = B.opening_balances(detail.ft_balance_f, detail.md_exchange_rate_d, d(2017, 12, 31))
    rep = R.trial_balance(detail.md_account_d, detail.md_ledger_account_s, seed, bal, tv, d(2018, 2, 1))
    for df in (tv, bal, rep):
        plan = _plan(df)
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
            assert banned not in plan
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in _plan(tv)


def test_balance_plan_does_not_grow_with_the_range(spark, scratch):
    detail = Detail(spark, L.write_source(spark, f"{scratch}/source"))
    short = _plan(_balances(detail, d(2018, 1, 1), d(2018, 1, 3)))
    long = _plan(_balances(detail, d(2018, 1, 1), d(2018, 6, 30)))
    assert short.count("Exchange") == long.count("Exchange")
    assert short.count("Window") == long.count("Window")


def test_turnover_combines_before_its_shuffle(spark, scratch):
    detail = Detail(spark, L.write_source(spark, f"{scratch}/source"))
    tv = T.turnover(detail.ft_posting_f, detail.ft_balance_f, detail.md_exchange_rate_d, d(2018, 1, 1), d(2018, 1, 31))
    plan = _plan(tv)
    # A busy account is summed per task before any row moves.
    assert "partial_sum" in plan
    assert plan.index("Exchange") < plan.rindex("partial_sum")
