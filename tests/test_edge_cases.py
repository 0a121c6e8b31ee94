"""Overlapping versions, a doubled chart row, and code points of odd types.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline.functions.text import code_points
from ledgerline.operators import balances as B
from ledgerline.operators import checks as C
from ledgerline.operators import report as R
from ledgerline.operators import turnover as T

d = dt.date
JAN1, JAN31 = d(2018, 1, 1), d(2018, 1, 31)


def _inputs(spark, accounts=None, ledger=None):
    f = L.frames(spark)
    if accounts is not None:
        f["md_account_d"] = spark.createDataFrame(accounts, S.MD_ACCOUNT_D)
    if ledger is not None:
        f["md_ledger_account_s"] = spark.createDataFrame(ledger, S.MD_LEDGER_ACCOUNT_S)
    tv = T.turnover(f["ft_posting_f"], f["ft_balance_f"], f["md_exchange_rate_d"], JAN1, JAN31)
    seed = B.opening_balances(f["ft_balance_f"], f["md_exchange_rate_d"], d(2017, 12, 31))
    bal, quarantine = B.balance_range(
        f["md_account_d"], seed.select("account_rk", "balance_out"),
        tv.select("on_date", "account_rk", "credit_amount", "debet_amount"),
        f["ft_balance_f"], f["md_exchange_rate_d"], JAN1, JAN31,
    )
    return f, tv, seed, bal, quarantine


def test_overlapping_versions_are_quarantined_from_a_range(spark):
    overlap = (d(2018, 1, 20), d(2018, 1, 31), 3, L.ACCOUNTS[2][3], "П", 1, "643")
    _, _, _, bal, quarantine = _inputs(spark, accounts=L.ACCOUNTS + [overlap])
    assert [r.account_rk for r in quarantine.collect()] == [3]
    assert bal.where(F.col("account_rk") == 3).count() == 0
    assert bal.count() == 215 - 31


def test_single_day_keeps_plain_join_semantics(spark):
    overlap = (d(2017, 12, 1), d(2018, 1, 31), 3, L.ACCOUNTS[2][3], "П", 1, "643")
    f = L.frames(spark)
    acc = spark.createDataFrame(L.ACCOUNTS + [overlap], S.MD_ACCOUNT_D)
    seed = B.opening_balances(f["ft_balance_f"], f["md_exchange_rate_d"], d(2017, 12, 31))
    tv = T.turnover(f["ft_posting_f"], f["ft_balance_f"], f["md_exchange_rate_d"], JAN1, JAN1)
    rows = B.balance_day(acc, seed, tv, f["ft_balance_f"], f["md_exchange_rate_d"], JAN1)
    assert sorted(r.balance_out for r in rows.where(F.col("account_rk") == 3).collect()) == [D("500"), D("500")]


def test_second_chart_row_counts_accounts_twice(spark):
    names = [x.name for x in S.MD_LEDGER_ACCOUNT_S.fields]
    extra = dict(zip(names, L.LEDGER[1]))
    extra["start_date"] = d(2018, 1, 15)
    ledger = L.LEDGER + [tuple(extra[n] for n in names)]
    f, tv, seed, bal, _ = _inputs(spark, ledger=ledger)
    rep = R.trial_balance(f["md_account_d"], f["md_ledger_account_s"], seed, bal, tv, d(2018, 2, 1))
    row = rep.where(F.col("ledger_account") == "30109").first()
    assert (row.balance_in_total, row.balance_out_total) == (D("1000"), D("1000"))
    conflicts = C.ledger_version_conflicts(f["md_ledger_account_s"], f["md_account_d"]).collect()
    assert [(r.ledger_account, r.versions, r.accounts) for r in conflicts] == [(30109, 2, 1)]


def test_code_points(spark):
    # Latin A, lower-case Cyrillic а, a leading space, an empty string and a symbol beyond U+FFFF.
    values = ["A", "а", " П", "", "\U0001F600"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.c for r in df.select(code_points(F.col("t")).alias("c")).collect()]
    assert got == ["U+0041", "U+0430", "U+0020 U+041F", "", "U+1F600"]
