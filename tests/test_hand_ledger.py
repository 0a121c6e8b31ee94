"""The hand-worked ledger through turnover, balances and the report."""

import datetime as dt
from decimal import Decimal as D

import ledger_fixture as L
from ledgerline.operators import balances as B
from ledgerline.operators import report as R
from ledgerline.operators import turnover as T
from ledgerline.plans import jobs

d = dt.date
JAN1, JAN31 = d(2018, 1, 1), d(2018, 1, 31)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _marts(spark):
    f = L.frames(spark)
    tv = T.turnover(f["ft_posting_f"], f["ft_balance_f"], f["md_exchange_rate_d"], JAN1, JAN31)
    seed = B.opening_balances(f["ft_balance_f"], f["md_exchange_rate_d"], d(2017, 12, 31))
    bal, quarantine = B.balance_range(
        f["md_account_d"], seed.select("account_rk", "balance_out"),
        tv.select("on_date", "account_rk", "credit_amount", "debet_amount"),
        f["ft_balance_f"], f["md_exchange_rate_d"], JAN1, JAN31,
    )
    return f, tv, seed, bal, quarantine


def test_turnover(spark):
    _, tv, _, _, _ = _marts(spark)
    got = _rows(tv, "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    assert got == [
        (d(2018, 1, 1), 1, D("120.25"), D("120.25"), D("100"), D("100")),
        (d(2018, 1, 1), 2, None, D("0"), D("2"), D("120.2468")),
        (d(2018, 1, 1), 4, D("100"), D("100"), None, D("0")),
        (d(2018, 1, 2), 2, D("1"), D("1"), None, D("0")),
        (d(2018, 1, 2), 5, None, D("0"), D("60.12"), D("60.12")),
        (d(2018, 1, 4), 1, None, D("0"), D("50"), D("50")),
        (d(2018, 1, 4), 4, D("50"), D("50"), None, D("0")),
    ]


def test_balances(spark):
    _, _, seed, bal, quarantine = _marts(spark)
    assert seed.count() == 6 and bal.count() == 215 and quarantine.count() == 0
    by_key = {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub) for r in bal.collect()}
    assert by_key[(1, d(2018, 1, 1))] == (D("979.75"), D("979.75"))
    assert by_key[(1, d(2018, 1, 31))] == (D("1029.75"), D("1029.75"))
    assert by_key[(2, d(2018, 1, 1))] == (D("12"), D("721.4808"))
    assert by_key[(2, d(2018, 1, 2))] == (D("11"), D("11"))
    assert by_key[(2, d(2018, 1, 20))] == (D("11"), D("11"))
    assert by_key[(3, d(2018, 1, 15))] == (D("500"), D("500"))
    assert by_key[(4, d(2018, 1, 2))] == (D("300"), D("300"))
    assert (4, d(2018, 1, 3)) not in by_key
    assert by_key[(4, d(2018, 1, 4))] == (D("50"), D("50"))
    assert (5, d(2018, 1, 1)) not in by_key
    assert by_key[(5, d(2018, 1, 2))] == (D("60.12"), D("60.12"))
    assert by_key[(6, d(2018, 1, 1))] == (None, None)
    assert by_key[(7, d(2018, 1, 31))] == (D("5"), D("5"))
    seeded = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in seed.collect()}
    assert seeded[2] == (D("10"), D("601.234"))


def test_report(spark):
    f, tv, seed, bal, _ = _marts(spark)
    rep = R.trial_balance(f["md_account_d"], f["md_ledger_account_s"], seed, bal, tv, d(2018, 2, 1))
    got = {r.ledger_account: r for r in rep.collect()}
    assert set(got) == {"30102", "30109", "30110", "30111"}
    r = got["30102"]
    assert (r.balance_in_rub, r.balance_in_val, r.balance_in_total) == (D("1000"), D("601.234"), D("1601.234"))
    assert (r.turn_deb_rub, r.turn_deb_val, r.turn_deb_total) == (D("150"), D("120.2468"), D("270.2468"))
    assert (r.turn_cre_rub, r.turn_cre_val, r.turn_cre_total) == (D("120.25"), D("1"), D("121.25"))
    assert (r.balance_out_rub, r.balance_out_val, r.balance_out_total) == (D("1029.75"), D("11"), D("1040.75"))
    r = got["30109"]
    assert (r.turn_deb_rub, r.turn_deb_val, r.turn_deb_total) == (None, D("0"), None)
    assert (r.balance_out_rub, r.balance_out_val, r.balance_out_total) == (D("500"), D("0"), D("500"))
    r = got["30110"]
    assert r.characteristic == "A"
    assert (r.balance_out_rub, r.balance_out_val, r.balance_out_total) == (None, D("0"), None)
    r = got["30111"]
    assert (r.turn_deb_rub, r.turn_cre_rub, r.balance_out_rub) == (D("0"), D("150"), D("50"))
    assert all(r.from_date == JAN1 and r.to_date == JAN31 and r.chapter == "А" for r in got.values())


def test_month_close_writes_marts_and_reruns_the_same(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    root = f"{scratch}/wh"
    first = sorted(jobs.month_close(spark, src, d(2018, 2, 1), root=root).collect())
    again = sorted(jobs.month_close(spark, src, d(2018, 2, 1), root=root).collect())
    assert first == again and len(first) == 4
    from ledgerline.warehouse import Warehouse

    wh = Warehouse(spark, root)
    assert wh.read("dm_account_balance_f").count() == 221
    assert wh.read("dm_account_turnover_f").count() == 7
    log = wh.read("data_load_log")
    assert log.where("error_message IS NULL").count() == log.count() == 8


def test_rounding_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.money import to_roubles

    row = spark.range(1).select(
        to_roubles(F.lit(D("1.23456789")), F.lit(D("57.60020001"))).alias("a"),
        to_roubles(F.lit(D("-0.00000001")), F.lit(D("0.5"))).alias("b"),
    ).first()
    assert row.a == D("71.11135739")
    assert row.b == D("-0.00000001")
