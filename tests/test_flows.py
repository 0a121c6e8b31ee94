"""Reversals, corrections, bursts, dependence, rings and profiles on small made-up postings."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline.operators import profiles
from ledgerline.operators.turnover import posting_legs
from ledgerline.plans import jobs
from ledgerline.warehouse import Warehouse

day = lambda n: dt.date(2018, 1, n)


def postings(spark, rows):
    """Rows of day, debited account, credited account, debit amount and credit amount."""
    decimal = lambda v: None if v is None else D(str(v))
    return spark.createDataFrame([(day(n), cr, de, decimal(c), decimal(d)) for n, de, cr, d, c in rows], S.FT_POSTING_F)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_corrections_are_booked_once(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    lines = [(n, p[0].strftime("%d.%m.%Y"), str(p[1]), str(p[2]), str(p[3]), str(p[4])) for n, p in enumerate([*L.POSTINGS[1:4], (day(9), 1, 3, D(7), D(7))])]
    schema = "LINE_NO long, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string"
    spark.createDataFrame(lines, schema).write.parquet(f"{src}/posting_extract_clean.parquet")
    booked = found(jobs.correction_postings(spark, src, root=f"{scratch}/wh"))
    late = dt.date(2018, 7, 2)
    assert booked == sorted([
        (late, "new", day(9), 1, 3, D(7), D(7)), (late, "reversal", day(1), 4, 1, D(-100), D(-100)), (late, "reversal", day(4), 4, 1, D(-25), D(-25)),
    ], key=str)
    wh = Warehouse(spark, f"{scratch}/wh")
    stored = found(wh.read("ft_posting_f"))
    assert [r for r in stored if r[0] < late] == sorted(L.POSTINGS, key=str) and len(stored) == len(L.POSTINGS) + 3
    assert jobs.correction_postings(spark, src, root=f"{scratch}/wh").count() == 0
    assert found(wh.read("ft_posting_f")) == stored
    # A field that cannot be read rejects the delivery.
    spark.createDataFrame([(1, "31.02.2018", "1", "2", "3", "3")], schema).write.mode("overwrite").parquet(f"{src}/posting_extract_clean.parquet")
    assert jobs.correction_postings(spark, src, root=f"{scratch}/wh").count() == 0
    assert [r.error_message is None for r in wh.read("data_load_log").orderBy("start_time").collect()] == [True, True, False]


def test_profiles_stay_within_their_error(spark, scratch):
    rows = [(1 + n % 28, 1, 10 + n % 700, n, n) for n in range(4000)] + [(3, 2, 1, None, None)]
    src = L.write_source(spark, f"{scratch}/source")
    postings(spark, rows).write.mode("overwrite").parquet(f"{src}/ft_posting_f.parquet")
    periods = [(day(1), day(31)), (day(3), day(4))]
    got = {(r.from_date, r.account_rk): r for r in jobs.account_profiles(spark, src, periods, root=f"{scratch}/wh").collect()}
    amounts, others = defaultdict(list), defaultdict(set)
    for first, last in periods:
        for n, de, cr, d, c in rows:
            if first <= day(n) <= last:
                for own, other, moved in ((de, cr, d), (cr, de, c)):
                    amounts[first, own].append(moved)
                    others[first, own].add(other)
    assert set(got) == set(amounts)
    for key, row in got.items():
        known = sorted(a for a in amounts[key] if a is not None)
        assert row.legs == len(amounts[key])
        assert abs(row.counterparties - len(others[key])) <= max(1, 0.05 * len(others[key]))
        for q, value in ((0.5, row.amount_p50), (0.95, row.amount_p95)):
            if not known:
                assert value is None
                continue
            assert sum(a < value for a in known) <= (q + 0.02) * len(known) and sum(a <= value for a in known) >= (q - 0.02) * len(known)
    # A redelivered day replaces its own summaries only.
    postings(spark, [(3, 1, 2, 1, 1)]).write.mode("overwrite").parquet(f"{src}/ft_posting_f.parquet")
    jobs.account_profiles(spark, src, [(day(3), day(3))], root=f"{scratch}/wh")
    stored = Warehouse(spark, f"{scratch}/wh").read("dm_account_day_summary").where("account_rk = 1")
    assert {r.on_date.day: r.legs for r in stored.collect()}[3] == 1 and stored.count() == 28
