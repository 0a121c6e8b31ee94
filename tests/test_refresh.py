"""A postings reload followed by a refresh from the earliest changed day.
The extract lines are made up for the test."""

import datetime as dt
from decimal import Decimal

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline.plans import jobs
from ledgerline.warehouse import Warehouse

d = dt.date


def _extract_rows(postings):
    rows = []
    for i, (day, credit, debet, c_amt, d_amt) in enumerate(postings, start=1):
        rows.append((i, day.strftime("%d-%m-%Y"), str(credit), str(debet), str(c_amt), str(d_amt)))
    return rows


def test_refresh_rewrites_from_the_earliest_changed_day(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    new_postings = [p for p in L.POSTINGS if p[0] != d(2018, 1, 4)] + [(d(2018, 1, 4), 4, 1, Decimal("30"), Decimal("30"))]
    schema = "LINE_NO long, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string"
    spark.createDataFrame(_extract_rows(new_postings), schema).write.parquet(f"{src}/posting_extract_clean.parquet")

    root = f"{scratch}/wh"
    refreshed = sorted(map(tuple, jobs.refresh_from_date(spark, src, root=root).collect()))

    fresh_src = L.write_source(spark, f"{scratch}/fresh")
    spark.createDataFrame(new_postings, S.FT_POSTING_F).write.mode("overwrite").parquet(f"{fresh_src}/ft_posting_f.parquet")
    fresh = sorted(map(tuple, jobs.balance_range(spark, fresh_src, root=f"{scratch}/wh2").collect()))
    assert refreshed == fresh

    wh = Warehouse(spark, root)
    by_day = {}
    for r in wh.read("data_load_log").orderBy("start_time").collect():
        by_day.setdefault(r.file_name, []).append(r.count_row)
    assert by_day["ft_posting_f"] == [len(new_postings)]
    # The turnover mart was written twice: the whole month, then from 4 January only.
    assert by_day["dm_account_turnover_f"] == [7, 2]
    day4 = {r.account_rk: r.debet_amount for r in wh.read("dm_account_turnover_f").where("on_date = DATE'2018-01-04'").collect()}
    assert day4[1] == 30


def test_a_second_refresh_of_one_warehouse(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    schema = "LINE_NO long, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string"
    deliveries = [L.POSTINGS[:4], [*L.POSTINGS[1:], (d(2018, 1, 3), 1, 3, Decimal("7"), Decimal("7"))]]
    for number, postings in enumerate(deliveries):
        spark.createDataFrame(_extract_rows(postings), schema).write.mode("overwrite").parquet(f"{src}/posting_extract_clean.parquet")
        refreshed = sorted(map(tuple, jobs.refresh_from_date(spark, src, root=f"{scratch}/wh").collect()))
        fresh_src = L.write_source(spark, f"{scratch}/fresh{number}")
        spark.createDataFrame(postings, S.FT_POSTING_F).write.mode("overwrite").parquet(f"{fresh_src}/ft_posting_f.parquet")
        assert refreshed == sorted(map(tuple, jobs.balance_range(spark, fresh_src, root=f"{scratch}/wh{number}").collect()))
