"""Delimited extract scans, the report CSV round trip and header binding.
The file contents here are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

import ledger_fixture as L
from ledgerline.plans import jobs
from ledgerline.plans.report_files import COPY, read_report_csv, write_report_csv
from ledgerline.warehouse import Warehouse

d = dt.date


def test_report_round_trip_changes_one_cell(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    root = f"{scratch}/wh"
    assert jobs.trial_balance(spark, src, d(2018, 2, 1), root=f"{scratch}/wh0").count() == 4
    exported = jobs.report_export(spark, src, d(2018, 2, 1), root=root)
    assert [r.ledger_account for r in exported.orderBy("position").collect()] == ["30102", "30109", "30110", "30111"]
    text = open(_only_part(f"{root}/files/dm_f101_round_f_export.csv"), "rb").read().decode("utf-8")
    assert text.startswith("from_date,to_date,chapter,ledger_account,characteristic,balance_in_rub")
    assert "\r\n" in text and "0E-8" in text and ",," in text
    diff = jobs.report_compare(spark, src, d(2018, 2, 1), root=f"{scratch}/wh2").collect()
    assert [(r.ledger_account, r.column_name, r.old_value, r.new_value) for r in diff] == [
        ("30102", "balance_in_rub", D("1000"), D("2000"))
    ]
    copy = {r.ledger_account: r for r in Warehouse(spark, f"{scratch}/wh2").read(COPY).collect()}
    assert copy["30102"].balance_in_total == D("1601.234")


def test_header_order_and_unknown_names(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    report = jobs.trial_balance_rows(spark, src, d(2018, 2, 1))
    path = f"{scratch}/report.csv"
    write_report_csv(report, path)
    back = read_report_csv(spark, path)
    cols = back.columns
    shuffled = f"{scratch}/shuffled.csv"
    back.select(*reversed(cols)).coalesce(1).write.option("header", "true").csv(shuffled)
    assert sorted(map(tuple, read_report_csv(spark, shuffled).collect())) == sorted(map(tuple, report.collect()))
    bad = f"{scratch}/bad.csv"
    back.withColumnRenamed("chapter", "Chapter").coalesce(1).write.option("header", "true").csv(bad)
    with pytest.raises(ValueError):
        read_report_csv(spark, bad)


def _only_part(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    return os.path.join(folder, parts[0])
