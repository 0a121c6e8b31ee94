"""The whole ledger delivered again, as files or extracts. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline.operators.extracts import EXTRACTS
from ledgerline.plans import jobs, loads

REPORT = (dt.date(2018, 2, 1),)


def _extract(df, table):
    """A detail table as the text lines of its extract."""
    fields = EXTRACTS[dict(loads.LOAD_ORDER)[table]].fields
    if table == "ft_posting_f":
        df = df.withColumn("oper_date", F.date_format("oper_date", "dd-MM-yyyy"))
    return df.select(*[F.col(f.target).cast("string").alias(f.source) for f in fields])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_withdrawn_posting_restates_its_ledgers(spark, scratch):
    source = L.write_source(spark, f"{scratch}/source")
    tables = L.frames(spark) | {
        "ft_posting_f": spark.createDataFrame(L.POSTINGS[:-1], S.FT_POSTING_F),
        "md_currency_d": spark.createDataFrame([], S.MD_CURRENCY_D),
    }
    for table, extract in loads.LOAD_ORDER:
        name = extract if extract == "ledger_extract" else f"{extract}_clean"
        lines = _extract(tables[table], table).withColumn("LINE_NO", F.monotonically_increasing_id())
        lines.write.parquet(f"{source}/{name}.parquet")
    found = jobs.restated_reports(spark, source, REPORT).collect()
    # 25 less were debited to account 1 (ledger 30102) and credited to account 4 (30111).
    assert {(r.ledger_account, r.column_name, r.new_value - r.old_value) for r in found} == {
        (ledger, f"{measure}_{part}", D(-25))
        for ledger, turnover in (("30102", "turn_deb"), ("30111", "turn_cre"))
        for measure in (turnover, "balance_out") for part in ("rub", "total")
    }
