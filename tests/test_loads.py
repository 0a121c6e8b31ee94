"""Extract loads: merges, full refresh, date rules, rejection and logging.
All extract lines here are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline import schemas as S
from ledgerline.operators.extracts import EXTRACTS, LoadRejected, violations
from ledgerline.plans import loads
from ledgerline.warehouse import Warehouse

d = dt.date


def _extract(spark, name, lines):
    cols = ["LINE_NO"] + [f.source for f in EXTRACTS[name].fields]
    return spark.createDataFrame(lines, ", ".join(f"{c} {'long' if c == 'LINE_NO' else 'string'}" for c in cols))


def _wh(spark, scratch, **tables):
    wh = Warehouse(spark, f"{scratch}/wh")
    for name, rows in tables.items():
        wh.copy_from(name, spark.createDataFrame(rows, S.TABLES[name].schema))
    return wh


def _log(wh):
    return [(r.file_name, r.count_row, r.error_message is not None) for r in wh.read("data_load_log").collect()]


def test_repeated_key_last_line_wins(spark, scratch):
    wh = _wh(spark, scratch, ft_balance_f=[(d(2018, 1, 1), 99, 1, D("7"))])
    ex = _extract(spark, "balance_extract", [
        (1, "2018-01-05", "10", "1", "5.00"),
        (2, "2018-01-05", "10", "1", "6.00"),
        (3, "2018-01-05", "10", "1", ""),
        (4, "2018-01-01", "99", None, "8.5"),
    ])
    assert loads.load_balances(wh, ex) == 4
    got = sorted(tuple(r) for r in wh.read("ft_balance_f").collect())
    assert got == [(d(2018, 1, 1), 99, None, D("8.5")), (d(2018, 1, 5), 10, 1, None)]
    assert _log(wh) == [("ft_balance_f", 4, False)]


def test_rejected_load_leaves_target_and_logs(spark, scratch):
    wh = _wh(spark, scratch, md_account_d=[(d(2018, 1, 1), d(2018, 12, 31), 1, "3010264300000000001", "А", 1, "643")])
    ex = _extract(spark, "account_extract", [
        (1, "2018-01-01", "2018-12-31", "2", "301026430000000000021", "А", "1", "643"),  # 21 characters
    ])
    with pytest.raises(LoadRejected):
        loads.load_accounts(wh, ex)
    assert wh.read("md_account_d").count() == 1
    assert _log(wh) == [("md_account_d", 0, True)]


def test_partial_ledger_update(spark, scratch):
    names = [f.name for f in S.MD_LEDGER_ACCOUNT_S.fields]
    row = dict.fromkeys(names)
    row.update(chapter="А", ledger1_account=301, ledger_account=30102, ledger_account_name="old",
               start_date=d(2017, 1, 1), is_resident=1)
    wh = _wh(spark, scratch, md_ledger_account_s=[tuple(row[n] for n in names)])
    ex = _extract(spark, "ledger_extract", [
        (1, "А", "Балансовые", "3", "s", "ss", "999", "n1", "30102", "new", "А", "2017-01-01", "oops"),
        (2, "Б", "Доверительное", "8", "s", "ss", "821", "n1", "82101", "fresh", "", "2018-01-01", "2999-12-31"),
    ])
    loads.load_ledger_accounts(wh, ex)
    got = {r.ledger_account: r for r in wh.read("md_ledger_account_s").collect()}
    assert got[30102].ledger_account_name == "new" and got[30102].ledger1_account == 301
    assert got[30102].is_resident == 1 and got[30102].end_date is None and got[30102].section_number == 3
    assert got[82101].ledger1_account == 821 and got[82101].characteristic is None
    assert got[82101].end_date == d(2999, 12, 31)


def test_full_refresh_day_first_and_copies(spark, scratch):
    wh = _wh(spark, scratch, ft_posting_f=[(d(2018, 1, 2), 1, 2, D("1"), D("1"))])
    ex = _extract(spark, "posting_extract", [
        (1, "09-01-2018", "1", "2", "3.5", "3.5"),
        (2, "09.01.2018", "1", "2", "3.5", "3.5"),
        (3, "10-01-2018", "+3", "4", "", "-2"),
    ])
    assert loads.load_postings(wh, ex) == 3
    got = sorted(tuple(r) for r in wh.read("ft_posting_f").collect())
    assert got == [
        (d(2018, 1, 9), 1, 2, D("3.5"), D("3.5")),
        (d(2018, 1, 9), 1, 2, D("3.5"), D("3.5")),
        (d(2018, 1, 10), 3, 4, None, D("-2")),
    ]


def test_strict_start_lenient_end(spark, scratch):
    wh = _wh(spark, scratch, md_exchange_rate_d=[])
    with pytest.raises(LoadRejected):
        loads.load_rates(wh, _extract(spark, "rate_extract", [(1, "oops", "2018-01-02", "30", "1.5", "840")]))
    loads.load_rates(wh, _extract(spark, "rate_extract", [
        (1, "2018-01-01", "oops", "30", "1.5", "840"),
        (2, "2018-01-02", "31.12.2999", "30", "", "840"),
    ]))
    got = sorted(tuple(r) for r in wh.read("md_exchange_rate_d").collect())
    assert got == [(d(2018, 1, 1), None, 30, D("1.5"), "840"), (d(2018, 1, 2), None, 30, None, "840")]
    assert sorted(_log(wh)) == [("md_exchange_rate_d", 0, True), ("md_exchange_rate_d", 2, False)]


def test_currency_codes_keep_text_and_cut(spark, scratch):
    wh = _wh(spark, scratch, md_currency_d=[])
    loads.load_currencies(wh, _extract(spark, "currency_extract", [
        (1, "50", "2017-01-01", "", "036", "AUD"),
        (2, "51", "2017-01-01", "2999-12-31", "", "USD"),
    ]))
    got = sorted(tuple(r) for r in wh.read("md_currency_d").collect())
    assert got == [(50, d(2017, 1, 1), None, "036", "AU"), (51, d(2017, 1, 1), d(2999, 12, 31), None, "US")]


def test_violations_first_rule_only(spark):
    ex = _extract(spark, "balance_extract", [
        (1, "2018-02-30", "x1", "1", "1,5"),
        (2, "", "", "", "1.123456789"),
        (3, "2018-01-01", "1", "2", "1E5"),
        (4, "2018-01-01", "1", "2", "1234567890123456.5"),
        (5, "2018-01-01", "1", None, "-0.5"),
    ])
    got = sorted(tuple(r) for r in violations(ex, EXTRACTS["balance_extract"]).collect())
    assert got == [
        ("balance_extract", 1, "ACCOUNT_RK", "number"),
        ("balance_extract", 1, "BALANCE_OUT", "number"),
        ("balance_extract", 1, "ON_DATE", "date"),
        ("balance_extract", 2, "ACCOUNT_RK", "required"),
        ("balance_extract", 2, "BALANCE_OUT", "number"),
        ("balance_extract", 2, "ON_DATE", "required"),
        ("balance_extract", 3, "BALANCE_OUT", "number"),
        ("balance_extract", 4, "BALANCE_OUT", "number"),
    ]


def test_detail_layer_goes_on_after_a_failure(spark, scratch):
    wh = _wh(spark, scratch, ft_balance_f=[], ft_posting_f=[], md_account_d=[], md_currency_d=[],
             md_exchange_rate_d=[], md_ledger_account_s=[])
    extracts = {
        "balance_extract": _extract(spark, "balance_extract", [(1, "bad", "1", "1", "1")]),
        "posting_extract": _extract(spark, "posting_extract", [(1, "01-01-2018", "1", "2", "1", "1")]),
        "account_extract": _extract(spark, "account_extract", []),
        "currency_extract": _extract(spark, "currency_extract", [(1, "1", "2017-01-01", "", "643", "RUB")]),
        "rate_extract": _extract(spark, "rate_extract", []),
        "ledger_extract": _extract(spark, "ledger_extract", []),
    }
    outcome = loads.load_detail_layer(wh, extracts)
    assert outcome == [
        ("ft_balance_f", 0, True), ("ft_posting_f", 1, False), ("md_account_d", 0, False),
        ("md_currency_d", 1, False), ("md_exchange_rate_d", 0, False), ("md_ledger_account_s", 0, False),
    ]
    again = loads.load_detail_layer(wh, extracts)
    assert again == outcome and wh.read("ft_posting_f").count() == 1


def test_dates_reject_mixed_separators_and_impossible_days(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.dates import day_first_date, iso_date

    df = spark.createDataFrame(
        [("05-12.2017", "2018-02-30"), ("05.12.2017", "2018-02-28"), ("31-04-2018", "2018-2-01")], "a string, b string"
    )
    got = [(r.a, r.b) for r in df.select(day_first_date(F.col("a")).alias("a"), iso_date(F.col("b")).alias("b")).collect()]
    assert got == [(None, None), (d(2017, 12, 5), d(2018, 2, 28)), (None, None)]
