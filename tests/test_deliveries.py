"""Files loaded into the detail tables, closed account versions, and the reports over
postings and balances. All lines and rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline.operators import checks, turnover
from ledgerline.operators.balances import average_balances
from ledgerline.operators.extracts import LoadRejected
from ledgerline.operators.temporal import close_superseded
from ledgerline.plans import jobs, loads
from ledgerline.warehouse import Warehouse

d = dt.date
FILES = {
    "ft_balance_f": ("ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", ["2018-01-05;10;1;5.00", "2018-01-05;10;1;"], 1),
    "ft_posting_f": ("OPER_DATE;CREDIT;DEBET;C;D", ["05-01-2018;1;2;3;3", "05.01.2018;1;2;3;3"], 2),
    "md_account_d": ("A;B;C;D;E;F;G", ["2018-01-01;2018-12-31;1;30102;А;1;643"] * 2, 1),
    "md_currency_d": ("A;B;C;D;E", ["50;2017-01-01;;036;AUD", "50;2017-01-01;;036;A€D"], 1),
    "md_exchange_rate_d": ("A;B;C;D;E", ["2018-01-01;oops;30;1.5;840", "2018-01-01;;30;1.6;840"], 1),
    "md_ledger_account_s": ("A;B;C;D;E;F;G;H;I;J;K;L", ['А;"a;b";3;s;ss;301;n;30102;"x\ny";А;2017-01-01;'] * 2, 1),
}


@pytest.mark.parametrize("table", FILES)
def test_file_loads_into_its_table(spark, scratch, table):
    header, lines, rows = FILES[table]
    encoding = "windows-1252" if table == "md_currency_d" else "UTF-8"
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding=encoding) as out:
        out.write("\n".join([header, *lines]) + "\n")
    wh = Warehouse(spark, f"{scratch}/wh")
    assert loads.load_file(wh, loads.ExtractFile("in", table, path, encoding)) == 2
    assert wh.read(table).count() == rows
    if table == "md_currency_d":
        assert wh.read(table).first().code_iso_char == "A€"


@pytest.mark.parametrize("line", ["2018-01-05;10;1;5.00;extra", "2018-01-05;10", "2018-02-30;10;1;5.00"])
def test_broken_file_leaves_the_delivered_table(spark, scratch, line):
    source = L.write_source(spark, f"{scratch}/source")
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(f"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n2018-01-04;10;1;5.00\n{line}\n")
    wh = Warehouse(spark, f"{scratch}/wh", source)
    with pytest.raises(LoadRejected):
        loads.load_file(wh, loads.ExtractFile("in", "ft_balance_f", path))
    assert wh.read("ft_balance_f").count() == len(L.SNAPSHOTS) and not wh.exists("ft_balance_f")
    assert [(r.count_row, r.error_message is None) for r in wh.read("data_load_log").collect()] == [(0, False)]


def test_superseded_versions_end_before_the_next(spark):
    rows = [
        (d(2018, 1, 1), d(2999, 12, 31), 1), (d(2018, 3, 1), d(2018, 3, 31), 1), (d(2018, 5, 1), d(2999, 12, 31), 1),
        (d(2018, 1, 1), d(2018, 3, 1), 2), (d(2018, 3, 1), d(2018, 4, 1), 2),
    ]
    versions = spark.createDataFrame(rows, "data_actual_date date, data_actual_end_date date, account_rk long")
    closed = close_superseded(versions)
    ends = [r.data_actual_end_date for r in closed.orderBy("account_rk", "data_actual_date").collect()]
    assert ends == [d(2018, 2, 28), d(2018, 3, 31), d(2999, 12, 31), d(2018, 2, 28), d(2018, 4, 1)]
    assert sorted(close_superseded(closed).collect()) == sorted(closed.collect())


def test_changed_days_count_copies_and_missing_amounts(spark):
    day = lambda n, amount=D(1): (d(2018, 1, n), 1, 2, amount, None)
    old = spark.createDataFrame([day(1), day(1), day(2), day(3, None), day(4)], S.FT_POSTING_F)
    new = spark.createDataFrame([day(1), day(2), day(3, None), day(4, D(2)), day(5)], S.FT_POSTING_F)
    assert sorted(map(tuple, checks.changed_days(old, new).collect())) == [
        (d(2018, 1, 1), 2, 1, True), (d(2018, 1, 4), 1, 1, False), (d(2018, 1, 5), 0, 1, False),
    ]


def test_posting_sides_are_compared_in_roubles(spark):
    t = L.frames(spark)
    rows = turnover.postings_in_roubles(t["ft_posting_f"], t["ft_balance_f"], t["md_exchange_rate_d"])
    got = {(r.oper_date, r.currency_rk): tuple(r)[2:] for r in checks.posting_balance_check(rows).collect()}
    # On 1 January account 2 is debited 2 dollars at 60.1234; the other legs have no currency.
    assert got == {
        (d(2018, 1, 1), None): (D(100), D("220.25"), D("-120.25"), 1),
        (d(2018, 1, 1), 2): (D("120.2468"), D(0), D("120.2468"), 1),
        (d(2018, 1, 2), None): (D("60.12"), D(0), D("60.12"), 1),
        (d(2018, 1, 2), 2): (D(0), D(1), D(-1), 1),
        (d(2018, 1, 4), None): (D(50), D(50), D(0), 0),
    }


def test_average_is_rounded_once_and_skips_missing_days(spark):
    days = [(d(2018, 1, n), 1, b, b) for n, b in ((1, D("-0.00000001")), (2, D(0)), (3, None))] + [(d(2018, 1, 1), 2, None, None)]
    got = average_balances(spark.createDataFrame(days, S.DM_ACCOUNT_BALANCE_F)).orderBy("account_rk").collect()
    assert [tuple(r) for r in got] == [
        (d(2018, 1, 1), 1, 2, D("-0.00000001"), D("-0.00000001")), (d(2018, 1, 1), 2, 0, None, None),
    ]


def test_reports_whose_periods_share_a_start(spark, scratch):
    source = L.write_source(spark, f"{scratch}/source")
    rows = jobs.trial_balance_months(spark, source, [d(2018, 3, 30), d(2018, 3, 31)], root=f"{scratch}/wh")
    assert rows.count() == 0  # every account closed in January
