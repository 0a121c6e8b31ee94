"""Runs that stop or meet bad input: restarts stay right, bad files and rates are rejected."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.extracts import EXTRACTS, check, LoadRejected
from ledgerline.operators.turnover import turnover
from ledgerline.plans import jobs
from ledgerline.plans.marts import BALANCES, Marts
from ledgerline.plans.report_files import import_report
from ledgerline.schemas import DM_F101_ROUND_F
from ledgerline.warehouse import Warehouse

D = dt.date


def test_restarted_close_forgets_balances_of_an_earlier_run(spark, data_dir, scratch, monkeypatch):
    source = f"{data_dir}/sf0.001"
    m = Marts(Warehouse(spark, f"{scratch}/wh"), source)
    m.month_close("2018-02-01")
    fresh = m.mart(BALANCES, "2018-01-01", "2018-01-31").count()
    assert fresh > 0

    def killed(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(m, "balances", killed)
        with pytest.raises(RuntimeError):
            m.month_close("2018-02-01")
    # Whatever a restart could skip was written by the stopped attempt, which wrote nothing.
    assert m.mart(BALANCES, "2018-01-01", "2018-01-31").count() == 0
    m.month_close("2018-02-01", restart=True)
    assert m.mart(BALANCES, "2018-01-01", "2018-01-31").count() == fresh


def test_overlapping_rates_fail_only_where_used(spark):
    postings = spark.createDataFrame(
        [(D(2018, 1, 5), 1, 2, Decimal(10), Decimal(10))],
        "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)",
    )
    snaps = lambda currency: spark.createDataFrame(
        [(D(2018, 1, 5), 1, currency, Decimal(1))], "on_date date, account_rk long, currency_rk long, balance_out decimal(23,8)"
    )
    rates = spark.createDataFrame(
        [(D(2018, 1, 1), D(2018, 2, 1), 7, Decimal(2)), (D(2018, 1, 3), D(2018, 2, 1), 7, Decimal(3)), (D(2018, 1, 1), D(2018, 2, 1), 8, Decimal(4))],
        "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8)",
    )
    assert turnover(postings, snaps(8), rates, "2018-01-05", "2018-01-05").count() == 2
    with pytest.raises(Exception, match="several exchange rates"):
        turnover(postings, snaps(7), rates, "2018-01-05", "2018-01-05").collect()


@pytest.mark.parametrize("line", ["2018-13-01,2018-01-31", "2018-01-01,2018-01-31,extra", "2018-01-01"])
def test_malformed_report_lines_reject_the_file(spark, scratch, line):
    wh = Warehouse(spark, f"{scratch}/wh")
    names = [f.name for f in DM_F101_ROUND_F.fields][:2]
    spark.createDataFrame([(",".join(names),)], "value string").coalesce(1).write.text(f"{scratch}/good.csv")
    import_report(wh, f"{scratch}/good.csv")
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write(",".join(names) + "\n" + "2018-01-01,2018-01-31\n" + line + "\n")
    with pytest.raises(Exception):
        import_report(wh, f"{scratch}/bad.csv")
    assert wh.read("dm_f101_round_f_v2").count() == 0


def test_failed_report_leaves_one_audit_row(spark, data_dir, scratch, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("x" * 5000)

    monkeypatch.setattr(jobs, "trial_balance_rows", broken)
    with pytest.raises(RuntimeError):
        jobs.trial_balance(spark, f"{data_dir}/sf0.001", root=f"{scratch}/wh")
    log = Warehouse(spark, f"{scratch}/wh").read("data_load_log").collect()
    assert len(log) == 1 and any(isinstance(v, str) and "x" * 5000 in v for v in log[0])


def test_numbers_must_end_with_their_digits(spark):
    spec = EXTRACTS["posting_extract"]
    row = {"LINE_NO": 1, "OPER_DATE": "05-01-2018", "CREDIT_ACCOUNT_RK": "12\n", "DEBET_ACCOUNT_RK": "1", "CREDIT_AMOUNT": "1", "DEBET_AMOUNT": "1"}
    with pytest.raises(LoadRejected):
        check(spark.createDataFrame([row]), spec)
