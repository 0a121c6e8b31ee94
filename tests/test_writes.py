"""Partition replacement, reruns, empty days and restarts of stored marts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import ledger_fixture as L
from ledgerline import schemas as S
from ledgerline import warehouse
from ledgerline.plans.marts import BALANCES, TURNOVER, Marts
from ledgerline.warehouse import Warehouse

d = dt.date
JAN1, JAN31 = d(2018, 1, 1), d(2018, 1, 31)


def _counts(df):
    return {r.on_date: r["count"] for r in df.groupBy("on_date").count().collect()}


def test_empty_recompute_clears_only_its_day(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    wh = Warehouse(spark, f"{scratch}/wh")
    m = Marts(wh, src)
    m.turnover(JAN1, JAN31)
    before = _counts(wh.read(TURNOVER))
    assert before == {d(2018, 1, 1): 3, d(2018, 1, 2): 2, d(2018, 1, 4): 2}
    kept = [p for p in L.POSTINGS if p[0] != d(2018, 1, 4)]
    wh.copy_from("ft_posting_f", spark.createDataFrame(kept, S.FT_POSTING_F))
    m.turnover(JAN1, JAN31)
    assert _counts(wh.read(TURNOVER)) == {d(2018, 1, 1): 3, d(2018, 1, 2): 2}


def test_resume_after_a_partial_day(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    wh = Warehouse(spark, f"{scratch}/wh")
    m = Marts(wh, src)
    m.seed(d(2017, 12, 31))
    m.turnover(JAN1, JAN31)
    m.balances(JAN1, JAN31)
    full = sorted(map(tuple, m.mart(BALANCES, JAN1, JAN31).collect()))
    partial = d(2018, 1, 10)
    truncated = wh.stage(m.mart(BALANCES, partial).orderBy("account_rk").limit(2))
    wh.replace_partitions(BALANCES, truncated, F.col("on_date") == F.lit(partial))
    later = m.mart(BALANCES, partial + dt.timedelta(days=1), JAN31).limit(0)
    wh.replace_partitions(BALANCES, later, F.col("on_date") > F.lit(partial))
    wh.cleanup()
    assert max(m.complete_days(JAN1, JAN31)) == d(2018, 1, 9)
    m.resume_balances(JAN1, JAN31)
    assert sorted(map(tuple, m.mart(BALANCES, JAN1, JAN31).collect())) == full


def test_tables_register_in_the_catalog(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    wh = Warehouse(spark, f"{scratch}/wh")
    m = Marts(wh, src)
    m.seed(d(2017, 12, 31))
    names = wh.register_tables(prefix="t_")
    assert "t_dm.dm_account_balance_f" in names and "t_logs.data_load_log" in names
    assert spark.sql("SELECT COUNT(*) FROM t_dm.dm_account_balance_f WHERE on_date = DATE'2017-12-31'").first()[0] == 6
    assert spark.table("t_dm.dm_f101_round_f").count() == 0


def test_upsert_rewrites_only_touched_days(spark, scratch):
    from ledgerline.plans import loads

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.copy_from("ft_balance_f", spark.createDataFrame(
        [(d(2018, 1, 1), 1, 1, None), (d(2018, 1, 2), 1, 1, None)], S.FT_BALANCE_F))
    untouched = sorted(p for p in wh.spark.read.parquet(wh.path("ft_balance_f")).inputFiles() if "2018-01-01" in p)
    extract = spark.createDataFrame(
        [(1, "2018-01-02", "1", "2", "3.5")],  # made-up extract line
        "LINE_NO long, ON_DATE string, ACCOUNT_RK string, CURRENCY_RK string, BALANCE_OUT string",
    )
    loads.load_balances(wh, extract)
    after = sorted(p for p in wh.spark.read.parquet(wh.path("ft_balance_f")).inputFiles() if "2018-01-01" in p)
    assert after == untouched
    assert sorted(map(tuple, wh.read("ft_balance_f").collect())) == [
        (d(2018, 1, 1), 1, 1, None), (d(2018, 1, 2), 1, 2, Decimal("3.5")),
    ]


def test_full_refresh_drops_absent_days_under_any_session_mode(spark, scratch):
    from ledgerline.plans import loads

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.copy_from("ft_posting_f", spark.createDataFrame(L.POSTINGS, S.FT_POSTING_F))
    extract = spark.createDataFrame(
        [(1, "02-01-2018", "1", "2", "1", "1")],  # made-up extract line
        "LINE_NO long, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, "
        "CREDIT_AMOUNT string, DEBET_AMOUNT string",
    )
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        loads.load_postings(wh, extract)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.oper_date for r in wh.read("ft_posting_f").collect()] == [d(2018, 1, 2)]


def test_restart_does_not_trust_days_from_an_earlier_run(spark, scratch):
    src = L.write_source(spark, f"{scratch}/source")
    wh = Warehouse(spark, f"{scratch}/wh")
    m = Marts(wh, src)
    run_date = d(2018, 2, 1)
    first = sorted(map(tuple, m.month_close(run_date).collect()))
    # New postings arrive; a new attempt stops right after its turnover step.
    changed = [p for p in L.POSTINGS if p[0] != d(2018, 1, 4)]
    wh.copy_from("ft_posting_f", spark.createDataFrame(changed, S.FT_POSTING_F))
    key = run_date.isoformat()
    m.mark_step("month_close", key, "begin")
    m.seed(d(2017, 12, 31))
    m.mark_step("month_close", key, "seed")
    m.turnover(JAN1, JAN31)
    m.mark_step("month_close", key, "turnover")
    restarted = sorted(map(tuple, m.month_close(run_date, restart=True).collect()))
    fresh = sorted(map(tuple, Marts(Warehouse(spark, f"{scratch}/wh2"), src).month_close(run_date).collect()))
    assert restarted != first
    assert restarted == sorted(map(tuple, _with_postings(spark, scratch, changed, run_date)))
    assert fresh == first


def _with_postings(spark, scratch, postings, run_date):
    wh = Warehouse(spark, f"{scratch}/wh3")
    src = L.write_source(spark, f"{scratch}/source3")
    wh.copy_from("ft_posting_f", spark.createDataFrame(postings, S.FT_POSTING_F))
    return Marts(wh, src).month_close(run_date).collect()


def test_emptied_day_is_no_longer_a_partition(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(d(2018, 1, 1), 1, None, None, None, None), (d(2018, 1, 2), 1, None, None, None, None)]
    wh.replace_partitions("dm_account_turnover_f", spark.createDataFrame(rows, S.DM_ACCOUNT_TURNOVER_F),
                          F.col("on_date").between(F.lit(JAN1), F.lit(d(2018, 1, 2))))
    assert wh.partitions("dm_account_turnover_f") == {(d(2018, 1, 1),), (d(2018, 1, 2),)}
    wh.replace_partitions("dm_account_turnover_f", spark.createDataFrame(rows[:1], S.DM_ACCOUNT_TURNOVER_F),
                          F.col("on_date").between(F.lit(JAN1), F.lit(d(2018, 1, 2))))
    assert wh.partitions("dm_account_turnover_f") == {(d(2018, 1, 1),)}
    assert [r.on_date for r in wh.read("dm_account_turnover_f").collect()] == [d(2018, 1, 1)]


def test_emptied_days_are_cleared_together(spark, scratch):
    """The number of jobs does not depend on how many days end up empty."""
    wh = Warehouse(spark, f"{scratch}/wh")
    days = [(d(2018, 1, 1) + dt.timedelta(days=n), 1, Decimal(n), Decimal(n)) for n in range(20)]
    rows = spark.createDataFrame(days, S.DM_ACCOUNT_BALANCE_F)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        jobs = []
        for kept in (18, 2):
            wh.replace_partitions(BALANCES, rows, F.col("on_date") >= F.lit(JAN1))
            spark.sparkContext.setJobGroup(f"clear {kept}", "days that end up empty")
            first = rows.where(F.col("on_date") < F.lit(JAN1 + dt.timedelta(days=kept)))
            wh.replace_partitions(BALANCES, first, F.col("on_date") >= F.lit(JAN1))
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"clear {kept}")))
            assert sorted(_counts(wh.read(BALANCES))) == [day for day, *_ in days[:kept]]
        assert jobs[0] == jobs[1] > 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_write_removes_only_its_own_staging(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    kept = wh.stage(spark.range(3))
    accounts = spark.createDataFrame(L.ACCOUNTS, S.MD_ACCOUNT_D)
    assert wh.overwrite("md_account_d", accounts) == wh.overwrite("md_account_d", wh.read("md_account_d")) == len(L.ACCOUNTS)
    assert kept.count() == 3


def test_a_heavy_day_is_written_by_several_small_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "WRITE_TASK_SIZE", "20k")
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = spark.range(0, 40_000, 1, 8).select(F.lit(JAN1).alias("on_date"), F.col("id").alias("account_rk"), "id", F.rand(1).alias("x"))
    rows = rows.selectExpr("on_date", "account_rk", "CAST(id AS decimal(23,8)) AS balance_out", "CAST(x AS decimal(23,8)) AS balance_out_rub")
    assert wh.replace_partitions(BALANCES, rows, F.col("on_date") == F.lit(JAN1)) == 40_000
    assert len(wh.read(BALANCES).inputFiles()) > 1
    assert spark.conf.get(warehouse.TASK_SIZE_SETTING, None) is None
