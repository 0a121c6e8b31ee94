"""Form 101: the monthly trial balance by chapter, five-digit ledger account and
account type, split into rouble and foreign accounts; plus its export order,
the keyed adjustment, and checks on the finished report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import report_period
from ledgerline.functions.money import amount, zero
from ledgerline.operators.temporal import lit_date, sized_broadcast, spread
from ledgerline.schemas import ASSET, LIABILITY, LOCAL_CODES, REPORT_KEY, REPORT_MEASURES

# Accounts and periods whose measures one task gathers.
ACCOUNTS_PER_TASK = 200_000
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def ledger_prefix_number(account_number: Column) -> Column:
    """The first five characters of an account number as an integer; anything but
    five digits fails the job."""
    prefix = F.substring(account_number, 1, 5)
    return F.when(prefix.rlike("^[0-9]{5}$"), prefix.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("account number prefix is not five digits: "), F.coalesce(prefix, F.lit("NULL"))))
    )


def account_ledger_map(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account version paired with each chart row of its number's prefix."""
    led = sized_broadcast(ledger.select("ledger_account", "start_date", "chapter", "characteristic"))
    acc = accounts.select("account_rk", "data_actual_date", ledger_prefix_number(F.col("account_number")).alias("ledger_account"))
    return acc.join(led, "ledger_account").select(
        "account_rk", "data_actual_date", "ledger_account", "start_date", "chapter", "characteristic"
    )


def _measure_rows(df: DataFrame, **cols) -> DataFrame:
    base = {
        "account_rk": F.col("account_rk"),
        "period": F.lit(None).cast("date"),
        "is_version": F.lit(0),
        "currency_code": F.lit(None).cast("string"),
        "account_number": F.lit(None).cast("string"),
        "char_type": F.lit(None).cast("string"),
    }
    for m in MEASURES:
        base[m] = F.lit(None).cast("decimal(23,8)")
    base.update(cols)
    return df.select(*[c.alias(n) for n, c in base.items()])


def trial_balance(accounts: DataFrame, ledger: DataFrame, opening: DataFrame, closing: DataFrame,
                  turnover_rows: DataFrame, run_date, local_codes=LOCAL_CODES) -> DataFrame:
    """The report for the month before ``run_date``.

    ``opening`` and ``closing`` are balance-mart rows (their ``open`` and ``to``
    days are selected here); ``turnover_rows`` are turnover-mart rows.
    """
    return trial_balance_periods(accounts, ledger, opening, closing, turnover_rows, [run_date], local_codes)


def trial_balance_periods(accounts: DataFrame, ledger: DataFrame, opening: DataFrame, closing: DataFrame,
                          turnover_rows: DataFrame, run_dates, local_codes=LOCAL_CODES) -> DataFrame:
    """Reports for several run dates in one plan.

    Per period, the accounts are the versions valid on its first day; each joins
    every chart row of its prefix, ignoring chart dates. Per account and period
    the opening converted balance (balance-mart row of the eve), the closing one
    (row of the last day) and the period's converted turnover are gathered by one
    window over (account, period), then summed per report group. A ``period``
    column on ``closing`` (as balance ranges of several periods return it) is
    used when present, so that periods sharing a last day stay apart.
    """
    bounds = [report_period(d) for d in run_dates]
    start_of_eve = F.create_map(*[x for s, _, o in bounds for x in (lit_date(o), lit_date(s))])
    start_of_end = F.create_map(*[x for s, e, _ in bounds for x in (lit_date(e), lit_date(s))])
    end_of_start = F.create_map(*[x for s, e, _ in bounds for x in (lit_date(s), lit_date(e))])
    valid_in = F.filter(
        F.array(*[
            F.when((F.col("data_actual_date") <= lit_date(s)) & (F.col("data_actual_end_date") >= lit_date(s)), lit_date(s))
            for s, _, _ in bounds
        ]),
        lambda x: x.isNotNull(),
    )
    in_period = F.filter(
        F.array(*[F.when(F.col("on_date").between(lit_date(s), lit_date(e)), lit_date(s)) for s, e, _ in bounds]),
        lambda x: x.isNotNull(),
    )
    first_day = min(s for s, _, _ in bounds)
    last_first_day = max(s for s, _, _ in bounds)
    last_day = max(e for _, e, _ in bounds)
    # Plain range filters first, so that they reach the scans; the per-period split follows.
    candidates = accounts.where(
        (F.col("data_actual_date") <= lit_date(last_first_day)) & (F.col("data_actual_end_date") >= lit_date(first_day))
    )
    versions = _measure_rows(
        candidates.select("*", F.explode(valid_in).alias("period")),
        period=F.col("period"),
        is_version=F.lit(1),
        currency_code=F.col("currency_code"),
        account_number=F.col("account_number"),
        char_type=F.col("char_type"),
    )
    eves = [o for _, _, o in bounds]
    ends = [e for _, e, _ in bounds]
    n_measured = candidates.count() * len(bounds)
    together = lambda df: spread(df, n_measured, ACCOUNTS_PER_TASK, "account_rk", "period")
    open_rows = opening.where(F.col("on_date").isin(eves))
    close_rows = closing.where(F.col("on_date").isin(ends))
    close_period = F.col("period") if "period" in closing.columns else F.element_at(start_of_end, F.col("on_date"))
    rows = versions.unionByName(
        _measure_rows(open_rows, period=F.element_at(start_of_eve, F.col("on_date")), balance_in=F.col("balance_out_rub"))
    ).unionByName(
        _measure_rows(close_rows, period=close_period, balance_out=F.col("balance_out_rub"))
    ).unionByName(
        _measure_rows(
            # Summed per account and period first, so that the window below gets one row instead of one
            # per day. Many accounts are sent to their tasks before that: the days of an account lie in
            # different files, and summing each file on its own would hold nearly all its rows in memory.
            together(
                turnover_rows.where(F.col("on_date").between(lit_date(first_day), lit_date(last_day)))
                .select("account_rk", "debet_amount_rub", "credit_amount_rub", F.explode(in_period).alias("period"))
            )
            .groupBy("account_rk", "period")
            .agg(F.sum("debet_amount_rub").alias("turn_deb"), F.sum("credit_amount_rub").alias("turn_cre")),
            period=F.col("period"),
            turn_deb=F.col("turn_deb").cast("decimal(23,8)"),
            turn_cre=F.col("turn_cre").cast("decimal(23,8)"),
        )
    )
    per_account = Window.partitionBy("account_rk", "period")
    accounts_measured = together(rows).select(
        "period", "is_version", "currency_code", "account_number", "char_type",
        *[F.sum(m).over(per_account).alias(m) for m in MEASURES],
    ).where(F.col("is_version") == 1)

    led = sized_broadcast(ledger.select("ledger_account", "chapter"))
    with_ledger = accounts_measured.withColumn(
        "ledger_number", ledger_prefix_number(F.col("account_number"))
    ).join(led, F.col("ledger_number") == led["ledger_account"])

    local = F.col("currency_code").isin(*local_codes)
    aggs = []
    for m in MEASURES:
        aggs += [
            amount(F.sum(F.when(local, F.col(m)).otherwise(zero()))).alias(f"{m}_rub"),
            amount(F.sum(F.when(~local, F.col(m)).otherwise(zero()))).alias(f"{m}_val"),
            amount(F.sum(F.col(m))).alias(f"{m}_total"),
        ]
    grouped = with_ledger.groupBy(
        "period", "chapter", F.substring("account_number", 1, 5).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
    ).agg(*aggs)
    return grouped.select(
        F.col("period").alias("from_date"), F.element_at(end_of_start, F.col("period")).alias("to_date"),
        "chapter", "ledger_account", "characteristic", *REPORT_MEASURES,
    )


def export_order() -> list[Column]:
    """from_date, to_date, ledger_account, characteristic ascending with NULLs last, then chapter."""
    return [F.asc_nulls_last(c) for c in ("from_date", "to_date", "ledger_account", "characteristic", "chapter")]


def with_position(report: DataFrame) -> DataFrame:
    """Report rows with their 1-based position in export order. The report has one
    row per group, a few hundred per period, so a global order is cheap."""
    return report.withColumn("position", F.row_number().over(Window.orderBy(*export_order())).cast("int"))


def adjust_first(report: DataFrame, column: str = "balance_in_rub", delta: str = "1000") -> DataFrame:
    """Add ``delta`` (exact decimal) to ``column`` of the first row in export order
    only; NULL stays NULL and every other cell, totals included, is unchanged."""
    ranked = with_position(report)
    bumped = F.when(F.col("position") == 1, F.col(column) + F.lit(delta).cast("decimal(23,8)")).otherwise(F.col(column))
    return ranked.select(
        *[(amount(bumped) if name == column else F.col(name)).alias(name) for name in REPORT_KEY + REPORT_MEASURES]
    )


def consistency(report: DataFrame) -> DataFrame:
    """Per report row: parts add up to totals, and rouble balances roll forward."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), zero())

    parts_ok = None
    for m in MEASURES:
        ok = (z(f"{m}_rub") + z(f"{m}_val")) == z(f"{m}_total")
        parts_ok = ok if parts_ok is None else parts_ok & ok
    ch = F.col("characteristic")
    roll = (
        F.when(ch == F.lit(ASSET), z("balance_in_rub") + z("turn_deb_rub") - z("turn_cre_rub") == z("balance_out_rub"))
        .when(ch == F.lit(LIABILITY), z("balance_in_rub") - z("turn_deb_rub") + z("turn_cre_rub") == z("balance_out_rub"))
    )
    return report.select(*REPORT_KEY, parts_ok.alias("parts_ok"), roll.alias("rub_roll_ok"))


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every (report key, measure) whose value differs between two reports; a key on
    one side only gives one row per measure with the other side NULL."""
    o = old.select(*REPORT_KEY, F.lit(True).alias("_o"), *[F.col(m).alias(f"o_{m}") for m in REPORT_MEASURES])
    n = new.select(*REPORT_KEY, F.lit(True).alias("_n"), *[F.col(m).alias(f"n_{m}") for m in REPORT_MEASURES])
    cond = [o[k].eqNullSafe(n[k]) for k in REPORT_KEY]
    joined = o.join(n, cond, "full")
    keys = [F.coalesce(o[k], n[k]).alias(k) for k in REPORT_KEY]
    cells = F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(f"o_{m}").alias("old_value"), F.col(f"n_{m}").alias("new_value"))
        for m in REPORT_MEASURES
    ])
    exploded = joined.select(*keys, "_o", "_n", F.inline(cells))
    differs = (~F.col("old_value").eqNullSafe(F.col("new_value"))) | F.col("_o").isNull() | F.col("_n").isNull()
    return exploded.where(differs).select(*REPORT_KEY, "column_name", "old_value", "new_value")
