"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the
detail tables. Each query is an independent statement of what a job returns
(the balance recurrence, for instance, is a day-by-day recursive query), used to
test the Spark plans. Queries that build on others embed them as CTEs.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from ledgerline.functions.dates import as_date, report_period
from ledgerline.operators.extracts import EXTRACTS
from ledgerline.plans import jobs as J
from ledgerline.plans.loads import LOAD_ORDER
from ledgerline.plans.load_sql import load_outcome_sql, load_sql, violations_sql

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _fmt(name: str, **params) -> str:
    return sql_text(name).format(**{k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()})


def turnover_sql(start, end) -> str:
    return _fmt("turnover_range", start=as_date(start), end=as_date(end))


def opening_sql(day) -> str:
    return _fmt("opening_balances", day=as_date(day))


def balance_sql(start, end) -> str:
    return _fmt("balance_range", start=as_date(start), end=as_date(end))


def report_sql(run_date) -> str:
    start, end, eve = report_period(run_date)
    return _fmt(
        "trial_balance",
        opening_sql=opening_sql(eve), balance_sql=balance_sql(start, end), turnover_sql=turnover_sql(start, end),
        from_date=start, to_date=end,
    )


def balance_day_sql(day, seed_day=J.SEED_DAY) -> str:
    day = as_date(day)
    eve = day - dt.timedelta(days=1)
    if eve == as_date(seed_day):
        prior = opening_sql(eve)
    else:
        prior = f"SELECT * FROM ({opening_sql(seed_day)}) UNION ALL SELECT * FROM ({balance_sql(as_date(seed_day) + dt.timedelta(days=1), eve)})"
    return _fmt("balance_day", prior_sql=prior, turnover_sql=turnover_sql(day, day), day=day)


def _report_based(name: str, run_date=J.REPORT_DATE) -> str:
    return _fmt(name, report_sql=report_sql(run_date))


def trial_balance_months_sql(run_dates=J.REPORT_MONTHS) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({report_sql(d)})" for d in run_dates)


def known_reports_sql() -> str:
    """The monthly reports over the tables as given, and over those after the corrected delivery."""
    loads = {EXTRACTS[x].table: load_sql(x, source=x if x == "ledger_extract" else f"{x}_clean") for _, x in LOAD_ORDER if x != "currency_extract"}
    loaded = ", ".join(f"loaded_{table} AS ({sql})" for table, sql in loads.items())
    after = re.sub(rf"\b({'|'.join(loads)})\b", r"loaded_\1", trial_balance_months_sql())
    return (
        f"WITH {loaded} SELECT DATE '2018-07-31' AS known_on, * FROM ({trial_balance_months_sql()}) "
        f"UNION ALL SELECT DATE '2018-08-01', * FROM ({after})"
    )


def corrections_sql(booking_day=dt.date(2018, 7, 2)) -> str:
    return _fmt("correction_postings", booking_day=booking_day, fresh_sql=load_sql("posting_extract", source="posting_extract_clean"))


def reversals_sql() -> str:
    """Reversals among the stored postings and the corrections booked on top of them."""
    columns = "oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount"
    return _fmt("posting_reversals", postings_sql=f"SELECT {columns} FROM ft_posting_f UNION ALL SELECT {columns} FROM ({corrections_sql()})")


def reference_queries() -> dict[str, str]:
    """SQL per job name, at the jobs' default parameters."""
    start, end, eve = report_period(J.REPORT_DATE)
    span = {
        "start": J.BALANCE_SPAN[0], "end": J.BALANCE_SPAN[1], "balance_sql": balance_sql(*J.BALANCE_SPAN),
        "opening_sql": opening_sql(J.BALANCE_SPAN[0] - dt.timedelta(days=1)),
    }
    return {
        "posting_bursts": _fmt("posting_bursts", gap=7),
        "correction_postings": corrections_sql(),
        "posting_reversals": reversals_sql(),
        "linked_accounts": _fmt("linked_accounts"),
        "money_round_trips": _fmt("money_round_trips"),
        "balance_age": _fmt("balance_age", **span),
        "currency_revaluation": _fmt("currency_revaluation", rates_sql=_fmt("daily_rates", start=J.SPAN_START, end=J.SPAN_END), **span),
        "snapshots_in_roubles": _fmt("snapshots_in_roubles"),
        "account_day_grid": _fmt("account_day_grid", start=J.RANGE_START, end=J.RANGE_END),
        "currency_class": _fmt("currency_class"),
        "duplicate_postings": _fmt("duplicate_postings"),
        "daily_posting_totals": _fmt("daily_posting_totals"),
        "posting_legs": _fmt("posting_legs"),
        "sum_credit": _fmt("sum_credit"),
        "sum_debit": _fmt("sum_debit"),
        "account_currency_day": _fmt("account_currency_day"),
        "rates_valid_on": _fmt("rates_valid_on", day=J.RUN_DAY),
        "daily_rates": _fmt("daily_rates", start=J.SPAN_START, end=J.SPAN_END),
        "accounts_valid_on": _fmt("accounts_valid_on", day=J.RUN_DAY),
        "account_ledger_map": _fmt("account_ledger_map"),
        "period_turnover": _fmt("period_turnover", turnover_sql=turnover_sql(J.RANGE_START, J.RANGE_END)),
        "account_version_overlaps": _fmt("account_version_overlaps"),
        "rate_interval_overlaps": _fmt("rate_interval_overlaps"),
        "rate_coverage_gaps": _fmt("rate_coverage_gaps", start=J.SPAN_START, end=J.SPAN_END),
        "orphan_posting_accounts": _fmt("orphan_posting_accounts"),
        "accounts_without_ledger": _fmt("accounts_without_ledger"),
        "unknown_char_types": _fmt("unknown_char_types"),
        "snapshot_currency_mismatch": _fmt("snapshot_currency_mismatch"),
        "ledger_version_conflicts": _fmt("ledger_version_conflicts"),
        "period_bounds": _fmt("period_bounds"),
        "turnover_day": turnover_sql(J.RUN_DAY, J.RUN_DAY),
        "turnover_range": turnover_sql(J.RANGE_START, J.RANGE_END),
        "opening_balances": opening_sql(J.SEED_DAY),
        "balance_day": balance_day_sql(J.RUN_DAY),
        "balance_range": balance_sql(J.RANGE_START, J.RANGE_END),
        "trial_balance": report_sql(J.REPORT_DATE),
        "report_as_known_on": known_reports_sql(),
        "trial_balance_months": trial_balance_months_sql(),
        "month_close": _report_based("month_close"),
        "report_export": _report_based("report_export"),
        "report_adjust": _report_based("report_adjust"),
        "report_round_trip": _report_based("report_adjust"),
        "report_import": report_sql(J.REPORT_DATE),
        "report_compare": _report_based("report_compare"),
        "report_consistency": _report_based("report_consistency"),
        "open_close_balances": _fmt(
            "open_close_balances", opening_sql=opening_sql(eve), balance_sql=balance_sql(start, end),
            from_date=start, to_date=end,
        ),
        "account_statement": _fmt(
            "account_statement",
            opening_sql=opening_sql(J.RANGE_START - dt.timedelta(days=1)),
            balance_sql=balance_sql(J.RANGE_START, J.RANGE_END),
            turnover_sql=turnover_sql(J.RANGE_START, J.RANGE_END),
        ),
        "balance_snapshot_diff": _fmt(
            "balance_snapshot_diff", balance_sql=balance_sql(*J.BALANCE_SPAN),
            start=J.BALANCE_SPAN[0], end=J.BALANCE_SPAN[1],
        ),
        "report_excluded_accounts": _fmt("report_excluded_accounts", from_date=start, to_date=end),
        "balance_quarantine": _fmt("balance_quarantine", start=J.BALANCE_SPAN[0], end=J.BALANCE_SPAN[1]),
        "balance_resume": balance_sql(J.RANGE_START, J.RANGE_END),
        "refresh_from_date": (
            f"WITH reloaded AS ({load_sql('posting_extract', source='posting_extract_clean')}) "
            f"SELECT * FROM ({balance_sql(J.RANGE_START, J.RANGE_END).replace('FROM ft_posting_f', 'FROM reloaded')})"
        ),
        "load_balances": load_sql("balance_extract"),
        "load_balances_clean": load_sql("balance_extract", source="balance_extract_clean"),
        "account_history": _fmt("account_history", merged_sql=load_sql("account_extract", source="account_extract_clean")),
        "changed_posting_days": _fmt("changed_posting_days", fresh_sql=load_sql("posting_extract", source="posting_extract_clean")),
        "average_balances": _fmt("average_balances", balance_sql=balance_sql(*J.BALANCE_SPAN)),
        "currency_position": _fmt("currency_position", balance_sql=balance_sql(*J.BALANCE_SPAN)),
        "posting_balance_check": _fmt("posting_balance_check", legs_sql=_fmt("posting_legs_in_roubles")),
        "ledger_correspondence": _fmt("ledger_correspondence", legs_sql=_fmt("posting_legs_in_roubles")),
        "load_postings": load_sql("posting_extract"),
        "load_accounts": load_sql("account_extract"),
        "load_rates": load_sql("rate_extract"),
        "load_currencies": load_sql("currency_extract", target_empty=True),
        "load_ledger_accounts": (
            "SELECT ledger_account, start_date, chapter, ledger1_account, ledger_account_name, end_date FROM ("
            + load_sql("ledger_extract") + ")"
        ),
        "load_detail_layer": load_outcome_sql(),
        "load_audit_log": (
            "SELECT table_name AS file_name, rows_read AS count_row, failed FROM (" + load_outcome_sql() + ")"
        ),
        "extract_violations": "\nUNION ALL\n".join(
            f"SELECT * FROM ({violations_sql(name)})" for name in EXTRACTS
        ),
        "month_close_restart": _report_based("month_close"),
        "turnover_stream": turnover_sql(dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
        "balance_stream": balance_sql(*J.BALANCE_SPAN),
    }
