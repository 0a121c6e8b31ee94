"""Typed layouts of the detail layer, the marts, the report and the audit log.

Every table is a flat ``StructType``. Amounts are ``decimal(23,8)`` and rates
``decimal(14,8)`` so that amount x rate is exact before it is rounded back to
eight places. Keys named ``*_rk`` are 64-bit surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AMOUNT = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)

# The two account types, both Cyrillic capitals: asset (U+0410) and liability (U+041F).
ASSET = "А"
LIABILITY = "П"

# Currency codes treated as roubles in the report; the older code 810 is foreign.
LOCAL_CODES = ("643",)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FT_BALANCE_F = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("currency_rk", T.LongType()),
    ("balance_out", AMOUNT),
)

FT_POSTING_F = _struct(
    ("oper_date", T.DateType()),
    ("credit_account_rk", T.LongType()),
    ("debet_account_rk", T.LongType()),
    ("credit_amount", AMOUNT),
    ("debet_amount", AMOUNT),
)

MD_ACCOUNT_D = _struct(
    ("data_actual_date", T.DateType()),
    ("data_actual_end_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("account_number", T.StringType()),
    ("char_type", T.StringType()),
    ("currency_rk", T.LongType()),
    ("currency_code", T.StringType()),
)

MD_CURRENCY_D = _struct(
    ("currency_rk", T.LongType()),
    ("data_actual_date", T.DateType()),
    ("data_actual_end_date", T.DateType()),
    ("currency_code", T.StringType()),
    ("code_iso_char", T.StringType()),
)

MD_EXCHANGE_RATE_D = _struct(
    ("data_actual_date", T.DateType()),
    ("data_actual_end_date", T.DateType()),
    ("currency_rk", T.LongType()),
    ("reduced_cource", RATE),
    ("code_iso_num", T.StringType()),
)

MD_LEDGER_ACCOUNT_S = _struct(
    ("chapter", T.StringType()),
    ("chapter_name", T.StringType()),
    ("section_number", T.IntegerType()),
    ("section_name", T.StringType()),
    ("subsection_name", T.StringType()),
    ("ledger1_account", T.IntegerType()),
    ("ledger1_account_name", T.StringType()),
    ("ledger_account", T.IntegerType()),
    ("ledger_account_name", T.StringType()),
    ("characteristic", T.StringType()),
    ("is_resident", T.IntegerType()),
    ("is_reserve", T.IntegerType()),
    ("is_reserved", T.IntegerType()),
    ("is_loan", T.IntegerType()),
    ("is_reserved_assets", T.IntegerType()),
    ("is_overdue", T.IntegerType()),
    ("is_interest", T.IntegerType()),
    ("pair_account", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("is_rub_only", T.IntegerType()),
    ("min_term", T.StringType()),
    ("min_term_measure", T.StringType()),
    ("max_term", T.StringType()),
    ("max_term_measure", T.StringType()),
    ("ledger_acc_full_name_translit", T.StringType()),
    ("is_revaluation", T.StringType()),
    ("is_correct", T.StringType()),
)

DM_ACCOUNT_TURNOVER_F = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("credit_amount", AMOUNT),
    ("credit_amount_rub", AMOUNT),
    ("debet_amount", AMOUNT),
    ("debet_amount_rub", AMOUNT),
)

DM_ACCOUNT_BALANCE_F = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("balance_out", AMOUNT),
    ("balance_out_rub", AMOUNT),
)

REPORT_KEY = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")
REPORT_MEASURES = (
    "balance_in_rub", "balance_in_val", "balance_in_total",
    "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total",
    "balance_out_rub", "balance_out_val", "balance_out_total",
)

DM_F101_ROUND_F = T.StructType(
    [T.StructField("from_date", T.DateType(), True), T.StructField("to_date", T.DateType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in REPORT_KEY[2:]]
    + [T.StructField(c, AMOUNT, True) for c in REPORT_MEASURES]
)

DATA_LOAD_LOG = _struct(
    ("id", T.StringType()),
    ("file_name", T.StringType()),
    ("load_date", T.DateType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("duration_sec", T.DoubleType()),
    ("count_row", T.LongType()),
    ("error_message", T.StringType()),
)

# Accounts left out of a balance run because two of their versions are valid on one day.
BALANCE_QUARANTINE = _struct(
    ("account_rk", T.LongType()),
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
)

# Completed steps of restartable jobs.
JOB_STEPS = _struct(
    ("job", T.StringType()),
    ("run_key", T.StringType()),
    ("step", T.StringType()),
    ("finished_at", T.TimestampType()),
)

# Sums of streamed postings per day, account and micro-batch, so a replayed batch replaces itself.
RECEIVED_TURNOVER = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("credit_amount", AMOUNT),
    ("debet_amount", AMOUNT),
    ("batch_id", T.LongType()),
)

# Posting files taken in, with the days whose postings each one supplied.
POSTING_FILES = _struct(
    ("file_name", T.StringType()),
    ("delivered_at", T.TimestampType()),
    ("lines", T.LongType()),
    ("days", T.ArrayType(T.DateType())),
    ("error_message", T.StringType()),
    ("recorded_at", T.TimestampType()),
)

# Lines of rejected posting files as delivered, with the rules they break (none for sound lines).
REJECTED_POSTING_LINES = _struct(
    ("file_name", T.StringType()),
    ("oper_date", T.StringType()),
    ("credit_account_rk", T.StringType()),
    ("debet_account_rk", T.StringType()),
    ("credit_amount", T.StringType()),
    ("debet_amount", T.StringType()),
    ("broken_rules", T.ArrayType(T.StringType())),
    ("recorded_at", T.TimestampType()),
)

# Corrections booked for earlier days; they are postings of their booking day as well.
POSTING_CORRECTIONS = T.StructType(
    FT_POSTING_F.fields + [T.StructField("entry", T.StringType(), True), T.StructField("original_date", T.DateType(), True)]
)

# Daily activity per account, with mergeable sketches of its counterparties and amounts.
ACCOUNT_DAY_SUMMARY = _struct(
    ("on_date", T.DateType()),
    ("account_rk", T.LongType()),
    ("legs", T.LongType()),
    ("counterparties", T.BinaryType()),
    ("amounts", T.BinaryType()),
)


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives in a warehouse and how it is laid out."""

    name: str
    layer: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES = {
    spec.name: spec
    for spec in (
        TableSpec("ft_balance_f", "ds", FT_BALANCE_F, ("on_date", "account_rk"), partition_by=("on_date",)),
        TableSpec("ft_posting_f", "ds", FT_POSTING_F, partition_by=("oper_date",)),
        TableSpec("md_account_d", "ds", MD_ACCOUNT_D, ("data_actual_date", "account_rk")),
        TableSpec("md_currency_d", "ds", MD_CURRENCY_D, ("currency_rk", "data_actual_date")),
        TableSpec("md_exchange_rate_d", "ds", MD_EXCHANGE_RATE_D, ("data_actual_date", "currency_rk")),
        TableSpec("md_ledger_account_s", "ds", MD_LEDGER_ACCOUNT_S, ("ledger_account", "start_date")),
        TableSpec("dm_account_turnover_f", "dm", DM_ACCOUNT_TURNOVER_F, partition_by=("on_date",)),
        TableSpec("dm_account_balance_f", "dm", DM_ACCOUNT_BALANCE_F, partition_by=("on_date",)),
        TableSpec("dm_f101_round_f", "dm", DM_F101_ROUND_F, partition_by=("from_date", "to_date")),
        TableSpec("dm_f101_round_f_v2", "dm", DM_F101_ROUND_F),
        TableSpec("data_load_log", "logs", DATA_LOAD_LOG),
        TableSpec("dm_balance_quarantine", "dm", BALANCE_QUARANTINE, partition_by=("from_date", "to_date")),
        TableSpec("posting_corrections", "ds", POSTING_CORRECTIONS, partition_by=("oper_date",)),
        TableSpec("dm_account_day_summary", "dm", ACCOUNT_DAY_SUMMARY, partition_by=("on_date",)),
        TableSpec("job_steps", "logs", JOB_STEPS),
        TableSpec("received_turnover", "dm", RECEIVED_TURNOVER, partition_by=("on_date", "batch_id")),
        TableSpec("posting_files", "logs", POSTING_FILES),
        TableSpec("rejected_posting_lines", "logs", REJECTED_POSTING_LINES),
    )
}

DETAIL_TABLES = ("ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s")


def change_log(name: str) -> str:
    """Name of the log of a detail table's changes."""
    return f"{name}_changes"


# How many copies of a row came into a detail table (above zero) or went (below) on a day.
for _name in DETAIL_TABLES:
    _fields = TABLES[_name].schema.fields + [T.StructField("copies", T.LongType(), True), T.StructField("known_from", T.DateType(), True)]
    TABLES[change_log(_name)] = TableSpec(
        change_log(_name), "ds", T.StructType(_fields), partition_by=("known_from", *TABLES[_name].partition_by)
    )
