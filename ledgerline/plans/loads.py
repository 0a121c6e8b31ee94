"""Detail-layer loads: validate an extract, merge it into its table, log the run.

Every load checks the whole extract first; one broken field rejects the file,
leaves the table as it was, and logs the failure with count 0 before raising.
A successful load logs the number of extract lines read, repeated keys counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.audit import run_logged
from ledgerline.operators.extracts import (
    EXTRACTS,
    LoadRejected,
    check,
    merge_last_wins,
    merge_ledger,
    typed,
)
from ledgerline.operators.flows import posting_corrections
from ledgerline.operators.temporal import close_superseded, lit_date
from ledgerline.schemas import TABLES
from ledgerline.sources.extracts import read_delimited
from ledgerline.warehouse import Warehouse, session_setting

# Run order of the detail-layer load, with the extract each target is fed from.
LOAD_ORDER = (
    ("ft_balance_f", "balance_extract"),
    ("ft_posting_f", "posting_extract"),
    ("md_account_d", "account_extract"),
    ("md_currency_d", "currency_extract"),
    ("md_exchange_rate_d", "rate_extract"),
    ("md_ledger_account_s", "ledger_extract"),
)


Extract = DataFrame | Callable[[], DataFrame]


def _load(wh: Warehouse, extract: Extract, extract_name: str, mode: str) -> int:
    """Check, merge and log one extract. An extract given as a function is opened inside the
    logged step."""
    return run_logged(wh, EXTRACTS[extract_name].table, lambda: _merge(wh, extract, extract_name, mode))


def _merge(wh: Warehouse, extract: Extract, extract_name: str, mode: str,
           finish: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Check an extract and merge it into its table; ``finish`` is applied to the merged table
    before it is written."""
    spec = EXTRACTS[extract_name]
    table = TABLES[spec.table]
    columns = table.column_names
    opened = extract() if callable(extract) else extract
    lines = check(opened, spec)
    rows = typed(opened, spec)
    stored = wh.exists(spec.table)
    if mode == "replace":
        wh.overwrite(spec.table, rows.select(*columns), reads_target=False)
    elif mode == "partial":
        file_columns = [f.target for f in spec.fields]
        wh.overwrite(spec.table, merge_ledger(wh.read(spec.table), rows, columns, file_columns), stored)
    elif stored and table.partition_by and set(table.partition_by) <= set(spec.key):
        # Only the partitions (days) named by the extract change: merge those and
        # swap them in, leaving every other day untouched.
        part = table.partition_by[0]
        days = [r[0] for r in rows.select(part).distinct().collect()]
        if days:
            scope = F.col(part).isin(days)
            merged = merge_last_wins(wh.read(spec.table).where(scope), rows, spec.key, columns)
            wh.replace_partitions(spec.table, merged, scope)
    else:
        merged = merge_last_wins(wh.read(spec.table), rows, spec.key, columns)
        wh.overwrite(spec.table, finish(merged) if finish else merged, stored)
    return lines


def load_balances(wh: Warehouse, extract: Extract) -> int:
    """Upsert balance snapshots by (on_date, account_rk); the last line wins."""
    return _load(wh, extract, "balance_extract", "upsert")


def load_postings(wh: Warehouse, extract: Extract) -> int:
    """Replace every posting with the extract's lines; repeated lines stay."""
    return _load(wh, extract, "posting_extract", "replace")


def book_corrections(wh: Warehouse, extract: Extract, booking_day) -> DataFrame:
    """Book on ``booking_day`` what makes the stored postings equal the extract, and return it.

    Stored postings are only added to. The corrections are also kept with their original days, so
    the same delivery books nothing again. A rejected extract is logged and books nothing.
    """
    booked: list[DataFrame] = []

    def job() -> int:
        opened = extract() if callable(extract) else extract
        lines = check(opened, EXTRACTS["posting_extract"])
        if not wh.exists("ft_posting_f"):
            wh.copy_from("ft_posting_f", wh.read("ft_posting_f"))
        known = wh.read("posting_corrections")
        new = posting_corrections(wh.read("ft_posting_f"), typed(opened, EXTRACTS["posting_extract"]), known)
        booked.append(wh.stage(new.withColumn("oper_date", lit_date(booking_day))))
        wh.append("ft_posting_f", booked[0])
        wh.append("posting_corrections", booked[0])
        return lines

    try:
        run_logged(wh, "posting_corrections", job)
    except LoadRejected:
        return wh.read("posting_corrections").limit(0)
    return booked[0]


def load_accounts(wh: Warehouse, extract: Extract) -> int:
    """Upsert account versions by (data_actual_date, account_rk)."""
    return _load(wh, extract, "account_extract", "upsert")


def load_account_history(wh: Warehouse, extract: Extract) -> int:
    """Upsert account versions, then end each one the day before its successor starts.
    A rejected extract is logged, and the stored versions are still closed."""
    def job() -> int:
        try:
            return _merge(wh, extract, "account_extract", "upsert", close_superseded)
        except LoadRejected:
            wh.overwrite("md_account_d", close_superseded(wh.read("md_account_d")))
            raise

    try:
        return run_logged(wh, "md_account_d", job)
    except LoadRejected:
        return 0


def load_currencies(wh: Warehouse, extract: Extract) -> int:
    """Upsert currencies by (currency_rk, data_actual_date); codes cut to width."""
    return _load(wh, extract, "currency_extract", "upsert")


def load_rates(wh: Warehouse, extract: Extract) -> int:
    """Upsert rates by (data_actual_date, currency_rk); unreadable end dates become NULL."""
    return _load(wh, extract, "rate_extract", "upsert")


def load_ledger_accounts(wh: Warehouse, extract: Extract) -> int:
    """Partial upsert of the chart of accounts by (ledger_account, start_date)."""
    return _load(wh, extract, "ledger_extract", "partial")


LOADERS = {
    "ft_balance_f": load_balances,
    "ft_posting_f": load_postings,
    "md_account_d": load_accounts,
    "md_currency_d": load_currencies,
    "md_exchange_rate_d": load_rates,
    "md_ledger_account_s": load_ledger_accounts,
}


def load_detail_layer(wh: Warehouse, extracts: dict[str, DataFrame]) -> list[tuple[str, int, bool]]:
    """Run the six loads in order; a rejected load does not stop the others.
    Returns (table_name, rows_read, failed) per load."""
    outcome = []
    for table, extract_name in LOAD_ORDER:
        try:
            n = LOADERS[table](wh, extracts[extract_name])
            outcome.append((table, n, False))
        except LoadRejected:
            outcome.append((table, 0, True))
    return outcome


class ExtractFile(NamedTuple):
    """A delivered file, or folder of part files, for one detail table."""

    name: str
    table: str
    path: str
    encoding: str = "UTF-8"


def load_file(wh: Warehouse, file: ExtractFile) -> int:
    """Load a ';'-separated file with a header line into its table; columns bind by position.
    A line with too many or too few fields rejects the file like any other broken rule."""
    columns = [f.source for f in EXTRACTS[dict(LOAD_ORDER)[file.table]].fields]

    def lines() -> DataFrame:
        return read_delimited(wh.spark, file.path, columns, encoding=file.encoding).withColumnRenamed("line_no", "LINE_NO")

    # Every code page that the JVM knows may be read, not only the standard ones.
    with session_setting(wh.spark, "spark.sql.legacy.javaCharsets", "true"):
        try:
            return LOADERS[file.table](wh, lines)
        except Py4JJavaError as exc:  # how a failed task reaches Python
            if "MALFORMED_CSV_RECORD" in str(exc):
                raise LoadRejected(f"{file.path}: a line has too many or too few fields") from exc
            raise


def load_files(wh: Warehouse, files: Iterable[ExtractFile]) -> list[tuple[str, str, bool, int, int]]:
    """Load files in order; a rejected one does not stop the others. Returns (file_name,
    table_name, failed, rows_read, rows_after) per file."""
    outcome = []
    for file in files:
        try:
            rows, failed = load_file(wh, file), False
        except LoadRejected:
            rows, failed = 0, True
        outcome.append((file.name, file.table, failed, rows, wh.read(file.table).count()))
    return outcome
