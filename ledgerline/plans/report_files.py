"""The report as a file: sorted CSV export, keyed adjustment, and import into the
copy table by header name.

The report has one row per chapter, ledger account and type per period, so it
is written as a single CSV file; the rows that build it were aggregated on the
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import iso_date
from ledgerline.operators.report import adjust_first, with_position
from ledgerline.schemas import DM_F101_ROUND_F, REPORT_MEASURES
from ledgerline.warehouse import Warehouse

COPY = "dm_f101_round_f_v2"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the report in export order to one CSV file under ``path``; returns the
    rows with their 1-based position."""
    ranked = with_position(report)
    columns = [f.name for f in DM_F101_ROUND_F.fields]
    (
        ranked.repartition(1)
        .sortWithinPartitions("position")
        .select(*columns)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return ranked.select(*columns, "position")


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file, binding columns by header name in any order. Names are
    matched exactly; a missing column is NULL. An unknown column, a line with too many or
    too few fields and an unreadable date each reject the file."""
    read_options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("dateFormat", "lineSep")}
    reader = spark.read.options(**read_options)
    names = reader.csv(path).schema
    raw = reader.schema(names).options(mode="FAILFAST", columnPruning="false").csv(path)
    known = {f.name: f.dataType for f in DM_F101_ROUND_F.fields}
    unknown = [c for c in raw.columns if c not in known]
    if unknown:
        raise ValueError(f"report file has unknown columns: {unknown}")
    out = []
    for name, dtype in known.items():
        if name not in raw.columns:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif name in ("from_date", "to_date"):
            unreadable = F.raise_error(F.concat(F.lit(f"{name} is not a date: "), F.col(name)))
            parsed = F.coalesce(iso_date(F.col(name)), unreadable.cast("date"))
            out.append(F.when(F.col(name) != "", parsed).alias(name))
        elif name in REPORT_MEASURES:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.col(name).alias(name))
    return raw.select(*out)


def import_report(wh: Warehouse, path: str) -> int:
    """Create the copy table if missing, then replace its contents with the file."""
    if not wh.exists(COPY):
        wh.copy_from(COPY, wh.spark.createDataFrame([], DM_F101_ROUND_F))
    return wh.overwrite(COPY, read_report_csv(wh.spark, path))


def report_files_root(wh: Warehouse) -> str:
    return f"{wh.root}/files"


def round_trip(wh: Warehouse, report: DataFrame, delta: str = "1000") -> DataFrame:
    """Export the report, add ``delta`` to the first row's rouble opening balance in
    a second file, and load that file as the whole copy table."""
    files = report_files_root(wh)
    export_path = f"{files}/dm_f101_round_f_export.csv"
    change_path = f"{files}/dm_f101_round_f_change.csv"
    write_report_csv(report, export_path)
    exported = read_report_csv(wh.spark, export_path)
    write_report_csv(adjust_first(exported, "balance_in_rub", delta), change_path)
    import_report(wh, change_path)
    return wh.read(COPY)
