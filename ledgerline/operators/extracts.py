"""Raw extracts to typed detail rows: field rules, typed parsing and key merges.

An extract is a DataFrame of text columns named as in the file header plus
``LINE_NO``, the line of the row in its file. Each load declares, per column,
the target column, how the text is read and whether it is required. A field
breaks at most one rule, the first of: required, date, number, length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import blank_to_null, day_first_date, iso_date
from ledgerline.functions.text import cut


@dataclass(frozen=True)
class Field:
    source: str
    target: str
    kind: str  # iso_date, day_first_date, lenient_date, long, int, decimal, text, cut
    required: bool = False
    width: int | None = None
    precision: int = 23
    scale: int = 8
    width_rejects: bool = True


@dataclass(frozen=True)
class ExtractSpec:
    extract: str
    table: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()


def _f(source, kind, required=False, width=None, precision=23, width_rejects=True):
    return Field(source, source.lower(), kind, required, width, precision, width_rejects=width_rejects)


EXTRACTS = {
    s.extract: s
    for s in (
        ExtractSpec("posting_extract", "ft_posting_f", (
            _f("OPER_DATE", "day_first_date", True),
            _f("CREDIT_ACCOUNT_RK", "long", True),
            _f("DEBET_ACCOUNT_RK", "long", True),
            _f("CREDIT_AMOUNT", "decimal"),
            _f("DEBET_AMOUNT", "decimal"),
        )),
        ExtractSpec("balance_extract", "ft_balance_f", (
            _f("ON_DATE", "iso_date", True),
            _f("ACCOUNT_RK", "long", True),
            _f("CURRENCY_RK", "long"),
            _f("BALANCE_OUT", "decimal"),
        ), ("on_date", "account_rk")),
        ExtractSpec("account_extract", "md_account_d", (
            _f("DATA_ACTUAL_DATE", "iso_date", True),
            _f("DATA_ACTUAL_END_DATE", "iso_date", True),
            _f("ACCOUNT_RK", "long", True),
            _f("ACCOUNT_NUMBER", "text", True, 20),
            _f("CHAR_TYPE", "text", True, 1),
            _f("CURRENCY_RK", "long", True),
            _f("CURRENCY_CODE", "text", True, 3),
        ), ("data_actual_date", "account_rk")),
        ExtractSpec("rate_extract", "md_exchange_rate_d", (
            _f("DATA_ACTUAL_DATE", "iso_date", True),
            _f("DATA_ACTUAL_END_DATE", "lenient_date"),
            _f("CURRENCY_RK", "long", True),
            _f("REDUCED_COURCE", "decimal", precision=14),
            _f("CODE_ISO_NUM", "text", width=3),
        ), ("data_actual_date", "currency_rk")),
        ExtractSpec("currency_extract", "md_currency_d", (
            _f("CURRENCY_RK", "long", True),
            _f("DATA_ACTUAL_DATE", "iso_date", True),
            _f("DATA_ACTUAL_END_DATE", "lenient_date"),
            _f("CURRENCY_CODE", "cut", width=3),
            _f("CODE_ISO_CHAR", "cut", width=2),
        ), ("currency_rk", "data_actual_date")),
        # Longer chart texts are listed as violations but accepted: the stored chart
        # already holds chapter names longer than the declared width.
        ExtractSpec("ledger_extract", "md_ledger_account_s", (
            _f("CHAPTER", "text", width=1, width_rejects=False),
            _f("CHAPTER_NAME", "text", width=16, width_rejects=False),
            _f("SECTION_NUMBER", "int"),
            _f("SECTION_NAME", "text", width=22, width_rejects=False),
            _f("SUBSECTION_NAME", "text", width=21, width_rejects=False),
            _f("LEDGER1_ACCOUNT", "int"),
            _f("LEDGER1_ACCOUNT_NAME", "text", width=47, width_rejects=False),
            _f("LEDGER_ACCOUNT", "int", True),
            _f("LEDGER_ACCOUNT_NAME", "text", width=153, width_rejects=False),
            _f("CHARACTERISTIC", "text", width=1, width_rejects=False),
            _f("START_DATE", "iso_date", True),
            _f("END_DATE", "lenient_date"),
        ), ("ledger_account", "start_date")),
    )
}

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _text(f: Field) -> Column:
    return blank_to_null(F.col(f.source).cast("string"))


def _decimal_ok(text: Column, precision: int, scale: int) -> Column:
    int_part = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9]+)", 1), "^0+", "")
    frac = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
    return text.rlike(DECIMAL_PATTERN) & (F.length(frac) <= scale) & (F.length(int_part) <= precision - scale)


def field_value(f: Field) -> Column:
    """The typed value of a field; NULL when blank or unreadable."""
    text = _text(f)
    if f.kind == "iso_date" or f.kind == "lenient_date":
        return iso_date(text)
    if f.kind == "day_first_date":
        return day_first_date(text)
    if f.kind == "long":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(T.LongType()))
    if f.kind == "int":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(T.IntegerType()))
    if f.kind == "decimal":
        return F.when(_decimal_ok(text, f.precision, f.scale), text.try_cast(T.DecimalType(f.precision, f.scale)))
    if f.kind == "cut":
        return cut(text, f.width)
    return text


def field_rule(f: Field) -> Column:
    """The first rule the field breaks (required, date, number, length), or NULL."""
    text = _text(f)
    value = field_value(f)
    rules = F.when(F.lit(f.required) & text.isNull(), F.lit("required"))
    if f.kind in ("iso_date", "day_first_date"):
        rules = rules.when(text.isNotNull() & value.isNull(), F.lit("date"))
    elif f.kind in ("long", "int", "decimal"):
        rules = rules.when(text.isNotNull() & value.isNull(), F.lit("number"))
    elif f.kind == "text" and f.width is not None:
        rules = rules.when(F.length(text) > f.width, F.lit("length"))
    return rules


def violations(extract: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row per (LINE_NO, column) breaking a rule: extract, line_no, column_name, rule."""
    cells = F.array(*[
        F.struct(F.lit(f.source).alias("column_name"), field_rule(f).alias("rule")) for f in spec.fields
    ])
    return extract.select(F.col("LINE_NO").alias("line_no"), F.inline(cells)).where(F.col("rule").isNotNull()).select(
        F.lit(spec.extract).alias("extract"), "line_no", "column_name", "rule"
    )


def typed(extract: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Typed rows with LINE_NO kept as ``line_no``."""
    return extract.select(F.col("LINE_NO").alias("line_no"), *[field_value(f).alias(f.target) for f in spec.fields])


class LoadRejected(ValueError):
    """An extract broke a rule of its load; nothing was written."""


def check(extract: DataFrame, spec: ExtractSpec) -> int:
    """Count the extract's lines and its broken fields in one pass; raise on any."""
    broken = F.lit(0)
    for f in spec.fields:
        rule = field_rule(f)
        broken = broken + F.count_if(rule.isNotNull() if f.width_rejects else rule != "length")
    row = extract.agg(F.count(F.lit(1)).alias("lines"), broken.alias("broken")).first()
    if row["broken"]:
        raise LoadRejected(f"{spec.extract}: {row['broken']} broken field(s); extract_violations lists them")
    return int(row["lines"])


def merge_last_wins(target: DataFrame, batch: DataFrame, key: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Upsert: keys in ``batch`` take every column from their highest ``line_no``;
    other target rows stay. Aggregated with ``max_by`` so that partial aggregation
    absorbs keys repeated many times."""
    rows = target.select(*columns, F.lit(-1).cast("long").alias("_order")).unionByName(
        batch.select(*columns, F.col("line_no").cast("long").alias("_order"))
    )
    value_cols = [c for c in columns if c not in key]
    merged = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("_order")).alias("_v"))
    return merged.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]).select(*columns)


LEDGER_UPDATED = (
    "chapter", "chapter_name", "section_number", "section_name", "subsection_name",
    "ledger1_account_name", "ledger_account_name", "characteristic", "end_date",
)


def merge_ledger(target: DataFrame, batch: DataFrame, columns: list[str], file_columns: list[str]) -> DataFrame:
    """Partial upsert of the chart of accounts: new keys get the file's columns,
    existing keys take nine updated columns from the highest line, and keep their
    first-order account and every column no file carries."""
    key = ("ledger_account", "start_date")
    others = [c for c in columns if c not in key]
    t = target.select(*key, F.struct(*others).alias("_t"), F.lit(None).cast("long").alias("_order"),
                      F.lit(None).alias("_b"))
    batch_cols = [c for c in file_columns if c not in key]
    b = batch.select(*key, F.lit(None).alias("_t"), F.col("line_no").cast("long").alias("_order"),
                     F.struct(*batch_cols).alias("_b"))
    t = t.withColumn("_b", F.lit(None).cast(b.schema["_b"].dataType))
    b = b.withColumn("_t", F.lit(None).cast(t.schema["_t"].dataType))
    merged = t.unionByName(b).groupBy(*key).agg(
        F.first("_t", ignorenulls=True).alias("_t"),
        F.max_by("_b", "_order").alias("_b"),
    )
    out = []
    for c in others:
        from_target = F.col(f"_t.{c}")
        if c in batch_cols:
            from_batch = F.col(f"_b.{c}")
            if c in LEDGER_UPDATED:
                value = F.when(F.col("_b").isNotNull(), from_batch).otherwise(from_target)
            else:
                value = F.when(F.col("_t").isNotNull(), from_target).otherwise(from_batch)
        else:
            value = from_target
        out.append(value.alias(c))
    return merged.select(*key, *out).select(*columns)
