"""Date parsing with declared formats, and reporting-period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_PATTERN = r"^[0-9]{2}([-.])[0-9]{2}\1[0-9]{4}$"


def blank_to_null(col: Column) -> Column:
    """NULL and the empty string both mean a blank field."""
    return F.when(col != F.lit(""), col)


def _checked(text: Column, shape_ok: Column, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` and keep the date only if the original has the
    right shape and the date prints back to the same text, so that an impossible
    day is NULL under any parser setting."""
    parsed = F.try_to_date(text, fmt)
    return F.when(shape_ok & (F.date_format(parsed, fmt) == text), parsed)


def iso_date(text: Column) -> Column:
    """yyyy-mm-dd text to a date; anything else (wrong shape, impossible day) is NULL."""
    return _checked(text, text.rlike(ISO_PATTERN), "yyyy-MM-dd")


def day_first_date(text: Column) -> Column:
    """dd-mm-yyyy or dd.mm.yyyy text (one separator throughout) to a date; anything
    else is NULL."""
    return _checked(F.translate(text, ".", "-"), text.rlike(DAY_FIRST_PATTERN), "dd-MM-yyyy")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that keeps the day number, or takes the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def report_period(run_date: str | dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(from, to, open) for a report run on run_date: the month before it, and its eve."""
    run_date = as_date(run_date)
    start = add_months(run_date, -1)
    return start, run_date - dt.timedelta(days=1), start - dt.timedelta(days=1)


def period_bound_columns(run_date: Column) -> list[Column]:
    """The same bounds as columns, for a column of run dates."""
    from_date = F.add_months(run_date, -1)
    return [
        from_date.alias("from_date"),
        F.date_sub(run_date, 1).alias("to_date"),
        F.date_sub(from_date, 1).alias("open_date"),
        F.date_sub(run_date, 1).alias("prev_day"),
        F.date_add(run_date, 1).alias("next_day"),
    ]


def days_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
