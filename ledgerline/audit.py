"""Audit log: one row per load or mart run, on success and on failure."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from ledgerline.schemas import DATA_LOAD_LOG
from ledgerline.warehouse import Warehouse


def log_runs(wh: Warehouse, runs: Iterable[tuple[str, dt.datetime, dt.datetime, int, str | None]]) -> None:
    """Append one audit row per run: (file_name, start, end, row count, error message or None)."""
    rows = [
        (str(uuid.uuid4()), name, start.date(), start, end, (end - start).total_seconds(), int(count), error)
        for name, start, end, count, error in runs
    ]
    wh.append("data_load_log", wh.spark.createDataFrame(rows, DATA_LOAD_LOG).coalesce(1))


def run_logged(wh: Warehouse, file_name: str, job: Callable[[], int]) -> int:
    """Run ``job`` (which returns its row count) and append one audit row.

    A failure is logged with count 0 and its message, then raised again.
    Both instants are taken on the driver, since Spark's clock functions are
    fixed per query.
    """
    start = dt.datetime.now()
    try:
        count = job()
    except Exception as exc:
        log_runs(wh, [(file_name, start, dt.datetime.now(), 0, f"{type(exc).__name__}: {exc}")])
        raise
    log_runs(wh, [(file_name, start, dt.datetime.now(), count, None)])
    return count
