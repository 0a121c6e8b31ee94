"""A small hand-worked ledger: eight account versions, two rates, eight snapshots
and five postings, with known turnover, balances and report. All rows are made
up for the tests. Account 6 deliberately uses the Latin letter A."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline import schemas as S

A, P = "А", "П"  # Cyrillic asset and liability letters
d = dt.date


def _number(prefix: str, code: str, rk: int) -> str:
    return f"{prefix}{code}{rk:012d}"


ACCOUNTS = [
    (d(2018, 1, 1), d(2018, 1, 31), 1, _number("30102", "643", 1), A, 1, "643"),
    (d(2018, 1, 1), d(2018, 1, 31), 2, _number("30102", "840", 2), A, 2, "840"),
    (d(2018, 1, 1), d(2018, 1, 31), 3, _number("30109", "643", 3), P, 1, "643"),
    (d(2018, 1, 1), d(2018, 1, 2), 4, _number("30111", "643", 4), P, 1, "643"),
    (d(2018, 1, 4), d(2018, 1, 31), 4, _number("30111", "643", 4), P, 1, "643"),
    (d(2018, 1, 2), d(2018, 1, 31), 5, _number("30102", "643", 5), A, 1, "643"),
    (d(2018, 1, 1), d(2018, 1, 31), 6, _number("30110", "643", 6), "A", 1, "643"),
    (d(2018, 1, 1), d(2018, 1, 31), 7, _number("99999", "643", 7), A, 1, "643"),
]

RATES = [
    (d(2017, 12, 31), d(2018, 1, 2), 2, D("60.1234"), "840"),
    (d(2018, 1, 3), d(2018, 2, 1), 2, D("58.5"), "840"),
]

SNAPSHOTS = [
    (d(2017, 12, 31), 1, 1, D("1000")),
    (d(2017, 12, 31), 2, 2, D("10")),
    (d(2017, 12, 31), 3, 1, D("500")),
    (d(2017, 12, 31), 4, 1, D("200")),
    (d(2017, 12, 31), 6, 1, D("70")),
    (d(2017, 12, 31), 7, 1, D("5")),
    (d(2018, 1, 1), 2, 2, D("999")),
    (d(2018, 1, 2), 2, 2, D("999")),
]

POSTINGS = [
    (d(2018, 1, 1), 4, 1, D("100"), D("100")),
    (d(2018, 1, 1), 1, 2, D("120.25"), D("2")),
    (d(2018, 1, 2), 2, 5, D("1"), D("60.12")),
    (d(2018, 1, 4), 4, 1, D("25"), D("25")),
    (d(2018, 1, 4), 4, 1, D("25"), D("25")),
]


def _ledger_row(ledger_account: int) -> tuple:
    row = [None] * len(S.MD_LEDGER_ACCOUNT_S.fields)
    names = [f.name for f in S.MD_LEDGER_ACCOUNT_S.fields]
    row[names.index("chapter")] = A
    row[names.index("ledger_account")] = ledger_account
    row[names.index("start_date")] = d(2017, 1, 1)
    return tuple(row)


LEDGER = [_ledger_row(n) for n in (30102, 30109, 30110, 30111)]


def frames(spark):
    return {
        "md_account_d": spark.createDataFrame(ACCOUNTS, S.MD_ACCOUNT_D),
        "md_exchange_rate_d": spark.createDataFrame(RATES, S.MD_EXCHANGE_RATE_D),
        "ft_balance_f": spark.createDataFrame(SNAPSHOTS, S.FT_BALANCE_F),
        "ft_posting_f": spark.createDataFrame(POSTINGS, S.FT_POSTING_F),
        "md_ledger_account_s": spark.createDataFrame(LEDGER, S.MD_LEDGER_ACCOUNT_S),
    }


def write_source(spark, folder: str) -> str:
    """Write the ledger as a delivered detail folder (one Parquet per table)."""
    for name, df in frames(spark).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
