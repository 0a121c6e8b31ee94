"""Packing of tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a document goes where the squared counts of open sequences per
remaining gap become smallest, which keeps gaps of every size in stock. Longer pieces go
first, and a new sequence opens only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import token_ids

BLOCK_DOCUMENTS = 40_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(start, length, checksum) of a document's pieces; only the first may be short."""
    total = len(ids)
    edges = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
    return [(a, b - a, zlib.crc32(ids[a:b])) for a, b in zip(edges, edges[1:])]


def pieces(docs: DataFrame, tokenizer_dir: str, size: int, end_id: int) -> DataFrame:
    """Tokenise every document, add end_id, and cut what is longer than `size`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = [
                (doc, number, *piece)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for number, piece in enumerate(cut(np.append(token_ids(text.as_py() or "", tokenizer_dir), end), size))
            ]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; every sequence holds at most `size`."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock = np.zeros(size + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    opened, never = 0, np.iinfo(np.int64).max
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        # Moving a sequence from gap g to g - length changes the sum by 2 * (stock[g - length] - stock[g] + 1).
        cost = np.where(stock[length:] > 0, stock[: size + 1 - length] - stock[length:], never)
        left = int(cost.argmin())
        if cost[left] == never:
            number, left, opened = opened, size - length, opened + 1
        else:
            number = open_by_gap[left + length].pop()
            stock[left + length] -= 1
        sequence[at], offset[at] = number, size - left - length
        if left:
            open_by_gap[left].append(number)
            stock[left] += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_dir: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the end token alone. Repeated rows are packed as often as they
    occur; rows without a doc_id are packed too. Other columns are ignored. Documents are
    dealt into blocks of about BLOCK_DOCUMENTS that are packed independently, so the work
    spreads and each block wastes a few sequences at most.
    """
    blocks = max(1, round(docs.count() / BLOCK_DOCUMENTS))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = sum_of_squares(lengths, size)
        return table.select(["doc_id", "piece", "start", "length", "ids_crc32"]).append_column(
            "sequence_id", pa.array(sequence + (key[0].as_py() << 32))
        ).append_column("offset", pa.array(offset))

    dealt = pieces(docs, tokenizer_dir, size, end_id).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(run, f"{PIECES}, sequence_id long, offset long")
