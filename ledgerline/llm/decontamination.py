"""Benchmark test items that occur inside training documents.

Size-partitioned MinHash containment search: test items are grouped by the number of
their shingles, in powers of two. For each group the documents' shingles are cut into
blocks of the group's size, so an item lies within two neighbouring blocks, however long
the document is, and resembles that window well enough for MinHash to notice. Each of
`hashes` minima is a band of its own: with at least a fifth in common, a window is
overlooked about once in a million times. Every document found is then compared with the
item by exact containment of its shingles.

The items are the search's stated query set: they travel to the documents in parts of
bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rolling import mix, word_hashes

PART_ITEMS = 20_000
CHUNK_BYTES = 1 << 20
LINKS = "doc_id long, item_id long, item_shingles int, shared_shingles int"


class Group(NamedTuple):
    """Items of similar size: for each hash function, minima in order and the items they belong to."""

    size: int
    minima: np.ndarray
    items: np.ndarray


def shingles(text: bytes, words: int) -> set[bytes]:
    found = text.lower().split()
    return {b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` neighbouring words, in order."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at : at + len(total)]
    return mix(total)


def index_items(texts: list[bytes], words: int, multipliers: np.ndarray) -> list[Group]:
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in enumerate(texts):
        hashes = shingle_hashes(word_hashes(np.frombuffer(text, np.uint8))[1], words)
        if len(hashes):
            minima = (hashes * multipliers[:, None]).min(1)
            by_size.setdefault(1 << (len(hashes) - 1).bit_length(), []).append((item, minima))
    groups = []
    for size, members in sorted(by_size.items()):
        minima = np.stack([m for _, m in members], 1)
        order = np.argsort(minima, 1)
        groups.append(Group(size, np.take_along_axis(minima, order, 1), np.array([i for i, _ in members])[order]))
    return groups


def short_items(texts: list[bytes], words: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Items of fewer words than a shingle, by their number of words: sorted hashes and the items."""
    found: dict[int, list[tuple[int, int]]] = {}
    for item, text in enumerate(texts):
        hashed = word_hashes(np.frombuffer(text, np.uint8))[1]
        if 0 < len(hashed) < words:
            found.setdefault(len(hashed), []).append((int(shingle_hashes(hashed, len(hashed))[0]), item))
    return {size: (np.array([h for h, _ in sorted(known)], np.uint64), np.array([i for _, i in sorted(known)])) for size, known in found.items()}


def candidates(hashes: np.ndarray, lengths: np.ndarray, groups: list[Group], multipliers: np.ndarray) -> np.ndarray:
    """Distinct (document, item) pairs that share a minimum.

    `hashes` holds the shingles of several documents one after another, `lengths` how
    many each has.
    """
    owner = np.flatnonzero(lengths)
    first = np.cumsum(lengths) - lengths
    blocks = []
    for group in groups:
        count = -(-lengths[owner] // group.size)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts = np.repeat(first[owner], count) + within * group.size
        # Sizes are powers of two, so larger blocks are put together from the smaller ones before.
        blocks.append((starts, np.searchsorted(blocks[-1][0], starts) if blocks else starts, np.repeat(owner, count)))
    found = [np.zeros((0, 2), np.int64)]
    for number, multiplier in enumerate(multipliers if len(hashes) else []):
        values = hashes * multiplier
        for group, (_, merged, document) in zip(groups, blocks):
            values = np.minimum.reduceat(values, merged)
            window = values.copy()
            np.minimum(values[:-1], values[1:], out=window[:-1], where=document[1:] == document[:-1])
            known = group.minima[number]
            at = np.searchsorted(known, window)
            hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == window)
            at = at[hit]
            while len(hit):
                found.append(np.stack([document[hit], group.items[number][at]], 1))
                more = at + 1 < len(known)
                more[more] = known[at[more] + 1] == window[hit[more]]
                hit, at = hit[more], at[more] + 1
    return np.unique(np.concatenate(found), axis=0)


def leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8, hashes: int = 64) -> DataFrame:
    """Pairs of a document and a test item of whose shingles it holds at least `containment`.

    Returns doc_id, item_id, item_shingles and shared_shingles (distinct ones). A-Z count
    as a-z and ASCII white space separates words. An item shorter than one shingle is looked up
    as a whole. Null and empty texts match nothing. Repeated items and repeated rows each give their own
    pair. Other columns are ignored.
    """
    multipliers = np.random.default_rng(5).integers(1, 2**63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    parts = max(1, -(-items.count() // PART_ITEMS))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        here = _search(docs, [r.item_id for r in rows], [r.text.encode() for r in rows], words, containment, multipliers)
        found = here if found is None else found.unionByName(here)
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _search(docs, ids, texts, words, containment, multipliers) -> DataFrame:
    groups, short = index_items(texts, words, multipliers), short_items(texts, words)
    wanted = [shingles(t, words) for t in texts]

    def search(doc_ids: list, bodies: list[bytes]) -> pa.RecordBatch:
        data = np.frombuffer(b"\n".join(bodies), np.uint8)
        edges = np.cumsum([len(b) + 1 for b in bodies])
        starts, hashed = word_hashes(data)
        counts = np.diff(np.searchsorted(starts, edges), prepend=0)
        lengths = np.maximum(0, counts - words + 1)
        inner = np.arange(len(hashed)) - np.repeat(np.cumsum(counts) - counts, counts) < np.repeat(lengths, counts)
        # Shingles that would run into the next document are left out.
        every = shingle_hashes(hashed, words)
        rows, last, own = [], -1, set()
        for document, item in candidates(every[inner[: len(every)]], lengths, groups, multipliers).tolist():
            if document != last:
                last, own = document, shingles(bodies[document], words)
            shared = len(wanted[item] & own)
            if shared >= containment * len(wanted[item]):
                rows.append((doc_ids[document], ids[item], len(wanted[item]), shared))
        document_of = np.repeat(np.arange(len(bodies)), counts)
        for size, (known, items) in short.items():
            every = shingle_hashes(hashed, size)
            whole = document_of[: len(every)] == document_of[size - 1 :]
            first, end = np.searchsorted(known, every, "left"), np.searchsorted(known, every, "right")
            hits = np.flatnonzero(whole & (first < end)).tolist()
            pairs = {(int(document_of[at]), int(items[place])) for at in hits for place in range(first[at], end[at])}
            rows += [(doc_ids[d], ids[i], 1, 1) for d, i in sorted(pairs) if wanted[i] <= shingles(bodies[d], size)]
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "item_shingles", "shared_shingles"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, bodies, size = [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                doc_ids.append(doc)
                bodies.append(text.as_py() or b"")
                size += len(bodies[-1])
                if size >= CHUNK_BYTES:
                    yield search(doc_ids, bodies)
                    doc_ids, bodies, size = [], [], 0
            if bodies:
                yield search(doc_ids, bodies)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, LINKS)
