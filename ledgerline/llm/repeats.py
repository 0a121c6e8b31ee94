"""Removal of byte passages that already occur earlier in the corpus.

Every string of `length` bytes that also starts earlier is found by its place in suffix
order, across documents of any size, without one task ever seeing the whole corpus:

1. Neighbouring windows of `length` bytes are bundled by the short gram with the smallest hash
   inside them, their anchor. Equal windows have equal anchors, so they fall into bundles of
   the same anchor hash, wherever they occur, and no bundle holds a window twice.
2. Bundles meet by anchor. Of equal bundles only the first can hold first occurrences. An
   anchor that occurs once is unique text and drops out here, before any text has moved.
3. Bundles that share an anchor but differ may still share windows. Their bytes are fetched
   and their suffixes sorted. Equal suffixes stand in position order, so the previous smaller
   position in suffix order is the neighbour, and a neighbour equal for `length` bytes is an
   earlier match (the longest previous factor reaches `length`).

Each task drops its own copies before the shuffle, so a text that fills much of the corpus
sends one bundle per task. Anchors with very many different surroundings, such as the edge of
a widespread passage, are found on a sample first; their windows travel one by one under
their own hash, which spreads them. The sample only decides how windows travel, never whether
they match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.rolling import Prefixes, mix
from ledgerline.llm.storage import settle, shuffle_tasks

GRAM = 32
CHUNK_BYTES = 1 << 20
PLACE_BITS = 22  # a portion of texts is at most two chunks long
TASK_BUNDLES = 1_000_000
BUCKETS_PER_TASK = 2
SAMPLE_SHARE = 64
CROWDED = 500
BUNDLE = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i8")])
SPANS = "doc_id long, start long, count long"


def window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    low, reach = grams, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    return np.minimum(low[: len(grams) - width + 1], low[width - reach :]) if width > reach else low


def bundles(doc_ids: list[int], texts: list[bytes], offsets: list[int], length: int, crowded: np.ndarray) -> np.ndarray:
    """All windows of `length` bytes in the texts, bundled by anchor.

    offsets: where each text starts in its document. A bundle covers `count` windows from
    `start` on; its content hash tells whether two bundles are equal.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, BUNDLE)
    prefixes = Prefixes(data)
    grams = mix(prefixes.of_length(GRAM))
    # The low bits hold the position, so the first of equal grams wins and can be told.
    places = np.uint64((1 << PLACE_BITS) - 1)
    place = window_minima(grams & ~places | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & places
    anchors = grams[place]
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    ends = np.cumsum(sizes)
    inside = np.arange(len(anchors)) + length <= ends[owner]
    breaks = np.ones(len(anchors) + 1, bool)
    breaks[1:-1] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    if len(crowded):
        at = np.minimum(np.searchsorted(crowded, anchors), len(crowded) - 1)
        breaks[:-1] |= crowded[at] == anchors
        breaks[1:] |= crowded[at] == anchors
    edges = np.flatnonzero(breaks)
    start, count = edges[:-1], np.diff(edges)
    start, count = start[inside[start]], count[inside[start]]
    found = np.zeros(len(start), BUNDLE)
    found["content"] = mix(prefixes.of(start, start + count + length - 1))
    found["anchor"] = anchors[start]
    if len(crowded):
        alone = crowded[np.minimum(np.searchsorted(crowded, found["anchor"]), len(crowded) - 1)] == found["anchor"]
        found["anchor"][alone] = mix(found["content"][alone])
    found["doc"] = np.array(doc_ids, np.int64)[owner[start]]
    found["start"] = start - (ends - sizes)[owner[start]] + np.array(offsets, np.int64)[owner[start]]
    found["count"] = count
    return found


def slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[int], list[bytes], list[int]]]:
    """Texts in portions of about CHUNK_BYTES; long ones are cut so that no window is lost."""
    docs, texts, offsets, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            body = text.as_py() or b""
            for at in range(0, max(0, len(body) - length + 1), CHUNK_BYTES):
                docs.append(doc)
                texts.append(body[at : at + CHUNK_BYTES + length - 1])
                offsets.append(at)
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield docs, texts, offsets
                    docs, texts, offsets, size = [], [], [], 0
    if docs:
        yield docs, texts, offsets


def first_of_each(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bundles ordered by anchor, content and position, and whether each is the first of its content.

    A bundle that comes twice, from a repeated row, counts once.
    """
    found = found[np.lexsort((found["start"], found["doc"], found["content"], found["anchor"]))]
    found = found[np.concatenate(([True], found[1:] != found[:-1]))[: len(found)]]
    same = (found["anchor"][1:] == found["anchor"][:-1]) & (found["content"][1:] == found["content"][:-1])
    return found, np.concatenate(([True], ~same))[: len(found)]


def columns_of(found: np.ndarray) -> bytes:
    """Column after column, which compresses better than row after row."""
    return b"".join(np.ascontiguousarray(found[name]).tobytes() for name in BUNDLE.names)


def from_columns(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, "<u8").reshape(len(BUNDLE.names), -1)
    found = np.zeros(parts.shape[1], BUNDLE)
    for name, part in zip(BUNDLE.names, parts):
        found[name] = part.view(BUNDLE[name])
    return found


def crowded_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Anchors with very many different surroundings in a fixed sample of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in slices(batches, length):
            found = bundles(*portion, length, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["anchor"].view(np.int64)), pa.array(found["content"].view(np.int64))], ["anchor", "content"]
            )

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0).mapInArrow(run, "anchor long, content long")
    counts = sample.distinct().groupBy("anchor").count()
    # At most one anchor in CROWDED can pass, and only the most frequent thousand are needed.
    rows = counts.where(F.col("count") >= CROWDED).orderBy(F.desc("count"), "anchor").limit(1000).collect()
    return np.sort(np.array([r.anchor for r in rows], np.int64).view(np.uint64))


def shared_bundles(docs: DataFrame, length: int) -> DataFrame:
    """Spans of windows that repeat (bucket null) or that differ from others with their anchor.

    The latter carry a bucket in which all bundles of their anchor meet again.
    """
    crowded = crowded_anchors(docs, length)
    buckets = BUCKETS_PER_TASK * shuffle_tasks(docs.sparkSession)

    def pack(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        every, first = first_of_each(np.concatenate(found))
        repeated, kept = every[~first], every[first]
        # Position order within a bucket compresses best.
        kept = kept[np.lexsort((kept["start"], kept["doc"], kept["anchor"] % np.uint64(buckets)))]
        edges = np.searchsorted(kept["anchor"] % np.uint64(buckets), np.arange(buckets + 1))
        shares = np.linspace(0, len(repeated), buckets + 1).astype(int)
        for bucket in range(buckets):
            new, old = kept[edges[bucket] : edges[bucket + 1]], repeated[shares[bucket] : shares[bucket + 1]]
            if len(new) or len(old):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([columns_of(new)]), pa.array([columns_of(old)])],
                    ["bucket", "fresh", "repeated"],
                )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for portion in slices(batches, length):
            held.append(bundles(*portion, length, crowded))
            size += len(held[-1])
            if size >= TASK_BUNDLES:
                yield from pack(held)
                held, size = [], 0
        if held:
            yield from pack(held)

    def meet(table: pa.Table) -> pa.Table:
        every, first = first_of_each(np.concatenate([from_columns(b) for b in table.column("fresh").to_pylist()]))
        repeated = np.concatenate([every[~first], *(from_columns(b) for b in table.column("repeated").to_pylist())])
        kept = every[first]
        same = kept["anchor"][1:] == kept["anchor"][:-1]
        kept = kept[np.concatenate((same, [False]))[: len(kept)] | np.concatenate(([False], same))[: len(kept)]]
        both, settled = np.concatenate([repeated, kept]), np.arange(len(repeated) + len(kept)) < len(repeated)
        bucket = pa.array((both["anchor"] // np.uint64(buckets) % np.uint64(buckets)).astype(np.int32), mask=settled)
        return pa.table({"doc_id": both["doc"], "start": both["start"], "count": both["count"], "bucket": bucket})

    packed = docs.mapInArrow(bundle, "bucket int, fresh binary, repeated binary")
    return packed.groupBy("bucket").applyInArrow(meet, f"{SPANS}, bucket int")


def repeats_earlier(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes equal an earlier one for `length` bytes.

    `starts` come in position order. Suffixes are sorted eight bytes at a time; one that
    differs from all others leaves early. Sorting is stable, so equal suffixes keep their
    order and the neighbour before is the previous smaller position.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    repeated = np.zeros(len(starts), bool)
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        word = np.ascontiguousarray(words[starts[alive] + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, group))
        alive, group, word = alive[order], group[order], word[order]
        same = (group[1:] == group[:-1]) & (word[1:] == word[:-1])
        before = np.concatenate(([False], same))[: len(alive)]
        shared = before | np.concatenate((same, [False]))[: len(alive)]
        alive, group, before = alive[shared], np.cumsum(~before)[shared], before[shared]
    repeated[alive[before]] = True
    return repeated


def removed_runs(size: int, spans: np.ndarray, length: int) -> np.ndarray:
    """Maximal covered byte ranges (start, end) of (start, count) window spans."""
    if not len(spans):
        return np.zeros((0, 2), np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    start, end = spans[:, 0], np.maximum.accumulate(np.minimum(size, spans.sum(1) + length - 1))
    opens = np.concatenate(([True], start[1:] > end[:-1]))
    return np.stack([start[opens], end[np.append(np.flatnonzero(opens)[1:] - 1, len(end) - 1)]], 1)


def _spans(value: pa.ListScalar) -> np.ndarray:
    items = value.values
    return np.zeros((0, 2), np.int64) if items is None else np.stack([items.field(0).to_numpy(), items.field(1).to_numpy()], 1)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start. Overlapping
    matches count and all strings are judged on the input. Returns per document doc_id,
    n_bytes, spans (array of removed byte ranges, start and end) and kept (the remaining
    bytes). A null text is empty. Rows that repeat a doc_id count as one document: their
    copies do not remove each other. Rows without a doc_id come back whole and remove
    nothing. Other columns are ignored.
    """
    if length < GRAM + 1:
        raise ValueError(f"length must be over {GRAM} bytes")
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL")
    marks = settle(shared_bundles(named, length))
    # Both joins below read the same exchange, so the texts are shuffled once.
    text = named.repartition(shuffle_tasks(docs.sparkSession), "doc_id")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("spans")):
                body = body.as_py()
                for span in spans.as_py():
                    start, count = span["start"], span["count"]
                    part = body[start : start + count + length - 1]
                    if len(part) == count + length - 1:  # else it belongs to another row of this doc_id
                        rows.append((span["bucket"], doc, start, count, part))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "doc_id", "start", "count", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        table = table.filter(pa.array(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])))[: len(doc)]))
        count, parts = table.column("count").to_numpy(), table.column("bytes").to_pylist()
        first = np.cumsum([0, *map(len, parts[:-1])])
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hit = repeats_earlier(np.frombuffer(b"".join(parts), np.uint8), np.repeat(first, count) + within, length)
        row = np.repeat(np.arange(len(parts)), count)[hit]
        opens = np.concatenate(([True], (row[1:] != row[:-1]) | (np.diff(within[hit]) != 1)))[: len(row)]
        at = np.flatnonzero(opens)
        return pa.table({
            "doc_id": table.column("doc_id").to_numpy()[row[at]],
            "start": table.column("start").to_numpy()[row[at]] + within[hit][at],
            "count": np.diff(np.append(at, len(row))),
        })

    unsettled = marks.where("bucket IS NOT NULL").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "bucket")).alias("spans"))
    compared = (
        text.join(unsettled, "doc_id")
        .mapInArrow(fetch, "bucket int, doc_id long, start long, count long, bytes binary")
        .groupBy("bucket").applyInArrow(compare, SPANS)
    )
    found = (
        marks.where("bucket IS NULL").select("doc_id", "start", "count").unionByName(compared)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for body, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                body = body.as_py() or b""
                removed = removed_runs(len(body), _spans(spans), length)
                edges = [0, *removed.ravel().tolist(), len(body)]
                sizes.append(len(body))
                runs.append([{"start": a, "end": b} for a, b in removed.tolist()])
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            ranges = pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), ranges, pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    nameless = docs.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast("array<struct<start: long, count: long>>"))
    return text.join(found, "doc_id", "left").unionByName(nameless).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )

