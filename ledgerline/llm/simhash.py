"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Two fingerprints at most `radius` bits apart always share a value that lies
within `ceil(radius / 2)` and `floor(radius / 2)` bits of them, so each
fingerprint emits every variant within half the radius and equal variants meet
(meet in the middle). Whatever shares a variant is linked, which makes a star
around the smallest member enough: a group never expands into all its pairs.

Variants are not shuffled one by one. The high bits of a variant name its block;
a fingerprint travels once to each block that some of its variants fall into, and
the block's task spells those variants out. Blocks that receive many fingerprints
are split further by a parity code of the whole variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settle
from ledgerline.operators.groups import components

BLOCK_WORDS = 1 << 20
BLOCK_FINGERPRINTS = 2_000
SPLIT_FINGERPRINTS = 8_000
MAX_PREFIX_BITS = 24
MAX_SPLIT_BITS = 8


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over XXH64 (seed 42) of the text's word shingles, repeats included.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A text
    shorter than a shingle counts as one; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, BLOCK_WORDS):
        part = words[at : min(at + BLOCK_WORDS, shingles) + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = min(shingle, len(part)) - 1
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(joined[a:b], 42)
                for a, b in zip(starts[: len(part) - last].tolist(), ends[last:].tolist())
            ],
            "<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def flips(bits: int, most: int) -> list[int]:
    """Every pattern of at most `most` ones among the low `bits` bits."""
    return [sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)]


def parity_code(values: np.ndarray, bits: int) -> np.ndarray:
    """A linear code: the code of a ^ b is the code of a ^ the code of b."""
    code = values.copy()
    for shift in (32, 16, 8):
        code ^= code >> np.uint64(shift)
    return code & np.uint64((1 << bits) - 1)


def block_links(fps: np.ndarray, prefix: int, prefix_bits: int, part: int, part_bits: int, reach: int) -> np.ndarray:
    """Links (fingerprint, smallest fingerprint that shares a variant) within one block.

    Only variants whose high bits are `prefix` and whose parity code is `part` belong
    to the block.
    """
    low = 64 - prefix_bits
    away = np.bitwise_count((fps >> np.uint64(low)) ^ np.uint64(prefix)) if prefix_bits else np.zeros(len(fps), np.uint8)
    based = (fps & np.uint64((1 << low) - 1)) | np.uint64(prefix << low)
    codes = parity_code(based, part_bits)
    variants, owners = [], []
    for distance in range(reach + 1):
        patterns = np.array(flips(low, reach - distance), np.uint64)
        pattern_codes = parity_code(patterns, part_bits)
        for code in range(1 << part_bits):
            who = np.flatnonzero((away == distance) & (codes == code))
            fit = patterns[pattern_codes == part ^ code]
            variants.append((based[who][:, None] ^ fit).ravel())
            owners.append(np.repeat(who, len(fit)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.lexsort((owner, variant)) if len(fps) else np.zeros(0, np.int64)
    variant, owner = variant[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))[: len(variant)]
    centre = np.repeat(owner[first], np.diff(np.append(first, len(variant))))
    linked = np.unique(np.stack([owner, centre], 1)[owner != centre], axis=0)
    root = np.arange(len(fps))
    while len(linked):
        before = root.copy()
        a, b = root[linked[:, 0]], root[linked[:, 1]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = root[root]
        if (before == root).all():
            break
    moved = np.flatnonzero(root != np.arange(len(fps)))
    return np.stack([fps[moved], fps[root[moved]]], 1)


def links(fps: DataFrame, radius: int = 4) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within `radius` bits.

    `fps` holds distinct longs in a column `fp`. A pair may be farther apart than the
    radius, but then a chain of close fingerprints joins it.
    """
    if radius % 2:
        raise ValueError("the radius must be even: both sides emit variants within half of it")
    reach, count = radius // 2, fps.count()
    bits = min(MAX_PREFIX_BITS, max(0, (count // BLOCK_FINGERPRINTS).bit_length()))
    high = F.shiftrightunsigned("fp", 64 - bits) if bits else F.lit(0).cast("long")
    crowded = (
        fps.groupBy(high.alias("block")).count().where(F.col("count") > SPLIT_FINGERPRINTS)
        .select("block", F.least(F.lit(MAX_SPLIT_BITS), F.ceil(F.log2(F.col("count") / SPLIT_FINGERPRINTS))).cast("int").alias("split"))
    )
    sent = (
        fps.select("fp", F.explode(F.array(*[F.lit(p).cast("long") for p in flips(bits, reach)])).alias("flip"))
        .select("fp", high.bitwiseXOR(F.col("flip")).alias("block"))
        .join(crowded, "block", "left")
        .withColumn("split", F.coalesce("split", F.lit(0)))
        .select("fp", "block", "split", F.explode(F.expr("sequence(0, shiftleft(1, split) - 1)")).alias("part"))
    )

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block, split, part = (k.as_py() for k in key)
        values = np.unique(table.column("fp").to_numpy().view(np.uint64))
        found = block_links(values, block, bits, part, split, reach).view(np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return sent.groupBy("block", "split", "part").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint and its group of near-duplicates.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links within `radius` bits can reach, the document itself included.
    Null and empty texts share fingerprint 0 and are linked like any other; repeated
    rows are repeated in the result; rows without a doc_id keep a null one and take no
    part in naming a group. Other columns are ignored.
    """
    prints = settle(fingerprints(docs, shingle))
    distinct = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    pairs = links(distinct.select("fp"), radius)
    groups = components(pairs)
    named = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(names, "component").select("fp", "component_id")
    return prints.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays. All columns are kept, and so are rows without a doc_id.
    """
    others = near_duplicates(docs, shingle, radius).where("doc_id > component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(others, "doc_id", "left_anti").select(docs.columns)
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
