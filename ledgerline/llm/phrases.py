"""Phrases whose words occur together more often than apart, from exact counts.

Sequences of two and three words are counted in quotient filters. A word's number is a 64-bit
hash of language and word, checked to be unique, so a sequence packs into a few numbers. The
first of them is permuted by the others, which can be undone and spreads the sequences evenly.
Its top bits then tell the shard and the slot; the filter stores only the remaining bits and
a small counter per sequence. Every task sends sorted filters, and a shard's filters are merged
into exact totals, however common a word is.

A sequence cannot be more frequent than its parts. Before longer ones are counted, a bit table
of limited size rules out most of those with a rare part; it may let some pass, which only costs
time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.rolling import mix
from ledgerline.llm.storage import settle, shuffle_tasks

BREAK = b"\xff"  # no UTF-8 text contains it
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
STRETCH_BYTES, STRETCH_WORDS = 1 << 20, 1 << 19  # how much text a task numbers at once
CODE_BITS = 21  # three of a task's own word numbers fit into 64 bits
TASK_SEQUENCES = 8_000_000  # held by a task before it counts them
TASK_WORDS = 1_000_000  # distinct words held by a task
SHARD_WORDS = 2_000_000  # words of the corpus per shard
LEAST_BITS, MOST_BITS = 20, 28  # of the table of frequent parts: 128 KB to 32 MB
SEQUENCES = "a long, b long, c long, n long, place long"


# ------------------------------------------------------------------ inside tasks
def word_id(lang: str, word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\0" + word, seed) or 1


def stretches(batches: Iterator[pa.RecordBatch], overlap: int = 0) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of bounded stretches of text, with a BREAK between pieces. Stretches of
    one text repeat the last `overlap` words of the one before."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()

    def words(lang: str) -> Iterator[tuple[str, list[bytes]]]:
        text = BREAK.join(waiting.pop(lang)).lower().translate(PIECE_ENDS)
        found = text.replace(BREAK, b" " + BREAK + b" ").split()
        del sizes[lang]
        for at in range(0, len(found), STRETCH_WORDS):
            yield lang, found[at : at + STRETCH_WORDS + overlap]

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            waiting[lang].append(text.as_py() or b"")
            sizes[lang] += len(waiting[lang][-1]) + 1
            if sizes[lang] >= STRETCH_BYTES:
                yield from words(lang)
    for lang in list(waiting):
        yield from words(lang)


def spread(a: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
    """What the other words of a sequence add to its first number."""
    total = np.zeros(len(a), np.uint64)
    for ids in reversed(rest):
        total = mix(ids + total)
    return total


def write_filter(keys: np.ndarray, rest: list[np.ndarray], counts: np.ndarray, shard_bits: int) -> bytes:
    """A shard's sorted keys with their counts. The shard's own bits are not stored, and those of
    the slot only as the number of keys in each."""
    slot_bytes = 0 if len(keys) < 1 << 10 else 1 if len(keys) < 1 << 18 else 2
    digits = (keys << np.uint64(shard_bits)).astype(">u8").view(np.uint8).reshape(-1, 8)
    slots = digits[:, :slot_bytes].astype(np.int64) @ (256 ** np.arange(slot_bytes)[::-1])
    large = counts[counts > 254]
    parts = [
        np.array([len(keys), slot_bytes, len(large)], "<u4"), np.bincount(slots, minlength=256**slot_bytes).astype("<u4"),
        np.ascontiguousarray(digits[:, slot_bytes : 8 - shard_bits // 8]), *[r.astype("<u8") for r in rest],
        np.minimum(counts, 255).astype(np.uint8), large.astype("<u8"),
    ]
    return b"".join(part.tobytes() for part in parts)


def read_filter(data: bytes, words: int, shard: int, shard_bits: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """keys, rest and counts as they were written."""
    size, slot_bytes, n_large = np.frombuffer(data, "<u4", 3).tolist()
    at = 12

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, n, at)
        at += part.nbytes
        return part

    slots = np.repeat(np.arange(256**slot_bytes), take("<u4", 256**slot_bytes))
    digits = np.zeros((size, 8), np.uint8)
    for place in range(slot_bytes):
        digits[:, place] = slots >> 8 * (slot_bytes - 1 - place)
    kept = 8 - shard_bits // 8 - slot_bytes
    digits[:, slot_bytes : slot_bytes + kept] = take("u1", size * kept).reshape(size, kept)
    keys = digits.view(">u8").ravel().astype(np.uint64) >> np.uint64(shard_bits)
    if shard_bits:
        keys |= np.uint64(shard << (64 - shard_bits))
    rest = [take("<u8", size) for _ in range(words - 1)]
    counts = take("u1", size).astype(np.int64)
    counts[counts == 255] = take("<u8", n_large)
    return keys, rest, counts


def merge(filters: list[tuple[np.ndarray, list[np.ndarray], np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The sorted filters of a shard as one, equal sequences added up."""
    keys, counts = (np.concatenate([f[i] for f in filters]) for i in (0, 2))
    rest = [np.concatenate(columns) for columns in zip(*[f[1] for f in filters])]
    order = np.argsort(keys, kind="stable")  # fast on sorted runs
    differs = lambda column: column[order][1:] != column[order][:-1]
    same_key = ~differs(keys)
    if any((same_key & differs(r)).any() for r in rest):  # different sequences with one key
        order = np.lexsort([*rest, keys])
    new = np.concatenate([[True], np.logical_or.reduce([differs(column) for column in (keys, *rest)])])
    starts = np.flatnonzero(new)
    return keys[order][starts], [r[order][starts] for r in rest], np.add.reduceat(counts[order], starts)


class Codes(dict):
    """A task's own small numbers of a language's words; 0 for breaks and words that are too rare."""

    def __init__(self, lang: str, seed: int, frequent: "BitTable"):
        super().__init__({BREAK: 0})
        self.lang, self.seed, self.frequent, self.ids = lang, seed, frequent, [0]

    def __missing__(self, word: bytes) -> int:
        number = word_id(self.lang, word, self.seed)
        self[word] = code = len(self.ids) if self.frequent.holds(np.uint64(number)) else 0
        if code:
            self.ids.append(number)
        return code


class BitTable:
    """Whether a key may be among those the table was made of."""

    def __init__(self, data: np.ndarray, bits: int):
        self.data, self.shift = data, np.uint64(64 - bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places = keys >> self.shift
        return (self.data[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


# ------------------------------------------------------------------ Spark jobs
def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """id, lang, word and n of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = defaultdict(Counter)

        def found() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                del counts[BREAK]
                words = list(counts)
                ids = np.array([word_id(lang, w, seed) for w in words], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())],
                    ["id", "lang", "word", "n"],
                )
            seen.clear()

        for lang, words in stretches(batches):
            seen[lang].update(words)
            if sum(map(len, seen.values())) > TASK_WORDS:
                yield from found()
        yield from found()

    return texts.mapInArrow(run, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def numbered_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """All words with unique numbers, and the seed that gives these numbers."""
    for seed in count():
        words = settle(count_words(texts, seed))
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed


def bit_table(keys: DataFrame) -> BitTable:
    """A table of the column `place`, built by Spark and fetched in blocks of bits."""
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * keys.count()).bit_length()))
    spot = F.shiftrightunsigned("place", 64 - bits) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(spot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    data = np.zeros((1 << bits) // 8, np.uint8)
    for row in blocks.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        data[(row.block - 1) * len(part) :][: len(part)] = part
    return BitTable(data, bits)


def count_sequences(texts: DataFrame, length: int, seed: int, words: DataFrame, parts: DataFrame | None, least: int, shard_bits: int) -> DataFrame:
    """Sequences of `length` words that occur at least `least` times (see SEQUENCES).

    `words` and `parts` hold, as `place`, the frequent words and the frequent sequences that are
    one word shorter.
    """
    context = texts.sparkSession.sparkContext
    tables = context.broadcast((bit_table(words), bit_table(parts) if parts is not None else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequent_parts = tables.value
        codes: dict[str, Codes] = {}
        packed: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def filters() -> Iterator[pa.RecordBatch]:
            found = []
            for lang, arrays in packed.items():
                sequences, counts = np.unique(np.concatenate(arrays), return_counts=True)
                ids, mask = np.array(codes[lang].ids, np.uint64), (1 << CODE_BITS) - 1
                first, *rest = [ids[(sequences >> CODE_BITS * (length - 1 - n)) & mask] for n in range(length)]
                found.append((first + spread(first, rest), rest, counts))
            keys, counts = (np.concatenate([f[i] for f in found]) for i in (0, 2))
            order = np.argsort(keys)
            keys, counts, rest = keys[order], counts[order], [np.concatenate(c)[order] for c in zip(*[f[1] for f in found])]
            edges = np.searchsorted(keys, np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits)) if shard_bits else []
            for shard, (start, end) in enumerate(zip([0, *edges], [*edges, len(keys)])):
                if start < end:
                    data = write_filter(keys[start:end], [r[start:end] for r in rest], counts[start:end], shard_bits)
                    yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([data], pa.binary())], ["shard", "filter"])
            packed.clear()
            codes.clear()

        for lang, stretch in stretches(batches, length - 1):
            if held and (held > TASK_SEQUENCES or lang in codes and len(codes[lang].ids) + len(stretch) >= 1 << CODE_BITS):
                yield from filters()
                held = 0
            own = codes.setdefault(lang, Codes(lang, seed, known))
            numbers = np.fromiter(map(own.__getitem__, stretch), np.int64, len(stretch))
            starts = max(0, len(numbers) - length + 1)
            windows = [numbers[n : n + starts] for n in range(length)]
            whole = np.logical_and.reduce([w > 0 for w in windows])
            if frequent_parts is not None:
                ids = np.array(own.ids, np.uint64)[numbers]
                steps = [ids[n : len(ids) - length + 2 + n] for n in range(length - 1)]
                likely = frequent_parts.holds(steps[0] + spread(steps[0], steps[1:]))
                whole &= likely[:-1] & likely[1:]
            sequences = np.zeros(int(whole.sum()), np.int64)
            for window in windows:
                sequences = sequences << CODE_BITS | window[whole]
            if len(sequences):
                packed[lang].append(sequences)
                held += len(sequences)
        if held:
            yield from filters()

    def total(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, rest, counts = merge([read_filter(data.as_py(), length, shard, shard_bits) for data in table.column("filter")])
        kept = counts >= least
        keys, rest = keys[kept], [r[kept] for r in rest]
        ids = [(keys - spread(keys, rest)).view(np.int64), *[r.view(np.int64) for r in rest]]
        columns = [pa.array(i) for i in ids] + [pa.nulls(len(keys), pa.int64())] * (3 - length)
        return pa.table([*columns, pa.array(counts[kept]), pa.array(keys.view(np.int64))], ["a", "b", "c", "n", "place"])

    return texts.mapInArrow(run, "shard long, filter binary").groupBy("shard").applyInArrow(total, SEQUENCES)


def score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both**2 / (left * right)), exact for counts of up to 15 digits."""
    whole = lambda c: c.cast("decimal(15,0)")
    above = whole(both) * whole(both) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", above, whole(left) * whole(right))


def phrases(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two or three words of each language.

    Columns: lang, rank, phrase, a (occurrences), l and r (occurrences of its two parts), n (words
    of the language) and score, floor(1000000 * a * a / (l * r)), at the weaker cut of a phrase.
    A phrase occurs `least` times or more. It is dropped if a longer one around it has
    `absorbed_percent` of its occurrences. Order: score, then a, both descending, then phrase.

    A-Z count as a-z. Phrases do not cross `.,;:!?`, line ends or documents. A null text is
    empty, a null or missing lang is `und`. Repeated rows count each time; other columns are ignored.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")) if "lang" in docs.columns else F.lit("und")
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))
    words, seed = numbered_words(texts)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    size = totals.agg(F.sum("total")).first()[0] or 0
    shard_bits = (max(shuffle_tasks(docs.sparkSession), size // SHARD_WORDS) - 1).bit_length()
    frequent = words.where(F.col("n") >= least)
    places = frequent.select(F.col("id").alias("place"))

    found = settle(count_sequences(texts, 2, seed, places, None, least, shard_bits))
    first = frequent.select(F.col("id").alias("a"), "lang", F.col("word").alias("first"), F.col("n").alias("l"))
    second = frequent.select(F.col("id").alias("b"), F.col("word").alias("last"), F.col("n").alias("r"))
    pairs = settle(found.join(first, "a").join(second, "b").select(
        "a", "b", "lang", "n", F.concat_ws(" ", "first", "last").alias("phrase"), "last", "l", "r"
    ))
    triples = settle(count_sequences(texts, 3, seed, places, found.select("place"), least, shard_bits)).drop("place")

    around = triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longer = around.groupBy("a", "b").agg(F.max("n").alias("longer"))
    kept = pairs.join(longer, ["a", "b"], "left").where(100 * F.coalesce("longer", F.lit(0)) < absorbed_percent * F.col("n"))
    short = kept.select("lang", "phrase", F.col("n").alias("a"), "l", "r", score(F.col("n"), F.col("l"), F.col("r")).alias("score"))

    start = pairs.select("a", "b", "lang", F.col("phrase").alias("start"), F.col("n").alias("ab"), F.col("l").alias("one"))
    end = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), "last", F.col("n").alias("bc"), F.col("r").alias("three"))
    cuts = triples.join(start, ["a", "b"]).join(end, ["b", "c"]).select(
        "lang", F.concat_ws(" ", "start", "last").alias("phrase"), F.col("n").alias("a"), F.array_sort(F.array(
            F.struct(score(F.col("n"), F.col("one"), F.col("bc")).alias("score"), F.lit(1).alias("k"), F.col("one").alias("l"), F.col("bc").alias("r")),
            F.struct(score(F.col("n"), F.col("ab"), F.col("three")).alias("score"), F.lit(2).alias("k"), F.col("ab").alias("l"), F.col("three").alias("r")),
        ))[0].alias("cut"),
    )
    long = cuts.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = short.unionByName(long).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
