"""Quality verdicts: plain text rules and a likelihood ratio against trusted documents.

Words are hashed into buckets. How often each bucket occurs in the trusted documents and in
all documents of a language gives two multinomials; a document's score is its mean log ratio
per word. Text the trusted documents never contain, such as words with stray symbols, scores
far below zero, while ordinary text stays close to it. As each language is compared with
itself, it does not matter how common it is in the corpus or among the trusted documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settle
from ledgerline.llm.url_filter import BITS_PER_KEY, MAX_FILTER_BITS, bloom_filter, might_hold

BUCKETS = 8192
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = -0.1


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def buckets_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def position_mask(size: Column) -> Column:
    """Low bits that can number the words of a text."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(size + 1)).cast("int")) - 1


def window_hash(hashes: Column, at: Column) -> Column:
    return F.xxhash64(F.get(hashes, at), F.get(hashes, at + 1), F.get(hashes, at + 2))


def sorted_windows(hashes: Column, mask: Column) -> Column:
    """Hashes of all three-word windows with their position in the low bits, in order.

    Equal windows become neighbours, so finding them stays near-linear in the text's length.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: window_hash(hashes, i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
    return F.when(F.size(hashes) >= 3, F.sort_array(windows)).otherwise(F.array().cast("array<bigint>"))


def likely_repeats(windows: Column, mask: Column, hashes: Column) -> Column:
    """Full hash and position of the windows that equal a neighbour in their high bits, in order."""
    same = lambda a, b: a.bitwiseOR(mask).eqNullSafe(b.bitwiseOR(mask))
    pairs = F.filter(windows, lambda w, i: same(w, F.get(windows, i + 1)))
    found = F.filter(windows, lambda w, i: same(w, F.get(windows, i + 1)) | same(w, F.get(windows, i - 1)))
    at = lambda w: w.bitwiseAND(mask)
    full = F.transform(found, lambda w: F.struct(window_hash(hashes, at(w).cast("int")).alias("hash"), at(w).alias("at")))
    # Most texts repeat nothing, which the first look at the neighbours tells.
    return F.when(F.size(pairs) > 0, F.sort_array(full)).otherwise(F.array().cast("array<struct<hash:bigint,at:bigint>>"))


def repeated_starts(likely: Column) -> Column:
    """Positions of the likely repeats whose full hash equals a neighbour's, in order."""
    same = lambda w, other: w["hash"].eqNullSafe(other["hash"])
    found = F.filter(likely, lambda w, i: same(w, F.get(likely, i + 1)) | same(w, F.get(likely, i - 1)))
    return F.sort_array(F.transform(found, lambda w: w["at"]))


def union_size(starts: Column) -> Column:
    """Words covered by three-word windows at the given ascending positions."""
    steps = F.transform(starts, lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(3).cast("long"))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """lang and the log ratio of every bucket, in order, for languages with trusted documents.

    A bucket's trusted count is compared with the one expected if trusted documents were like
    all others of their language. One occurrence, that of the word to be judged, does not count.
    """
    def count(texts: DataFrame, name: str) -> DataFrame:
        return texts.select("lang", F.explode("buckets").alias("bucket")).groupBy("lang", "bucket").agg(F.count("*").alias(name))

    hashed = lambda rows: rows.select("doc_id", "lang", buckets_of(words_of(F.col("text"))).cast("array<smallint>").alias("buckets"))
    # Only documents that a filter of the trusted ids lets through are moved to be joined with them.
    ids = settle(trusted.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("key")).distinct())
    bits = min(MAX_FILTER_BITS, 64 * (1 + ids.count() * BITS_PER_KEY // 64))
    likely = might_hold(settle(bloom_filter(ids, bits, 0)).scalar(), F.col("doc_id"), bits, 0)
    good = hashed(docs.where(likely)).join(ids.withColumnRenamed("key", "doc_id"), "doc_id", "left_semi")
    both = count(hashed(docs), "raw").unionByName(count(good, "good"), allowMissingColumns=True)
    counts = both.groupBy("lang", "bucket").agg(F.sum("raw").alias("raw"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    table = counts.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("t"), (F.sum("good") / F.sum("raw")).alias("share")
    )
    # Settled before the gaps are filled, as the sorting would else be repeated for every bucket.
    table = settle(table.where("share > 0"))
    expected = lambda b: (b["raw"] - 1) * F.col("share")
    # The last term offsets that the logarithm of a varying count is too low on average.
    ratio = lambda b: F.log((b["good"] + 1) / (expected(b) + 1)) + expected(b) / (2 * (expected(b) + 1) * (expected(b) + 1))
    unused = lambda b, i: (b["bucket"] - F.coalesce(F.get("t", i - 1)["bucket"], F.lit(-1)) - 1).cast("int")
    ratios = F.flatten(F.transform("t", lambda b, i: F.concat(F.array_repeat(F.lit(0.0), unused(b, i)), F.array(ratio(b)))))
    return table.select("lang", ratios.alias("ratios"))


def judge_rows(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The columns of `judge_quality` and the whole input row as `row`."""
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    ratios = log_ratios(docs.select("doc_id", "text", lang.alias("lang")), trusted)
    docs = docs.select("doc_id", "text", lang.alias("lang"), F.struct(*docs.columns).alias("row"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: F.rlike(l, F.lit(r"[^ \t-\r]")))
    parts = docs.select(
        "row", "doc_id", "lang", words_of(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    hashed = parts.select(
        "row", "doc_id", "lang", "n_symbols", "n_dup_lines", F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    ).join(F.broadcast(ratios), "lang", "left")
    scored = hashed.withColumn("mask", position_mask(F.size("hashes"))).select(
        "row", "doc_id", "n_symbols", "n_dup_lines", "word_chars", F.size("hashes").cast("long").alias("n_words"), "mask", "hashes",
        sorted_windows(F.col("hashes"), F.col("mask")).alias("windows"),
        F.aggregate("hashes", F.lit(0.0), lambda s, h: s + F.get("ratios", F.pmod(h, F.lit(BUCKETS)).cast("int"))).alias("total"),
    )
    likely = scored.withColumn("likely", likely_repeats(F.col("windows"), F.col("mask"), F.col("hashes")))
    counted = likely.withColumn("starts", repeated_starts(F.col("likely"))).withColumn("n_repeat_words", union_size(F.col("starts")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    score = F.coalesce(F.try_divide("total", "n_words"), F.lit(0.0))
    return counted.select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", score.alias("score"),
        failed.alias("base_failed"), (~failed & (score >= MIN_SCORE)).alias("kept"),
    )


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Text measures and a verdict for every document; `trusted` names good ones by doc_id.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score,
    base_failed and kept. A null or empty text has no words and fails. In a language without
    trusted documents every score is 0 and only the rules decide. Without a column lang all
    documents count as one language. Repeated rows are judged each; other columns are ignored.
    """
    return judge_rows(docs, trusted).drop("row")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    # A filter would be pushed below the measures and spell them out again inside each other.
    passed = F.when(F.col("kept"), F.array("row"))
    return judge_rows(docs, trusted).select(F.explode(passed).alias("row")).select("row.*")
