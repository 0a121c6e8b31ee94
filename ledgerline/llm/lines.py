"""Removal of lines that an earlier line repeats exactly or but for one word.

Deletion neighbourhood: a line and its near copies become equal once the differing word is
left out. A variant is a line with one place marked, either a word left out or a gap between
two words; its key is the hash of the words before and after the place. All lines that share
a key differ in that place only, so each is compared with the earliest of them alone.

Only lines that can have a partner spell out their variants: with one word changed, the first
or the last half of the words is still intact, so a line whose halves occur nowhere else is
left alone. This loses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality import words_of
from ledgerline.llm.storage import settle, shuffle_tasks

MIN_WORDS = 6


def half_keys(words: Column, size: Column) -> list[Column]:
    """Hashes of the first and last half, as cut for a partner of equal or smaller length."""
    keys = []
    for half in (F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")):
        keys.append(F.xxhash64(F.slice(words, 1, half), half, F.lit("first")))
        keys.append(F.xxhash64(F.slice(words, size - half + 1, half), half, F.lit("last")))
    return keys


def running_hashes(words: Column) -> Column:
    """Hash of no word, of the first word, of the first two, and so on."""
    return F.aggregate(
        words, F.array(F.lit(0).cast("long")), lambda found, word: F.array_append(found, F.xxhash64(F.element_at(found, F.lit(-1)), word))
    )


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one word was changed, added or left out between two word lists."""
    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame, text: DataFrame) -> DataFrame:
    """doc_id and line (from 0) of every line that an earlier one makes redundant."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "body"))
    words = split.select("doc_id", "line", words_of(F.col("body")).alias("words")).where(F.size("words") > 0)
    size = F.size("words")
    halves = {f"half{n}": F.when(size >= MIN_WORDS, key) for n, key in enumerate(half_keys(F.col("words"), size))}
    place = F.struct("doc_id", "line").alias("place")
    hashed = words.select(
        place, F.xxhash64("words").alias("hash"), F.hash("words").alias("check"), *[k.alias(n) for n, k in halves.items()]
    )
    hashed = settle(hashed)
    firsts = settle(hashed.groupBy("hash", "check").agg(F.min("place").alias("place"), *[F.min(n).alias(n) for n in halves]))
    same = hashed.join(firsts.select("hash", "check", F.col("place").alias("first")), ["hash", "check"])
    copies = same.where("place.doc_id > first.doc_id OR (place.doc_id = first.doc_id AND place.line > first.line)").select("place")

    sided = [F.struct(F.col(n).alias("key"), F.lit(at % 2 == 0).alias("is_first")) for at, n in enumerate(halves)]
    keys = firsts.where("half0 IS NOT NULL").select("place", F.explode(F.array_distinct(F.array(*sided))).alias("k")).select("place", "k.*")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    open_lines = keys.join(shared, "key", "left_semi").groupBy("place").agg(
        F.max("is_first").alias("first_shared"), F.min("is_first").alias("only_first")
    )
    wanted = open_lines.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(F.col("place.line").alias("line"), "first_shared", "only_first")).alias("lines")
    )
    fetched = text.join(wanted, "doc_id").select("doc_id", "lines", F.split("text", "\n").alias("bodies"))
    # Not settled: within one job the texts' exchange can serve this join and the caller's.
    candidates = (
        fetched.select("doc_id", F.explode(F.transform("lines", lambda l: F.struct(l["line"].alias("line"), l["first_shared"].alias("first_shared"), l["only_first"].alias("only_first"), F.get("bodies", l["line"]).alias("body")))).alias("l"))
        .select("doc_id", "l.*").select(place, "first_shared", "only_first", words_of(F.col("body")).alias("words"))
    )
    size = F.size("words")
    spelled = candidates.select(
        "place", "first_shared", "only_first", size.alias("size"), running_hashes(F.col("words")).alias("before"), running_hashes(F.reverse("words")).alias("after")
    )
    # A line that shares only its first half with others can differ from them only behind it.
    half = F.floor((F.col("size") - 1) / 2).cast("int")
    start = F.when(F.col("only_first"), half).otherwise(0)
    stop = lambda kept: F.when(F.col("first_shared"), kept).otherwise(kept - half)
    marked = lambda kept: F.transform(
        F.sequence(start, stop(kept)), lambda i: F.xxhash64(F.get("before", i), F.get("after", kept - i), kept)
    )
    variants = spelled.select("place", F.explode(F.concat(marked(F.col("size") - 1), marked(F.col("size")))).alias("key"))
    earliest = variants.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("lines")).where("lines > 1").select("key", "first")
    pairs = variants.join(earliest, "key").where("first < place").select("place", "first").distinct()
    near = (
        pairs.join(candidates, "place")
        .join(candidates.select(F.col("place").alias("first"), F.col("words").alias("others")), "first")
        .where(one_edit_apart(F.col("words"), F.col("others"))).select("place")
    )
    return copies.unionByName(near).distinct().select("place.doc_id", "place.line")


def mark_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, the text without repeated lines, n_lines and n_removed; all other columns of the
    documents follow with `input_` before their names, so that none can clash."""
    docs = docs.select("doc_id", "text", *[F.col(c).alias(f"input_{c}") for c in docs.columns if c not in ("doc_id", "text")])
    named = docs.where("doc_id IS NOT NULL")
    text = named.repartition(shuffle_tasks(docs.sparkSession), "doc_id")
    found = repeated_lines(named, text).groupBy("doc_id").agg(F.collect_list("line").alias("_removed"))
    marked = text.join(found, "doc_id", "left").select(*docs.columns, "_removed")
    nameless = docs.where("doc_id IS NULL").withColumn("_removed", F.lit(None).cast("array<int>"))
    rows = marked.unionByName(nameless).withColumn("_lines", F.split("text", "\n"))
    left = F.filter("_lines", lambda line, at: ~F.array_contains("_removed", at))
    return rows.select(
        "doc_id", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"), *docs.columns[2:],
    )


def input_columns(columns: list[str]) -> list[Column]:
    return [F.col(c if c in ("doc_id", "text") else f"input_{c}").alias(c) for c in columns]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that an earlier line repeats, with n_lines and n_removed.

    Earlier means a smaller doc_id, or the same document further up; the input decides, not
    what is left. Lines count as equal when their words are (ASCII white space separates),
    and as near copies when one word of at least MIN_WORDS differs, is added or missing.
    Lines without words stay. A null text stays null with no lines. Rows that repeat a doc_id
    are one document whose copies do not remove each other, and rows without a doc_id stay as
    they are. All columns are kept; n_lines and n_removed keep their own values if they are
    among them.
    """
    rows = mark_repeated_lines(docs)
    return rows.select(*input_columns(docs.columns), *[c for c in ("n_lines", "n_removed") if c not in docs.columns])


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; those with nothing else to say go entirely.

    A column n_chars is brought up to date. All columns are kept.
    """
    rows = mark_repeated_lines(docs)
    left = rows.where((F.col("n_removed") == 0) | F.rlike("text", F.lit(r"[^ \t-\r]"))).select(*input_columns(docs.columns))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left
