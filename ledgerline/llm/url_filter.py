"""URL rules answered by a cascade of Bloom filters instead of a join.

The corpus's own keys (every host suffix with every path prefix that a rule could name) are
the complete universe. Level 1 of a cascade encodes the listed keys; level 2 the unlisted
keys that level 1 lets through by mistake; level 3 the listed keys that level 2 lets
through, and so on until a level makes no mistake. Within the universe the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settle

HASHES = 5
BITS_PER_KEY = 12
MAX_FILTER_BITS = 1 << 28


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty where there is no `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def places(key: Column, bits: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + n)), F.lit(bits)) for n in range(HASHES)]


def bloom_filter(keys: DataFrame, bits: int, level: int) -> DataFrame:
    """One row with the filter's 64-bit words in order."""
    spots = keys.select(F.explode(F.array(*places(F.col("key"), bits, level))).alias("place"))
    words = spots.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    )
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = words.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def might_hold(words: Column, key: Column, bits: int, level: int) -> Column:
    found = F.lit(True)
    for place in places(key, bits, level):
        word = F.get(words, F.shiftright(place, 6).cast("int"))
        found = found & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
    return found


class Cascade:
    """Exact membership of `listed` keys among the keys of `universe` (both: column key)."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        inside = universe.join(listed.distinct(), "key", "left_semi")
        outside = universe.join(listed, "key", "left_anti")
        encoded, tested = settle(inside), outside
        self.levels: list[tuple[DataFrame, int]] = []
        while count := encoded.count():
            bits = 64 * (1 + count * BITS_PER_KEY // 64)
            if bits > MAX_FILTER_BITS:
                raise ValueError(f"{count} keys need a filter of over {MAX_FILTER_BITS} bits; judge the rules in parts")
            level = len(self.levels)
            words = settle(bloom_filter(encoded, bits, level))
            self.levels.append((words, bits))
            passed = settle(tested.where(might_hold(words.scalar(), F.col("key"), bits, level)))
            encoded, tested = passed, encoded

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the filters as columns, for `holds`."""
        return rows.withColumns({f"{name}_{n}": words.scalar() for n, (words, _) in enumerate(self.levels)})

    def holds(self, name: str, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            bits = self.levels[level][1]
            answer = F.when(might_hold(F.col(f"{name}_{level}"), key, bits, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns page_id, host, path, rule and verdict for every page.

    `rules` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains where the page's path starts with the rule's path; of several the longest
    wins, then the one with the longer host. Where none fits the page is allowed. A null
    url, or one without `://`, has an empty host and path. Repeated rows are judged each;
    other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = [r.size for r in rules.select(F.char_length("path").alias("size")).distinct().orderBy("size").collect()]
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.struct(
        (F.char_length(s) + n).alias("size"), F.char_length(s).alias("host_size"), F.concat(s, F.substring("path", F.lit(1), n)).alias("key")
    ))))
    universe = settle(parsed.select("host", "path").distinct().select(F.explode(keys).alias("k")).select("k.key").distinct())
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    rows = parsed.withColumn("keys", F.sort_array(keys, asc=False))
    blocked = Cascade(universe, listed.where("verdict = 'block'").select("key"))
    allowed = Cascade(universe, listed.where("verdict = 'allow'").select("key"))
    rows = allowed.attach(blocked.attach(rows, "blocked"), "allowed")
    verdict = lambda k: F.when(blocked.holds("blocked", k["key"]), "block").when(allowed.holds("allowed", k["key"]), "allow")
    judged = F.filter(F.transform("keys", lambda k: F.struct(k["key"].alias("rule"), verdict(k).alias("verdict"))), lambda k: k["verdict"].isNotNull())
    first = F.get(judged, F.lit(0))
    return rows.withColumn("first", first).select(
        "page_id", "host", "path", F.col("first.rule").alias("rule"), F.coalesce("first.verdict", F.lit("allow")).alias("verdict")
    )
