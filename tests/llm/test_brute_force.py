"""URL rules, leaked test items and text measures against plain versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import leaks
from ledgerline.llm.lines import drop_repeated_lines
from ledgerline.llm.quality import judge_quality, likely_repeats, repeated_starts, sorted_windows
from ledgerline.llm.url_filter import judge_urls


def test_url_verdicts(spark):
    pick = random.Random(1)
    host = lambda: ".".join(pick.choice(["a", "b", "co", "net", "x1"]) for _ in range(pick.randint(1, 4)))
    path = lambda: "/" + "/".join(pick.choice(["en", "de", "e", ""]) for _ in range(pick.randint(0, 3)))
    rules = {(host(), path()): pick.choice(["allow", "block"]) for _ in range(300)}
    urls = [f"http://{host()}{path()}{pick.choice(['', '?q', '#x'])}" for _ in range(3000)]
    got = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    )
    for row in got.collect():
        own, where = re.match(r"http://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if f".{own}".endswith(f".{h}") and where.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow")), urls[row.page_id]


@pytest.mark.parametrize("vocabulary", [40, 5000])
def test_leaks(spark, vocabulary):
    pick = random.Random(vocabulary)
    text = lambda most: " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(pick.randint(0, most)))
    items = {n: text(pick.choice([3, 5, 7, 30])) for n in range(200)}
    docs = {n: " ".join([text(40), *items[pick.randrange(200)].split()[pick.choice([0, 0, 1]) :], text(400)]) for n in range(200)}

    def shingles(body, size):
        words = body.split()
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    expected = set()
    for item, body in items.items():
        size = min(5, len(body.split()))
        wanted = shingles(body, size) if size else set()
        expected |= {(doc, item) for doc, whole in docs.items() if wanted and len(wanted & shingles(whole, size)) >= 0.8 * len(wanted)}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()} == expected


def test_text_measures(spark):
    pick = random.Random(3)
    parts = ["a", "b", "the", "é#", "|", "<p>", "\n", "\n", "\t", "\x0b", " ", " ", "x$"]
    texts = [None, "", *("".join(pick.choice(parts) + pick.choice([" ", " ", ""]) for _ in range(pick.randint(0, 200))) for _ in range(300))]
    docs = spark.createDataFrame([(n, t, "not read") for n, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in judge_quality(docs, docs.where("doc_id % 2 = 0").select("doc_id")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_long_texts_confirm_repeats_by_the_whole_hash(spark):
    # Positions take 58 of 64 bits here, so that windows often look alike without being equal.
    mask, hashes = F.lit((1 << 58) - 1), F.col("hashes")
    words = [f"w{n}" for n in range(400)] + ["w7", "w8", "w9"]
    rows = spark.createDataFrame([(words,)], "words array<string>").select(F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    likely = rows.withColumn("windows", sorted_windows(hashes, mask)).withColumn("likely", likely_repeats(F.col("windows"), mask, hashes))
    found = likely.select(F.size("likely").alias("n_likely"), repeated_starts(F.col("likely")).alias("starts")).first()
    assert found.n_likely > 100 and found.starts == [7, 400]


def test_lines_but_for_one_word(spark):
    pick = random.Random(4)
    lines = [" ".join(pick.choice("abc") for _ in range(pick.choice([3, 5, 6, 6, 7, 9, 12]))) for _ in range(400)]
    docs = {n: lines[n * 8 : n * 8 + 8] for n in range(50)}

    def near(a, b):
        if a == b or min(len(a), len(b)) < 6 or abs(len(a) - len(b)) > 1:
            return a == b
        short, long = sorted((a, b), key=len)
        same = next((i for i, w in enumerate(short) if w != long[i]), len(short))
        return short[same + (len(a) == len(b)) :] == long[same + 1 :]

    seen, expected = [], {}
    for doc, body in docs.items():
        kept = []
        for line in body:
            words = line.split()
            if not any(near(words, other) for other in seen):
                kept.append(line)
            seen.append(words)
        expected[doc] = "\n".join(kept)
    frame = spark.createDataFrame([(n, "\n".join(body)) for n, body in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()} == expected
