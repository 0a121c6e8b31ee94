"""Phrases against a plain count, and the counting filters on their own."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string, n string, score int"


def plain_phrases(rows, least, percent, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total, kept = sum(n for p, n in f.items() if len(p) == 1), []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(q) == 3 and len(phrase) == 2 and phrase in (q[:2], q[1:]) and f[q] >= least and 100 * f[q] >= percent * a for q in f):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return found


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_count(spark, seed):
    pick = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "a b", "\x1cx", "rare%d"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", " ! "]
    text = lambda: "".join((pick.choice(words).replace("%d", str(pick.randint(0, 99)))) + pick.choice(ends) for _ in range(pick.randint(0, 60)))
    rows = [(n, text(), pick.choice(["en", "en", "en", "de", None]), "not read", 1) for n in range(150)]
    rows += [(1, "new york city hall " * 30, "en", None, None), (None, None, "fr", None, None), (2, "", None, None, None)]
    got = P.phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=4, absorbed_percent=50, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_phrases(rows, 4, 50, 40))


def test_without_rows_or_languages(spark):
    assert P.phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    got = P.phrases(spark.createDataFrame([("so it goes. " * 10,)], "text string")).collect()
    assert [(r.lang, r.phrase, r.a) for r in got] == [("und", "so it goes", 10)]


def test_score_is_exact(spark):
    both, left, right = 987_654_321_012, 987_654_321_987_654, 999_999_999_989
    row = spark.range(1).select(P.score(F.lit(both), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 1_000_000 * both * both // (left * right)


@pytest.mark.parametrize("size, shard_bits", [(1, 0), (900, 3), (5000, 8), (300_000, 5)])
def test_filters_lose_nothing(size, shard_bits):
    make = np.random.default_rng(size)
    shard = (1 << shard_bits) - 1
    keys = np.unique(make.integers(0, 2**64, size, np.uint64) >> np.uint64(shard_bits))
    keys |= np.uint64(shard << (64 - shard_bits)) if shard_bits else np.uint64(0)
    rest = [make.integers(0, 2**64, len(keys), np.uint64) for _ in range(2)]
    counts = make.integers(1, 300, len(keys)) ** 3
    found = P.read_filter(P.write_filter(keys, rest, counts, shard_bits), 3, shard, shard_bits)
    assert all((a == b).all() for a, b in zip([keys, *rest, counts], [found[0], *found[1], found[2]]))
    merged = P.merge([found, found])
    assert (merged[0] == keys).all() and (merged[2] == 2 * counts).all()


def test_sequences_that_share_a_key_stay_apart():
    key, one, two = np.array([5, 5, 9], np.uint64), np.array([1, 2, 1], np.uint64), np.array([2, 1, 1], np.uint64)
    ones = np.array([1, 1, 1])
    keys, (rest,), counts = P.merge([(key, [one], ones), (key, [two], ones)])
    assert sorted(zip(keys.tolist(), rest.tolist(), counts.tolist())) == [(5, 1, 2), (5, 2, 2), (9, 1, 2)]
