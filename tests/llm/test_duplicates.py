"""Duplicate removal against brute force over small made-up texts."""

import random
import re

import pytest
import xxhash

from ledgerline.llm.lines import drop_repeated_lines
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.simhash import near_duplicates

DOCS = "text string, doc_id long, start int, fp string"  # extra columns clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(text, doc, 7, "x") for doc, text in rows], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    blocks = ["".join(rng.choice("abé ") for _ in range(rng.choice([30, 99, 100, 101, 400]))) for _ in range(12)]
    rows = [(n, "".join(rng.choice(blocks) for _ in range(rng.randint(0, 6))) + "z" * rng.choice([0, 300])) for n in range(40)]
    rows += [(100, None), (101, ""), (102, "ab" * 70_000)]
    seen, want = set(), {}
    for doc, text in rows:
        body, covered = (text or "").encode(), 0
        keep = bytearray(b"\1" * len(body))
        for at in range(len(body) - 99):
            window = body[at : at + 100]
            if window in seen:
                keep[max(at, covered) : at + 100] = bytes(at + 100 - max(at, covered))
                covered = at + 100
            seen.add(window)
        want[doc] = bytes(b for b, k in zip(body, keep) if k)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame(spark, rows)).collect()}
    assert got == want


def test_repeated_rows_and_missing_ids_stay_whole(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    got = remove_repeats(frame(spark, [(1, text), (1, text), (None, text)])).collect()
    assert [len(r.kept) for r in got] == [300] * 3
    assert remove_repeats(frame(spark, [(1, text)]).limit(0)).count() == 0


def fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n : n + 4]), 42) for n in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [[f"W{rng.randrange(400)}" for _ in range(150)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "a b c")]
    for doc in range(5, 60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = "new"
        rows.append((doc, " ".join(words)))
    prints = {doc: fingerprint(text) for doc, text in rows}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {doc: (f"{prints[doc]:016x}", group[doc]) for doc in prints}
    assert len(set(group.values())) < len(prints) - 10


def near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 6 or abs(len(a) - len(b)) > 1:
        return False
    edits = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, edits[0] = edits[0], i
        for j, y in enumerate(b, 1):
            last, edits[j] = edits[j], min(edits[j] + 1, edits[j - 1] + 1, last + (x != y))
    return edits[-1] <= 1


def test_lines_match_brute_force(spark):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(5)}" for _ in range(rng.choice([3, 9, 10, 11, 12]))] for _ in range(6)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = ["z"] * rng.randrange(2)
        return " ".join(words)

    rows = [(n, "\n".join(line() for _ in range(rng.randrange(5)))) for n in range(50)] + [(90, None), (91, ""), (92, " \n\nw1")]
    seen, want = [], {}
    for doc, text in rows:
        kept = []
        for part in (text or "").split("\n"):
            words = words_of(part)
            if not words or not any(near(words, other) for other in seen):
                kept.append(part)
            if words:
                seen.append(words)
        want[doc] = None if text is None else "\n".join(kept)
    got = drop_repeated_lines(frame(spark, rows))
    assert got.columns == ["text", "doc_id", "start", "fp", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == want


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [(1, "a")]).limit(0)).count() == 0
