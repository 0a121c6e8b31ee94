"""The conversation trie against a dictionary of all sequences, and its tree against a plain one."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, node string, key int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q != p and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        found.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def rows_of(conversations):
    return [(c, n, role, text, "not read", 7) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_trie(spark, seed):
    pick = random.Random(seed)
    # Made-up turns: few texts, so that beginnings, whole conversations and empty texts repeat.
    texts = ["", "a", "hello", "é" * 40]
    talks = [[(pick.choice(["user", "bot"]), pick.choice(texts)) for _ in range(pick.randint(0, 5))] for _ in range(80)]
    talks += [[("user", "hello"), ("bot", "a"), ("user", "")]] * 60 + [[("user", "hello"), ("bot", str(n))] for n in range(120)]
    conversations = {c * 999 - 5000: talk for c, talk in enumerate(talks)}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = P.prefix_trie(turns, members)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_order_nulls_and_missing_ids(spark):
    rows = [(1, 5, "bot", "late", "", 0), (1, None, None, None, "", 0), (2, 0, "", "", "", 0), (None, 0, "user", "nobody's", "", 0)]
    got = P.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == plain_trie({1: [("", ""), ("bot", "late")], 2: [("", "")]})


def test_without_conversations(spark):
    assert P.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_keeps_every_key():
    pick = random.Random(5)
    keys = {bytes(pick.randrange(256) for _ in range(16 * pick.randint(0, 3))) for _ in range(3000)}
    keys |= {key[:9] + b"\0" * 7 for key in keys if len(key) == 16}
    root = P.Node(b"")
    for n, key in enumerate(keys):
        P.insert(root, key, (1, n, key.hex()))
    found, around = set(), [(b"", root)]
    while around:
        lead, node = around.pop()
        if node.ended:
            assert node.ended[2] == (lead + node.path).hex()
            found.add(lead + node.path)
        around += [(lead + node.path, child) for child in node.children if child]
    assert found == keys
    assert root.labels is None  # grown to a slot per byte


def test_a_very_long_conversation(spark):
    talk = [("user", str(n)) for n in range(3000)]
    got = P.prefix_trie(spark.createDataFrame(rows_of({7: talk, 8: talk[:2000]}), SCHEMA))
    deepest = got.orderBy("depth", ascending=False).first()
    assert (got.count(), deepest.depth, deepest.conv_id, deepest.n_leaves) == (3001, 3000, 7, 1)
    assert got.where("depth = 0").first().saved_tokens == sum(len(t) for _, t in talk[:2000])
