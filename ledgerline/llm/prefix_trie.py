"""How conversations share their beginnings: one row per distinct sequence of first turns.

Every turn becomes a number of fixed width, written big-endian: a digest of its role and text,
then the size of the text. A conversation's key is its numbers put together. Keys are sorted
into ranges of bounded size, and each task grows an adaptive radix tree over its range. Nodes
branch at any byte, but only depths at the end of a turn give rows.

Neighbouring ranges share the beginnings of the keys at their border and nothing else. Only
those few nodes are added up across ranges, so neither a very common first turn nor a
conversation with many copies meets in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import settle, shuffle_tasks
from ledgerline.operators.temporal import sized_broadcast

DIGEST, SIZE = 12, 4  # bytes of a turn's number
WIDTH = DIGEST + SIZE
RANGE_BYTES = 16 << 20  # of keys in one task
BLOCK_BITS = 12  # conversations of one key are listed in blocks of so many neighbouring ids
SEARCHED = 48  # children a node keeps in a searched list; beyond that it has a slot per byte
OUTPUT_ROWS = 50_000
NODES = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary"
)


class Node:
    """A tree node with the bytes that lead to it from its parent."""

    __slots__ = ("path", "labels", "children", "ended")

    def __init__(self, path: bytes, ended: tuple[int, int, str] | None = None):
        self.path, self.ended = path, ended  # ended: conversations that end here, the smallest id, their digest
        self.labels: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, label: int) -> Node | None:
        if self.labels is None:
            return self.children[label]
        at = self.labels.find(label)
        return None if at < 0 else self.children[at]

    def put(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        label = child.path[0]
        if self.labels is not None and label not in self.labels:
            if len(self.labels) < SEARCHED:
                at = bisect(self.labels, label)
                self.labels.insert(at, label)
                self.children.insert(at, child)
                return
            slots: list[Node | None] = [None] * 256
            for known, node in zip(self.labels, self.children):
                slots[known] = node
            self.labels, self.children = None, slots
        self.children[label if self.labels is None else self.labels.find(label)] = child


def common_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def insert(root: Node, key: bytes, ended: tuple[int, int, str]) -> None:
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], ended))
            return
        if not key.startswith(below.path, at):
            shared = common_length(below.path, key[at : at + len(below.path)])
            fork = Node(below.path[:shared])
            below.path = below.path[shared:]
            fork.put(below)
            node.put(fork)
            below = fork
        node, at = below, at + len(below.path)
    node.ended = ended


class Border(NamedTuple):
    """What a range shares with its neighbours: the turns that the first key has in common with
    the last one before it, the last key with the next one (-1: no neighbour), and whether the
    next key continues the last."""

    before: int
    after: int
    continued: bool


class Place(NamedTuple):
    node: Node
    above: int  # position of the parent in the list of places
    start: int  # bytes before the node's path
    lead: bytes  # the last of them
    first: bool  # on the way to the range's first key
    last: bool


def places(root: Node) -> list[Place]:
    """All nodes, parents before children."""
    found = [Place(root, -1, 0, b"", True, True)]
    for at, place in enumerate(found):  # grows meanwhile
        children = [c for c in place.node.children if c is not None]
        lead, start = (place.lead + place.node.path)[-WIDTH:], place.start + len(place.node.path)
        for n, child in enumerate(children):
            # A key that ends here comes before those that go on.
            first = place.first and n == 0 and place.node.ended is None
            found.append(Place(child, at, start, lead, first, place.last and n == len(children) - 1))
    return found


def prefix_digests(key: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0, 1, ... turns."""
    running, found = hashlib.sha256(), []
    for depth in range(turns + 1):
        found.append(running.digest()[:WIDTH])
        running.update(key[depth * WIDTH : (depth + 1) * WIDTH])
    return found


def rows_of(root: Node, first: bytes, last: bytes, border: Border) -> Iterator[tuple]:
    """The rows (see NODES) of a range's tree. `node` names those shared with another range and
    `parent` those whose parent is shared; their figures are this range's part."""
    shared_first, shared_last = prefix_digests(first, border.before), prefix_digests(last, border.after)
    order = places(root)
    convs, lowest = [0] * len(order), [2**63] * len(order)
    heads, leaves, saved = [0] * len(order), [0] * len(order), [0] * len(order)
    rows: list[list[tuple]] = [[] for _ in order]  # per node, deepest turn first

    for at in reversed(range(len(order))):
        node, above, start, lead, on_first, on_last = order[at]
        if node.ended:
            convs[at] += node.ended[0]
            lowest[at] = min(lowest[at], node.ended[1])
        text, end = lead + node.path, start + len(node.path)
        childless = not node.children and not (on_last and border.continued)
        for depth in range(end // WIDTH, start // WIDTH if above >= 0 else -1, -1):
            stop = depth * WIDTH - start + len(lead)
            size = int.from_bytes(text[stop - SIZE : stop]) if depth else 0
            # Of the ranges that share a node, the first one counts it.
            counted = not (on_first and depth <= border.before)
            leaves[at] += childless
            saved[at] += size * (convs[at] - counted)
            ended = node.ended[2] if node.ended and depth * WIDTH == end else None
            rows[at].append((depth, heads[at], leaves[at], saved[at], ended))
            heads[at], childless = int(counted), False
        if above >= 0:
            convs[above] += convs[at]
            lowest[above] = min(lowest[above], lowest[at])
            heads[above] += heads[at]
            leaves[above] += leaves[at]
            saved[above] += saved[at]

    known: list[tuple[int | None, bytes | None]] = []  # how the rows below a node name their parent
    for at, (_, above, _, _, on_first, on_last) in enumerate(order):
        parent_conv, parent = known[above] if above >= 0 else (None, None)
        for depth, n_children, n_leaves, total, ended in reversed(rows[at]):
            name = shared_first[depth] if on_first and depth <= border.before else shared_last[depth] if on_last and depth <= border.after else None
            yield depth, lowest[at], parent_conv, convs[at], n_children, n_leaves, total, ended, name, parent
            parent_conv, parent = (lowest[at], None) if name is None else (None, name)
        known.append((parent_conv, parent))


def keys_of(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """conv_id and the key of its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    number = F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.octet_length(text)), 2 * SIZE, "0"))
    rows = turns.select("conv_id", F.struct("turn", number.alias("number")).alias("said"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said"))["number"].alias("numbers"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("numbers", "")).alias("key"))


def common_turns(a: str, b: str) -> Column:
    """How many turns two keys begin with alike; -1 if one is null."""
    size = F.least(F.octet_length(a), F.octet_length(b)) / WIDTH
    turn = lambda key, n: F.substring(F.col(key), (n * WIDTH + 1).cast("int"), F.lit(WIDTH))
    alike = F.transform(F.sequence(F.lit(0), size.cast("int")), lambda n: (n < size) & (turn(a, n) == turn(b, n)))
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(F.array_position(alike, F.lit(False)) - 1).cast("int")


def borders(ranged: DataFrame) -> dict[int, Border]:
    """The border of every range that holds keys: three small values per task."""
    ends = ranged.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("range")  # one row per range
    beside = ends.withColumns({"before": F.lag("last").over(order), "after": F.lead("first").over(order)})
    found = beside.select("range", common_turns("before", "first"), common_turns("last", "after"), F.octet_length("last") / WIDTH)
    return {place: Border(before, after, after == size) for place, before, after, size in found.collect()}


def tree_rows(ranged: DataFrame) -> DataFrame:
    """Grow one tree per range and list its nodes."""
    known = ranged.sparkSession.sparkContext.broadcast(borders(ranged))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, key, place = Node(b""), None, None, None
        count, lowest, ids = 0, 0, hashlib.sha256()
        for batch in batches:
            for place, new, n, low, listed in zip(*[batch.column(c).to_pylist() for c in ("range", "key", "n", "low", "ids")]):
                if new != key:
                    if key is not None:
                        insert(root, key, (count, lowest, ids.hexdigest()))
                    first = new if first is None else first
                    key, count, lowest, ids = new, 0, low, hashlib.sha256()
                elif count:
                    ids.update(b",")
                ids.update(listed.encode())
                count += n
        if key is None:
            return
        insert(root, key, (count, lowest, ids.hexdigest()))
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, NODES.split(", "))])
        rows: list[tuple] = []
        for row in rows_of(root, first, key, known.value[place]):
            rows.append(row)
            if len(rows) == OUTPUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ranged.mapInArrow(run, NODES)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of any conversation.

    Columns: conv_id (the smallest that begins so), depth (turns), parent_conv_id (null at the
    root, which has no turns), n_convs, n_children, n_leaves (childless nodes at or below),
    saved_tokens (at and below: bytes of a node's last text times the conversations that can
    reuse it) and ends_sha256 (digest of the comma-joined ids, in numeric order, of those that end
    here).

    Turns follow `turn`, null first; those that tie follow a fixed digest of role and text. Null
    roles and texts are empty; repeated rows are repeated turns. Rows without a conv_id belong to
    no conversation and are left out. `members` may name conversations (conv_id) that have no
    turns. Other columns are ignored; without conversations there are no rows.
    """
    spark = turns.sparkSession
    keys = settle(keys_of(turns, members))
    size = keys.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    listed = keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = listed.select("key", "block", F.size("ids").alias("n"), F.get("ids", F.lit(0)).alias("low"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    tasks = max(shuffle_tasks(spark), -(-size // RANGE_BYTES))
    ranged = blocks.repartitionByRange(tasks, "key").sortWithinPartitions("key", "block").withColumn("range", F.spark_partition_id())
    found = settle(tree_rows(settle(ranged)))

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = found.where("node is not null").groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("ends_sha256").alias("ends_sha256"), *total
    )
    rows = found.where("node is null").unionByName(shared, allowMissingColumns=True).drop("node")
    # The few shared nodes also name the parents of whatever hangs directly below them.
    names = sized_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("named")))
    below = rows.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("named"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return rows.where("parent is null").select(*columns, ends).unionByName(below.select(*columns, ends))
