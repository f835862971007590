"""A trie of conversations: which of them start with the same turns.

Every different sequence of first turns is a node, and the conversations that start with
it are its members.  A training job that computes each node once, instead of each
conversation, saves the shared turns.

A turn is known by the digest of its role and text, and a conversation by its *path*, the
digests of its turns in a row.  Equal paths are counted first.  The different ones are
cut into ranges of paths, so that even a turn with which most conversations start is
spread over many tasks.  Each range gets a trie of its own:

* A trie node stands for a whole stretch of turns without a fork.  It is found by the
  hash of one prefix, whose length is the number in that stretch that most powers of two
  divide.
* A binary search over such lengths finds the node where a new conversation leaves the
  trie, with one lookup for each halving of its length.
* In the end each stretch is expanded to one row for each turn.

Only nodes on the border of two ranges can occur in both.  Each range counts what it alone
has, so their figures are added up, and all other rows stay as they are.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a turn's digest.
STEP = 16
#: Turns of different paths that one trie holds, on average.
TURNS_PER_TRIE = 400_000
#: Rows handed to Spark at a time.
ROWS_OUT = 20_000
NODE = (
    "node binary, parent binary, on_border boolean, below_border boolean, depth long, conv_id {0}, parent_conv_id {0}, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, end_node boolean"
)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``turns``, an array of ``digest`` (of role and text) and
    ``words`` in the order of ``turn``, null first.

    A null role or text counts as empty.  Rows with equal turns are ordered by role, then
    by the first characters of the text, then by digest; repeated rows are all kept.  Texts
    are reduced to digests before they are shuffled, so a conversation may have millions of
    turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    order = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("start"), digest.alias("digest"), words.alias("words"))
    rows = turns.select("conv_id", order.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return rows.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _common(a: bytes, b: bytes, most: int) -> int:
    """How many first turns two paths share, ``most`` at most."""
    if a[:STEP] != b[:STEP]:
        return 0
    low = 0
    while low < most:
        middle = (low + most + 1) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            most = middle - 1
    return low


def _fattest(above: int, depth: int) -> int:
    """The number in ``above + 1 .. depth`` that the highest power of two divides."""
    return depth & -1 << (above ^ depth).bit_length() - 1


class Node:
    """A stretch of turns without a fork: those of ``path`` from ``parent.depth`` to ``depth``."""

    __slots__ = ("path", "words", "depth", "parent", "children", "n", "first", "ends", "leaves", "saved")

    def __init__(self, path: bytes, words: list[int], depth: int, parent: Node | None):
        self.path, self.words, self.depth, self.parent = path, words, depth, parent
        self.children: dict[bytes, Node] = {}
        self.n, self.first, self.ends, self.leaves, self.saved = 0, None, False, 0, 0

    def turn(self, depth: int) -> bytes:
        return self.path[depth * STEP : depth * STEP + STEP]


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


class Trie:
    """A z-fast trie of paths."""

    def __init__(self) -> None:
        self.root = Node(b"", [], 0, None)
        self.handles: dict[bytes, Node] = {}

    def _handle(self, node: Node) -> bytes:
        return self._hash(node.path, _fattest(node.parent.depth, node.depth))

    @staticmethod
    def _hash(path: bytes, depth: int) -> bytes:
        return hashlib.md5(path[: depth * STEP]).digest() if depth > 1 else path[:STEP]

    def _exit(self, path: bytes, length: int) -> tuple[Node, int]:
        """The node at which ``path`` leaves the trie, and how many turns it shares with it."""
        node, low, high = self.root, 0, length
        while low < high:
            middle = _fattest(low, high)
            found = self.handles.get(self._hash(path, middle))
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.depth
        common = _common(path, node.path, min(length, node.depth))
        if common == node.depth < length:
            child = node.children.get(path[common * STEP : common * STEP + STEP])
            if child is not None:
                return child, _common(path, child.path, min(length, child.depth))
        return node, common

    def _fork(self, node: Node, depth: int) -> Node:
        """Cuts the stretch of ``node`` at ``depth``; returns the node of its upper part."""
        upper = Node(node.path, node.words, depth, node.parent)
        del self.handles[self._handle(node)]
        node.parent.children[node.turn(node.parent.depth)] = upper
        upper.children[node.turn(depth)] = node
        node.parent = upper
        self.handles[self._handle(upper)] = upper
        self.handles[self._handle(node)] = node
        return upper

    def insert(self, path: bytes, words: list[int], n: int, first) -> None:
        """Adds ``n`` conversations of one path; ``first`` is their smallest id."""
        length = len(path) // STEP
        node, common = self._exit(path, length)
        if common < node.depth:
            node = self._fork(node, common)
        if common < length:
            leaf = Node(path, words, length, node)
            node.children[leaf.turn(common)] = leaf
            self.handles[self._handle(leaf)] = leaf
            node = leaf
        node.n, node.first, node.ends = n, first, True

    def rows(self, low: bytes, high: bytes, before: int, after: int) -> Iterator[tuple]:
        """One row for each turn of each stretch, as in :data:`NODE`.

        ``low`` and ``high`` are the smallest and the greatest path of this range.  They share
        ``before`` and ``after`` turns with the ranges next to it, -1 if there is none.  A node
        that the range before has too is left to it in sums over nodes, so that the figures
        of both ranges add up."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        order.reverse()
        for node in order:
            if node.parent:
                node.parent.n += node.n
                node.parent.first = _smaller(node.parent.first, node.first)
        for node in order:
            above = node.parent.depth if node.parent else -1
            known = _shared(node.path, low, node.depth, before)
            border = max(known, _shared(node.path, high, node.depth, after))
            goes_on = node.path == high and node.depth == after == len(high) // STEP
            node.leaves += not node.children and not goes_on
            children = sum(_shared(c.path, low, node.depth + 1, before) <= node.depth for c in node.children.values())
            start = max(above, 0)
            state = hashlib.md5(node.path[: start * STEP])
            digests = [state.digest()]
            for depth in range(start, node.depth):
                state.update(node.turn(depth))
                digests.append(state.digest())
            for depth in range(node.depth, above, -1):
                own = depth > known
                if depth:
                    node.saved += (node.n - own) * node.words[depth - 1]
                yield (
                    digests[depth - start], digests[depth - start - 1] if depth else None, depth <= border, 0 < depth <= border + 1,
                    depth, node.first, None if not depth else node.first if depth > above + 1 else node.parent.first,
                    node.n, children, node.leaves, node.saved, node.ends and depth == node.depth,
                )
                children = int(own)
            if node.parent:
                node.parent.leaves += node.leaves
                node.parent.saved += node.saved


def _shared(path: bytes, other: bytes, depth: int, most: int) -> int:
    """How many of the first ``depth`` turns ``path`` shares with the ``most`` first of ``other``;
    -1 if ``most`` is."""
    return -1 if most < 0 else _common(path, other, min(depth, most))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` of conversations as :func:`conversation_turns` gives them."""
    digests = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    return conversations.select("conv_id", F.unhex(digests).alias("path"), F.col("turns.words").alias("words"))


def _borders(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, how many turns its first path shares with the last one of the range
    before, and its last path with the first one of the range after; -1 for none.

    Two small numbers for each range reach the driver."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
                out.append(-1 if last is None else _common(low, last, min(len(low), len(last)) // STEP))
                last = high
            yield pa.RecordBatch.from_arrays([batch["range"], pa.array(out, pa.int32())], ["range", "shared"])

    ends = ranges.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    found = ends.coalesce(1).sortWithinPartitions("range").mapInArrow(shared, "range int, shared int").collect()
    before = [r["shared"] for r in found]
    return {r["range"]: (own, after) for r, own, after in zip(found, before, [*before[1:], -1])}


def prefix_nodes(conversations: DataFrame, folder: str) -> DataFrame:
    """The trie of ``conversations`` (``conv_id`` and ``turns``, see :func:`conversation_turns`),
    one row per node.

    ``node`` and ``parent`` are digests of the turns up to there, the root's is that of no turns.
    ``depth`` turns of conversation ``conv_id``, the smallest member, are the node's content;
    ``parent_conv_id`` is its parent's smallest member.  ``n_convs`` counts members,
    ``n_children`` and ``n_leaves`` children and childless nodes from here down, and
    ``saved_tokens`` the words that need not be read again, from here down.  ``end_node`` tells
    whether a conversation ends here.  A conversation without turns is a member of the root; a
    null id counts, but is never the smallest; no conversations give no nodes.

    Tables are kept under ``folder``, which all executors must reach."""
    spark = conversations.sparkSession
    sequences = conversation_paths(conversations).groupBy("path").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.any_value("words").alias("words")
    )
    sequences.write.parquet(f"{folder}/paths")
    sequences = spark.read.parquet(f"{folder}/paths")
    turns = sequences.agg(F.sum(F.size("words") + 1)).collect()[0][0] or 0
    tries = turns // TURNS_PER_TRIE + 1
    sequences.repartitionByRange(tries, "path").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    borders = _borders(ranges)
    schema = NODE.format(ranges.schema["first"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = trie = low = high = None

        def rows() -> Iterator[pa.RecordBatch]:
            found = trie.rows(low, high, *borders[current]) if trie else iter(())
            while block := list(itertools.islice(found, ROWS_OUT)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)

        for batch in batches:
            flag, id_type = pa.bool_(), batch["first"].type
            types = [pa.binary(), pa.binary(), flag, flag, pa.int64(), id_type, id_type, *[pa.int64()] * 4, flag]
            for at, path, words, n, first in zip(*(batch[c].to_pylist() for c in ("range", "path", "words", "n", "first"))):
                if at != current:
                    yield from rows()
                    current, trie, low, high = at, Trie(), path, path
                low, high = min(low, path), max(high, path)
                trie.insert(path, words, n, first)
        yield from rows()

    local = ranges.repartition(tries, "range").sortWithinPartitions("range").mapInArrow(build, schema)
    local.write.parquet(f"{folder}/nodes")
    return _add_up(spark.read.parquet(f"{folder}/nodes"), folder)


def _add_up(nodes: DataFrame, folder: str) -> DataFrame:
    """Adds up the figures of nodes that several ranges have, and tells their children their
    smallest member."""
    summed = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("on_border").groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("below_border").alias("below_border"), F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.any_value("parent_conv_id").alias("parent_conv_id"), *summed, F.max("end_node").alias("end_node"),
    )
    # Written, so that the size of this table, a few rows for each range, is known to the join.
    shared.write.parquet(f"{folder}/shared")
    shared = nodes.sparkSession.read.parquet(f"{folder}/shared")
    every = nodes.where(~F.col("on_border")).drop("on_border").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    below = every.where("below_border").join(parents, "parent", "left").withColumn("parent_conv_id", F.col("shared_parent"))
    return every.where(~F.col("below_border")).unionByName(below.drop("shared_parent")).select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_node"
    )


def end_digests(conversations: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, ``ends_sha256``: the SHA-256 (lowercase hex) of
    their ids in ascending order, joined by commas.  Null ids are left out.

    Ids are first joined to long pieces, in as many tasks as there are; the digest of a node then
    reads its pieces one by one, so that even most conversations being equal fills no memory."""
    ends = conversation_paths(conversations).where(F.col("conv_id").isNotNull()).select(F.unhex(F.md5("path")).alias("node"), "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            at = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["node"].take(at), batch["conv_id"].take(at), pa.array(pieces, pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield to_rows(done)
        if state:
            yield to_rows([(current, state.hexdigest())])

    def to_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

    kind = ends.schema["conv_id"].dataType.simpleString()
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, f"node binary, first {kind}, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")
