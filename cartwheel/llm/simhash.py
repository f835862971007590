"""Near-duplicates by SimHash fingerprints, found with BK-trees.

A document's fingerprint has 64 bits; bit n is set if it is set in more than half of
the hashes of the document's shingles.  Documents with few differing bits are linked,
and linked documents form groups.

Two fingerprints that differ in at most r bits agree on two of r + 2 blocks of their
bits at least.  Every fingerprint therefore goes to one shard for each pair of blocks,
named by the bits it has there, and only meets those it could be linked with.  A shard
puts its fingerprints in a BK-tree: the children of a node are keyed by their distance
to it, and a search within r follows only keys within r of its own distance.

A shard of more than :data:`SHARD_ROWS` fingerprints would keep one task busy for long.
Its fingerprints are linked by their neighbours instead: two within two bits have a
neighbour in common that is at most one bit from either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwheel.llm.components import component_labels

SEED = 42
SHARD_ROWS = 2_000
#: Shingles whose bits are counted at a time.
BLOCK_ROWS = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned integer; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[n:] for n in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK_ROWS):
        part = hashes[at : at + BLOCK_ROWS].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the words of a text, A-Z in lower case, as a signed long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text)


class BKTree:
    """Fingerprints arranged by their distances."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All members at most ``radius`` bits from ``value``."""
        stack = [self.root] if self.root else []
        while stack:
            member, children = stack.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                yield member
            if children:
                stack += [children[d] for d in range(max(distance - radius, 0), distance + radius + 1) if d in children]


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` which are connected within ``radius``."""
    tree, parent, links = BKTree(), {}, []

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            if top(near) != top(value):
                parent[top(near)] = top(value)
                links.append((near, value))
        tree.add(value)
    return links


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the different values of the long column
    ``fingerprint`` that connect everything within ``radius`` bits (1 or 2)."""
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    own = F.col("fingerprint")
    shards = F.array(*[
        F.struct(F.lit(n).alias("pair"), own.bitwiseAND(F.lit(_signed(a | b))).alias("bits")) for n, (a, b) in enumerate(combinations(blocks, 2))
    ])
    rows = fingerprints.select("fingerprint", F.explode(shards).alias("shard")).select("fingerprint", "shard.*")
    sizes = rows.groupBy("pair", "bits").count()
    large = sizes.where(F.col("count") > SHARD_ROWS).drop("count")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        for batch in batches:
            pair, bits, values = (batch[c].to_numpy() for c in ("pair", "bits", "fingerprint"))
            starts = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(bits) != 0))) if len(values) else []
            links = []
            for a, b in zip(starts, np.append(starts[1:], len(values)).astype(int) if len(values) else []):
                if shard != (pair[a], bits[a]):
                    if len(members) > 1:
                        links += tree_links(members, radius)
                    shard, members = (pair[a], bits[a]), []
                members += values[a:b].view(np.uint64).tolist()
            yield as_batch(links)
        yield as_batch(tree_links(members, radius) if len(members) > 1 else [])

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = np.array(links, np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(a)), pa.array(np.ascontiguousarray(b))], ["a", "b"])

    in_trees = (
        rows.join(large, ["pair", "bits"], "left_anti").repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits").mapInArrow(search, "a long, b long")
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << n)).cast("long") for n in range(64)])
    crowded = rows.join(large, ["pair", "bits"], "left_semi").select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", own.bitwiseXOR(F.col("flip")).alias("neighbour"))
    # At most 65 fingerprints have a neighbour in common; the least stands for them.
    met = near.groupBy("neighbour").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    if radius == 2:
        by_neighbour = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    else:
        by_neighbour = near.where("neighbour <> fingerprint").join(crowded.withColumnRenamed("fingerprint", "neighbour"), "neighbour").select("neighbour", "fingerprint").toDF("a", "b")
    return in_trees.unionByName(by_neighbour)


def group_near_copies(rows: DataFrame, folder: str, radius: int = 2, key: str = "doc_id") -> DataFrame:
    """For every different value of ``fingerprint`` in ``rows``: ``fingerprint`` and
    ``component_id``, the smallest ``key`` among all rows reachable by links.

    ``rows`` should be a stored table, since it is read more than once.  Null keys
    count only where a group has no other.  ``folder`` must be reachable by all
    executors.
    """
    spark = rows.sparkSession
    rows.groupBy("fingerprint").agg(F.min(key).alias("first")).write.parquet(f"{folder}/fingerprints")
    known = spark.read.parquet(f"{folder}/fingerprints")
    labels = component_labels(link(known.select("fingerprint"), radius), folder)
    labelled = known.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    labelled.write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    labelled.groupBy("label").agg(F.min("first").alias("component_id")).write.parquet(f"{folder}/components")
    labelled.join(spark.read.parquet(f"{folder}/components"), "label").select("fingerprint", "component_id").write.parquet(f"{folder}/grouped")
    return spark.read.parquet(f"{folder}/grouped")


def near_copies(docs: DataFrame, folder: str, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.
    Null texts and texts without words have fingerprint 0 and are linked like others."""
    docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")).write.parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    return rows.join(group_near_copies(rows, folder, radius, "key"), "fingerprint").select("key", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, folder: str, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with
    the smallest ``key``, null keys last."""
    numbered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"), fingerprint(F.col(text), shingle).alias("fingerprint"),
    )
    numbered.write.parquet(f"{folder}/documents")
    stored = docs.sparkSession.read.parquet(f"{folder}/documents")
    rows = stored.select("row", "fingerprint", F.struct(F.col("key").isNull().alias("missing"), "key", "row").alias("rank"))
    groups = group_near_copies(rows, folder, radius, "rank")
    dropped = rows.join(groups, "fingerprint").where("rank <> component_id").select("row")
    return stored.join(dropped, "row", "left_anti").select("doc.*")
