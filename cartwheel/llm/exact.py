"""Exact deduplication in two passes over a Bloom filter.

Texts are equal when they are the same after deleting white space.  Most texts of a
corpus have no copy, so moving all of them to meet their copies is wasted work.  The
first pass fills a Bloom filter that remembers which bits were set more than once; the
second tests every document against it.  A document with a bit that nobody else set
has no copy and passes straight through.  Only the others, all repeated texts and a few
unlucky ones, are shuffled and grouped by their full SHA-256.

The filter has :data:`BITS_PER_ROW` bits for each document, and at most
:data:`MOST_BITS`, which bounds what is broadcast.  Beyond that size more documents are
shuffled; the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32
#: 128 MB.
MOST_BITS = 1 << 30
BLOCK_BITS = 1 << 20
WHITE_SPACE = " \t\n\v\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return F.sha2(text, 256)


def _bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each 64-bit hash: its upper and its lower half."""
    hashes = hashes.view(np.uint64)
    return (hashes >> np.uint64(32)) & np.uint64(bits - 1), hashes & np.uint64(bits - 1)


def repeated_bits(hashes: DataFrame) -> tuple[int, np.ndarray]:
    """The Bloom filter of the rows of ``hashes`` (one long column ``hash``): its size
    in bits, and a bitmap of those that two rows or more have set."""
    bits = BLOCK_BITS
    while bits < min(MOST_BITS, BITS_PER_ROW * hashes.count()):
        bits *= 2

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_bits(batch["hash"].to_numpy(), bits))
            at, count = np.unique(both, return_counts=True)
            block = (at // BLOCK_BITS).astype(np.int32)
            inside = ((at % BLOCK_BITS) << np.uint64(1) | (count > 1)).astype("<u4")
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[starts]), pa.array([p.tobytes() for p in np.split(inside, starts[1:])], pa.binary())],
                ["block", "positions"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            bitmap = np.packbits(seen > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bitmap], pa.binary())], ["block", "bitmap"])

        block, seen = None, None
        for batch in batches:
            for own, positions in zip(batch["block"].to_pylist(), batch["positions"].to_pylist()):
                if own != block:
                    if block is not None:
                        yield row()
                    block, seen = own, np.zeros(BLOCK_BITS, np.uint8)
                at = np.frombuffer(positions, "<u4")
                seen[at >> 1] = np.minimum(seen[at >> 1] + 1 + (at & 1), 2)
        if block is not None:
            yield row()

    blocks = (
        hashes.mapInArrow(positions, "block int, positions binary")
        .repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bitmap binary")
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for block in blocks.toLocalIterator():
        at = block["block"] * (BLOCK_BITS // 8)
        bitmap[at : at + BLOCK_BITS // 8] = np.frombuffer(block["bitmap"], np.uint8)
    return bits, bitmap


def may_repeat(bitmap: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have both their bits in a filter of :func:`repeated_bits`."""
    found = [bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 for at in _bits(hashes, bits)]
    return (found[0] & found[1]).astype(bool)


def possibly_repeated(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test for whether a hash may occur more than once in ``hashes``; it is never
    false for one that does."""
    bits, bitmap = repeated_bits(hashes)
    shared = hashes.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_repeat(shared.value, bits, hashes.to_numpy()))

    return test


def find_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``key``, ``keep_id`` (the key of the copy to keep),
    ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the longest original stays, then the smallest key; a null key comes
    last.  Of rows that agree in all that, exactly one stays.  Digests are kept as a
    table under ``folder``, which all executors must reach; texts are read once.
    """
    spark = docs.sparkSession
    docs.select(
        F.col(key).alias("key"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        text_digest(F.col(text)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests").withColumn("hash", F.xxhash64("text_sha256"))
    repeated = possibly_repeated(digests.select("hash"))
    rows = digests.withColumn("repeated", repeated("hash"))
    first = F.min(F.struct(-F.col("chars"), F.col("key").isNull(), F.col("key").alias("key"), F.col("row").alias("row")))
    # Written, so that the join below starts from two plain tables and can split the
    # rows of one very common text over many tasks.
    (
        rows.where("repeated").groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("first.key").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")
        .write.parquet(f"{folder}/groups")
    )
    groups = spark.read.parquet(f"{folder}/groups")
    alone = rows.where(~F.col("repeated")).select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    met = rows.where("repeated").join(groups, "text_sha256").select(
        "key", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(met)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies of each other, with all their columns.

    Keeps the same rows as :func:`find_copies`.  Documents without a copy are not
    shuffled; of the others each task sends on only its best row of every text.
    """
    digest = text_digest(F.col(text))
    repeated = possibly_repeated(docs.select(F.xxhash64(digest).alias("hash")))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), digest.alias("digest"))
    marked = marked.withColumn("repeated", repeated(F.xxhash64("digest")))
    own = F.col("doc")[key]
    order = F.struct(-F.length(F.coalesce(F.col("doc")[text], F.lit(""))), own.isNull(), own)
    best = marked.where("repeated").groupBy("digest").agg(F.min_by("doc", order).alias("doc"))
    return marked.where(~F.col("repeated")).select("doc.*").unionByName(best.select("doc.*"))
