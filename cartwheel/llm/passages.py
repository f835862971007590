"""Removal of passages that stand more than once in a corpus.

Every run of ``window`` words that also starts anywhere else, in any document, is
repeated, and all words inside such runs are removed.

Comparing all documents with all others would never end, so runs that could be equal
are brought together first.  Every run has an anchor, the smallest hash of the
eight-word phrases in it; equal runs have equal anchors.  Neighbouring runs mostly share
their anchor and travel together as one passage, and only if another passage has the
same anchor:

1. a first reading of the texts counts the anchors; a Bloom filter keeps the repeated;
2. a second reading cuts out the passages with such an anchor;
3. equal passages are counted, which settles the copies, however many there are;
4. the different ones are gathered in shards by anchor.  Each shard gets an FM-index,
   and its passages are streamed through it to find the runs that occur twice.

An anchor with more than :data:`CROWD` different passages does not fit a shard.  Its
passages are cut into single runs, for which step 3 says everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.exact import may_repeat, repeated_bits
from cartwheel.llm.fmindex import FMIndex

PHRASE = 8
CROWD = 5_000
#: Words of a shard that are indexed together, unless one anchor has more.
SHARD_WORDS = 300_000
#: Characters of text that are split at a time.
BLOCK_CHARS = 8_000_000
SPANS = "array<struct<begin: long, end: long>>"
SPANS_ARROW = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def blocks(texts: pa.Array, chars: int = BLOCK_CHARS) -> Iterator[pa.Array]:
    """Slices of ``texts`` of at most ``chars`` characters, or single long texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars)), at + 1)
        yield texts[at:upto]
        at = upto


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and where each text starts and ends among them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(real))[split.offsets.to_numpy()]
    return words.filter(pa.array(real)), bounds


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def find_anchors(words: pa.Array, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cuts texts into passages whose runs share an anchor.

    Returns for each passage its first word, its number of runs, its anchor, and whether
    the anchor's phrase stands in it more than once."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none, none.astype(bool)
    coded = words.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashed = known[coded.indices.to_numpy(zero_copy_only=False)]
    phrase = np.zeros(len(hashed) - PHRASE + 1, np.uint64)
    for n in range(PHRASE):
        phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + hashed[n : n + len(phrase)]
    phrase = (phrase ^ phrase >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    phrase ^= phrase >> np.uint64(32)
    # The lowest bits give way to the place, counted up and down, to see ties.  They tell
    # apart all places in two neighbouring runs.
    low = np.uint64(max(64, 1 << (window - PHRASE + 1).bit_length()) - 1)
    place = np.arange(len(phrase), dtype=np.uint64) & low
    first = _slide(phrase & ~low | place, window - PHRASE + 1)
    last = _slide(phrase & ~low | low - place, window - PHRASE + 1)
    anchor, tied = first & ~low, (first & low) != low - (last & low)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[: len(anchor)] == text[window - 1 :]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1 : len(anchor)] != text[: len(anchor) - 1]))
    # Neighbouring runs can also pass from one copy of the phrase to the next, with no run
    # that holds both.
    tied |= ~new & np.append(False, first[1:] != first[:-1])
    starts = np.flatnonzero(whole & (new | ~np.append(False, whole[:-1])))
    if not len(starts):
        return none, none, none, none.astype(bool)
    runs = np.add.reduceat(whole.astype(np.int64), starts)
    return starts, runs, anchor[starts].view(np.int64), np.logical_or.reduceat(tied & whole, starts)


def repeated_runs(passages: list[list[str]], asked: list[int], window: int) -> list[np.ndarray]:
    """For each of the passages numbered in ``asked``, which of its runs occur more than
    once in all of ``passages``, which differ from each other."""
    flat = pa.array([w for p in passages for w in [*p, ""]]).dictionary_encode()
    text = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.array([len(passages[i]) - window + 1 for i in asked])
    begins = np.cumsum([0, *(len(p) + 1 for p in passages[:-1])])[asked]
    starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found = FMIndex(text, window).repeated(text, starts, window)
    return np.split(found, np.cumsum(counts)[:-1])


def as_spans(runs: np.ndarray) -> list[dict]:
    """Rows of neighbouring runs: the first of each row, and the one after its last."""
    begins = np.flatnonzero(runs & ~np.append(False, runs[:-1]))
    ends = np.flatnonzero(runs & ~np.append(runs[1:], False)) + 1
    return [{"begin": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())]


def find_repeats(docs: DataFrame, folder: str, window: int = 35, text: str = "text") -> DataFrame:
    """The repeated runs of ``window`` words in ``docs``: ``digest`` of the text, and
    ``spans``, rows of neighbouring runs by the first words of the first run and of the
    one after the last.  Texts that have none are left out."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                _, _, anchor, tied = find_anchors(*split_words(block), window)
                anchor, count = np.unique(np.append(anchor, anchor[tied]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(count)], ["hash", "count"])

    counted = texts.mapInArrow(anchors, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    counted.where("count > 1").select("hash").write.parquet(f"{folder}/anchors")
    repeated = spark.read.parquet(f"{folder}/anchors")
    bits, bitmap = repeated_bits(repeated.union(repeated))
    shared = spark.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"]
            for block in blocks(batch["text"]):
                words, bounds = split_words(block)
                start, runs, anchor, _ = find_anchors(words, bounds, window)
                kept = may_repeat(shared.value, bits, anchor)
                start, runs, anchor = start[kept], runs[kept], anchor[kept]
                document = np.searchsorted(bounds, start, side="right") - 1
                sizes = runs + window - 1
                inside = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), words.take(pa.array(inside)))
                yield pa.RecordBatch.from_arrays(
                    [digests[: len(block)].take(pa.array(document)), pa.array(start - bounds[document]), pa.array(anchor),
                     pc.binary_join(lists, " ")],
                    ["digest", "start", "anchor", "passage"],
                )
                digests = digests[len(block) :]

    own = docs.select(F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own.mapInArrow(cut, "digest binary, start long, anchor long, passage string").withColumn("id", F.unhex(F.md5("passage"))).write.option("compression", "zstd").parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")

    different = passages.groupBy("anchor", "id").agg(F.count("*").alias("copies"), F.first("passage").alias("passage"))
    different.write.option("compression", "zstd").parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    crowded = different.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("anchor", "copies", "id", "passage")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            # Passages with copies are in the index, but are repeated anyway.
            asked = [i for i, (_, copies, _, _) in enumerate(shard) if copies == 1]
            runs = repeated_runs([p.split(" ") for *_, p in shard], asked, window) if asked else []
            hit = [(shard[i][2], as_spans(r)) for i, r in zip(asked, runs) if r.any()]
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in hit], pa.binary()), pa.array([s for _, s in hit], SPANS_ARROW)], ["id", "spans"])

        shard, size = [], 0
        for _, same_anchor in groupby(rows(batches), key=itemgetter(0)):
            group = list(same_anchor)
            if len(group) == 1 and group[0][1] > 1:
                continue
            shard += group
            size += sum(p.count(" ") for *_, p in group)
            if size >= SHARD_WORDS:
                yield found()
                shard, size = [], 0
        if shard:
            yield found()

    in_shards = (
        different.join(crowded, "anchor", "left_anti").select("anchor", "copies", "id", "passage")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, f"id binary, spans {SPANS}")
    )
    words = F.split("passage", " ")
    span = lambda begin, end: F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"))
    single = different.join(crowded, "anchor", "left_semi").select("id", words.alias("words")).select(
        "id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("run")
    ).select("id", "run", F.md5(F.array_join(F.slice("words", F.col("run") + 1, window), " ")).alias("content"))
    single.write.parquet(f"{folder}/single")
    single = spark.read.parquet(f"{folder}/single")
    single.groupBy("content").count().where("count > 1").select("content").write.parquet(f"{folder}/equal")
    by_run = single.join(spark.read.parquet(f"{folder}/equal"), "content").groupBy("id").agg(F.collect_list(span(F.col("run"), F.col("run") + 1)).alias("spans"))
    copied = different.where("copies > 1").select("id", F.array(span(F.lit(0), F.size(words) - window + 1)).alias("spans"))
    in_shards.unionByName(by_run).unionByName(copied).write.parquet(f"{folder}/runs")

    return (
        passages.select("id", "digest", "start").join(spark.read.parquet(f"{folder}/runs"), "id")
        .select("digest", "start", F.explode("spans").alias("span"))
        .groupBy("digest").agg(F.collect_set(span(F.col("start") + F.col("span.begin"), F.col("start") + F.col("span.end"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, folder: str, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, its other
    words joined by single spaces.  A null text has no words.  All copies of a repeated
    run go, the first one too.  Tables made on the way are written under ``folder``,
    which all executors must reach."""
    find_repeats(docs, folder, window, text).write.parquet(f"{folder}/repeats")
    repeats = docs.sparkSession.read.parquet(f"{folder}/repeats")
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = own.withColumn("digest", F.unhex(F.md5("text"))).join(repeats, "digest", "left").select("key", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                words = text.encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, spans.values.field("begin").to_numpy(), 1)
                    np.add.at(change, spans.values.field("end").to_numpy() + window - 1, -1)
                    words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["key", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(remove, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_removed long, kept string")
