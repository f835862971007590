"""Packing of documents into training sequences of a fixed window with hardly any padding.

A document longer than the window is first cut into whole windows, which are full
sequences of their own.  What is left of each document, its remainder, is shorter than
the window.  Remainders of the whole corpus are matched up by their lengths alone:

1. list every combination of two or three lengths that fills the window exactly;
2. find how often to repeat each combination, by non-negative least squares against
   the histogram of the remainders;
3. round the counts down, and deal the remainders out to the planned places;
4. lay the few remainders without a place end to end, longest first, and cut them
   where a window is full.

Only the last sequence of step 4 can be short, so a corpus has at most one padded one.
The histogram and the plan have no more entries than the window has tokens or lengths
have combinations, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tokens import encoder


#: Documents or pieces whose ids a task handles together.
ROWS = 1_000


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into slices.  Memory that a slice needed is given back after it, as worker
    processes live on while other stages run."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)
            pa.default_memory_pool().release_unused()


def combinations_filling(window: int) -> np.ndarray:
    """Every way to fill the window with two or three lengths, as rows of three
    lengths in ascending order (the first is 0 where there are two)."""
    a = np.arange(0, window // 3 + 1)
    pairs = [np.stack([np.full(m, i), b, window - i - b], axis=1)
             for i in a.tolist() for b in [np.arange(max(i, 1), (window - i) // 2 + 1)] for m in [len(b)]]
    return np.concatenate(pairs)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, tolerance: float = 0.002) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    lengths used come closest to ``histogram`` (``histogram[n]`` pieces of length n).

    Coordinate descent: each step moves the combinations with the largest gains, no two
    of which share a length, to their best values.  That leaves most counts at zero,
    and the others worth rounding.  It ends when no step would move half a sequence, or
    all lengths together less than ``tolerance`` of the pieces.
    """
    rest = histogram.astype(float)
    rest[0] = 0.0
    a, b, c = np.ascontiguousarray(combos.T)
    norm = np.where(a == 0, 2.0, 3.0) + np.choose((a == b).astype(int) + (b == c), [0.0, 2.0, 6.0])
    x = np.zeros(len(combos))
    least = max(0.5, tolerance * rest.sum() / len(histogram))
    for _ in range(20 * len(histogram)):
        step = np.maximum((rest[a] + rest[b] + rest[c]) / norm, -x)
        gain = step * step * norm
        top = np.argpartition(gain, -256)[-256:] if len(gain) > 256 else np.arange(len(gain))
        touched, moved = set(), False
        for j in top[np.argsort(-gain[top])].tolist():
            lengths = {a[j], b[j], c[j]} - {0}
            if abs(step[j]) < least or touched & lengths:
                continue
            touched |= lengths
            moved = True
            x[j] += step[j]
            np.subtract.at(rest, combos[j], step[j])
            rest[0] = 0.0
        if not moved:
            break
    return x


@dataclass
class Plan:
    """Where the n-th piece of each length goes.

    Pieces ``first[i]`` and up to the next entry of length ``length[i]`` go to the
    sequences from ``sequence[i]`` on, at ``offset[i]``.  Entries with ``offset`` -1
    stand for pieces without a planned place; ``sequence`` is then the position of the
    first in the row of all such pieces.
    """

    window: int
    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    base: int

    def place(self, length: int, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pieces of one length: their sequence, offset, and whether they may be cut."""
        own = slice(*np.searchsorted(self.length, [length, length + 1]))
        i = np.searchsorted(self.first[own], nth, side="right") - 1 + own.start
        behind = nth - self.first[i]
        free = self.offset[i] < 0
        position = self.sequence[i] + behind * length
        sequence = np.where(free, self.base + position // self.window, self.sequence[i] + behind)
        return sequence, np.where(free, position % self.window, self.offset[i]), free


def make_plan(histogram: np.ndarray, sequences_before: int) -> Plan:
    """Places for ``histogram[n]`` remainders of each length n below the window."""
    window = len(histogram)
    left = histogram.astype(np.int64)
    left[0] = 0
    combos = combinations_filling(window)
    counts = np.floor(repeat_counts(left, combos) + 1e-9).astype(np.int64)
    taken, entries, sequence = np.zeros(window, np.int64), [], sequences_before
    for j in np.flatnonzero(counts).tolist():
        lengths = [n for n in combos[j].tolist() if n]
        repeat = min(int(counts[j]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if repeat:
            offset = 0
            for n in lengths:
                entries.append((n, taken[n], sequence, offset))
                taken[n] += repeat
                left[n] -= repeat
                offset += n
            sequence += repeat
    position = 0
    for n in range(window - 1, 0, -1):
        entries.append((n, taken[n], position, -1))
        position += int(left[n]) * n
    table = np.array(sorted(entries, key=lambda e: (e[0], e[1], e[3] < 0)), np.int64).reshape(-1, 4).T
    return Plan(window, *table, base=sequence)


PIECE = "start long, length long, doc_tokens long, remainder int, part int, nth long, ids binary"


def cut_documents(
    docs: DataFrame, tokenizer: str, window: int, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Every document's whole windows as one row (``remainder`` 0) and its remainder as
    another, with the token ids.  ``nth`` counts, within the task ``part``, the windows
    or the equally long remainders before it."""
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.spark_partition_id().alias("part")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        size, seen = encode.dtype.itemsize, np.zeros(window, np.int64)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in in_slices(batches):
            of, pieces = [], []
            for i, ids in enumerate(encode.encode(batch["text"].to_pylist())):
                ids += end
                tokens = len(ids) // size
                whole, rest = tokens // window * window, tokens % window
                for start, length, kind, count in ((0, whole, 0, whole // window), (whole, rest, rest, 1)):
                    if length:
                        of.append(i)
                        pieces.append((start, length, tokens, kind, int(seen[kind]), ids[start * size : (start + length) * size]))
                        seen[kind] += count
            if pieces:
                start, length, tokens, kind, nth, ids = zip(*pieces)
                own = batch.take(pa.array(of))
                yield pa.RecordBatch.from_arrays(
                    [own["key"], pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.int64()),
                     pa.array(kind, pa.int32()), own["part"], pa.array(nth, pa.int64()), pa.array(ids, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "remainder", "part", "nth", "ids"],
                )

    return rows.mapInArrow(cut, f"key {rows.schema['key'].dataType.simpleString()}, {PIECE}")


def pack(
    docs: DataFrame, folder: str, tokenizer: str, window: int = 1024, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Packs the token ids of every document into sequences of ``window`` tokens.

    Returns one row per piece: ``key``, ``start`` (the piece's first token in its
    document), ``length``, ``doc_tokens``, ``sequence_id`` (from 0, without gaps),
    ``offset`` in that sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    A null text counts as empty; every document ends with ``end_id``, so even an empty
    one has a token.  Rows with equal keys are packed as separate documents.

    The cut documents are kept as a table under ``folder``, which all executors must
    reach: a piece's number among those of its length, and so its place, then stay the
    same when a task is repeated.
    """
    cut_documents(docs, tokenizer, window, key, text, end_id).write.parquet(f"{folder}/pieces")
    pieces = docs.sparkSession.read.parquet(f"{folder}/pieces")
    # Numbers within a task become numbers within the corpus by adding up the tasks before.
    full = F.when(F.col("remainder") == 0, F.col("length") / window).otherwise(1).cast("long")
    counts = pieces.groupBy("remainder", "part").agg(F.sum(full).alias("pieces"))
    before = Window.partitionBy("remainder").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that their size, a row for each length and task, is known to the join: while they fit a
    # broadcast, the token ids stay where they are.
    counts.select("remainder", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before")).write.parquet(f"{folder}/offsets")
    offsets = docs.sparkSession.read.parquet(f"{folder}/offsets")
    histogram = np.zeros(window, np.int64)
    for row in counts.groupBy("remainder").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row["remainder"]] = row["pieces"]
    plan = make_plan(histogram, sequences_before=int(histogram[0]))
    size = encoder(tokenizer).dtype.itemsize

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            of, placed = [], []
            remainder = batch["remainder"].to_numpy()
            nth = batch["nth"].to_numpy() + batch["before"].to_numpy()
            starts, lengths, ids = batch["start"].to_pylist(), batch["length"].to_pylist(), batch["ids"]
            spots: dict[int, tuple] = {}
            for kind in np.unique(remainder[remainder > 0]).tolist():
                at = np.flatnonzero(remainder == kind)
                spots |= zip(at.tolist(), zip(*(v.tolist() for v in plan.place(kind, nth[at]))))
            for i, (start, length, number) in enumerate(zip(starts, lengths, nth.tolist())):
                data = np.frombuffer(ids[i].as_buffer(), f"<u{size}").astype("<u4")
                sequence, offset, _ = spots.get(i, (number, 0, False))
                done = 0
                while done < length:
                    n = min(window - offset, length - done)
                    of.append(i)
                    placed.append((start + done, n, sequence, offset, data[done : done + n].tobytes()))
                    done, sequence, offset = done + n, sequence + 1, 0
            if placed:
                start, length, sequence, offset, data = zip(*placed)
                own = batch.select(["key", "doc_tokens"]).take(pa.array(of))
                yield pa.RecordBatch.from_arrays(
                    [own["key"], pa.array(start, pa.int64()), pa.array(length, pa.int64()), own["doc_tokens"],
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(data, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    kind = pieces.schema["key"].dataType.simpleString()
    return pieces.join(offsets, ["remainder", "part"]).select("key", "start", "length", "doc_tokens", "remainder", "nth", "before", "ids").mapInArrow(
        place, f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
