"""A language model that scores whole texts: hashed maximum entropy over word classes.

The probability of a word is split in two.  Its class, given by its last letters, is
predicted from the words before it by a log-linear model: features for the last word,
the last two together and single words further back (skips) are hashed to rows of a
weight matrix, which are added up and normalised over the classes.  The word itself is
then drawn from the words of its class by how often each stands in the training texts.

The weights grow with the corpus and are never in one place.  Every place in a text goes
to a shard by the word before it, and each shard learns weights of its own from all its
training places, in a matrix with a row for each feature that it counted.  Then it scores
its places, and the sums per text are added up over the shards.

Word counts cover all training texts.  The most frequent words, at most :data:`FREQUENT`
of them, are broadcast; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.passages import blocks, split_words

CLASSES = 32
#: How many words back single words are used as features, beside the last two together.
SKIPS = (1, 2, 4)
FREQUENT = 1_000_000
#: Tokens of a gradient step.
BATCH = 8_192
PLACES = pa.struct([("first_row", pa.int64()), ("texts", pa.int64()), ("size", pa.int64()), ("counts", pa.binary()), ("words", pa.binary())])
#: Number of the token that ends a text; no word has it.
END = np.uint64(1)
#: Training tokens of a shard.  A last word with over a quarter of them is split by the word before it.
SHARD_TOKENS = 1_000_000
#: Characters of text that are read at a time.
BLOCK_CHARS = 4_000_000
#: Texts whose sums a task keeps before it passes them on.
OPEN_TEXTS = 10_000_000


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of ``texts`` in a row as hashes, their classes, and where each text
    starts and ends.  Tokens are the words, A-Z in lower case, and an end."""
    words, bounds = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashed[hashed <= END] += np.uint64(2)
    ending = pd.util.hash_array(pc.utf8_slice_codeunits(coded.dictionary, -2).to_numpy(zero_copy_only=False), categorize=False)
    at = coded.indices.to_numpy(zero_copy_only=False)
    tokens = np.insert(hashed[at], bounds[1:], END)
    classes = np.insert((ending % np.uint64(CLASSES - 1)).astype(np.int64)[at], bounds[1:], CLASSES - 1)
    return tokens, classes, bounds + np.arange(len(bounds))


def words_before(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The words at the distances :data:`SKIPS` before each place, a row for each distance; 0 where
    the text has none."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = np.zeros((len(SKIPS), len(words)), words.dtype)
    for own, distance in zip(out, SKIPS):
        own[distance:] = words[: max(len(words) - distance, 0)]
        own[place < distance] = 0
    return out


def hash_features(before: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each place, a row for each kind of feature."""
    before = before.astype(np.uint64)
    seen = np.concatenate([before, before[:1] * np.uint64(0x9E3779B1) + before[1:2]])
    seen += np.arange(1, len(seen) + 1, dtype=np.uint64)[:, None] << np.uint64(56)
    seen *= np.uint64(0xBF58476D1CE4E5B9)
    seen ^= seen >> np.uint64(29)
    seen *= np.uint64(0x94D049BB133111EB)
    return (seen >> np.uint64(32)).astype(np.uint32)


def feature_rows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The rows, of ``size``, that hold the weights for each place; the last one is for all."""
    rows = np.full((hashes.shape[1], len(hashes) + 1), size - 1, np.int32)
    rows[:, :-1] = (hashes % np.uint32(max(size - 1, 1))).T
    return rows


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    odds = np.take(weights, rows[:, 0], axis=0)
    for n in range(1, rows.shape[1] - 1):
        odds += np.take(weights, rows[:, n], axis=0)
    odds += weights[-1]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def gradient_steps(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float = 0.6) -> None:
    """Fits the weights to some tokens in place, each row at its own pace; ``squares`` has a
    number for each row."""
    for at in range(0, len(rows), BATCH):
        own = rows[at : at + BATCH]
        error = class_probabilities(weights, own)
        error[np.arange(len(own)), classes[at : at + BATCH]] -= 1
        # Row and token in one number: sorting these is faster than finding an order.
        pairs = np.sort((own[:, :-1].astype(np.int64) * BATCH + np.arange(len(own))[:, None]).ravel())
        ordered, token = pairs // BATCH, pairs % BATCH
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        times = np.diff(np.append(starts, len(ordered)))
        # Most features stand once among so few tokens; only the others need adding up.
        gradient, often = np.take(error, token[starts], axis=0), times > 1
        if often.any():
            gradient[often] = np.add.reduceat(np.take(error, token[np.repeat(often, times)], axis=0), np.append(0, np.cumsum(times[often])[:-1]))
        for touched, change in ((ordered[starts], gradient), (own[:1, -1], error.sum(axis=0, keepdims=True))):
            squares[touched] += np.einsum("ij,ij->i", change, change)
            change *= (rate / np.sqrt(squares[touched] + 1e-6))[:, None]
            weights[touched] -= change


@dataclass
class Places:
    """The places of a block of texts that belong to one shard, packed: how many each text has, and
    for each place the words before it, its class, and whether its text is for training."""

    first_row: int
    texts: int
    size: int
    counts: bytes
    words: bytes

    def unpack(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words before, classes, and which places are for training."""
        width = 4 * len(SKIPS)
        planes = np.frombuffer(pa.decompress(self.words, self.size * (width + 1), "zstd"), np.uint8).reshape(width + 1, self.size)
        before = np.ascontiguousarray(planes[:-1].reshape(len(SKIPS), 4, -1).transpose(0, 2, 1)).view(np.uint32)[:, :, 0]
        return before, planes[-1] % CLASSES, planes[-1] >= CLASSES

    def text_of_place(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.frombuffer(pa.decompress(self.counts, 4 * self.texts, "zstd"), np.uint32))


def pack_places(before: np.ndarray, classes: np.ndarray, trained: np.ndarray, bounds: np.ndarray, shard: np.ndarray, first_row: int) -> Iterator[tuple[int, Places]]:
    """The places of a block of texts by shard.  Bytes of equal weight stand together, which packs well."""
    order = np.argsort(shard, kind="stable")
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    planes = np.empty((4 * len(SKIPS) + 1, len(order)), np.uint8)
    planes[:-1] = np.take(before, order, axis=1).view(np.uint8).reshape(len(SKIPS), -1, 4).transpose(0, 2, 1).reshape(4 * len(SKIPS), -1)
    planes[-1] = (classes + CLASSES * trained[text])[order]
    text, ordered = text[order], shard[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    for start, end in zip(starts, np.append(starts[1:], len(order))):
        counts = np.bincount(text[start:end], minlength=len(bounds) - 1).astype(np.uint32)
        packed = (pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (counts, planes[:, start:end]))
        yield int(ordered[start]), Places(first_row, len(counts), int(end - start), *packed)


def merged(places: list[Places]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature hashes, classes and which places are for training, for many packed places at a time."""
    at = 0
    while at < len(places):
        upto, size = at, 0
        while upto < len(places) and size < 2 * SHARD_TOKENS:
            size += places[upto].size
            upto += 1
        unpacked = (p.unpack() for p in places[at:upto])
        # Hashing takes several times the memory of its result, so it is done for one block of texts at a time.
        yield tuple(np.concatenate(x, axis=-1) for x in zip(*((hash_features(before), *rest) for before, *rest in unpacked)))
        at = upto


def count_features(hashes: Iterable[np.ndarray]) -> int:
    """About how many different features there are, by the share of slots they fill."""
    slots = np.zeros(1 << 24, bool)
    for own in hashes:
        slots[own >> np.uint32(8)] = True
    free = max(len(slots) - np.count_nonzero(slots), 1)
    return int(np.ceil(len(slots) * np.log(len(slots) / free)))


def score_shard(places: list[Places]) -> np.ndarray:
    """Learns the weights of a shard from its training places and returns the log10 probability of
    the class at every place."""
    first = list(islice(merged(places), 2))
    # Nearly every shard is unpacked once and kept; a larger one is unpacked for each reading.
    read = (lambda: first) if len(first) < 2 else (lambda: merged(places))
    size = count_features(hashes[:, trained] for hashes, _, trained in read()) + 1
    weights, squares = np.zeros((size, CLASSES), np.float32), np.zeros(size, np.float32)
    for hashes, classes, trained in read():
        learnt = np.flatnonzero(trained)
        for at in range(0, len(learnt), BATCH):
            own = learnt[at : at + BATCH]
            gradient_steps(weights, squares, feature_rows(hashes[:, own], size), classes[own])
    logs = []
    for hashes, classes, _ in read():
        for at in range(0, len(classes), BATCH):
            chance = class_probabilities(weights, feature_rows(hashes[:, at : at + BATCH], size))
            logs.append(np.log10(np.maximum(chance[np.arange(len(chance)), classes[at : at + BATCH]], 1e-30)))
    return np.concatenate(logs)


def count_tokens(texts: DataFrame, folder: str) -> DataFrame:
    """How often each token stands in ``texts``: ``token``, ``class``, ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_CHARS):
                tokens, classes, _ = read_tokens(block)
                token, first, count = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(count)], ["token", "class", "count"])
                # Workers live on after their task, and would keep this memory beside what later steps need.
                pa.default_memory_pool().release_unused()

    counts = texts.mapInArrow(count, "token long, class int, count long").groupBy("token", "class").agg(F.sum("count").alias("count"))
    counts.write.parquet(f"{folder}/counts")
    return texts.sparkSession.read.parquet(f"{folder}/counts")


@dataclass
class ClassTotals:
    """Of the training tokens: all, different ones, and both for each class."""

    tokens: int
    different: int
    in_class: np.ndarray
    different_in_class: np.ndarray


def frequent_tokens(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens above the lowest count that no more than ``most`` tokens reach."""
    least, found = 1, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("tokens")).orderBy(F.desc("count")).toLocalIterator():
        found += row["tokens"]
        if found > most:
            least = row["count"] + 1
            break
    table = counts.where(F.col("count") >= least).select("token", "count").toArrow()
    token, count = (table[c].to_numpy() for c in ("token", "count"))
    order = np.argsort(token)
    return token[order], count[order]


def score_texts(docs: DataFrame, trained: Column, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every document by a model of those for which ``trained`` is true.

    Returns per document ``key``, ``trained``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, and log10 probabilities of the whole text:
    ``base_score`` by smoothed word counts alone, ``score`` by the model.  A null text
    counts as empty and has just the end.  Tables made on the way are written under
    ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(trained, F.lit(False)).alias("trained"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.where("trained").select("text")
    counts = count_tokens(texts, folder)
    totals = ClassTotals(0, 0, np.zeros(CLASSES), np.zeros(CLASSES))
    for r in counts.groupBy("class").agg(F.sum("count").alias("all"), F.count("*").alias("different")).collect():
        totals.in_class[r["class"]], totals.different_in_class[r["class"]] = r["all"], r["different"]
        totals.tokens += r["all"]
        totals.different += r["different"]
    shards = totals.tokens // SHARD_TOKENS + 1
    shared = spark.sparkContext.broadcast((totals, *frequent_tokens(counts, FREQUENT)))
    kind = rows.schema["key"].dataType.simpleString()
    text_type = f"struct<key: {kind}, trained: boolean, n_tokens: long, n_frequent: long, frequent_logs: double, totals_logs: double, others: array<long>>"
    places_type = "struct<first_row: long, texts: long, size: long, counts: binary, words: binary>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, known, count = shared.value
        of_class = np.log10(totals.in_class + 0.5 * (totals.different_in_class + 1))
        rank = np.empty(len(known), np.uint32)
        rank[np.argsort(-count, kind="stable")] = np.arange(1, len(known) + 1)
        for batch in batches:
            at = 0
            for block in blocks(batch["text"], BLOCK_CHARS):
                tokens, classes, bounds = read_tokens(block)
                different, back = np.unique(tokens.view(np.int64), return_inverse=True)
                place = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
                found = known[place] == different if len(known) else np.zeros(len(different), bool)
                times = np.where(found, count[place], 0) if len(known) else np.zeros(len(different), np.int64)
                logs = np.where(found, np.log10(times + 0.5), 0.0)
                # Frequent words have small numbers, which pack well; all others keep half of their hash.
                words = (different.view(np.uint64) >> np.uint64(32)).astype(np.uint32) | np.uint32(1 << 31)
                words[found] = rank[place[found]]
                starts, is_known = bounds[:-1], found[back]
                rest = pa.array(np.append(0, np.cumsum(~is_known))[bounds], pa.int32())
                own = batch.slice(at, len(block))
                at += len(block)
                text = pa.StructArray.from_arrays(
                    [own["key"], own["trained"], pa.array(np.diff(bounds)), pa.array(np.add.reduceat(is_known.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(logs[back], starts)), pa.array(np.add.reduceat(of_class[classes], starts)),
                     pa.ListArray.from_arrays(rest, pa.array(tokens.view(np.int64)[~is_known]))],
                    ["key", "trained", "n_tokens", "n_frequent", "frequent_logs", "totals_logs", "others"],
                )
                # Texts travel beside the places, in shards below zero that hold few texts each.
                first_row = own["row"][0].as_py()
                shard = pa.array((-1 - own["row"].to_numpy() % (2**31 - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([shard, own["row"], text, pa.nulls(len(own), PLACES)], ["shard", "row", "text", "places"])
                before = words_before(words[back], bounds)
                parts = np.append(np.uint32(1), (times // (SHARD_TOKENS // 4) + 1).astype(np.uint32)[back[:-1]])
                mixed = before[0].astype(np.uint64) + (before[1] % parts).astype(np.uint64) * np.uint64(0x9E3779B1)
                shard = (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) % np.uint64(shards)
                trained = own["trained"].to_numpy(zero_copy_only=False)
                packed = list(pack_places(before, classes, trained, bounds, shard.astype(np.min_scalar_type(shards)), first_row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in packed], pa.int32()), pa.array([first_row] * len(packed), pa.int64()),
                     pa.nulls(len(packed), text.type), pa.array([vars(p) for _, p in packed], PLACES)],
                    ["shard", "row", "text", "places"],
                )
                pa.default_memory_pool().release_unused()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        shard, places, kind = None, [], None

        def add() -> None:
            logs, at = score_shard(places), 0
            for p in places:
                own = np.bincount(p.text_of_place(), logs[at : at + p.size], p.texts)
                sums[p.first_row] = sums[p.first_row] + own if p.first_row in sums else own
                at += p.size
            pa.default_memory_pool().release_unused()

        def summed() -> Iterator[pa.RecordBatch]:
            for first_row, own in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([first_row]), pa.nulls(1, kind), pa.array([own.tobytes()])], ["row", "text", "sums"])
            sums.clear()

        for batch in batches:
            is_text, kind = pc.is_valid(batch["text"]), batch["text"].type
            texts = batch.filter(is_text)
            yield pa.RecordBatch.from_arrays([texts["row"], texts["text"], pa.nulls(len(texts), pa.binary())], ["row", "text", "sums"])
            # Places are most of a batch: only those of the open shard are copied.
            for n in np.flatnonzero(~is_text.to_numpy(zero_copy_only=False)):
                number = batch["shard"][n].as_py()
                if places and number != shard:
                    add()
                    places = []
                    if sum(map(len, sums.values())) > OPEN_TEXTS:
                        yield from summed()
                shard = number
                places.append(Places(**batch["places"][n].as_py()))
        if places:
            add()
            yield from summed()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first_row, own in zip(batch["row"].to_pylist(), batch["sums"].to_pylist()):
                sums[first_row] = sums.get(first_row, 0) + np.frombuffer(own)
        for first_row, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(first_row + np.arange(len(own))), pa.array(own)], ["row", "class_logs"])

    read_rows = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        read, f"shard int, row long, text {text_type}, places {places_type}"
    )
    by_shard = read_rows.repartition("shard").sortWithinPartitions("shard")
    by_shard.mapInArrow(score, f"row long, text {text_type}, sums binary").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    texts = scored.where("text is not null").select("row", "text.*")
    class_logs = scored.where("text is null").select("row", "sums").repartition("row").mapInArrow(add_up, "row long, class_logs double")
    others = texts.select("row", F.explode("others").alias("token")).join(counts.select("token", "count"), "token", "left").groupBy("row").agg(
        F.count("count").alias("n_others"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("other_logs")
    )
    logs = F.col("frequent_logs") + F.coalesce("other_logs", F.lit(0.0))
    return texts.drop("others").join(class_logs, "row").join(others, "row", "left").select(
        "key", "trained", "n_tokens", (F.col("n_frequent") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(totals.tokens + 0.5 * (totals.different + 1))))).alias("base_score"),
        (logs + F.col("class_logs") - F.col("totals_logs")).alias("score"),
    )
