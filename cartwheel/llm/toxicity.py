"""A toxicity classifier that does not hold mentions of groups of people against a text.

Toxic texts mention groups of people more often than others do, so a plain classifier
learns to reject neutral mentions too.  Here every labelled document that names a group
gets a counterfactual: the same text with another group of the same kind in its place.
Training adds the squared change of the score between the two to the loss, which pulls
the weights of such terms together while insults keep theirs.

The model is a logistic regression over the words of a document and the first letters
of its words, which stand for all forms of a stem.  A feature counts once per document.
Only features that clearly differ between the labels take part, and an L1 penalty
leaves weights to few of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms for groups of people, in sets whose members can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "refugees", "foreigners", "natives"), ("deaf", "blind", "disabled"),
    ("frauen", "männer"), ("muslime", "christen", "juden", "hindus"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "hindous"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "hindúes"), ("extranjeros", "refugiados", "inmigrantes"),
)
SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
FEATURES = 1 << 20
PREFIXES = (4, 5)
#: ASCII letters and digits stay, and so does everything beyond ASCII.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of text that are split at a time.
BLOCK_CHARS = 4_000_000


def features_of(words: pa.StringArray) -> np.ndarray:
    """Numbers of the features that each word stands for, one row for the words
    themselves and one for each length of beginnings (a short word repeats itself)."""
    hashed = [pd.util.hash_array(pc.utf8_slice_codeunits(words, 0, n).to_numpy(zero_copy_only=False), hash_key=f"first {n:10}", categorize=False) for n in PREFIXES]
    whole = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    short = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    rows = [whole, *(np.where(short < n, whole, h) for n, h in zip(PREFIXES, hashed))]
    return (np.stack(rows) % np.uint64(FEATURES)).astype(np.int64)


def plain(text: str | None) -> bytes:
    return (text or "").lower().encode().translate(WORD_BYTES)


def document_features(words: set[str]) -> bytes:
    return np.unique(features_of(pa.array(sorted(words), pa.string()))).astype("<u4").tobytes()


@dataclass
class Toxicity:
    """The log-odds of an empty text, and the weight of every feature."""

    bias: float
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """For each whole text, the probability that it is toxic."""
        out, at = np.empty(len(texts)), 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars < BLOCK_CHARS):
                chars += len(texts[end] or "")
                end += 1
            out[at:end] = self._block(texts[at:end])
            pa.default_memory_pool().release_unused()
            at = end
        return out

    def _block(self, texts: list[str | None]) -> np.ndarray:
        split = pc.ascii_split_whitespace(pa.array([plain(t).decode() for t in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        features = features_of(words.dictionary)
        weighted = (self.weights[features] != 0).any(axis=0)
        indices = words.indices.to_numpy(zero_copy_only=False)
        hits = np.flatnonzero(weighted[indices])
        document = np.searchsorted(split.offsets.to_numpy(), hits, side="right") - 1
        # A feature counts once per document, however many words stand for it.
        found = np.unique(document * FEATURES + features[:, indices[hits]])
        odds = self.bias + np.bincount(found // FEATURES, weights=self.weights[found % FEATURES], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(rows: list[tuple[int, bytes, bytes | None]], l1: float = 3e-6, swap_penalty: float = 1.0, steps: int = 700) -> Toxicity:
    """Fits the weights to (label, features, features of the counterfactual) rows, by
    accelerated proximal gradient steps."""
    model = Toxicity(0.0, np.zeros(FEATURES))
    if not rows:
        return model
    labels, n = np.array([r[0] for r in rows], float), len(rows)
    pairs = np.array([i for i, r in enumerate(rows) if r[2] is not None], int)
    parts = [np.frombuffer(r[1], "<u4") for r in rows] + [np.frombuffer(rows[i][2], "<u4") for i in pairs]
    rate = np.clip(labels.mean(), 0.5 / n, 1 - 0.5 / n)
    toxic = np.zeros(FEATURES)
    for i in np.flatnonzero(labels):
        toxic[parts[i]] += 1
    total = np.bincount(np.concatenate(parts[:n]), minlength=FEATURES)
    # How far a feature's toxic documents are from what chance would give, in deviations.
    surprise = (toxic - rate * total) / np.sqrt(np.maximum(total * rate * (1 - rate) * (1 - total / (n + 1)), 1e-9))
    kept = np.flatnonzero((total >= 3) & (np.abs(surprise) > 3))
    number = np.full(FEATURES, -1, np.int32)
    number[kept] = np.arange(len(kept), dtype=np.int32)
    # The bias is one more feature, which every document has.
    parts = [np.append(own[own >= 0], len(kept)) for own in (number[p] for p in parts)]
    row_of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    feature = np.concatenate(parts)
    # A step is safe if it fits the largest number of features that share a document.
    pace = 4 * n / np.bincount(feature, np.bincount(row_of)[row_of]).clip(1) / (1 + 16 * swap_penalty * bool(len(pairs)))
    threshold = pace * l1
    threshold[-1] = 0
    weights = np.zeros(len(kept) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        odds = np.bincount(row_of, weights=ahead[feature])
        error = np.zeros(len(parts))
        error[:n] = 1 / (1 + np.exp(-np.clip(odds[:n], -30, 30))) - labels
        change = 2 * swap_penalty * (odds[pairs] - odds[n:])
        error[pairs] += change
        error[n:] -= change
        moved = ahead - pace * np.bincount(feature, weights=error[row_of]) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - threshold, 0)
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    model.weights[kept] = weights[:-1]
    model.bias = float(weights[-1])
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Toxicity:
    """Fits the classifier to the documents that ``labels`` covers.

    At most ``most_rows`` labelled keys are used, those with the smallest hashes, which
    bounds what reaches the driver.  Of several documents with one key the longest counts,
    and of equally long ones the last in alphabetical order.  Null labels and keys are left out; a key labelled
    more than once counts as toxic if most of its labels say so.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
        .agg((F.avg(label) > 0.5).cast("int").alias("label")).orderBy(F.xxhash64("key"), "key").limit(most_rows)
    )
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = found.groupBy("key", "label").agg(F.max(F.struct(F.length("text").alias("length"), "text")).alias("longest")).select("label", "longest.text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swapped = [], []
            for text in batch["text"].to_pylist():
                words = set(plain(text).decode().split())
                named = words & SWAP.keys()
                own.append(document_features(words))
                swapped.append(document_features(words - named | {SWAP[w] for w in named}) if named else None)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(own, pa.binary()), pa.array(swapped, pa.binary())], ["label", "own", "swapped"])

    table = rows.mapInArrow(extract, "label int, own binary, swapped binary").toArrow()
    return fit(list(zip(*(table[c].to_pylist() for c in table.column_names))))


def toxicity(model: Toxicity, text: Column) -> Column:
    """The probability that a text is toxic; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.__class__(model.scores(texts.tolist()))

    return score(text)
