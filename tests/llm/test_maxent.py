from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm import maxent
from cartwheel.llm.maxent import CLASSES, class_probabilities, feature_rows, hash_features, read_tokens, score_texts, words_before


def plain_tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def made_texts(odd_texts):
    """Made-up texts in two made-up languages with endings of their own."""
    rng = random.Random(8)
    stems = [a + b for a in "bdfgk" for b in "aeiou"]
    return list(odd_texts) + [
        " ".join(rng.choice(stems) + rng.choice(ends) for _ in range(60)) for _ in range(150) for ends in (("ung", "en", "isch"), ("oso", "ita", "ar"))
    ]


def test_scores(make_docs, run_dir, odd_texts, monkeypatch):
    texts = made_texts(odd_texts)
    trained = [n for n in range(len(texts)) if n % 3]
    counts = Counter(t for n in trained for t in plain_tokens(texts[n]))
    total, different = sum(counts.values()), len(counts)
    docs = make_docs([*enumerate(texts), (None, "no id")]).repartition(3)
    for frequent in (1_000_000, 20):
        monkeypatch.setattr(maxent, "FREQUENT", frequent)
        found = score_texts(docs, F.col("doc_id") % 3 != 0, f"{run_dir}/{frequent}").collect()
        assert len(found) == len(texts) + 1
        for r in found:
            tokens = plain_tokens("no id" if r["key"] is None else texts[r["key"]])
            base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (different + 1))) for t in tokens)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
            assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        held_out = [r for r in found if not r["trained"] and r["key"] is not None and r["key"] >= len(odd_texts)]
        assert sum(r["score"] for r in held_out) > 0.95 * sum(r["base_score"] for r in held_out)
        assert all(r["score"] <= 0 for r in found)


def test_class_probabilities_add_up_to_one():
    tokens, classes, bounds = read_tokens(pa.array(["a b c", "", None, "A  b"]))
    assert np.diff(bounds).tolist() == [4, 1, 1, 3] and (classes[bounds[1:] - 1] == CLASSES - 1).all()
    rows = feature_rows(hash_features(words_before(tokens, bounds)), 8192)
    assert (rows[0] == rows[4]).all() and (rows[1] == rows[7]).all()
    weights = np.random.default_rng(1).normal(size=(8192, CLASSES)).astype(np.float32)
    assert np.allclose(class_probabilities(weights, rows).sum(axis=1), 1, atol=1e-5)


def test_no_documents_and_nothing_to_train_on(make_docs, run_dir):
    assert score_texts(make_docs([]), F.lit(True), f"{run_dir}/none").collect() == []
    row = score_texts(make_docs([(1, "a b")]), F.lit(False), f"{run_dir}/untrained").collect()[0]
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)


def test_weights_grow_with_the_features(monkeypatch):
    """Made-up places: a class for every pair of words before it, far more pairs than a small matrix could hold."""
    rng = np.random.default_rng(5)
    pairs = rng.integers(1, 300, (2, 20_000)).astype(np.uint32)
    before = np.concatenate([pairs, np.zeros((1, pairs.shape[1]), np.uint32)])[:, rng.integers(0, pairs.shape[1], 300_000)]
    classes = (before[0] * 7 + before[1] * 13) % 11 * (before[0] ^ before[1]) % CLASSES
    bounds = np.array([0, 100_000, 300_000])
    places = [p for _, p in maxent.pack_places(before, classes, np.array([True, False]), bounds, np.zeros(len(classes), np.uint8), 0)]
    read, same, trained = places[0].unpack()
    assert (read == before).all() and (same == classes).all() and trained.sum() == 100_000
    assert np.bincount(places[0].text_of_place()).tolist() == [100_000, 200_000]
    hashes = hash_features(before[:, :100_000])
    different = len(np.unique(hashes))
    assert abs(maxent.count_features([hashes]) - different) < 0.01 * different
    grown = maxent.score_shard(places)[100_000:].mean()
    monkeypatch.setattr(maxent, "count_features", lambda hashes: 8191)
    assert grown > maxent.score_shard(places)[100_000:].mean() + 0.1


def test_scores_over_many_shards(make_docs, run_dir, odd_texts, monkeypatch):
    """Every place is scored once, however many shards there are."""
    texts = made_texts(odd_texts)
    docs = make_docs([*enumerate(texts)]).repartition(3)
    monkeypatch.setattr(maxent, "SHARD_TOKENS", 1_000)
    monkeypatch.setattr(maxent, "score_shard", lambda places: np.full(sum(p.size for p in places), -1.0))
    found = score_texts(docs, F.lit(True), f"{run_dir}/shards").collect()
    assert len(found) == len(texts)
    in_class, words = Counter(), Counter()
    tokens, classes, bounds = read_tokens(pa.array(texts))
    for token, own in zip(tokens.tolist(), classes.tolist()):
        in_class[own] += 1
        words[token] += 1
    different = Counter(dict(zip(tokens.tolist(), classes.tolist())).values())
    for r in found:
        at = range(bounds[r["key"]], bounds[r["key"] + 1])
        score = sum(math.log10((words[int(tokens[n])] + 0.5) / (in_class[int(classes[n])] + 0.5 * (different[int(classes[n])] + 1))) - 1 for n in at)
        assert math.isclose(r["score"], score, rel_tol=1e-9)


def test_a_shard_takes_little_memory_beside_its_weights():
    """Made-up places of few words, so that the weights are small."""
    rng = np.random.default_rng(6)
    before, classes = rng.integers(1, 20, (3, 50_000)).astype(np.uint32), rng.integers(0, CLASSES, 50_000)
    packed = [p for _, p in maxent.pack_places(before, classes, np.array([True]), np.array([0, 50_000]), np.zeros(50_000, np.uint8), 0)]
    places = packed * 20
    tracemalloc.start()
    try:
        assert len(maxent.score_shard(places)) == 1_000_000
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 * 1_000_000
