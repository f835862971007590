from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cartwheel.llm import passages
from cartwheel.llm.fmindex import FMIndex
from cartwheel.llm.passages import remove_repeats


def plain_removal(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def made_texts(odd_texts):
    """Made-up texts that share passages, some short of a window, some periodic."""
    rng = random.Random(6)
    words = [f"w{n}" for n in range(40)] + ["Über", "the", "the", "of"]
    some = lambda n: rng.choices(words, k=n)
    shared = [some(n) for n in (11, 12, 13, 30, 90)]
    texts = list(odd_texts)
    for n in range(150):
        parts = [some(rng.choice((0, 3, 20, 60))), rng.choice(shared), some(rng.choice((0, 1, 30)))]
        texts.append("  ".join(w for p in parts for w in p))
    texts += ["a b " * 30, "x " * 12, "y " * 13, "z " * 200, " ".join(shared[3]), texts[-1], texts[-2] + "\n"]
    return texts


def test_repeated_runs_are_removed(make_docs, run_dir, odd_texts, monkeypatch):
    texts = made_texts(odd_texts)
    wanted = sorted((n, *r) for n, r in enumerate(plain_removal(texts, 12)))
    assert 50 < sum(w[2] > 0 for w in wanted) < len(wanted) - 5
    docs = make_docs(enumerate(texts)).repartition(4)
    for crowd, shard in ((5_000, 300_000), (1, 300_000), (5_000, 100)):
        monkeypatch.setattr(passages, "CROWD", crowd)
        monkeypatch.setattr(passages, "SHARD_WORDS", shard)
        found = remove_repeats(docs, f"{run_dir}/{crowd}-{shard}", window=12).collect()
        assert sorted(tuple(r) for r in found) == wanted


def test_texts_that_recur_at_any_distance(make_docs, run_dir):
    period = 35 - passages.PHRASE + 1
    texts = [" ".join(f"p{n}w{i}" for i in range(n)) for n in range(period - 2, period + 10)]
    texts = [" ".join([t] * 3) for t in texts]
    found = remove_repeats(make_docs(enumerate(texts)), run_dir, window=35).collect()
    assert sorted(tuple(r) for r in found) == [(n, *r) for n, r in enumerate(plain_removal(texts, 35))]
    assert all(r["n_removed"] == r["n_words"] for r in found)


def test_passages_know_of_a_phrase_that_recurs():
    for window in (12, 35, 71, 72, 100):
        for period in range(passages.PHRASE, window + 5):
            words, bounds = passages.split_words(pa.array([" ".join([f"w{i}" for i in range(period)] * 3)]))
            if len(words) < window + period:
                continue
            _, _, anchor, tied = passages.find_anchors(words, bounds, window)
            assert len(np.unique(anchor)) < len(anchor) or tied.any(), (window, period)


def test_nothing_repeated_and_no_documents(make_docs, run_dir):
    found = remove_repeats(make_docs([(None, "a b"), (1, None), (1, "a b")]), f"{run_dir}/few").collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted([(None, 2, 0, "a b"), (1, 0, 0, ""), (1, 2, 0, "a b")], key=str)
    assert remove_repeats(make_docs([]), f"{run_dir}/none").collect() == []


def test_index_counts_phrases_like_a_plain_search():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (70, 2), (500, 5), (3_000, 900)):
        text = np.append(rng.integers(0, kinds, size), kinds)
        for length in (1, 2, 5, 9):
            starts = np.arange(max(size - length + 1, 0))
            phrases = [tuple(text[s : s + length].tolist()) for s in starts]
            counts = Counter(phrases)
            assert FMIndex(text, length).repeated(text, starts, length).tolist() == [counts[p] > 1 for p in phrases]
