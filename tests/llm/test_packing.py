from __future__ import annotations

from collections import defaultdict

import numpy as np

from cartwheel.llm.packing import combinations_filling, make_plan, pack, repeat_counts
from corpus_pipeline import pack_sequences


def packed_rows(docs, folder, tokenizer, window):
    return [(r["key"], r["start"], r["length"], r["doc_tokens"], r["sequence_id"], r["offset"], np.frombuffer(r["ids"], "<u4").tolist())
            for r in pack(docs, folder, tokenizer, window).collect()]


def check_sequences(rows, window):
    """All sequences but one are full, without gaps or overlaps, and numbered from 0."""
    sequences = defaultdict(list)
    for _, _, length, _, sequence, offset, ids in rows:
        assert length == len(ids) > 0
        sequences[sequence].append((offset, length))
    assert sorted(sequences) == list(range(len(sequences)))
    filled = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        filled.append(at)
    assert sum(n < window for n in filled) <= 1 and max(filled, default=0) <= window


def test_every_id_is_packed_once(make_docs, run_dir, odd_texts, plain_ids, tokenizer):
    texts = odd_texts + ["some words " * (n % 41) for n in range(300)]
    rows = packed_rows(make_docs(enumerate(texts)).repartition(3), run_dir, tokenizer, 64)
    check_sequences(rows, 64)
    pieces = defaultdict(dict)
    for key, start, _, tokens, _, _, ids in rows:
        pieces[key][start] = ids
        assert tokens == len(plain_ids(texts[key]))
    for key, text in enumerate(texts):
        assert [i for _, ids in sorted(pieces[key].items()) for i in ids] == plain_ids(text)


def test_pipeline_ends_with_the_token_ids(spark, make_docs, plain_ids):
    texts = ["some words", "more of them " * 700]
    rows = pack_sequences(spark, make_docs(enumerate(texts)), "").orderBy("doc_id", "start").collect()
    for key, text in enumerate(texts):
        assert [i for r in rows if r["doc_id"] == key for i in np.frombuffer(r["ids"], "<u4").tolist()] == plain_ids(text)


def test_repeated_and_missing_ids_and_no_documents(make_docs, run_dir, tokenizer):
    rows = packed_rows(make_docs([(1, "a b"), (1, "a b"), (None, "c")]), f"{run_dir}/few", tokenizer, 1024)
    check_sequences(rows, 1024)
    assert sorted(str(r[0]) for r in rows) == ["1", "1", "None"]
    assert packed_rows(make_docs([]), f"{run_dir}/none", tokenizer, 1024) == []


def test_combinations_fill_the_window():
    combos = combinations_filling(12)
    assert {tuple(c) for c in combos.tolist()} == {
        (a, b, 12 - a - b) for a in range(13) for b in range(max(a, 1), 13) if b <= 12 - a - b
    }


def test_least_squares_recovers_counts_that_fit():
    combos, true = combinations_filling(32), {5: 40, 60: 25, 71: 90}
    histogram = np.zeros(32)
    for j, n in true.items():
        np.add.at(histogram, combos[j], n)
    histogram[0] = 0
    used = np.zeros(32)
    for j, n in enumerate(repeat_counts(histogram, combos)):
        np.add.at(used, combos[j], n)
    used[0] = 0
    assert np.abs(used - histogram).sum() < 0.05 * histogram.sum()


def test_most_pieces_of_a_smooth_histogram_get_a_planned_place():
    histogram = np.full(128, 500)
    plan = make_plan(histogram, 0)
    planned = sum(int((~plan.place(n, np.arange(500))[2]).sum()) for n in range(1, 128))
    assert planned > 0.95 * 127 * 500
