from __future__ import annotations

from collections import Counter

import pytest

from cartwheel.llm.sharding import assign_shards, lookup_table

SHARDS = [f"shard-{n}" for n in range(10)]


def test_every_shard_gets_an_even_share_of_slots():
    counts = Counter(lookup_table(SHARDS, 1_009))
    assert len(counts) == 10 and max(counts.values()) - min(counts.values()) <= 1


def test_few_slots_move_when_a_shard_goes():
    before, after = lookup_table(SHARDS), lookup_table(SHARDS[:-1])
    stayed = sum(a == b for a, b in zip(before, after) if a != 9)
    assert stayed > 0.9 * sum(a != 9 for a in before)


def test_wrong_tables_are_refused():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 9), (SHARDS, 7)):
        with pytest.raises(ValueError):
            lookup_table(shards, slots)


def test_documents_are_spread_and_stay_whole(spark, make_docs):
    rows = [(i % 3_000, f"text {i % 3_000}") for i in range(6_000)] + [(None, f"no id {i}") for i in range(2_000)] + [(None, None)]
    found = assign_shards(make_docs(rows), SHARDS, ["doc_id", "text"]).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in found), key=str) == sorted(rows, key=str)
    assert max(Counter(r["shard"] for r in found).values()) < 1.3 * len(rows) / 10
    placed = {(r["doc_id"], r["text"], r["shard"]) for r in found}
    assert len(placed) == len(set(rows))
    assert assign_shards(make_docs([]), SHARDS, ["doc_id"]).collect() == []


def test_columns_of_the_same_name_are_kept(make_docs):
    docs = make_docs([(1, "a")]).withColumnsRenamed({"lang": "Shard", "source": "input_shard"})
    found = assign_shards(docs, SHARDS, ["doc_id"])
    assert found.columns == ["doc_id", "text", "input_Shard", "input_input_shard", "n_chars", "slot", "shard"]
    (row,) = found.collect()
    assert (row["input_Shard"], row["input_input_shard"]) == ("en", "made") and row["shard"] in SHARDS
