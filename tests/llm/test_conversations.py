from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from cartwheel.llm import conversations as module
from cartwheel.llm import jobs

TURN = "conv_id long, turn long, role string, text string, node string"


def made_up_turns():
    """Made-up conversations that share openings, with gaps, repeated rows and missing values."""
    draw = random.Random(5)
    rows = []
    for conv in draw.sample(range(900), 400):
        for turn in range(draw.choice([1, 2, 3, 3, 4, 6, 9])):
            role = draw.choice(["user", "assistant", None]) if conv % 7 == 0 else "user"
            rows.append((conv, turn, role, draw.choice(["hello  there", "a b c", "a\tb", ""]), "not used"))
    rows += [(901, None, "user", None, ""), (901, 1, None, "x", None), (901, 1, None, "x", None), (940, 0, "user", "only turn", "")]
    rows += [(5000, i, "user", f"turn {i % 50}", "") for i in range(700)] + [(5001, i, "user", f"turn {i % 50}", "") for i in range(650)]
    return rows


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 4
        built = tuple(turns.get(conv - conv % 20, [])[:h] + own[h:])
        ends[built].append(conv)
        for depth in range(len(built) + 1):
            members[built[:depth]].add(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node in members:
        tokens = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += tokens
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], sha(ends[n])) for n, m in members.items()
    )


@pytest.mark.parametrize("turns_per_trie", [60, 400_000])
def test_nodes_equal_those_of_a_plain_count(spark, run_dir, monkeypatch, turns_per_trie):
    monkeypatch.setattr(module, "TURNS_PER_TRIE", turns_per_trie)
    rows = made_up_turns()
    spark.createDataFrame(rows, TURN).repartition(4).write.parquet(f"{run_dir}/conversations.parquet")
    found = jobs.conversation_trie(spark, run_dir).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected(rows)


def test_no_conversations(spark, run_dir):
    spark.createDataFrame([], TURN).write.parquet(f"{run_dir}/conversations.parquet")
    assert jobs.conversation_trie(spark, run_dir).collect() == []


def test_a_node_is_found_in_few_lookups():
    trie = module.Trie()
    path = b"".join(hashlib.md5(str(i).encode()).digest() for i in range(1000))
    trie.insert(path, [1] * 1000, 1, 0)
    trie.insert(path[: 600 * 16] + b"x" * 16, [1] * 601, 1, 1)
    lookups = []
    trie.handles = type("Counted", (dict,), {"get": lambda self, key: lookups.append(key) or dict.get(self, key)})(trie.handles)
    assert trie._exit(path[: 800 * 16], 800)[1] == 800
    assert len(lookups) <= 10
