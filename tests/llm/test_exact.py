from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from cartwheel.llm.exact import drop_copies, find_copies, possibly_repeated

#: Made-up rows: copies that differ in white space only, equal keys, missing values.
ROWS = (
    [(i, f"text number {i}") for i in range(400)]
    + [(1000 + i, "the  same\ttext" if i % 3 else "the same text") for i in range(50)]
    + [(2000, None), (2001, ""), (2002, " \n\v"), (2003, " \n\v"), (None, "text number 7"), (5, "text number 5")]
    + [(3000, "a b"), (3001, "ab"), (3002, "x" * 100_000), (3003, "x" * 100_000 + " ")]
)


def expected():
    groups = defaultdict(list)
    for n, (key, text) in enumerate(ROWS):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), key is None, key, n))
    out = []
    for digest, rows in groups.items():
        keep = min(rows)
        out += [(r[2], keep[2], len(rows), r == keep, digest) for r in rows]
    return sorted(out, key=str)


def test_every_document_learns_which_copy_stays(make_docs, run_dir):
    found = find_copies(make_docs(ROWS).repartition(5), run_dir).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected()


def test_dropping_copies_keeps_one_row_of_each_text(make_docs):
    kept = drop_copies(make_docs(ROWS).repartition(5))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(r[0]) for r in expected() if r[3])


def test_no_documents(make_docs, run_dir):
    assert find_copies(make_docs([]), run_dir).collect() == []
    assert drop_copies(make_docs([])).collect() == []


def test_filter_finds_all_repeats_and_few_others(spark):
    once, twice = spark.range(20_000).selectExpr("xxhash64(id) hash"), spark.range(20_000, 21_000).selectExpr("xxhash64(id) hash")
    hashes = once.union(twice).union(twice)
    test = possibly_repeated(hashes)
    assert twice.where(test("hash")).count() == 1_000
    assert once.where(test("hash")).count() < 400
