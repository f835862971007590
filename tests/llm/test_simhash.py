from __future__ import annotations

import random

import xxhash

from cartwheel.llm import simhash
from cartwheel.llm.components import component_labels
from cartwheel.llm.simhash import BKTree, drop_near_copies, fingerprint_of, link, near_copies


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest index reachable from each value, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints(odd_texts):
    for text in [*odd_texts, "Ä Ünï x ABC d e f g", "one", "One two"]:
        assert fingerprint_of(text, 3) == plain_fingerprint(text)


def test_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in values[:50]:
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def made_values():
    """Made-up fingerprints: chains and clusters of close ones among random ones."""
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:12]:
        for _ in range(12):
            for _ in range(rng.choice((1, 2, 3))):
                v ^= 1 << rng.randrange(64)
            values.append(v)
    return list(dict.fromkeys(values))


def test_links_connect_what_is_close(spark, run_dir, monkeypatch):
    values = made_values()
    table = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    for radius in (1, 2):
        wanted = plain_groups(values, radius)
        for limit in (2_000, 1):  # with trees, and by common neighbours
            monkeypatch.setattr(simhash, "SHARD_ROWS", limit)
            labels = {r["node"]: r["label"] for r in component_labels(link(table, radius), f"{run_dir}/{radius}-{limit}").collect()}
            found = [labels.get(simhash._signed(v), simhash._signed(v)) for v in values]
            assert len(set(zip(found, wanted))) == len(set(found)) == len(set(wanted))


def test_components_of_a_long_chain_and_a_star(spark, run_dir):
    edges = spark.range(200).selectExpr("id a", "id + 1 b").union(spark.range(1_000, 1_100).selectExpr("999L a", "id b"))
    labels = component_labels(edges.union(spark.sql("select 5L, 5L")), run_dir)
    sizes = labels.groupBy("label").count().collect()
    assert sorted(r["count"] for r in sizes) == [101, 201]


def test_documents_get_the_smallest_id_of_their_group(make_docs, run_dir, odd_texts):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(500)]
    texts = list(odd_texts)
    for _ in range(15):
        text = rng.choices(words, k=400)
        texts += [" ".join(text), " ".join(text).upper(), " ".join(text[:-1])]
    rows = [(100 - n, t) for n, t in enumerate(texts)] + [(100, "one more of this id"), (None, "no id")]
    found = near_copies(make_docs(rows).repartition(3), f"{run_dir}/all").collect()
    values = {simhash._signed(plain_fingerprint(t)) for _, t in rows}
    assert len(found) == len(rows) and {r["fingerprint"] for r in found} == values
    order = sorted([r for r in rows if r[0] is not None], key=lambda r: r[0]) + [(None, "no id")]
    groups = plain_groups([plain_fingerprint(t) for _, t in order], 2)
    wanted = sorted(((order[i][0], order[g][0]) for i, g in enumerate(groups)), key=str)
    assert sorted(((r["key"], r["component_id"]) for r in found), key=str) == wanted
    kept = drop_near_copies(make_docs(rows), f"{run_dir}/kept").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == sorted(str(order[g][0]) for g in set(groups))


def test_no_documents(make_docs, run_dir):
    assert near_copies(make_docs([]), f"{run_dir}/all").collect() == []
    assert drop_near_copies(make_docs([]), f"{run_dir}/kept").collect() == []
