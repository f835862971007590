from __future__ import annotations

import random
import re

from cartwheel.llm.decontaminate import contamination, drop_contaminated


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_contamination(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for key, item in items:
        own = plain_words(item)
        for s in range(max(len(own) - size, 0) + 1) if own else []:
            window = own[s : s + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(key))
    return len(words), len(hit), sorted(found)


def made_tables(odd_texts):
    """Made-up items and documents; a small vocabulary makes partial matches common."""
    rng = random.Random(5)
    words = ["the", "of", "Ärger", "état", "x1", "a", "b", "c", "Dd", "ee"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.choice((4, 9, 10, 11, 25)))) for i in range(30)]
    items += [(30, None), (31, "..."), (32, "rare"), (33, "Two words!"), (34, items[0][1]), (9, "another text of item nine"), (35, "same text")]
    docs = list(odd_texts)
    for _, item in items[:25]:
        own = item.split()
        docs += [text(5) + ", " + item.upper().replace("Ä", "ä") + ".", text(30) + "\n" + " - ".join(own[:-1]) + " " + text(3), text(40)]
        docs += [" ".join([*own, *own])]
    return items, [*docs, "so rare", "two, words", "the same  text and the same text"]


def test_documents_that_hold_passages(spark, make_docs, run_dir, odd_texts):
    items, docs = made_tables(odd_texts)
    table = make_docs([*enumerate(docs), (None, docs[-1]), (3, docs[-1])])
    items_table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(table, items_table, f"{run_dir}/all").collect()
    wanted = [(n, *plain_contamination(t, items)) for n, t in [*enumerate(docs), (None, docs[-1]), (3, docs[-1])]]
    assert sum(w[2] > 0 for w in wanted) > 40 and sum(w[2] == 0 for w in wanted) > 20
    assert sorted((tuple(r) for r in found), key=str) == sorted(wanted, key=str)
    clean = drop_contaminated(table, items_table, f"{run_dir}/clean").collect()
    assert sorted(str(r["doc_id"]) for r in clean) == sorted(str(w[0]) for w in wanted if not w[2])


def test_items_that_share_a_key_or_have_none(spark, make_docs, run_dir):
    items = [(key, " ".join(f"{name}{n}" for n in range(10))) for key, name in ((1, "a"), (1, "b"), (None, "c"), (None, "d"))]
    docs = make_docs([(n, f"so {text} it is") for n, (_, text) in enumerate(items)] + [(4, "so it is")])
    items_table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs, items_table, f"{run_dir}/all").collect()
    assert sorted(tuple(r) for r in found) == [(0, 13, 10, ["1"]), (1, 13, 10, ["1"]), (2, 13, 10, []), (3, 13, 10, []), (4, 3, 0, [])]
    assert [r["doc_id"] for r in drop_contaminated(docs, items_table, f"{run_dir}/clean").collect()] == [4]


def test_nothing_to_search(spark, make_docs, run_dir):
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    found = contamination(make_docs([(1, "a b"), (2, None)]), items, f"{run_dir}/items").collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 0, []), (2, 0, 0, [])]
    assert contamination(make_docs([]), items, f"{run_dir}/docs").collect() == []
