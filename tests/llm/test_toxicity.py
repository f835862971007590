from __future__ import annotations

import random

import numpy as np

from cartwheel.llm.toxicity import FEATURES, Toxicity, document_features, fit, plain, toxicity, train

#: Made-up sentences: an insult makes a text toxic, and insults often come with one
#: group of people, which other texts mention too.
NEUTRAL = [f"word{n}" for n in range(300)]


def made_rows(n=3_000, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(NEUTRAL, k=rng.choice((3, 30, 60)))
        toxic = rng.random() < 0.2
        if toxic and rng.random() < 0.9:
            words.append(rng.choice(("dunderhead", "nincompoop", "Nincompoops")))
        if rng.random() < (0.7 if toxic else 0.1):
            words.append("muslim")
        if rng.random() < 0.1:
            words.append("christian")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart_whatever_group_they_mention(spark, make_docs):
    rows = made_rows()
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:2_000]] + [(None, 1), (5, None), (9_999, 1)], "doc_id long, toxic int")
    docs = make_docs([(i, t) for i, t, _ in rows] + [(None, None), (None, "")])
    model = train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity(model, docs["text"]).alias("score")).collect()}
    toxic = np.array([scores[i] for i, text, t in rows[2_000:] if t and ("dunder" in text or "incom" in text)])
    clean = np.array([scores[i] for i, _, t in rows[2_000:] if not t])
    assert (toxic >= 0.3).mean() > 0.98 and (clean < 0.3).mean() > 0.98
    about = lambda group: model.scores([f"a {group} neighbour"])[0]
    assert about("muslim") < 0.3 and abs(about("muslim") - about("christian")) < 0.1


def test_a_repeated_key_counts_once(spark, make_docs, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.toxicity.fit", lambda rows: rows)
    docs = make_docs([(1, "a")] * 50 + [(1, "some longer text"), (1, None), (2, "b")]).repartition(3)
    rows = train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert sorted((label, own) for label, own, _ in rows) == [(0, document_features({"b"})), (1, document_features({"some", "longer", "text"}))]


def test_swaps_lower_the_weight_of_groups():
    own = lambda text: document_features(set(plain(text).decode().split()))
    swapped = lambda text: own(text.replace("muslim", "christian")) if "muslim" in text else None
    rows = [(t, own(x), swapped(x)) for _, x, t in made_rows()]
    with_swaps, without = fit(rows), fit([(t, x, None) for t, x, _ in rows])
    rise = lambda model: np.subtract(*model.scores(["some muslim", "some christian"]))
    assert rise(without) > 2 * rise(with_swaps) >= 0


def test_scores_of_odd_texts_and_without_labels(spark, make_docs, odd_texts):
    model = train(make_docs(enumerate(odd_texts)), spark.createDataFrame([], "doc_id long, toxic int"))
    assert (model.scores(odd_texts) == 0.5).all()
    weights = np.zeros(FEATURES)
    weights[np.frombuffer(document_features({"hmm"}), "<u4")] = 1.0
    scores = Toxicity(-1.0, weights).scores(["hmm", "HMM, hmm", None, "", "x " * 100_000 + "hmm"])
    assert scores[0] == scores[1] == scores[4] > scores[2] == scores[3]
    none = make_docs([])
    assert none.select(toxicity(model, none["text"])).collect() == []
