"""Quality ranking on invented prose and junk."""

import random

import numpy as np

from orrery.llm.quality import CUTOFF, MEASURES, fit, measured, measures, rank_weights, score_quality


def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    for i in range(300):
        text = rng.choices(words, k=rng.randrange(20, 200))
        good = i % 4 != 0
        if not good:
            text = [w + rng.choice(["***", "$$$"]) for w in text] if i % 8 else [w for w in text[:20] for _ in range(8)]
        yield i, " ".join(text), int(good)


def test_ranks_unseen_documents(spark):
    data = list(rows())
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in data] + [(900, None, 1), (901, "", 1)],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in data if i % 3] + [(5, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(found) == len(data) + 2 and all(0 <= s <= 1 for s in found.values())
    unseen = [(found[i] >= CUTOFF) == bool(q) for i, _, q in data if i % 3 == 0]
    assert np.mean(unseen) >= 0.95
    assert score_quality(docs.limit(0), labels).count() == 0


def test_one_label_or_none(spark):
    x = np.ones((4, len(MEASURES)))
    assert rank_weights(x, np.ones(4, dtype=bool))[1] < 0 < rank_weights(x, np.zeros(4, dtype=bool))[1]
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, labels).first()["score"] > CUTOFF


def test_measures_of_odd_texts():
    assert measures(None) == measures("  \n ") == [0.0] * len(MEASURES)
    assert all(np.isfinite(measures(t)).all() for t in ("a", "é", "***", "a " * 100_000, "\ud800"))


def test_every_labelled_document_is_learnt_from(spark):
    x = np.zeros((2001, len(MEASURES)))
    x[:2000, 0] = np.arange(2000) % 2
    x[2000, 1] = 1.0
    good = np.arange(2001) % 2 == 1
    good[2000] = True
    assert rank_weights(x, good, pairs=10)[0][1] > 0

    data = list(rows())
    table = measured(spark.createDataFrame([(i, t) for i, t, _ in data], "doc_id long, text string")).cache()
    labels = spark.createDataFrame([(i, q) for i, _, q in data], "doc_id long, quality int")
    weights, threshold = fit(table, labels, group=60)
    scores = {r["id"]: sum(w * r[m] for w, m in zip(weights, MEASURES)) for r in table.collect()}
    assert sum(s < threshold for s in scores.values()) == sum(not q for _, _, q in data)
    assert np.mean([(scores[i] > threshold) == bool(q) for i, _, q in data]) >= 0.95
