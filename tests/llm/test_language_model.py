"""Token counts and probabilities against plain counting."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm import language_model
from orrery.llm.language_model import score_texts, train


def texts():
    rng = random.Random(7)
    nouns, verbs = [f"noun{c}" for c in "abcdefgh"], [f"verb{c}" for c in "abcdefgh"]
    for i in range(400):
        rare = "".join(rng.choices("xyz", k=5))
        yield i, "  ".join(f"The {rng.choice(nouns)} {rng.choice(verbs)} {rare}." for _ in range(rng.randrange(1, 12)))


def test_base_counts_and_better_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 8_000)
    rows = [*texts(), (900, None), (901, ""), (902, "unseen wörds here"), (5, "The noun")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    found = score_texts(docs.withColumn("learn", F.col("doc_id") % 4 != 2), "learn", words=20).collect()
    split = [(i, [w for w in "".join(c.lower() if c.isascii() else c for c in t or "").split(" ") if w] + [""])
             for i, t in rows]
    counts = Counter(w for i, words in split if i % 4 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, len(words), sum(counts[w] > 0 for w in words), total,
                       sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)) for i, words in split)
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected])
    unseen = [r for r in found if not r["learn"] and r["doc_id"] < 900]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)
    assert all(r["score"] < 0 for r in found)


def test_probabilities_add_up_and_follow_context():
    follows = np.array([[0, 90, 10], [10, 0, 90], [90, 10, 0]])
    table = 10.0 ** train(follows, width=4)
    assert table.sum(axis=1) == pytest.approx([1, 1, 1], abs=1e-4)
    assert table == pytest.approx(follows / 100, abs=0.05)


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, learn boolean")
    row = score_texts(docs, "learn").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert score_texts(docs.limit(0), "learn").count() == 0
