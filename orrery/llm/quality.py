"""Document quality by Bradley-Terry pairwise ranking.

Every text is described by measures of its characters and words. Labelled documents
are paired (a good one over a poor one), each of them at least once, and a linear
score is learnt by logistic loss on the pair's difference in measures. Groups of
labelled documents learn side by side, and the mean of their weights is the model. A
quantile of all labelled scores, the share of poor documents, is the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import values_at
from ..session import ship_package
from .tables import stored

MEASURES = ("log_words", "word_length", "upper", "digits", "marks", "marks_per_word", "stops", "bars", "spaces",
            "distinct_words", "repeated_words", "repeated_lines", "line_words", "other_bytes", "lone_marks")
CUTOFF = 0.7
# Labelled documents that learn together in one task, and the pairs they make at least.
GROUP = 50_000
PAIRS = 50_000

_STOPS = (ord("."), ord(","))
_BAR = ord("|")
_MARKS = [i for i in range(33, 127) if not chr(i).isalnum() and i not in _STOPS]


def measures(text: str | None) -> list[float]:
    """The measures of one whole text; an empty text has zeros only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size, n = len(raw), len(words)
    letters = int(counts[65:91].sum() + counts[97:123].sum())
    marks = int(counts[_MARKS].sum())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    again = sum(map(bytes.__eq__, words[1:], words[:-1]))
    return [math.log1p(n), min(size / n, 50.0), counts[65:91].sum() / max(1, letters), counts[48:58].sum() / size,
            marks / size, min(marks / n, 5.0), counts[list(_STOPS)].sum() / n, counts[_BAR] / n,
            (size - sum(map(len, words))) / size, len(set(words)) / n ** 0.9, again / n,
            1 - len(set(lines)) / len(lines), math.log1p(n / len(lines)), counts[128:].sum() / size,
            sum(1 for w in words if len(w) == 1 and not w.isalnum()) / n]


def measured(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, one double column per measure) for every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(t.as_py()) for t in batch.column(1)], dtype=float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in found.T)], ["id", *MEASURES])

    return docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("_text")).mapInArrow(
        run, "id long, " + ", ".join(f"{m} double" for m in MEASURES))


def rank_weights(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, steps: int = 400,
                 decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and threshold learnt from rows of measures and their labels.

    Rows are paired by a fixed seed until each has taken part and there are ``pairs``
    pairs. With one label only there is nothing to prefer: the weights are zero and
    the threshold puts every document on that label's side.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.zeros(x.shape[1]), -1.0 if len(better) or not len(x) else 1.0
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = (x - middle) / spread
    rng = np.random.default_rng(3)
    pairs = max(pairs, len(better), len(worse))
    dealt = lambda rows: np.concatenate([rng.permutation(rows) for _ in range(-(-pairs // len(rows)))])[:pairs]
    d = z[dealt(better)] - z[dealt(worse)]
    w, step, square = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        gradient = -(d / (1 + np.exp(np.clip(d @ w, -30, 30)))[:, None]).mean(axis=0) + decay * w
        step = 0.9 * step + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        w = w - 0.05 * (step / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    w = w / spread
    scores = np.sort(x @ w)
    at = len(worse)
    return w, float((scores[at - 1] + scores[at]) / 2)


def fit(measures_table: DataFrame, labels: DataFrame, ident: str = "doc_id", label: str = "quality",
        group: int = GROUP) -> tuple[np.ndarray, float]:
    """Learn from every labelled row, in groups of about ``group`` by the hash of their id."""
    given = (labels.where(F.col(label).isNotNull())
             .select(F.col(ident).cast("long").alias("id"), (F.col(label).cast("int") == 1).alias("_good")))
    rows = stored(measures_table.join(given, "id").select("id", *MEASURES, "_good"), "quality-labelled")
    n, good = rows.agg(F.count(F.lit(1)), F.count_if("_good")).first()
    if good in (0, n):
        return np.zeros(len(MEASURES)), -1.0 if good or not n else 1.0
    groups = n // group + 1

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("id", "_good", *MEASURES)])
        x = np.stack([part[m].to_numpy() for m in MEASURES], axis=1)
        weights, threshold = rank_weights(x, part["_good"].to_numpy())
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float64())), "threshold": [threshold]})

    learnt = (rows.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups))).repartition(groups, "_group")
              .groupBy("_group").applyInArrow(learn, "weights array<double>, threshold double").collect())
    if len(learnt) == 1:
        return np.array(learnt[0]["weights"]), learnt[0]["threshold"]
    # A group with one label only has nothing to tell.
    weights = np.mean(sorted(r["weights"] for r in learnt if any(r["weights"])) or np.zeros((1, len(MEASURES))), axis=0)
    scores = rows.select(_total(weights).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    return weights, sum(values_at(scores, {n - good - 1, n - good}).values()) / 2


def _total(weights: np.ndarray) -> Column:
    return sum((F.col(m) * float(w) for m, w in zip(MEASURES, weights)), F.lit(0.0))


def score_quality(docs: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """(id, score) for every document: 0 to 1, and ``CUTOFF`` at the quantile that parts good from poor.

    ``labels`` holds the rows to learn from (id, 0 or 1; null labels are
    skipped). Null text counts as empty and is scored too. A null id keeps its
    row. Repeated ids each keep their row. Other columns are ignored.
    """
    table = stored(measured(docs, ident, text), "quality-measures")
    weights, threshold = fit(table, labels, ident, label)
    shift = math.log(CUTOFF / (1 - CUTOFF)) - threshold
    return table.select(F.col("id").alias(ident), (1 / (1 + F.exp(-(_total(weights) + shift)))).alias("score"))
