"""Scores of whole texts by a log-bilinear language model.

The model predicts each token from the one before it. Frequent words have a
vector of their own; the others share one per kind of ending and are told apart
by their exact corpus counts, so every token has a normalised probability. The
vectors are trained in numpy by noise-contrastive estimation on the bigram
counts of all training texts; matrix products then give the log-probabilities of
all words after all contexts at once.

Word counts of a corpus don't fit one machine. Documents are dealt to blocks of
bounded size, and each block receives the counts of the words it holds.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import stored

WORDS = 1000
WIDTH = 24
NOISE = 10
BLOCK_BYTES = 12_000_000
FLUSH_WORDS = 300_000

# The end of a text is the empty token, which no word can be.
END = b""
# Shared classes of words without a vector of their own: by last character, and those with digits.
SHARED = 5
_DIGITS = b"0123456789"


def shared_class(word: bytes) -> int:
    """Class of a word that has no vector of its own."""
    if len(word) != len(word.translate(None, _DIGITS)):
        return 4
    last = word[-1]
    return 0 if last == 46 else 1 if last == 44 else 2 if last < 128 and not chr(last).isalnum() else 3


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def train(follows: np.ndarray, width: int = WIDTH, noise: int = NOISE, steps: int = 300,
          rate: float = 0.02) -> np.ndarray:
    """Log-probabilities (base 10) of every class after every class, from counts of pairs (before, after).

    The noise distribution is the classes' own frequency. Its expectation is
    taken over all classes instead of drawn, so training has no chance in it but
    the starting vectors.
    """
    size = len(follows)
    rng = np.random.default_rng(13)
    before, after = follows.sum(axis=1), follows.sum(axis=0)
    frequency = (after + 0.5) / (after + 0.5).sum()
    total = max(1.0, float(follows.sum()))
    weights = {"context": rng.normal(scale=0.1, size=(size, width)), "word": rng.normal(scale=0.1, size=(size, width)),
               "bias": np.log(frequency)}
    seen, drawn = follows / total, noise * np.outer(before, frequency) / total
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    offset = np.log(noise * frequency)
    for t in range(1, steps + 1):
        logit = weights["context"] @ weights["word"].T + weights["bias"] - offset
        real = 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
        slope = drawn * real - seen * (1 - real)
        gradient = {"context": slope @ weights["word"] + 1e-7 * weights["context"],
                    "word": slope.T @ weights["context"] + 1e-7 * weights["word"], "bias": slope.sum(axis=0)}
        for k, g in gradient.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            weights[k] -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-12)
    scores = weights["context"] @ weights["word"].T + weights["bias"]
    top = scores.max(axis=1, keepdims=True)
    return ((scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / math.log(10)).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, word, n): how often the training texts of a block hold each of its words, 0 if only other texts do."""
    held: dict[int, Counter] = defaultdict(Counter)
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for block, counts in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), block, dtype=np.int32)), pa.array(list(counts), type=pa.binary()),
                 pa.array(list(counts.values()), type=pa.int64())], ["block", "word", "n"])

    for batch in batches:
        for block, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            counts = held[block]
            known = len(counts)
            words = tokens(text.as_py())
            counts.update(words if learn else dict.fromkeys(words, 0))
            size += len(counts) - known
            if size > FLUSH_WORDS:
                yield from flush()
                held.clear()
                size = 0
    yield from flush()


class _Classes(dict):
    """Class of every word; those of words without a vector are worked out once and then kept for a while."""

    def __init__(self, frequent: list[bytes]) -> None:
        super().__init__({w: i for i, w in enumerate([END, *frequent])})
        self.own = len(self)

    def __missing__(self, word: bytes) -> int:
        if len(self) > FLUSH_WORDS + self.own:
            for w in list(self)[self.own:]:
                del self[w]
        self[word] = found = self.own + shared_class(word)
        return found


@dataclass
class Model:
    """Frequent words, log-probabilities of class pairs, and what tells the words of a shared class apart."""

    frequent: list[bytes]
    table: np.ndarray
    shares: np.ndarray
    train_tokens: int
    vocabulary: int

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score documents that come block by block, each block after the counts of its words."""
        classes = _Classes(self.frequent)
        unseen = math.log10(self.train_tokens + self.vocabulary + 1)
        place: dict[bytes, int] = {}
        kind = counts = logs = extra = np.zeros(0)
        words, numbers, last = [], [], None
        for batch in (b for b in batches if b.num_rows):
            block = batch.column(0).to_numpy()
            is_word = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            # Runs of rows of one block that are all words or all documents.
            edges = np.flatnonzero((block[1:] != block[:-1]) | (is_word[1:] != is_word[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(block)]):
                if is_word[a]:
                    if block[a] != last:
                        words, numbers, last = [], [], block[a]
                    words += batch.column(1)[a:b].to_pylist()
                    numbers.append(batch.column(2)[a:b].to_numpy())
                    continue
                if words:
                    place = dict(zip(words, range(len(words))))
                    kind = np.fromiter(map(classes.__getitem__, words), dtype=np.int64, count=len(words))
                    counts = np.concatenate(numbers)
                    logs = np.log10(counts + 1)
                    shared = kind >= classes.own
                    extra = np.where(shared, logs - self.shares[np.where(shared, kind - classes.own, 0)], 0)
                    words, numbers = [], []
                out = []
                for text in batch.column(5)[a:b]:
                    found = tokens(text.as_py())
                    at = np.fromiter(map(place.__getitem__, found), dtype=np.int64, count=len(found))
                    ids = np.concatenate([[0], kind[at]])
                    out.append((len(found), int(np.count_nonzero(counts[at])), self.train_tokens,
                                float(logs[at].sum() - len(found) * unseen),
                                float(self.table[ids[:-1], ids[1:]].sum(dtype=float) + extra[at].sum())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3)[a:b], batch.column(4)[a:b],
                     *(pa.array(c, type=t) for c, t in zip(zip(*out), _SCORED.types[2:]))], schema=_SCORED)


_SCORED = pa.schema([("id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def fit(rows: DataFrame, totals: DataFrame, words: int = WORDS) -> Model:
    """Fit the model to the texts of ``rows`` where ``learn`` holds, given the (word, n) totals of their tokens.

    What reaches the driver is bounded by the number of classes: the frequent
    words, and at most as many pair counts as classes squared, about a million.
    """
    train_tokens, vocabulary = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = [bytes(r["word"]) for r in
                totals.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(words).collect()]
    own = len(frequent) + 1
    size = own + SHARED

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, follows, last = _Classes(frequent), np.zeros(size * size, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                ids = np.fromiter(map(classes.__getitem__, words), dtype=np.int64, count=len(words))
                pairs, n = np.unique(np.concatenate([[last], ids[:-1]]) * size + ids, return_counts=True)
                follows[pairs] += n
        at = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(follows[at])], ["pair", "n"])

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, found = _Classes(frequent), np.zeros((SHARED, 2), dtype=np.int64)
        for batch in batches:
            kind = np.fromiter((classes[w] for w in batch.column(0).to_pylist()), dtype=np.int64) - own
            rare = kind >= 0
            found[:, 0] += np.bincount(kind[rare], batch.column(1).to_numpy()[rare], SHARED).astype(np.int64)
            found[:, 1] += np.bincount(kind[rare], minlength=SHARED)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SHARED)), *map(pa.array, found.T.copy())],
                                         ["kind", "n", "words"])

    pairs = (rows.where("learn").select("text").mapInArrow(count_pairs, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    follows = np.zeros(size * size)
    follows[pairs["pair"].to_numpy(dtype=np.int64)] = pairs["n"].to_numpy()
    # A word never seen in training gets one share of its class.
    shares = np.zeros(SHARED)
    for r in (totals.mapInArrow(count_shared, "kind long, n long, words long")
              .groupBy("kind").agg(F.sum(F.col("n") + F.col("words")).alias("n")).collect()):
        shares[r["kind"]] = math.log10(r["n"] + 1)
    return Model(frequent, train(follows.reshape(size, size)), shares, train_tokens, vocabulary)


def score_texts(docs: DataFrame, learn: str, ident: str = "doc_id", text: str = "text",
                words: int = WORDS) -> DataFrame:
    """Token counts and log-probabilities (base 10) of every whole text.

    ``learn`` names a boolean column: the rows to learn from, null for no.
    Returns per row the id, that flag, n_tokens (with the end), n_known (tokens
    seen in training), train_tokens, base_score (an add-one unigram model) and
    score (the log-bilinear model). Null and empty texts are one end token.
    Repeated ids keep a row each. Without rows to learn from every token is
    unknown. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(ident).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text).alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 20)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    # A word has a few rows for each block at most, however frequent it is.
    word = W.partitionBy("word")
    counts = (rows.repartition(blocks, "block").select("block", "learn", "text")
              .mapInArrow(_count_words, "block int, word binary, n long")
              .withColumn("first", F.row_number().over(word.orderBy("block")) == 1)
              .withColumn("n", F.sum("n").over(word)))
    counts = stored(counts, "word-counts")
    model = fit(rows, counts.where("first and n > 0").select("word", "n"), words)

    none = F.lit(None)
    dealt = (counts.select("block", "word", "n", none.cast("long").alias("id"), none.cast("boolean").alias("learn"),
                           none.cast("string").alias("text"))
             .union(rows.select("block", none.cast("binary"), none.cast("long"), "id", "learn", "text"))
             .repartition(blocks, "block").sortWithinPartitions("block", F.col("word").isNull()))
    return dealt.mapInArrow(model.score, "id long, learn boolean, n_tokens long, n_known long, train_tokens long, "
                                         "base_score double, score double").withColumnRenamed("id", ident)
