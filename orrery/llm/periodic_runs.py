"""Periodic runs of words inside a text, by multi-scale minimizers.

A run is a stretch of words that repeats with its smallest period at least four
times, as in spun pages, stuck generators and pasted tables. Short periods are
found by comparing all words with those a fixed lag away. Each longer scale F
covers the periods above F/2 up to F: every word gets a hash of the F words from it
on, and the smallest hash of each window of F/2 words is kept. Inside a run these
minima repeat at exactly its period and never closer, so neighbours with equal
hashes seed an extension to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

LEAST_WORDS = 6
LEAST_REPEATS = 4
DIRECT_LAGS = 8
SLICE_BYTES = 1 << 22

SCHEMA = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of every window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _agreeing(codes: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on (``i`` < ``j``)."""
    done, block = 0, 64
    while j + done < len(codes):
        size = min(block, len(codes) - j - done)
        differ = codes[i + done:i + done + size] != codes[j + done:j + done + size]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, block = done + size, 2 * block
    return done


def _is_smallest(codes: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of ``period`` is a period of the run too."""
    block = codes[start:start + period]
    return not any(period % d == 0 and np.array_equal(block[d:], block[:-d]) for d in range(1, period // 2 + 1)
                   if period % d == 0)


def _seeds(marks: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """(period, position) of neighbouring window minima with equal hashes, in order."""
    width = scale // 2
    if len(marks) < width:
        return []
    edge = np.zeros(width - 1, dtype=np.uint64)
    low = np.concatenate([edge, _over_windows(np.minimum, marks, width), edge])
    kept = np.flatnonzero(marks == _over_windows(np.maximum, low, width))
    kept = kept[np.argsort(marks[kept], kind="stable")]
    apart = np.diff(kept)
    same = (marks[kept[1:]] == marks[kept[:-1]]) & (apart > width) & (apart <= scale)
    return sorted(zip(apart[same].tolist(), kept[:-1][same].tolist()))


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, given as numbers that stand for its words: (start, length, period) in that order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    which = np.flatnonzero([len(t) >= LEAST_WORDS for t in texts])
    if not len(which):
        return found
    # One array for all texts, each followed by a number that occurs nowhere else.
    codes = np.concatenate([part for i in which for part in (texts[i], [-1 - i])]).astype(np.int64)
    sizes = np.array([len(texts[i]) + 1 for i in which])

    def keep(start: int, length: int, period: int) -> None:
        if length >= max(LEAST_WORDS, LEAST_REPEATS * period) and _is_smallest(codes, start, period):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            found[which[text]].append((int(start - starts[text]), int(length), int(period)))

    starts = np.cumsum(sizes) - sizes
    for lag in range(1, min(DIRECT_LAGS, len(codes) - 1) + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(codes[lag:] != codes[:-lag]), [len(codes) - lag]])
        lengths = np.diff(breaks) - 1 + lag
        for at in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_REPEATS * lag)):
            keep(int(breaks[at]) + 1, int(lengths[at]), lag)

    marks, span, scale = _mix(codes.view(np.uint64)), 1, 2 * DIRECT_LAGS
    while True:
        long = sizes > LEAST_REPEATS * (scale // 2 + 1)
        if not long.any():
            break
        stay = np.repeat(long, sizes)
        codes, marks, which, sizes = codes[stay], marks[stay], which[long], sizes[long]
        starts = np.cumsum(sizes) - sizes
        while span < scale:
            # Past the end each position counts as different from all others.
            ahead = np.concatenate([marks[span:], np.arange(min(span, len(marks)), dtype=np.uint64)])
            marks = _mix(marks + _mix(ahead))
            span *= 2
        back, covered = codes[::-1], (0, 0)
        for period, at in _seeds(marks, scale):
            if covered[0] == period and at < covered[1]:
                continue
            right = _agreeing(codes, at, at + period)
            left = _agreeing(back, len(codes) - at - period, len(codes) - at)
            covered = (period, at + right)
            keep(at - left, left + right + period, period)
        scale *= 2
    return [sorted(runs) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)])


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts in turn, a bounded number of bytes at a time or one text."""
    held, size = [], 0
    for text in texts:
        raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(raw.split())
        size += len(raw)
    if held:
        yield held


def periodic_runs(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row: its runs by start, then period, and its words without the repeats.

    Words are parted by ASCII white space and numbered from 0. A run is as long
    as its period allows, has at least ``LEAST_WORDS`` words and holds its
    smallest period ``LEAST_REPEATS`` times. A word stays in ``collapsed`` unless
    some run holds it after that run's first period. Null and empty texts have no
    runs and an empty ``collapsed``. Texts of any length are read whole, each by
    one task. Rows with a null or repeated id keep their row; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                codes = pd.factorize(np.array([w for words in texts for w in words], dtype=object))[0]
                runs = find_runs(np.split(codes, np.cumsum([len(words) for words in texts])[:-1]))
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                short = [collapse(words, found).decode("utf-8", "surrogatepass") for words, found in zip(texts, runs)]
                kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(rows, type=kind), pa.array(short, type=pa.string())],
                    [ident, "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col(ident).cast("long").alias(ident), F.col(text).alias("_text")).mapInArrow(
        run, f"`{ident}` long, runs {SCHEMA}, collapsed string")
