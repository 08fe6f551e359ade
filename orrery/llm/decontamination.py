"""Benchmark passages in documents, found by the q-gram lemma and verified by alignment.

A text region within k edits of an item of m characters shares at least
m + 1 - q (k + 1) of its q-grams, all on nearby diagonals (place in the text less
place in the item). Shared grams are counted in overlapping bands of diagonals;
bands that reach the bound are aligned to the item inside the band.

Benchmark items are taken in slices of bounded size, each held against all
documents, so no slice grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

GRAM = 12
EDIT_SHARE = 0.05
MIN_CHARS = 40
SLICE_CHARS = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_BITS = 22
OUTSIDE = 2 ** 32 - 1
_FOUND = "item_id long, start long, end long, edits int"


def _folding() -> np.ndarray:
    """Lower case of the first code points; white space becomes a space."""
    low = [ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x2000))]
    return np.array([32 if chr(i).isspace() else c for i, c in enumerate(low)], dtype=np.uint32)


def folded(text: str, folding: np.ndarray) -> np.ndarray:
    """Code points of a text with case and white space evened out, one for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points) or points.max() < len(folding):
        return folding[points]
    return np.where(points < len(folding), folding[np.minimum(points, len(folding) - 1)], points)


def gram_hashes(points: np.ndarray, q: int = GRAM) -> np.ndarray:
    """Polynomial hash of every run of q characters, built by doubling."""
    if len(points) < q:
        return np.zeros(0, dtype=np.uint64)
    power, span, ready = _BASE, 1, points.astype(np.uint64)
    done, have = None, 0
    left = q
    while left:
        if left & 1:
            if done is None:
                done, have = ready, span
            else:
                size = len(points) - have - span + 1
                done = done[:size] * np.uint64(power) + ready[have:have + size]
                have += span
        left >>= 1
        if left:
            size = len(ready) - span
            ready = ready[:size] * np.uint64(power) + ready[span:]
            power, span = power * power % 2 ** 64, 2 * span
    return done


def align(item: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int]:
    """Fewest edits that turn the whole item into a piece of the region, and where that piece ends.

    Only diagonals 0 to ``band`` are followed: the piece starts within the first ``band`` characters.
    """
    steps = np.arange(band + 1)
    padded = np.concatenate([region, np.full(max(0, len(item) + band + 1 - len(region)), OUTSIDE, np.uint32)])
    row = np.zeros(band + 1, dtype=np.int64)
    for i, c in enumerate(item):
        new = row + (padded[i:i + band + 1] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), min(best + len(item), len(region))


class Items:
    """Benchmark items with an index of their grams."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.folding = _folding()
        self.ids = np.array([i for i, _ in items], dtype=np.int64)
        self.points = [folded(t, self.folding) for _, t in items]
        size = np.array([len(p) for p in self.points])
        # As many edits as the share allows, fewer where the lemma would no longer ask for a shared gram.
        self.edits = np.minimum((EDIT_SHARE * size).astype(int), size // GRAM - 1)
        self.least = size + 1 - GRAM * (self.edits + 1)
        hashes = [gram_hashes(p) for p in self.points]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        self.owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.grams, self.first, self.copies = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _BITS, dtype=bool)
        self.known[(self.grams >> np.uint64(64 - _BITS)).astype(np.int64)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every region of a whole text that matches an item."""
        points = folded(text or "", self.folding)
        grams = gram_hashes(points)
        at = np.flatnonzero(self.known[(grams >> np.uint64(64 - _BITS)).astype(np.int64)])
        if not len(at):
            return []
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        if len(at) < self.least.min():
            return []
        copies = self.copies[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        owner, place = self.owner[entry], self.place[entry]
        diagonal = np.repeat(at, copies) - place
        # Bands are twice as wide as the drift that the edits allow and overlap by half.
        step = self.edits[owner] + 1
        band = diagonal // step
        key = owner * (1 << 40) + band + (1 << 20)
        bands, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        item = bands >> 40
        enough = counts >= self.least[item]
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, b in zip(item[enough].tolist(), ((bands[enough] & ((1 << 40) - 1)) - (1 << 20)).tolist()):
            low, width = b * (int(self.edits[i]) + 1), 2 * (int(self.edits[i]) + 1)
            if any(low - width <= s <= low + 2 * width for _, s, _ in found.get(i, [])):
                continue  # the neighbouring band has shown this place already
            match = self._verify(i, points, low)
            if match:
                found.setdefault(i, []).append(match)
        return [(int(self.ids[i]), s, e, n) for i, spans in found.items() for n, s, e in spans]

    def _verify(self, i: int, points: np.ndarray, low: int) -> tuple[int, int, int] | None:
        item, most = self.points[i], int(self.edits[i])
        # The region may begin before the text or end after it; no character matches there.
        begin, end = low - most, low + 2 * (most + 1) + len(item) + most
        region = np.concatenate([np.full(max(0, -begin), OUTSIDE), points[max(0, begin):max(0, end)]]).astype(np.uint32)
        same = region.tobytes().find(item.tobytes())
        if same >= 0 and same % 4 == 0:
            return 0, begin + same // 4, begin + same // 4 + len(item)
        edits, end = align(item, region, 4 * most + 2)
        if edits > most:
            return None
        # Aligned backwards from its end, the piece gives its start.
        _, length = _whole(item[::-1], region[:end][::-1], most)
        return edits, max(0, begin + end - length), begin + end


def _whole(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between the item and a start of the text, and that start's length (the nearest to the item's)."""
    width = len(item) + most
    steps = np.arange(width + 1)
    text = np.concatenate([text[:width], np.full(max(0, width - len(text)), OUTSIDE, np.uint32)])
    row = steps.copy()
    for c in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != c))
        row = np.minimum.accumulate(new - steps) + steps
    best = min(np.flatnonzero(row == row.min()).tolist(), key=lambda n: abs(n - len(item)))
    return int(row[best]), best


def _slices(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in lists of about ``most`` characters each."""
    rows = benchmark.where(F.col(item).isNotNull() & (F.length(text) >= MIN_CHARS)).select(F.col(item).cast("long"), text)
    held, size = [], 0
    for ident, value in rows.toLocalIterator():
        held.append((ident, value))
        size += len(value)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, ident: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text",
                            slice_chars: int = SLICE_CHARS) -> DataFrame:
    """One row per benchmark item found in a document: id, item_id, start, end (code points) and edits.

    A region matches when at most 5 % of the item's characters were edited,
    after evening out case and white space. Items under 40 characters are left
    out: such short phrases occur by chance. Null and empty texts match nothing;
    an item that occurs twice in a text gives two rows, and repeated items or
    documents each give their own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(ident).cast("long"), text)
    names = [ident, "item_id", "start", "end", "edits"]
    kind = pa.schema(list(zip(names, [pa.int64()] * 4 + [pa.int32()])))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(items)
            for batch in batches:
                found = [(doc, *match) for doc, value in zip(batch.column(0).to_pylist(), batch.column(1))
                         for match in index.find(value.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[n] for f in found], type=kind.field(n).type) for n in range(5)], schema=kind)

        return rows.mapInArrow(run, f"`{ident}` long, {_FOUND}")

    parts = [search(items) for items in _slices(benchmark, item, item_text, slice_chars)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"`{ident}` long, {_FOUND}")
    return reduce(DataFrame.union, parts)
