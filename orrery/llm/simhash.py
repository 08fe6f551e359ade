"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table row of Hamming distances to fixed
reference fingerprints. By the triangle inequality two fingerprints within the
limit can't differ by more than it in any coordinate, so most pairs are
discarded without looking at their bits; survivors are verified. So that the
tables needn't meet as a whole, only fingerprints that agree in two of
``max_bits + 2`` bit segments are compared: a pair within ``max_bits`` always does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .groups import connected_components, deal_cells, star_links
from .tables import key_runs, stored

SEED = 42
PIVOTS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, ident: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, bits) per row: the fingerprint of the whole text as a signed 64-bit number. Null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("_text")).mapInArrow(
        run, "id long, bits long")


def _segment_masks(max_bits: int) -> list[int]:
    """Masks over every pair of the ``max_bits + 2`` segments of 64 bits, as signed numbers."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    one = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    masks = [x | y for x, y in combinations(one, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (a, b) that connect all (id, bits) rows whose fingerprints differ in ``max_bits`` bits or fewer.

    Rows must have distinct fingerprints. A group's links come as stars, not as all its pairs.
    """
    pivots = np.random.default_rng(7).integers(0, 2 ** 64, PIVOTS, dtype=np.uint64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["cell", "lo", "hi"]):
            ids, bits, part = (rows[c].to_numpy() for c in ("id", "bits", "part"))
            bits = bits.view(np.uint64)
            table = np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)
            near = np.ones((len(ids), len(ids)), dtype=bool)
            for distances in table.T:
                near &= np.abs(distances[:, None] - distances[None, :]) <= max_bits
            if rows["lo"][0] != rows["hi"][0]:
                near &= part[:, None] != part[None, :]
            x, y = np.nonzero(near)
            near[x, y] = np.bitwise_count(bits[x] ^ bits[y]) <= max_bits
            a, b = star_links(near, ids)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    masks = F.array(*[F.struct(F.lit(i).alias("n"), F.lit(m).cast("long").alias("m"))
                      for i, m in enumerate(_segment_masks(max_bits))])
    cells = (classes.select("id", "bits", F.explode(masks).alias("s"))
             .select("id", "bits", F.xxhash64("s.n", F.col("bits").bitwiseAND(F.col("s.m"))).alias("cell")))
    return deal_cells(cells, "cell", "id").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id, the smallest id it is linked to.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer, also through others. Null and empty texts have fingerprint zero and
    are linked like any other. Rows with a null id keep their row, with the
    component of their fingerprint. Other columns are ignored.
    """
    marks = stored(fingerprints(docs, ident, text, shingle_words), "fingerprints")
    classes = stored(marks.groupBy("bits").agg(F.min("id").alias("id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.where("id is not null"), max_bits))
    component = (classes.join(groups, "id", "left")
                 .select("bits", F.coalesce("component_id", "id").alias("component_id")))
    return marks.join(component, "bits").select(
        F.col("id").alias(ident), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
