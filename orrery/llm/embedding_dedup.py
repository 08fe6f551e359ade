"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors to eight random directions and rounds them
to the nearest point of the E8 lattice, the densest packing in eight dimensions,
so that close vectors often share a lattice cell. A vector is also entered as a
visitor in the neighbouring cells it lies closest to. Inside a cell every pair with
a resident is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .groups import connected_components, deal_cells, star_links
from .tables import key_runs, stored

TABLES = 8
NEIGHBOURS = 3
SCALE = 1.0


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: whole or half-whole coordinates with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest steps from one E8 point to another."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0]
    return np.array(steps)


def unit_rows(values: list, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one.

    Null, empty, zero vectors and those with a null or non-finite component have none.
    """
    good = np.array([v is not None and len(v) > 0 and None not in v for v in values], dtype=bool)
    width = width or max((len(v) for v, g in zip(values, good) if g), default=0)
    good &= np.array([g and len(v) == width for v, g in zip(values, good)], dtype=bool)
    x = np.array([v for v, g in zip(values, good) if g], dtype=np.float64).reshape(-1, width)
    with np.errstate(all="ignore"):
        x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
    fine = np.isfinite(x).all(axis=1)
    good[np.flatnonzero(good)[~fine]] = False
    return x[fine], good


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.asarray(v.values) for chunk in column.chunks for v in chunk])


def lattice_cells(vectors: DataFrame, ident: str, vector: str, width: int, tables: int = TABLES,
                  neighbours: int = NEIGHBOURS, scale: float = SCALE) -> DataFrame:
    """(cell, visitor, id, unit) rows: each usable vector's own cell and nearest neighbouring cells in every table."""
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(tables, width, 8)) * scale
    shifts = rng.uniform(size=(tables, 8))
    mix = rng.integers(1, 2 ** 62, size=8, dtype=np.int64) | 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = lattice_neighbours()
        for batch in batches:
            unit, good = unit_rows(batch.column(1).to_pylist(), width)
            if not len(unit):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)[good].astype(np.int64)
            rows = pa.array(list(unit), type=pa.list_(pa.float64()))
            for table in range(tables):
                x = unit @ directions[table] + shifts[table]
                home = nearest_lattice_points(x)
                order = np.argsort(-((x - home) @ steps.T), axis=1)[:, :neighbours]
                for n in range(neighbours + 1):
                    point = home if n == 0 else home + steps[order[:, n - 1]]
                    cell = ((2 * point).astype(np.int64) * mix).sum(axis=1) * 31 + table
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell), pa.array(np.full(len(cell), n > 0)), pa.array(ids), rows],
                        ["cell", "visitor", "id", "unit"])

    return (vectors.where(F.col(ident).isNotNull()).select(F.col(ident).cast("long").alias("id"), vector)
            .mapInArrow(run, "cell long, visitor boolean, id long, unit array<double>"))


def near_duplicate_vectors(vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = 0.95) -> DataFrame:
    """One row per vector: id, n_links, component_id and kept.

    Vectors link when their cosine is ``min_cosine`` or more. ``n_links`` counts
    the vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and one vector of each component is kept, the one with that id.
    Vectors that are null, zero, of another length than most or hold null or
    non-finite components link with nothing. Ids are taken to be distinct; rows
    with a null id stay, unlinked. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = (vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    rows = vectors.select(F.col(ident).cast("long").alias("id"), vector)
    if width is None:
        return rows.select(F.col("id").alias(ident), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in key_runs(batches, ["cell", "lo", "hi"]):
            ids, visitor, part = (found[c].to_numpy() for c in ("id", "visitor", "part"))
            if visitor.all():
                continue
            unit = _matrix(found["unit"])
            near = (unit @ unit.T >= min_cosine) & ~(visitor[:, None] & visitor[None, :])
            if found["lo"][0] != found["hi"][0]:
                near &= part[:, None] != part[None, :]
            a, b = star_links(near, ids)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in key_runs(batches, ["component_id", "lo", "hi"]):
            ids, part = found["id"].to_numpy(), found["part"].to_numpy()
            unit = _matrix(found["unit"])
            near = unit @ unit.T >= min_cosine
            np.fill_diagonal(near, False)
            if found["lo"][0] != found["hi"][0]:
                near &= part[:, None] != part[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(axis=1).astype(np.int64))], ["id", "n"])

    edges = deal_cells(lattice_cells(vectors, ident, vector, width["width"]), "cell", "id").mapInArrow(
        link, "a long, b long")
    groups = stored(connected_components(edges), "vector-groups")

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, good = unit_rows(batch.column(2).to_pylist(), width["width"])
            keep = pa.array(good)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep),
                                              pa.array(list(unit), type=pa.list_(pa.float64()))],
                                             ["id", "component_id", "unit"])

    # Direct links lie within components, so counting there is complete for every component found.
    members = rows.join(groups, "id").select("id", "component_id", vector).mapInArrow(
        units, "id long, component_id long, unit array<double>")
    links = (deal_cells(members, "component_id", "id").mapInArrow(count, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n_links")))
    return (rows.select("id").join(groups.join(links, "id"), "id", "left")
            .select(F.col("id").alias(ident), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(ident) == F.col("component_id"), F.lit(True))))
