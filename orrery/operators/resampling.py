"""Synthetic minority rows: points between a row and one of its nearest neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .clustering import CELLS, squared_distances

BLOCK_ROWS = 1024
# Rows that may decide where the cells end.
TREE_ROWS = 50_000


def _tree(sample: np.ndarray, most: int) -> np.ndarray:
    """Nodes (feature, cut, first child) that halve the rows until at most ``most`` share a leaf; leaves have no child."""
    nodes, held = [], [sample]
    for x in held:
        cut = -np.inf
        if len(x) > most:
            axis = int(np.abs(x - x.mean(axis=0)).mean(axis=0).argmax())
            v = x[:, axis]
            cut = np.median(v)
            if cut == v.max():
                cut = v[v < cut].max(initial=-np.inf)
        if cut == -np.inf:
            nodes.append((0, np.inf, 0))
        else:
            nodes.append((axis, cut, len(held)))
            held += [x[v <= cut], x[v > cut]]
    return np.array(nodes)


def _leaf(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Number of the leaf that holds each row."""
    axis, cut, child = tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int)
    at = np.zeros(len(x), dtype=int)
    while child[at].any():
        at = np.where(child[at] > 0, child[at] + (x[np.arange(len(x)), axis[at]] > cut[at]), at)
    return at


def _features(rows: pa.Array) -> np.ndarray:
    return np.asarray(rows.field("x").flatten(), dtype=float).reshape(len(rows), -1)


def _nearest(x: np.ndarray, y: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows of x, rows of y, squared distances): the ``k`` nearest by distance, then place, for few rows at a time."""
    for rows in np.array_split(np.arange(len(x)), -(-len(x) * len(y) // CELLS) or 1):
        apart = squared_distances(x[rows], y)
        limit = np.partition(apart, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1]
        at, other = np.nonzero(apart <= limit[:, None])
        order = np.lexsort((other, apart[at, other], at))
        at, other = at[order], other[order]
        first = np.arange(len(at)) - np.searchsorted(at, at) < k
        yield rows[at[first]], other[first], apart[at[first], other[first]]


def near_blocks(rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(seekers, rows): rows of one cell, with the squared distance to search, and a cell within that distance.

    Equal rows are one row with its ``k`` + 1 lowest ids. They are dealt to cells of about ``block_rows`` rows that lie
    together, and a row's own cell tells how far its neighbours can be.
    """
    ship_package(rows.sparkSession)
    lowest = lambda ids: F.slice(F.array_sort(ids), 1, k + 1)
    points = (rows.groupBy("x", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part")).agg(lowest(F.collect_list("id")).alias("ids"))
              .groupBy("x").agg(lowest(F.flatten(F.collect_list("ids"))).alias("ids")))
    n = max(points.count(), 1)
    drawn = F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < int(min(TREE_ROWS / n, 1) * (1 << 30))
    sample = np.array([r["x"] for r in points.where(drawn).select("x").collect()], dtype=float)
    tree = _tree(sample, max(len(sample) * block_rows // n, 16))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten(), dtype=float).reshape(batch.num_rows, -1)
            yield batch.append_column("cell", pa.array(_leaf(tree, x)))

    placed = points.select("ids", "x").mapInArrow(place, "ids array<long>, x array<double>, cell long")
    ends = [F.array(*[f(F.get("x", F.lit(j))) for j in range(sample.shape[-1])]) for f in (F.min, F.max)]
    boxes = placed.groupBy("cell").agg(*ends).collect()
    cells, low, high = (np.array([r[i] for r in boxes]) for i in range(3))
    # Cells take long on few bytes, by which Spark would join their tasks.
    tasks = max(len(boxes), 1)
    blocks = (placed.repartition(tasks, "cell").groupBy("cell")
              .agg(F.array_sort(F.collect_list(F.struct("ids", "x"))).alias("rows")))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in (batch.column(0)[i].values for i in range(batch.num_rows)):
                x, copies = _features(own), own.field("ids").value_lengths().to_numpy()
                far = np.full(len(x), np.inf)
                for at, other, apart in _nearest(x, x, k + 1):
                    # The first distance within which there are enough rows, copies included.
                    total = np.cumsum(copies[other])
                    start = np.searchsorted(at, at)
                    enough = total - total[start] + copies[other[start]] > k
                    np.minimum.at(far, at[enough], apart[enough])
                # Room for rounding.
                far = far * (1 + 1e-9) + 1e-9
                gap = np.maximum(np.maximum(low - x.max(axis=0), x.min(axis=0) - high), 0)
                for c in np.flatnonzero((gap ** 2).sum(axis=1) <= far.max()):
                    gap = np.maximum(np.maximum(low[c] - x, x - high[c]), 0)
                    near = np.flatnonzero((gap ** 2).sum(axis=1) <= far)
                    if len(near):
                        seekers = pa.StructArray.from_arrays([own.field("x").take(pa.array(near)), pa.array(far[near])], ["x", "far"])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(cells[c])]), pa.ListArray.from_arrays(pa.array([0, len(near)], pa.int32()), seekers)],
                            ["cell", "seekers"])

    seekers = blocks.select("rows").mapInArrow(reach, "cell long, seekers array<struct<x: array<double>, far: double>>")
    return seekers.repartition(tasks, "cell").join(blocks, "cell").select("seekers", "rows")


def nearest_neighbours(rows: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, near): the ``k`` nearest other rows of each row, as structs of distance, id and features in that order.

    ``rows`` has unique ids and an array ``x``. Only rows that can be neighbours are compared, see ``near_blocks``.
    Ties go to the lower id.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values for c in range(2))
                x, y, far = _features(a), _features(b), a.field("far").to_numpy()
                for at, other, apart in _nearest(x, y, k + 1):
                    near = apart <= far[at]
                    at, other = pa.array(at[near]), pa.array(other[near])
                    yield pa.RecordBatch.from_arrays([a.field("x").take(at), pa.array(np.sqrt(apart[near])), b.field("ids").take(other),
                                                      b.field("x").take(other)], ["x", "d", "ids", "y"])

    each = F.transform("ids", lambda i: F.struct("d", i.alias("other"), F.col("y").alias("x")))
    found = (near_blocks(rows, k, block_rows).mapInArrow(compare, "x array<double>, d double, ids array<long>, y array<double>").groupBy("x")
             .agg(F.slice(F.array_sort(F.flatten(F.collect_list(each))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda r: r["other"] != F.col("id")), 1, k)
    return rows.join(found, "x").select("id", others.alias("near")).where(F.size("near") > 0)


def synthetic_rows(rows: DataFrame, wanted: int, k: int = 5, seed: int = 1) -> DataFrame:
    """(x): ``wanted`` new rows, each at a random point between a row and one of its ``k`` nearest neighbours.

    All rows serve equally often, give or take one. A row without neighbours is repeated.
    """
    n = rows.count()
    if not n or wanted <= 0:
        return rows.select("x").limit(0)
    times = F.lit(wanted // n) + F.when(F.col("id") < wanted % n, 1).otherwise(0)
    copies = (rows.join(nearest_neighbours(rows, k), "id", "left").where(times > 0)
              .select("id", "x", "near", F.explode(F.sequence(F.lit(1), times.cast("int"))).alias("copy")))
    share = F.pmod(F.xxhash64("id", "copy", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    pick = F.pmod(F.xxhash64("id", "copy", F.lit(-seed)), F.size("near"))
    to = F.when(F.size("near") > 0, F.get("near", pick.cast("int"))["x"]).otherwise(F.col("x"))
    return (copies.select("x", share.alias("share"), to.alias("to"))
            .select(F.zip_with("x", "to", lambda a, b: a + F.col("share") * (b - a)).alias("x")))
