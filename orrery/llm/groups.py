"""Exact comparison inside cells of any size, and connected components of the links found.

Rows that share a cell may be similar. A cell can hold a large part of a table,
so it is dealt out in blocks: each task compares one pair of blocks, and no task
or message holds more than two blocks of a cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

BLOCK_ROWS = 1024


def deal_cells(members: DataFrame, cell: str, ident: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows that share a cell to tasks, sorted so that each task's rows stand together.

    Adds ``lo`` and ``hi``, the pair of blocks a copy of the row is compared in,
    and ``part``, the row's own block. Cells of one row are left out: they hold no pair.
    """
    sizes = members.groupBy(cell).agg(F.count("*").alias("_rows")).where("_rows > 1")
    dealt = (members.join(sizes, cell)
             .withColumn("_parts", F.ceil(F.col("_rows") / block_rows).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64(ident), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .withColumn("lo", F.least("part", "_other")).withColumn("hi", F.greatest("part", "_other"))
             .drop("_rows", "_parts", "_other"))
    # A fixed number of tasks: few bytes here mean much work, so Spark shouldn't merge partitions by size.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, cell, "lo", "hi").sortWithinPartitions(cell, "lo", "hi")


def star_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what a symmetric link matrix connects: each row to its component's smallest id."""
    order = np.argsort(ids, kind="stable")
    linked, ids = linked[np.ix_(order, order)], ids[order]
    n = len(ids)
    label = np.arange(n, dtype=np.int32)
    while True:
        lowest = np.where(linked, label[None, :], n).min(axis=1).astype(np.int32)
        lowest = np.minimum(lowest, label)
        lowest = lowest[lowest]
        if (lowest == label).all():
            break
        label = lowest
    moved = np.flatnonzero(label != np.arange(n))
    return ids[moved], ids[label[moved]]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id each vertex can reach, as (id, component_id), for the vertices of the edges.

    Rewires edges towards the smallest neighbour, alternately from the larger
    and the smaller side, until every component is a star. Null ends, loops and
    repeated edges don't matter. Work is joins and minimum aggregates only, so a
    vertex with very many links never gathers them in one place.
    """
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low).distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .union(links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
