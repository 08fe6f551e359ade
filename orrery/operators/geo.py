"""Polygon jobs over ring tables: measures, faults and point lookup.

A ring table has one row per ring with its vertices as an array of (x, y)
structs. Pairwise edge tests never enumerate all pairs of a ring: edges are
bucketed into grid cells and only edges sharing a cell are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo as G


def polygon_rings(df: DataFrame, key: str, wkt: str) -> DataFrame:
    """One row per ring: key, polygon_no, ring_no, is_hole, vertices, is_closed."""
    polys = df.select(key, F.posexplode_outer(G.wkt_polygons(F.col(wkt))).alias("polygon_no", "_poly"))
    rings = polys.select(key, "polygon_no", F.posexplode_outer("_poly").alias("ring_no", "vertices"))
    return (rings.filter(F.col("vertices").isNotNull() & (F.size("vertices") > 0))
            .withColumn("is_hole", F.col("ring_no") > 0)
            .withColumn("is_closed", G.ring_is_closed(F.col("vertices"))))


def ring_vertices(rings: DataFrame, key: str) -> DataFrame:
    """One row per vertex of each closed ring: ring id, vertex index and coordinates."""
    closed = rings.withColumn("_cv", G.closed_ring(F.col("vertices")))
    v = closed.select(key, "polygon_no", "ring_no", (F.size("_cv") - 1).alias("edge_count"),
                      F.posexplode("_cv").alias("vertex_no", "_p"))
    return v.select(key, "polygon_no", "ring_no", "edge_count", "vertex_no",
                    F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))


def edges_from_vertices(v: DataFrame, key: str) -> DataFrame:
    """Edges as a join of each vertex with the next one of its ring."""
    ring = [key, "polygon_no", "ring_no"]
    a = v.select(*ring, "edge_count", F.col("vertex_no").alias("edge_no"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    b = v.select(*ring, (F.col("vertex_no") - 1).alias("edge_no"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    return a.join(b, [*ring, "edge_no"])


def ring_edges(rings: DataFrame, key: str) -> DataFrame:
    """One row per edge of each (closed) ring: ring id, edge index, edge count and endpoints."""
    return edges_from_vertices(ring_vertices(rings, key), key)


def self_crossing_rings(rings: DataFrame, key: str) -> DataFrame:
    """Rings where two non-adjacent edges intersect: (key, polygon_no, ring_no).

    Each ring gets a grid of about sqrt(edges) cells per side; an edge is listed
    in every cell its bounding box touches and only edges sharing a cell are
    tested, so a ring costs roughly linear work instead of all edge pairs.
    """
    ring_id = [key, "polygon_no", "ring_no"]
    edges = ring_edges(rings, key)
    frame = (edges.groupBy(*ring_id)
             .agg(F.min(F.least("x1", "x2")).alias("rx0"), F.min(F.least("y1", "y2")).alias("ry0"),
                  F.max(F.greatest("x1", "x2")).alias("rx1"), F.max(F.greatest("y1", "y2")).alias("ry1"),
                  F.max("edge_count").alias("m")))
    frame = frame.withColumn(
        "cell", F.greatest(F.greatest(F.col("rx1") - F.col("rx0"), F.col("ry1") - F.col("ry0"))
                           / F.greatest(F.ceil(F.sqrt(F.col("m"))), F.lit(1)), F.lit(1e-9)))
    e = edges.join(frame.select(*ring_id, "rx0", "ry0", "cell"), on=ring_id)
    cx = lambda v: F.floor((v - F.col("rx0")) / F.col("cell")).cast("int")
    cy = lambda v: F.floor((v - F.col("ry0")) / F.col("cell")).cast("int")
    e = (e.withColumn("gx", F.explode(F.sequence(cx(F.least("x1", "x2")), cx(F.greatest("x1", "x2")))))
         .withColumn("gy", F.explode(F.sequence(cy(F.least("y1", "y2")), cy(F.greatest("y1", "y2")))))
         .drop("rx0", "ry0", "cell"))
    a = e.select(*ring_id, "gx", "gy", "edge_count", *[F.col(c).alias("a_" + c) for c in ("edge_no", "x1", "y1", "x2", "y2")])
    b = e.select(*ring_id, "gx", "gy", *[F.col(c).alias("b_" + c) for c in ("edge_no", "x1", "y1", "x2", "y2")])
    pairs = a.join(b, on=[*ring_id, "gx", "gy"])
    gap = F.col("b_edge_no") - F.col("a_edge_no")
    pairs = pairs.filter((gap > 1) & ~((F.col("a_edge_no") == 0) & (F.col("b_edge_no") == F.col("edge_count") - 1)))
    hit = pairs.filter(G.segments_intersect(F.col("a_x1"), F.col("a_y1"), F.col("a_x2"), F.col("a_y2"),
                                            F.col("b_x1"), F.col("b_y1"), F.col("b_x2"), F.col("b_y2")))
    return hit.select(*ring_id).distinct()


def ring_measures(rings: DataFrame, key: str) -> DataFrame:
    """Per ring: area (holes negative), shoelace moments, vertex count, bounds and closure.

    Shoelace sums are plain aggregates over the ring's edge rows.
    """
    ring = [key, "polygon_no", "ring_no"]
    e = ring_edges(rings, key)
    cross = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    sums = e.groupBy(*ring).agg(F.sum(cross).alias("_cross"),
                                F.sum((F.col("x1") + F.col("x2")) * cross).alias("_mx"),
                                F.sum((F.col("y1") + F.col("y2")) * cross).alias("_my"))
    hole = F.when(F.col("is_hole"), F.lit(-1.0)).otherwise(F.lit(1.0))
    sign = F.when(F.col("_cross") < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * hole
    r = rings.select(*ring, "is_hole", "is_closed", F.size("vertices").alias("vertex_n"),
                     F.array_min(F.transform("vertices", lambda v: v["x"])).alias("min_x"),
                     F.array_max(F.transform("vertices", lambda v: v["x"])).alias("max_x"),
                     F.array_min(F.transform("vertices", lambda v: v["y"])).alias("min_y"),
                     F.array_max(F.transform("vertices", lambda v: v["y"])).alias("max_y"))
    return (r.join(sums, ring, "left")
            .withColumn("area_part", F.abs(F.col("_cross")) / 2 * hole)
            .withColumn("mx_part", F.col("_mx") / 6 * sign)
            .withColumn("my_part", F.col("_my") / 6 * sign)
            .drop("_cross", "_mx", "_my"))


def locate_points(points: DataFrame, point_key: str, lon: str, lat: str,
                  edges: DataFrame, region: str, band: float = 0.01) -> DataFrame:
    """Region containing each point, by even-odd ray casting over region edges.

    ``edges`` has region, x1, y1, x2, y2 in the points' coordinates (x = lon).
    Edges are listed in every latitude band they span and points meet only the
    edges of their band, so the work is points × edges-per-band, not all pairs.
    Returns (point_key, region) for points inside exactly one region; a point
    inside several takes the smallest region name.
    """
    b = lambda v: F.floor(v / F.lit(band)).cast("long")
    e = (edges.filter(F.col("y1") != F.col("y2"))
         .withColumn("band", F.explode(F.sequence(b(F.least("y1", "y2")), b(F.greatest("y1", "y2"))))))
    p = points.select(F.col(point_key).alias("_pk"), F.col(lon).alias("_px"), F.col(lat).alias("_py")) \
        .filter(F.col("_px").isNotNull() & F.col("_py").isNotNull()).withColumn("band", b(F.col("_py")))
    j = p.join(e, on="band")
    crosses = ((F.col("y1") > F.col("_py")) != (F.col("y2") > F.col("_py"))) & (
        F.col("_px") < (F.col("x2") - F.col("x1")) * (F.col("_py") - F.col("y1")) / (F.col("y2") - F.col("y1")) + F.col("x1"))
    inside = (j.filter(crosses).groupBy("_pk", region).count()
              .filter(F.col("count") % 2 == 1))
    return inside.groupBy("_pk").agg(F.min(region).alias(region)).withColumnRenamed("_pk", point_key)
