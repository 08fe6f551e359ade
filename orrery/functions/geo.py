"""Geometry as plain columns: WKT rings, segment tests and Transverse Mercator.

Polygons are parsed into ``array<struct<x double, y double>>`` rings; the
ring jobs in ``operators.geo`` explode them into vertex and edge rows. The
projection is the inverse Transverse Mercator series (Snyder 1987, USGS
Professional Paper 1395, eqs. 8-12 to 8-25), written as column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the projected system of the district boundaries:
# origin 38N 127E, scale 1, false easting 200000 m, false northing 600000 m.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
TM_LAT0 = 38.0
TM_LON0 = 127.0
TM_K0 = 1.0
TM_FALSE_EASTING = 200000.0
TM_FALSE_NORTHING = 600000.0


def _meridian_arc(phi: float, a: float, e2: float) -> float:
    e4, e6 = e2 * e2, e2 * e2 * e2
    return a * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
                - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * phi)
                + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * phi)
                - (35 * e6 / 3072) * math.sin(6 * phi))


def tm_to_lonlat(x: Column, y: Column, *, a: float = GRS80_A, f: float = GRS80_F,
                 lat0: float = TM_LAT0, lon0: float = TM_LON0, k0: float = TM_K0,
                 fe: float = TM_FALSE_EASTING, fn: float = TM_FALSE_NORTHING) -> tuple[Column, Column]:
    """Projected metres to (latitude, longitude) in degrees."""
    e2 = 2 * f - f * f
    ep2 = e2 / (1 - e2)
    m0 = _meridian_arc(math.radians(lat0), a, e2)
    e4, e6 = e2 * e2, e2 * e2 * e2
    mu = (F.lit(m0) + (y - F.lit(fn)) / F.lit(k0)) / F.lit(a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    phi1 = (mu + F.lit(3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + F.lit(21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + F.lit(151 * e1 ** 3 / 96) * F.sin(6 * mu)
            + F.lit(1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = F.lit(ep2) * cos1 * cos1
    t1 = tan1 * tan1
    w = F.lit(1.0) - F.lit(e2) * sin1 * sin1
    n1 = F.lit(a) / F.sqrt(w)
    r1 = F.lit(a * (1 - e2)) / F.pow(w, 1.5)
    d = (x - F.lit(fe)) / (n1 * F.lit(k0))
    d2 = d * d
    lat = phi1 - (n1 * tan1 / r1) * (
        d2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * d2 * d2 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * d2 * d2 * d2 / 720)
    lon = F.lit(math.radians(lon0)) + (
        d - (1 + 2 * t1 + c1) * d2 * d / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * d2 * d2 * d / 120) / cos1
    return F.degrees(lat), F.degrees(lon)


def with_lonlat(df, x: str, y: str, lat_out: str = "latitude", lon_out: str = "longitude", **params):
    """Add latitude and longitude columns converted from projected x, y, in three stages.

    The footpoint latitude and the series terms are computed as intermediate
    columns, so each is evaluated once per row and generated code stays small.
    """
    a = params.get("a", GRS80_A)
    f = params.get("f", GRS80_F)
    lat0, lon0 = params.get("lat0", TM_LAT0), params.get("lon0", TM_LON0)
    k0, fe, fn = params.get("k0", TM_K0), params.get("fe", TM_FALSE_EASTING), params.get("fn", TM_FALSE_NORTHING)
    e2 = 2 * f - f * f
    ep2 = e2 / (1 - e2)
    e4, e6 = e2 * e2, e2 * e2 * e2
    m0 = _meridian_arc(math.radians(lat0), a, e2)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    mu = (F.lit(m0) + (F.col(y) - F.lit(fn)) / F.lit(k0)) / F.lit(a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256))
    d1 = df.withColumn("_mu", mu)
    m = F.col("_mu")
    d1 = d1.withColumn("_phi1", m + F.lit(3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * m)
                       + F.lit(21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * m)
                       + F.lit(151 * e1 ** 3 / 96) * F.sin(6 * m) + F.lit(1097 * e1 ** 4 / 512) * F.sin(8 * m))
    p = F.col("_phi1")
    w = F.lit(1.0) - F.lit(e2) * F.sin(p) * F.sin(p)
    d2 = d1.select("*", (F.lit(ep2) * F.cos(p) * F.cos(p)).alias("_c1"), (F.tan(p) * F.tan(p)).alias("_t1"),
                   (F.lit(a) / F.sqrt(w)).alias("_n1"), (F.lit(a * (1 - e2)) / F.pow(w, 1.5)).alias("_r1"))
    d2 = d2.withColumn("_d", (F.col(x) - F.lit(fe)) / (F.col("_n1") * F.lit(k0)))
    c1, t1, n1, r1, d = (F.col(c) for c in ("_c1", "_t1", "_n1", "_r1", "_d"))
    dd = d * d
    lat = p - (n1 * F.tan(p) / r1) * (dd / 2 - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * dd * dd / 24
                                      + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * dd * dd * dd / 720)
    lon = F.lit(math.radians(lon0)) + (d - (1 + 2 * t1 + c1) * dd * d / 6
                                       + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * dd * dd * d / 120) / F.cos(p)
    out = d2.withColumn(lat_out, F.degrees(lat)).withColumn(lon_out, F.degrees(lon))
    return out.drop("_mu", "_phi1", "_c1", "_t1", "_n1", "_r1", "_d")


def wkt_polygons(wkt: Column) -> Column:
    """POLYGON / MULTIPOLYGON text to array<array<array<struct<x,y>>>> (polygon, ring, vertex)."""
    body = F.regexp_replace(F.trim(wkt), r"(?i)^(MULTI)?POLYGON\s*", "")
    is_multi = F.upper(F.trim(wkt)).startswith("MULTIPOLYGON")
    norm = F.when(is_multi, body).otherwise(F.concat(F.lit("("), body, F.lit(")")))
    polys = F.regexp_extract_all(norm, F.lit(r"\(\(([^()]*(?:\)\s*,\s*\([^()]*)*)\)\)"), F.lit(1))
    return F.transform(polys, lambda p: F.transform(
        F.split(p, r"\)\s*,\s*\("),
        lambda r: F.transform(
            F.split(F.trim(r), r"\s*,\s*"),
            lambda v: F.struct(
                F.split(F.trim(v), r"\s+").getItem(0).try_cast("double").alias("x"),
                F.split(F.trim(v), r"\s+").getItem(1).try_cast("double").alias("y")))))


def ring_is_closed(ring: Column) -> Column:
    first, last = ring.getItem(0), F.element_at(ring, -1)
    return (first["x"] == last["x"]) & (first["y"] == last["y"])


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end when it is missing."""
    return F.when(ring_is_closed(ring), ring).otherwise(F.concat(ring, F.array(ring.getItem(0))))


def orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Cross product (b − a) × (c − a): sign tells which side of a→b the point c lies."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_intersect(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> Column:
    """Closed segments p and q share a point (touching and collinear overlap included)."""
    d1 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d2 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    d3 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d4 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    boxes = ((F.least(p1x, p2x) <= F.greatest(q1x, q2x)) & (F.least(q1x, q2x) <= F.greatest(p1x, p2x))
             & (F.least(p1y, p2y) <= F.greatest(q1y, q2y)) & (F.least(q1y, q2y) <= F.greatest(p1y, p2y)))
    return (d1 * d2 <= 0) & (d3 * d4 <= 0) & boxes
