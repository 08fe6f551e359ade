"""Parcel-locker network: raw workbook, location feed, household export and
district boundaries to supply, demand, trend and decision marts.

Each ``stage_*`` / ``build_*`` function is a pure DataFrame transformation.
The query functions (taking ``spark`` and the folder holding the raw tables)
write their table under the work folder, verify its grain, and return what
was written.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geo as G
from ..functions.strings import (cell, first_year, hash_key, fixed_decimals, letters_digits_key,
                                 parse_number, round_half_even_long, squish)
from ..operators import geo as GO
from ..operators import marts as M
from ..operators.clean import forward_fill, keep_first
from ..sources.layers import input_version, layer
from ..sources.sinks import GrainError, publish, side_table, replace_table
from ..sources.tables import read_table
from ..session import job_folder
from .statistics import correlation_sensitivity

# The workbook's seven descriptive columns and six period columns.
SHEET_TEXT = ["district", "facility_name", "address", "operation_status", "installed_year",
              "removed_year", "locker_count"]
PERIOD_CELLS = ["y2021", "y2022", "y2023", "y2024", "y2025", "y2026_h1"]
# period label, calendar year, months covered, period end, partial year
PERIOD_META = [("2021", 2021, 12, "2021-12-31", False), ("2022", 2022, 12, "2022-12-31", False),
               ("2023", 2023, 12, "2023-12-31", False), ("2024", 2024, 12, "2024-12-31", False),
               ("2025", 2025, 12, "2025-12-31", False), ("2026_h1", 2026, 6, "2026-06-30", True)]
HEADER_FACILITY = "Facility"


class RuleViolation(UserWarning):
    """A mart broke one of its business rules; the violating rows are written beside it."""

CITY = "Metro City"
# Household age bands grouped into the four reported segments.
AGE_SEGMENTS = {
    "under_20": ["under 20"],
    "age_20_39": ["20-24", "25-29", "30-34", "35-39"],
    "age_40_64": ["40-44", "45-49", "50-54", "55-59", "60-64"],
    "age_65_plus": ["65-69", "70-74", "75-79", "80-84", "85+"],
}
REFERENCE_YEAR = 2025


# ---------------------------------------------------------------- staging

def clean_sheet_lines(raw: DataFrame) -> DataFrame:
    """Typed, keyed lines of both sheets, before the sheets are merged.

    Repeated header lines are dropped before the district fill-down, because
    their district cell holds the column title and would otherwise be carried
    into the block below.
    """
    missing = [c for c in SHEET_TEXT + PERIOD_CELLS if c not in raw.columns]
    if missing:
        raise ValueError(f"workbook lines lack columns {missing}; each sheet needs 13")
    d = raw.select("line_id", "sheet", *[cell(c).alias(c) for c in SHEET_TEXT + PERIOD_CELLS])
    d = d.filter(F.col("facility_name").isNull() | (F.col("facility_name") != HEADER_FACILITY))
    d = forward_fill(d, "district", "line_id", by=["sheet"])
    d = d.filter(F.col("facility_name").isNotNull())
    return d.select(
        "line_id", "sheet",
        hash_key("STAT_", "district", "facility_name", "address").alias("locker_stat_id"),
        "district", "facility_name", "address", "operation_status",
        first_year("installed_year").alias("installed_year"),
        first_year("removed_year").alias("removed_year"),
        round_half_even_long("locker_count").alias("locker_count"),
        *[parse_number(c).alias(c) for c in PERIOD_CELLS])


def sheet_lines_once(raw: DataFrame) -> DataFrame:
    """One line per sheet and id: the lowest line_id wins."""
    return keep_first(clean_sheet_lines(raw), ["sheet", "locker_stat_id"], ["line_id"])


def stage_metrics(raw: DataFrame) -> DataFrame:
    """One typed row per facility id and period from the usage and occupancy sheets."""
    lines = sheet_lines_once(raw)
    desc = ["district", "facility_name", "address", "operation_status", "installed_year", "removed_year", "locker_count"]
    u = lines.filter(F.col("sheet") == "usage").select(
        "locker_stat_id", *[F.col(c).alias("u_" + c) for c in desc + PERIOD_CELLS])
    o = lines.filter(F.col("sheet") == "occupancy").select(
        "locker_stat_id", *[F.col(c).alias("o_" + c) for c in desc + PERIOD_CELLS])
    j = u.join(o, "locker_stat_id", "full")
    conflict = (F.col("u_installed_year").isNotNull() & F.col("o_installed_year").isNotNull()
                & (F.col("u_installed_year") != F.col("o_installed_year")))
    facilities = j.select(
        "locker_stat_id",
        *[F.coalesce(F.col("u_" + c), F.col("o_" + c)).alias(c)
          for c in ["district", "facility_name", "address", "operation_status", "removed_year", "locker_count"]],
        F.when(conflict, None).otherwise(F.coalesce("u_installed_year", "o_installed_year")).alias("installed_year"),
        conflict.alias("installed_year_conflict"),
        F.array(*[F.struct(F.lit(p).alias("period"), F.lit(y).alias("year"), F.lit(m).alias("months_observed"),
                           F.lit(e).cast("date").alias("period_end"), F.lit(part).alias("is_partial_year"),
                           F.col("u_" + c).alias("usage_count"), F.col("o_" + c).alias("occupancy_rate_pct"))
                  for (p, y, m, e, part), c in zip(PERIOD_META, PERIOD_CELLS)]).alias("_periods"))
    long = facilities.select("*", F.inline("_periods")).drop("_periods")
    return long.select(
        "locker_stat_id", "period", "district", "facility_name", "address", "operation_status",
        "installed_year", "removed_year", "locker_count", F.col("year").cast("long").alias("year"),
        "period_end", F.col("months_observed").cast("long").alias("months_observed"), "is_partial_year",
        "usage_count", "occupancy_rate_pct",
        F.try_divide(F.col("usage_count"), F.col("months_observed").cast("double")).alias("monthly_avg_usage"),
        "installed_year_conflict")


def year_conflicts(raw: DataFrame) -> DataFrame:
    """Descriptive fields that differ between the two sheets, and ids on one sheet only."""
    lines = sheet_lines_once(raw)
    cols = ["operation_status", "installed_year", "removed_year", "locker_count"]
    u = lines.filter(F.col("sheet") == "usage").select(
        "locker_stat_id", "district", "facility_name", "address", *[F.col(c).alias("u_" + c) for c in cols],
        F.lit(True).alias("u_present"))
    o = lines.filter(F.col("sheet") == "occupancy").select(
        F.col("locker_stat_id"), F.col("district").alias("o_district"), F.col("facility_name").alias("o_facility_name"),
        F.col("address").alias("o_address"), *[F.col(c).alias("o_" + c) for c in cols], F.lit(True).alias("o_present"))
    j = u.join(o, "locker_stat_id", "full")
    checks = [F.struct(F.lit(c).alias("column_name"),
                       F.col("u_" + c).cast("string").alias("usage_value"),
                       F.col("o_" + c).cast("string").alias("occupancy_value"),
                       F.lit(c + "_mismatch").alias("issue_code"),
                       (F.col("u_present") & F.col("o_present") & ~F.col("u_" + c).eqNullSafe(F.col("o_" + c))).alias("hit"))
              for c in cols]
    presence = F.struct(F.lit("presence").alias("column_name"),
                        F.when(F.col("u_present"), F.lit("present")).alias("usage_value"),
                        F.when(F.col("o_present"), F.lit("present")).alias("occupancy_value"),
                        F.lit("one_sheet_only").alias("issue_code"),
                        (F.col("u_present").isNull() | F.col("o_present").isNull()).alias("hit"))
    e = j.select("locker_stat_id",
                 F.coalesce("district", "o_district").alias("district"),
                 F.coalesce("facility_name", "o_facility_name").alias("facility_name"),
                 F.coalesce("address", "o_address").alias("address"),
                 F.explode(F.array(*checks, presence)).alias("c"))
    return (e.filter(F.col("c.hit"))
            .select("locker_stat_id", "c.column_name", "district", "facility_name", "address",
                    "c.usage_value", "c.occupancy_value", "c.issue_code"))


def stage_households(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary per district, long district × band table) from the household export."""
    headers = raw.orderBy("row_no").limit(2).select("row_no")
    d = raw.join(headers, "row_no", "left_anti")
    d = d.select(F.trim("region").alias("district"), F.trim("age_band").alias("age_band"),
                 F.regexp_replace(F.trim("value"), ",", "").try_cast("long").alias("one_person_households"))
    d = d.filter(F.col("district") != CITY)
    band = F.lower(F.col("age_band"))
    seg_sum = lambda names: F.coalesce(F.sum(F.when(band.isin(*names), F.col("one_person_households"))), F.lit(0))
    s = d.groupBy("district").agg(
        F.max(F.when(band == "total", F.col("one_person_households"))).alias("one_person_total"),
        *[seg_sum(v).cast("long").alias("one_person_" + k) for k, v in AGE_SEGMENTS.items()])
    seg_total = sum(F.col("one_person_" + k) for k in AGE_SEGMENTS)
    tot = F.when(F.col("one_person_total") != 0, F.col("one_person_total").cast("double"))
    summary = s.select(
        "district", F.lit(REFERENCE_YEAR).cast("long").alias("reference_year"), "one_person_total",
        *["one_person_" + k for k in AGE_SEGMENTS],
        seg_total.cast("long").alias("age_segment_sum"),
        (F.col("one_person_total") - seg_total).cast("long").alias("reconciliation_difference"),
        F.try_divide(100.0 * F.col("one_person_age_20_39"), tot).alias("age_20_39_share_pct"),
        F.try_divide(100.0 * F.col("one_person_age_65_plus"), tot).alias("age_65_plus_share_pct"))
    long = d.filter(band != "total").withColumn("reference_year", F.lit(REFERENCE_YEAR).cast("long"))
    return summary, long


def boundary_rings(shapes: DataFrame) -> DataFrame:
    return GO.polygon_rings(shapes.select("district_code", "geometry_wkt"), "district_code", "geometry_wkt")


def stage_boundaries(shapes: DataFrame) -> DataFrame:
    """Per district: rings, vertices, area, planar centroid and bounds, WGS84 centroid, faults."""
    rings = boundary_rings(shapes)
    meas = GO.ring_measures(rings, "district_code")
    crossing = GO.self_crossing_rings(rings, "district_code").select("district_code").distinct() \
        .withColumn("_crossing", F.lit(True))
    agg = meas.groupBy("district_code").agg(
        F.count(F.lit(1)).alias("ring_count"), F.sum("vertex_n").alias("vertex_count"),
        F.sum("area_part").alias("area_m2"), F.sum("mx_part").alias("_mx"), F.sum("my_part").alias("_my"),
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
        F.bool_or(~F.col("is_closed")).alias("_unclosed"))
    cx = F.try_divide(F.col("_mx"), F.col("area_m2"))
    cy = F.try_divide(F.col("_my"), F.col("area_m2"))
    agg = agg.withColumn("centroid_x", cx).withColumn("centroid_y", cy)
    agg = G.with_lonlat(agg, "centroid_x", "centroid_y", "centroid_latitude", "centroid_longitude")
    out = (shapes.select("district_code", F.col("district_name").alias("district"), "geometry_wkt")
           .join(agg, "district_code", "left").join(crossing, "district_code", "left"))
    missing = F.col("geometry_wkt").isNull() | (F.trim(F.col("geometry_wkt")) == "")
    keep = lambda c: F.when(missing, None).otherwise(F.col(c))
    return out.select(
        "district_code", "district",
        keep("ring_count").cast("long").alias("ring_count"), keep("vertex_count").cast("long").alias("vertex_count"),
        *[keep(c).alias(c) for c in ["area_m2", "centroid_x", "centroid_y", "min_x", "min_y", "max_x", "max_y",
                                     "centroid_latitude", "centroid_longitude"]],
        missing.alias("is_missing"),
        (~missing & F.coalesce(F.col("_unclosed"), F.lit(False))).alias("is_unclosed"),
        (~missing & F.coalesce(F.col("_crossing"), F.lit(False))).alias("is_self_crossing"),
        "geometry_wkt")


def boundary_edges_wgs84(shapes: DataFrame) -> DataFrame:
    """District boundary edges converted to longitude (x) and latitude (y).

    Each vertex is converted once, on its own row, and edges join each
    vertex to the next one.
    """
    rings = boundary_rings(shapes).join(shapes.select("district_code", "district_name"), "district_code")
    v = GO.ring_vertices(rings.drop("district_code"), "district_name")
    v = G.with_lonlat(v, "x", "y", "_lat", "_lon").select(
        "district_name", "polygon_no", "ring_no", "edge_count", "vertex_no", F.col("_lon").alias("x"), F.col("_lat").alias("y"))
    return GO.edges_from_vertices(v, "district_name")


def stage_locations(sites: DataFrame, shapes: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Clean the location feed, fill districts from the address or the coordinates, and key each site.

    ``edges`` are the district boundary edges in longitude and latitude; they
    are derived from ``shapes`` when not given.
    """
    s = sites.select("feed_row", squish("addr_detail").alias("addr_detail"), squish("site_name").alias("locker_name"),
                     squish("site_address").alias("site_address"), F.col("wgs_x").alias("latitude"),
                     F.col("wgs_y").alias("longitude"), F.col("feed_date").alias("collection_date"))
    names = shapes.select(F.trim("district_name").alias("district_name")).filter(F.col("district_name").isNotNull()).distinct()
    # district named in the address: tokens of the address equal to a district name
    need = s.filter(F.col("addr_detail").isNull() & F.col("site_address").isNotNull())
    toks = need.select("feed_row", F.posexplode(F.split(F.regexp_replace("site_address", r"[^\p{L}\p{N}\-]+", " "), " "))
                       .alias("pos", "token"))
    by_addr = (toks.join(names, toks.token == names.district_name)
               .groupBy("feed_row").agg(F.min_by("district_name", "pos").alias("addr_district")))
    # district whose boundary contains the point
    edges = edges if edges is not None else boundary_edges_wgs84(shapes)
    need_pt = s.join(by_addr, "feed_row", "left").filter(F.col("addr_detail").isNull() & F.col("addr_district").isNull())
    by_point = GO.locate_points(need_pt, "feed_row", "longitude", "latitude", edges, "district_name") \
        .withColumnRenamed("district_name", "point_district")
    d = s.join(by_addr, "feed_row", "left").join(by_point, "feed_row", "left")
    district = F.coalesce("addr_detail", "addr_district", "point_district")
    source = (F.when(F.col("addr_detail").isNotNull(), "feed").when(F.col("addr_district").isNotNull(), "address")
              .when(F.col("point_district").isNotNull(), "coordinates"))
    d = d.withColumn("district", district).withColumn("district_source", source)
    d = d.withColumn("_a1", F.regexp_replace(F.col("site_address"), r"^Metro City\s*", ""))
    a1 = F.col("_a1")
    a2 = F.when(F.col("district").isNotNull() & a1.startswith(F.col("district")),
                a1.substr(F.length(F.col("district")) + 1, F.length(a1))).otherwise(a1)
    d = d.withColumn("address", squish(a2)).drop("_a1")
    full = F.when(F.col("district").isNotNull() & F.col("address").isNotNull(),
                  F.concat_ws(" ", F.lit(CITY), F.col("district"), F.col("address")))
    quality = (F.when(F.col("district_source").isin("address", "coordinates"), "corrected")
               .when(F.col("district").isNull() | F.col("address").isNull() | F.col("latitude").isNull()
                     | F.col("longitude").isNull(), "incomplete").otherwise("original"))
    return d.select(
        "feed_row",
        hash_key("LKR_", F.col("locker_name"), fixed_decimals("latitude"), fixed_decimals("longitude")).alias("locker_id"),
        "district", "locker_name", "address", full.alias("full_address"), "latitude", "longitude",
        "collection_date", "district_source", quality.alias("quality_status"))


def build_facility_master(metrics_long: DataFrame, locations: DataFrame) -> DataFrame:
    """One entity per facility: metrics facilities and current sites, full-outer joined on district and address key."""
    fac = metrics_long.groupBy("locker_stat_id").agg(
        F.first("district").alias("m_district"), F.first("address").alias("m_address"),
        F.first("operation_status").alias("operation_status"), F.first("locker_count").alias("locker_count"),
        F.bool_or(F.col("usage_count").isNotNull()).alias("has_usage_data"))
    fac = fac.withColumn("m_key", letters_digits_key("m_address"))
    loc = locations.select("locker_id", F.col("district").alias("l_district"),
                           letters_digits_key("address").alias("l_key"))
    j = fac.join(loc, (fac.m_district == loc.l_district) & (fac.m_key == loc.l_key) & (fac.m_key != ""), "full")
    located = F.col("locker_id").isNotNull()
    has_m = F.col("locker_stat_id").isNotNull()
    st = F.lower(F.trim("operation_status"))
    status = (F.when(located & has_m & (st == "operating"), "current_matched_operating")
              .when(located & has_m & (st == "removed"), "current_status_conflict")
              .when(located & ~has_m, "current_location_only")
              .when(~located & (st == "operating"), "metrics_operating_not_current")
              .when(~located & (st == "removed"), "historical_removed")
              .otherwise("other"))
    match = F.when(located & has_m, "matched").when(located, "location_only").otherwise("metrics_only")
    return j.select(
        F.coalesce("locker_stat_id", "locker_id").alias("facility_entity_id"), "locker_id", "locker_stat_id",
        F.coalesce("m_district", "l_district").alias("district"),
        F.when(has_m, F.col("m_key")).otherwise(F.col("l_key")).alias("address_key"),
        match.alias("source_match_status"), status.alias("facility_analysis_status"),
        F.coalesce(located & (st == "removed"), F.lit(False)).alias("status_conflict"),
        F.coalesce(F.col("has_usage_data"), F.lit(False)).alias("has_usage_data"),
        located.alias("include_current_supply"),
        (has_m & F.coalesce(F.col("has_usage_data"), F.lit(False))).alias("include_usage_history"),
        "locker_count")


def multi_match_pairs(master: DataFrame) -> DataFrame:
    """Master rows whose metrics id or location id appears in more than one pair."""
    w_stat = Window.partitionBy("locker_stat_id")
    w_loc = Window.partitionBy("locker_id")
    m = master.filter(F.col("source_match_status") == "matched")
    return (m.withColumn("stat_pairs", F.count(F.lit(1)).over(w_stat))
            .withColumn("location_pairs", F.count(F.lit(1)).over(w_loc))
            .filter((F.col("stat_pairs") > 1) | (F.col("location_pairs") > 1)))


def build_period_metrics(metrics_long: DataFrame, master: DataFrame) -> DataFrame:
    """Each facility-period row with the master attached and usage per month, slot and slot-month.

    The master is first collapsed to one row per metrics id, so an id matched
    to several sites never multiplies its period rows.
    """
    per_id = master.filter(F.col("locker_stat_id").isNotNull()).groupBy("locker_stat_id").agg(
        F.first("facility_entity_id").alias("facility_entity_id"),
        F.bool_or("include_current_supply").alias("is_in_current_location"))
    j = metrics_long.join(per_id, "locker_stat_id", "left")
    use, months, slots = F.col("usage_count"), F.col("months_observed").cast("double"), F.col("locker_count").cast("double")
    nz = lambda c: F.when(c != 0, c)
    monthly = F.try_divide(use, nz(months))
    return j.select(
        "locker_stat_id", "period", F.coalesce("facility_entity_id", "locker_stat_id").alias("facility_entity_id"),
        "district", "locker_count", "months_observed", "usage_count", "occupancy_rate_pct",
        monthly.alias("calculated_monthly_avg_usage"),
        F.try_divide(use, nz(slots)).alias("usage_per_locker"),
        F.try_divide(monthly, nz(slots)).alias("monthly_usage_per_locker"),
        use.isNotNull().alias("has_usage_observation"),
        F.col("occupancy_rate_pct").isNotNull().alias("has_occupancy_observation"),
        (~F.col("is_partial_year") & (F.col("months_observed") == 12) & use.isNotNull()).alias("usable_for_annual_total"),
        use.isNotNull().alias("usable_for_monthly"),
        F.coalesce(F.col("installed_year_conflict"), F.lit(False)).alias("has_quality_issue"),
        F.coalesce(F.col("is_in_current_location"), F.lit(False)).alias("is_in_current_location"))


# ---------------------------------------------------------------- the whole warehouse as one lazy plan

class LockerWarehouse:
    """All layers over one raw folder; each layer is a DataFrame attribute.

    With ``materialize`` set, each layer is written once per application under
    the work folder and read back, which cuts lineage so later layers and
    later queries start from files instead of replanning the whole chain.
    """

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True, namespace: str = "main"):
        self.spark, self.root, self.materialize, self.namespace = spark, root, materialize, namespace
        self.version = input_version(spark, root) if materialize else ""
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name not in self._cache:
            if self.materialize and not name.startswith("raw:"):
                self._cache[name] = layer(self.spark, self.root, self.version, f"locker/{self.namespace}/{name}", fn)
            else:
                self._cache[name] = fn()
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return self._get("raw:" + name, lambda: read_table(self.spark, self.root, name))

    @property
    def metrics_long(self):
        return self._get("metrics_long", lambda: stage_metrics(self.raw("locker_sheet_rows")))

    @property
    def boundary_edges(self):
        return self._get("boundary_edges", lambda: boundary_edges_wgs84(self.raw("district_shapes")))

    @property
    def locations(self):
        return self._get("locations", lambda: stage_locations(self.raw("locker_sites"), self.raw("district_shapes"),
                                                              edges=self.boundary_edges))

    @property
    def households(self):
        return self._get("households", lambda: stage_households(self.raw("household_counts"))[0])

    @property
    def boundaries(self):
        return self._get("boundaries", lambda: stage_boundaries(self.raw("district_shapes")))

    @property
    def master(self):
        return self._get("master", lambda: build_facility_master(self.metrics_long, self.locations))

    @property
    def period_metrics(self):
        return self._get("period_metrics", lambda: build_period_metrics(self.metrics_long, self.master))

    @property
    def demand_supply(self):
        return self._get("demand_supply", lambda: M.demand_supply(self.households, self.master, self.period_metrics))

    @property
    def diagnostic(self):
        return self._get("diagnostic", lambda: M.quadrant_diagnosis(self.demand_supply))

    @property
    def panel_trend(self):
        return self._get("panel_trend", lambda: M.panel_trend(self.period_metrics))

    @property
    def trend(self):
        return self._get("trend", lambda: M.group_trend(self.period_metrics))

    @property
    def priority(self):
        return self._get("priority", lambda: M.first_pass_priority(self.diagnostic, self.trend))

    @property
    def robustness(self):
        return self._get("robustness", lambda: M.robustness_flags(self.priority))

    @property
    def final(self):
        return self._get("final", lambda: M.final_action(self.robustness))


def _wh(spark, root):
    return LockerWarehouse(spark, root)


# ---------------------------------------------------------------- query entry points

METRICS_COLS = ["locker_stat_id", "period", "district", "facility_name", "address", "operation_status",
                "installed_year", "removed_year", "locker_count", "year", "period_end", "months_observed",
                "is_partial_year", "usage_count", "occupancy_rate_pct", "monthly_avg_usage", "installed_year_conflict"]


def locker_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Workbook lines to one typed, keyed row per facility and period."""
    df = _wh(spark, root).metrics_long.select(*METRICS_COLS)
    return publish(spark, "locker_sheet_ingest", root, df, key=["locker_stat_id", "period"])


def source_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose descriptive fields differ between the usage and occupancy sheets."""
    df = year_conflicts(read_table(spark, root, "locker_sheet_rows"))
    return publish(spark, "source_year_conflicts", root, df, key=["locker_stat_id", "column_name"])


def locker_location_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged location feed with filled districts, full addresses and site keys."""
    return publish(spark, "locker_location_ingest", root, _wh(spark, root).locations, key=["feed_row"])


def household_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per district from the household export, plus the long table and gaps report."""
    summary, long = stage_households(read_table(spark, root, "household_counts"))
    side_table(spark, "household_ingest", root, "households_by_age", long)
    side_table(spark, "household_ingest", root, "total_mismatch",
               summary.filter(F.col("reconciliation_difference") != 0))
    return publish(spark, "household_ingest", root, summary, key=["district"])


BOUNDARY_COLS = ["district_code", "district", "ring_count", "vertex_count", "area_m2", "centroid_x", "centroid_y",
                 "min_x", "min_y", "max_x", "max_y", "centroid_latitude", "centroid_longitude", "is_missing",
                 "is_unclosed", "is_self_crossing"]


def boundary_ingest(spark: SparkSession, root: str) -> DataFrame:
    """District boundaries with planar measures, WGS84 centroid and faults; rings kept beside the WKT."""
    shapes = read_table(spark, root, "district_shapes")
    rings = boundary_rings(shapes).groupBy("district_code").agg(
        F.sort_array(F.collect_list(F.struct("polygon_no", "ring_no", "is_hole", "vertices"))).alias("rings"))
    b = stage_boundaries(shapes)
    side_table(spark, "boundary_ingest", root, "boundary_rings",
               b.select("district_code", "geometry_wkt").join(rings, "district_code", "left"))
    return publish(spark, "boundary_ingest", root, b.select(*BOUNDARY_COLS), key=["district_code"])


MASTER_COLS = ["facility_entity_id", "locker_id", "locker_stat_id", "district", "address_key", "source_match_status",
               "facility_analysis_status", "status_conflict", "has_usage_data", "include_current_supply",
               "include_usage_history", "locker_count"]


def facility_master(spark: SparkSession, root: str) -> DataFrame:
    """One entity per facility with match status, lifecycle state and usability flags."""
    wh = _wh(spark, root)
    side_table(spark, "facility_master", root, "multi_match_pairs", multi_match_pairs(wh.master))
    return publish(spark, "facility_master", root, wh.master.select(*MASTER_COLS), key=["locker_id", "locker_stat_id"])


PERIOD_METRIC_COLS = ["locker_stat_id", "period", "facility_entity_id", "district", "locker_count", "months_observed",
                      "usage_count", "occupancy_rate_pct", "calculated_monthly_avg_usage", "usage_per_locker",
                      "monthly_usage_per_locker", "has_usage_observation", "has_occupancy_observation",
                      "usable_for_annual_total", "usable_for_monthly", "has_quality_issue", "is_in_current_location"]


def period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every facility-period row with usage per month, slot and slot-month; fails on a repeated id and period."""
    return publish(spark, "period_metrics", root, _wh(spark, root).period_metrics.select(*PERIOD_METRIC_COLS),
                   key=["locker_stat_id", "period"])


DEMAND_COLS = ["district", "one_person_total", "current_facility_count", "facilities_with_locker_count",
               "known_locker_count", "status_conflict_facility_count", "facilities_with_usage", "district_monthly_usage",
               "weighted_monthly_usage_per_locker", "facilities_per_10k", "slots_per_10k", "households_per_facility",
               "usage_coverage_pct", "locker_count_coverage_pct"]


def district_demand_supply(spark: SparkSession, root: str) -> DataFrame:
    """Household demand against current supply and latest usage per district."""
    wh = _wh(spark, root)
    out = publish(spark, "district_demand_supply", root, wh.demand_supply.select(*DEMAND_COLS), key=["district"])
    totals = out.agg(F.sum("current_facility_count").alias("a")).first()["a"] or 0
    in_master = (wh.master.filter(F.col("include_current_supply"))
                 .join(out.select("district"), "district", "left_semi").count())
    if totals != in_master:
        raise GrainError(f"current facilities {totals} differ from the master's {in_master}")
    return out


def district_diagnostic(spark: SparkSession, root: str) -> DataFrame:
    cols = ["district", "pressure_median", "utilization_median", "quadrant", "supply_pressure_percentile",
            "utilization_percentile", "coverage_confidence", "has_data_caution"]
    return publish(spark, "district_diagnostic", root, _wh(spark, root).diagnostic.select(*cols), key=["district"])


def balanced_panel_trend(spark: SparkSession, root: str) -> DataFrame:
    out = publish(spark, "balanced_panel_trend", root, _wh(spark, root).panel_trend, key=["period"])
    if out.select("facility_count").distinct().count() > 1:
        raise GrainError("balanced panel has a different facility count across periods")
    return out


def district_trend(spark: SparkSession, root: str) -> DataFrame:
    cols = ["district", "balanced_facility_count", "avg_monthly_usage_2021", "avg_monthly_usage_2024",
            "avg_monthly_usage_2025", "usage_change_2021_2025_pct", "usage_change_2024_2025_pct", "long_term_trend",
            "recent_trend", "trend_confidence"]
    return publish(spark, "district_trend", root, _wh(spark, root).trend.select(*cols), key=["district"])


def district_priority(spark: SparkSession, root: str) -> DataFrame:
    cols = ["district", "quadrant", "long_term_signal", "recent_signal", "recommended_action",
            "action_display_order", "evidence_strength"]
    return publish(spark, "district_priority", root, _wh(spark, root).priority.select(*cols), key=["district"])


ROBUST_COLS = ["district", "pressure_distance_pct", "utilization_distance_pct", "is_pressure_borderline",
               "is_utilization_borderline", "has_trend_conflict", "expansion_requires_extra_review", "needs_manual_review"]


def priority_robustness(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    side_table(spark, "priority_robustness", root, "manual_review_queue",
               wh.robustness.filter(F.col("needs_manual_review")).select(*ROBUST_COLS))
    return publish(spark, "priority_robustness", root, wh.robustness.select(*ROBUST_COLS), key=["district"])


FINAL_COLS = ["district", "quadrant", "action_code", "tier", "evidence", "first_caution"]


def tier_one_violations(final: DataFrame) -> DataFrame:
    """Tier-1 districts with limited evidence or opposing trends (the final mart's business rule)."""
    return (final.filter((F.col("tier") == 1) & ((F.col("evidence") == "limited") | F.col("has_trend_conflict")))
            .select("district", "action_code", "evidence", "has_trend_conflict"))


def check_final(spark: SparkSession, job: str, root: str, final: DataFrame) -> int:
    """Write the business-rule violations beside the mart and warn; the mart itself is kept, as a warehouse
    test reports a failing rule without dropping the table it tests."""
    bad = tier_one_violations(final)
    side_table(spark, job, root, "rule_violations", bad)
    n = spark.read.parquet(f"{job_folder(spark, job, root)}/rule_violations").count()
    if n:
        warnings.warn(f"{n} tier-1 districts have limited evidence or opposing trends", RuleViolation)
    return n


def district_final_action(spark: SparkSession, root: str) -> DataFrame:
    """Final decision per district; tier-1 rule violations are written to a report beside the mart."""
    wh = _wh(spark, root)
    out = publish(spark, "district_final_action", root, wh.final.select(*FINAL_COLS), key=["district"])
    check_final(spark, "district_final_action", root, wh.final)
    return out


def build_dashboard(wh: LockerWarehouse) -> tuple[DataFrame, DataFrame]:
    shapes = wh.raw("district_shapes")
    fin = wh.final.select("district", "action_code", "tier", "evidence")
    b = wh.boundaries.select("district_code", "centroid_latitude", "centroid_longitude")
    decisions = (shapes.select("district_code", F.col("district_name").alias("district"), "geometry_wkt")
                 .join(b, "district_code", "left").join(fin, "district", "left")
                 .select("district_code", "district", "geometry_wkt", "centroid_latitude", "centroid_longitude",
                         "action_code", "tier", "evidence"))
    pm = wh.period_metrics
    means = pm.groupBy("district", "period").agg(F.avg("calculated_monthly_avg_usage").alias("district_period_mean_usage"))
    trend_view = pm.join(means, ["district", "period"], "left").join(fin.select("district", "action_code"), "district", "left")
    return decisions, trend_view


def district_dashboard_marts(spark: SparkSession, root: str) -> DataFrame:
    decisions, trend_view = build_dashboard(_wh(spark, root))
    side_table(spark, "district_dashboard_marts", root, "facility_trend_view", trend_view)
    return publish(spark, "district_dashboard_marts", root, decisions, key=["district_code"])


def facility_detail(wh: LockerWarehouse, period: str = "2026_h1") -> DataFrame:
    """Current facilities' latest usage per slot with the within-district average-rank share and band."""
    pm = wh.period_metrics.filter((F.col("period") == period) & F.col("is_in_current_location")
                                  & F.col("monthly_usage_per_locker").isNotNull())
    names = wh.metrics_long.filter(F.col("period") == period).select("locker_stat_id", "facility_name")
    pm = pm.join(names, "locker_stat_id", "left")
    v = F.col("monthly_usage_per_locker")
    w = Window.partitionBy("district").orderBy(v)
    ties = Window.partitionBy("district", "monthly_usage_per_locker")
    n = F.count(F.lit(1)).over(Window.partitionBy("district"))
    avg_rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    d = pm.withColumn("n", n).withColumn("pct", avg_rank / F.col("n"))
    band = F.when(F.col("pct") <= 0.25, "low").when(F.col("pct") > 0.75, "high").otherwise("middle")
    return d.withColumn("band", band).select("district", "locker_stat_id", "facility_name",
                                             "monthly_usage_per_locker", "pct", "band")


def build_facility_summary(detail: DataFrame) -> DataFrame:
    v = F.col("monthly_usage_per_locker")
    s = detail.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
        F.stddev_samp(v).alias("sd"),
        F.count_if(F.col("band") == "low").alias("low_count"),
        F.count_if(F.col("band") == "middle").alias("middle_count"),
        F.count_if(F.col("band") == "high").alias("high_count"),
        # highest value, ties by lower name then id: min over (−value, name, id)
        F.min(F.struct(F.negative(v).alias("k"), F.col("facility_name").alias("n"), F.col("locker_stat_id").alias("i")))
        .alias("_best"),
        F.min(F.struct(v.alias("k"), F.col("facility_name").alias("n"), F.col("locker_stat_id").alias("i"))).alias("_worst"))
    cv = F.try_divide(F.col("sd"), F.when(F.col("mean") != 0, F.col("mean")))
    s = s.withColumn("cv", cv)
    disp = (F.when(F.col("n") < 5, "insufficient").when(F.col("cv") >= 0.5, "high")
            .when(F.col("cv") >= 0.3, "moderate").otherwise("low"))
    impl = F.when((F.col("n") >= 5) & (F.col("cv") < 0.3) & (F.col("mean") < 9), "uniformly_low")
    return s.select("district", F.col("n").cast("long").alias("n"), "mean", "median", "sd", "cv",
                    "low_count", "middle_count", "high_count",
                    (F.col("low_count") / F.col("n")).alias("low_share"),
                    (F.col("middle_count") / F.col("n")).alias("middle_share"),
                    (F.col("high_count") / F.col("n")).alias("high_share"),
                    F.col("_best.n").alias("best_facility"), F.col("_worst.n").alias("worst_facility"),
                    disp.alias("dispersion_class"), impl.alias("implication"))


def facility_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    detail = facility_detail(wh)
    side_table(spark, "facility_performance_summary", root, "facility_detail", detail)
    return publish(spark, "facility_performance_summary", root, build_facility_summary(detail), key=["district"])


def build_benchmark(wh: LockerWarehouse, period: str = "2026_h1") -> DataFrame:
    rows = wh.period_metrics.filter((F.col("period") == period) & F.col("is_in_current_location"))
    from ..operators.ranking import exact_quantiles
    e1, med, e3 = exact_quantiles(rows, "monthly_usage_per_locker", [0.25, 0.5, 0.75])
    s1, s3 = exact_quantiles(rows, "locker_count", [0.25, 0.75])
    q = {"med": med, "e1": e1, "e3": e3, "s1": s1, "s3": s3}
    lit = lambda k: F.lit(q[k]).cast("double")
    v, slots = F.col("monthly_usage_per_locker"), F.col("locker_count")
    size = F.when(slots.isNull(), None).when(slots <= lit("s1"), "small").when(slots >= lit("s3"), "large").otherwise("medium")
    eff = F.when(v.isNull(), None).when(v <= lit("e1"), "low").when(v >= lit("e3"), "high").otherwise("mid")
    med = lit("med")
    return rows.select(
        "locker_stat_id", "district", "locker_count", "monthly_usage_per_locker",
        F.try_divide(100.0 * v, F.when(med != 0, med)).alias("efficiency_index"),
        size.alias("size_profile"), eff.alias("efficiency_profile"),
        F.when(size.isNotNull() & eff.isNotNull(), F.concat_ws("_", size, eff)).alias("profile"),
        F.when(slots.isNull(), "no_slots").when(F.col("usage_count").isNull(), "no_usage").otherwise("ok").alias("data_status"))


def facility_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "facility_benchmark", root, build_benchmark(_wh(spark, root)), key=["locker_stat_id"])


ACCEPTED = {
    "quadrant": ["DATA_CHECK", "EXPANSION_CANDIDATE", "HIGH_UTILIZATION", "LOCATION_REVIEW", "LOW_UTILIZATION"],
    "action_code": ["DATA_REVIEW", "EXPANSION_AFTER_DATA_CHECK", "DEMAND_DECLINE_CHECK", "EXPANSION_PRIORITY",
                    "EXPANSION_CONDITIONAL", "MAINTAIN_AND_RECOVER", "MAINTAIN_OPTIMIZE", "LOCATION_OPERATION_REVIEW",
                    "LOCATION_FIT_CHECK", "ACTIVATE_AND_MONITOR", "RECOVERY_POTENTIAL_CHECK", "LOW_UTILIZATION_REVIEW",
                    "ACTIVATION_PRIORITY", "LOW_UTILIZATION_IMPROVEMENT"],
    "coverage_confidence": ["high", "medium", "low"],
    "trend_confidence": ["high", "medium", "limited"],
}


def table_violations(wh: LockerWarehouse) -> DataFrame:
    """Column, grain and business-rule tests over the marts; one row per violation."""
    from ..operators.quality import accepted_values, not_null_unique, out_of_range
    checks = [
        not_null_unique(wh.master, ["facility_entity_id"], "facility_master"),
        not_null_unique(wh.period_metrics, ["locker_stat_id", "period"], "period_metrics"),
        not_null_unique(wh.demand_supply, ["district"], "district_demand_supply"),
        not_null_unique(wh.diagnostic, ["district"], "district_diagnostic"),
        not_null_unique(wh.trend, ["district"], "district_trend"),
        not_null_unique(wh.priority, ["district"], "district_priority"),
        not_null_unique(wh.robustness, ["district"], "priority_robustness"),
        not_null_unique(wh.final, ["district"], "district_final_action"),
        accepted_values(wh.diagnostic, "district", "quadrant", ACCEPTED["quadrant"], "district_diagnostic"),
        accepted_values(wh.final, "district", "action_code", ACCEPTED["action_code"], "district_final_action"),
        accepted_values(wh.diagnostic, "district", "coverage_confidence", ACCEPTED["coverage_confidence"], "district_diagnostic"),
        accepted_values(wh.trend, "district", "trend_confidence", ACCEPTED["trend_confidence"], "district_trend"),
        out_of_range(wh.demand_supply, "district", "usage_coverage_pct", 0, 100, "district_demand_supply"),
        out_of_range(wh.demand_supply, "district", "locker_count_coverage_pct", 0, 100, "district_demand_supply"),
    ]
    tier1 = (wh.final.filter((F.col("tier") == 1) & ((F.col("evidence") == "limited")
                                                     | (F.col("status_conflict_facility_count") > 0)))
             .select(F.lit("business:district_final_action.tier").alias("test_name"),
                     F.col("district").alias("key_value"),
                     F.concat_ws(" ", F.lit("evidence"), F.col("evidence")).alias("detail")))
    missing = (wh.households.select("district").join(wh.demand_supply.select("district"), "district", "left_anti")
               .select(F.lit("business:district_demand_supply.district").alias("test_name"),
                       F.col("district").alias("key_value"), F.lit("household district missing").alias("detail")))
    out = tier1.unionByName(missing)
    for c in checks:
        out = out.unionByName(c)
    return out


def locker_table_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the marts' column and grain tests; no violations gives no rows."""
    return publish(spark, "locker_table_tests", root, table_violations(_wh(spark, root)))


REFRESH_LAYERS = [
    ("locker_sheet_ingest", ["locker_stat_id", "period"]),
    ("locker_location_ingest", ["feed_row"]),
    ("household_ingest", ["district"]),
    ("boundary_ingest", ["district_code"]),
    ("facility_master", ["locker_id", "locker_stat_id"]),
    ("period_metrics", ["locker_stat_id", "period"]),
    ("district_demand_supply", ["district"]),
    ("district_diagnostic", ["district"]),
    ("balanced_panel_trend", ["period"]),
    ("district_trend", ["district"]),
    ("district_priority", ["district"]),
    ("priority_robustness", ["district"]),
    ("district_final_action", ["district"]),
    ("district_dashboard_marts", ["district_code"]),
]


def locker_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run every layer in order, each read from the layer written before it.

    Each table is replaced whole and read back; its row and key counts are
    compared, and a repeated key stops the run. Tier-1 districts that break the
    final mart's business rule are written to a report, with a warning. Because
    every layer is a deterministic function of the raw tables and the layers
    before it, a run stopped midway and started again ends with the same
    tables as one full run.
    """
    base = f"{job_folder(spark, 'locker_mart_refresh', root)}/tables"
    # a private warehouse: its layers are the tables this run writes, never another query's cache
    wh = LockerWarehouse(spark, root, materialize=False)
    written: dict[str, DataFrame] = {}
    counts = []

    def put(name, df, key):
        back, rows, keys = replace_table(df, f"{base}/{name}", key)
        written[name] = back
        counts.append((name, rows, keys))
        return back

    put("locker_sheet_ingest", wh.metrics_long.select(*METRICS_COLS), ["locker_stat_id", "period"])
    wh._cache["metrics_long"] = written["locker_sheet_ingest"]
    put("locker_location_ingest", wh.locations, ["feed_row"])
    wh._cache["locations"] = written["locker_location_ingest"]
    put("household_ingest", wh.households, ["district"])
    wh._cache["households"] = written["household_ingest"]
    put("boundary_ingest", wh.boundaries, ["district_code"])
    wh._cache["boundaries"] = written["boundary_ingest"]
    put("facility_master", wh.master.select(*MASTER_COLS), ["locker_id", "locker_stat_id"])
    wh._cache["master"] = written["facility_master"]
    put("period_metrics", wh.period_metrics.select(*PERIOD_METRIC_COLS), ["locker_stat_id", "period"])
    wh._cache["period_metrics"] = written["period_metrics"]
    put("district_demand_supply", wh.demand_supply, ["district"])
    wh._cache["demand_supply"] = written["district_demand_supply"]
    put("district_diagnostic", wh.diagnostic, ["district"])
    wh._cache["diagnostic"] = written["district_diagnostic"]
    put("balanced_panel_trend", wh.panel_trend, ["period"])
    put("district_trend", wh.trend, ["district"])
    wh._cache["trend"] = written["district_trend"]
    put("district_priority", wh.priority, ["district"])
    wh._cache["priority"] = written["district_priority"]
    put("priority_robustness", wh.robustness, ["district"])
    wh._cache["robustness"] = written["priority_robustness"]
    put("district_final_action", wh.final, ["district"])
    check_final(spark, "locker_mart_refresh", root, written["district_final_action"])
    wh._cache["final"] = written["district_final_action"]
    decisions, trend_view = build_dashboard(wh)
    put("district_dashboard_marts", decisions, ["district_code"])
    for name, df in (("facility_trend_view", trend_view),
                     ("household_bands", stage_households(wh.raw("household_counts"))[1]),
                     ("manual_review_queue", written["priority_robustness"].filter(F.col("needs_manual_review")))):
        side_table(spark, "locker_mart_refresh", root, name, df)
    return spark.createDataFrame(counts, "table_name string, row_count long, key_count long")


def final_mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keyed two-way difference between two independent builds of the master, period metrics and final marts.

    Build A is the warehouse refresh (each table replaced whole, then read
    by the next layer); build B is a second, separately materialised run of
    the same layers from the raw tables. Any row here means the two runs
    disagree, which flags nondeterminism such as ties broken by scan order.
    """
    from ..operators.quality import reconcile
    locker_mart_refresh(spark, root)
    base = f"{job_folder(spark, 'locker_mart_refresh', root)}/tables"
    a = lambda n: spark.read.parquet(f"{base}/{n}")
    b = LockerWarehouse(spark, root, namespace="reconciliation")
    parts = [
        reconcile(a("facility_master"), b.master.select(*MASTER_COLS), ["locker_id", "locker_stat_id"], "facility_master"),
        reconcile(a("period_metrics"), b.period_metrics.select(*PERIOD_METRIC_COLS), ["locker_stat_id", "period"], "period_metrics"),
        reconcile(a("district_demand_supply"), b.demand_supply.select(*DEMAND_COLS), ["district"], "district_demand_supply"),
        reconcile(a("district_final_action"), b.final.select(*FINAL_COLS), ["district"], "district_final_action"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return publish(spark, "final_mart_reconciliation", root, out)


UTILISATION = "weighted_monthly_usage_per_locker"
DRIVERS = ["one_person_total", "one_person_age_20_39", "age_20_39_share_pct", "households_per_facility",
           "facilities_per_10k", "usage_change_2021_2025_pct", "monthly_usage_per_10k"]


def driver_correlations(districts: DataFrame, coverage_floor: float = 80.0) -> DataFrame:
    """Spearman correlation of each driver with locker utilisation, over all and over well-covered districts."""
    covered = F.coalesce(F.col("usage_coverage_pct") >= coverage_floor, F.lit(False))
    pairs = correlation_sensitivity(districts.withColumn("covered", covered), [UTILISATION, *DRIVERS], "covered", "district")
    rank = Window.orderBy(F.abs("rho_all").desc_nulls_last(), "b")  # one row per driver
    return pairs.filter(F.col("a") == UTILISATION).select(
        F.col("b").alias("driver"), F.col("n_all").alias("n"), F.col("rho_all").alias("rho"), F.col("p_all").alias("p_value"),
        F.col("n_subset").alias("covered_n"), F.col("rho_subset").alias("covered_rho"),
        F.col("p_subset").alias("covered_p_value"), "rho_change", F.row_number().over(rank).alias("driver_rank"))


def district_driver_correlations(spark: SparkSession, root: str) -> DataFrame:
    """What goes with locker utilisation across districts, and whether it holds where coverage is good."""
    wh = _wh(spark, root)
    households = wh.households.select("district", "one_person_age_20_39", "age_20_39_share_pct")
    per_10k = F.try_divide(10000 * F.col("district_monthly_usage"), F.col("one_person_total").cast("double"))
    return driver_correlations(wh.demand_supply.join(households, "district", "left")
                               .join(wh.trend.select("district", "usage_change_2021_2025_pct"), "district", "left")
                               .withColumn("monthly_usage_per_10k", per_10k))
