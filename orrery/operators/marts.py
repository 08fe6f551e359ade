"""Supply, demand and panel marts for a facility network.

Every function is DataFrame -> DataFrame. Thresholds are parameters whose
defaults are the network's published rules (coverage 80 and 90 percent,
trends at ±5 percent, panel confidence at 8 and 5 facilities).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ["2021", "2022", "2023", "2024", "2025", "2026_h1"]


def lower_median(col: str) -> Column:
    """Observed value at position ceil(n/2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def signal(change: Column, threshold: float = 5.0) -> Column:
    """positive at +threshold or more, negative at -threshold or less, else stable (NULL is stable)."""
    return (F.when(change >= threshold, "positive").when(change <= -threshold, "negative")
            .otherwise("stable"))


def trend_label(change: Column, threshold: float = 5.0) -> Column:
    return (F.when(change >= threshold, "increase").when(change <= -threshold, "decrease")
            .otherwise("stable"))


def pct_change(new: Column, base: Column) -> Column:
    return F.try_divide(F.lit(100.0) * (new - base), F.when(base != 0, base))


def demand_supply(households: DataFrame, master: DataFrame, metrics: DataFrame,
                  latest_period: str = "2026_h1") -> DataFrame:
    """Per district: current supply, latest usage and the rates built on household demand."""
    cur = master.filter(F.col("include_current_supply"))
    supply = cur.groupBy("district").agg(
        F.count(F.lit(1)).alias("current_facility_count"),
        F.count("locker_count").alias("facilities_with_locker_count"),
        F.sum("locker_count").alias("known_locker_count"),
        F.count_if(F.col("status_conflict")).alias("status_conflict_facility_count"))
    latest = metrics.filter((F.col("period") == latest_period) & F.col("is_in_current_location"))
    with_use = F.col("calculated_monthly_avg_usage").isNotNull()
    usage = latest.groupBy("district").agg(
        F.count_if(with_use).alias("facilities_with_usage"),
        F.sum("calculated_monthly_avg_usage").alias("district_monthly_usage"),
        F.sum(F.when(with_use, F.col("locker_count"))).alias("_usage_slots"))
    d = (households.select("district", "one_person_total")
         .join(supply, "district", "left").join(usage, "district", "left"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    d = d.select("district", "one_person_total",
                 zero("current_facility_count").alias("current_facility_count"),
                 zero("facilities_with_locker_count").alias("facilities_with_locker_count"),
                 zero("known_locker_count").alias("known_locker_count"),
                 zero("status_conflict_facility_count").alias("status_conflict_facility_count"),
                 zero("facilities_with_usage").alias("facilities_with_usage"),
                 F.col("district_monthly_usage").cast("double").alias("district_monthly_usage"),
                 "_usage_slots")
    div = lambda a, b: F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))
    return d.select(
        "district", "one_person_total", "current_facility_count", "facilities_with_locker_count",
        "known_locker_count", "status_conflict_facility_count", "facilities_with_usage",
        "district_monthly_usage",
        div(F.col("district_monthly_usage"), F.col("_usage_slots")).alias("weighted_monthly_usage_per_locker"),
        div(10000 * F.col("current_facility_count"), F.col("one_person_total")).alias("facilities_per_10k"),
        div(10000 * F.col("known_locker_count"), F.col("one_person_total")).alias("slots_per_10k"),
        div(F.col("one_person_total"), F.col("current_facility_count")).alias("households_per_facility"),
        div(100 * F.col("facilities_with_usage"), F.col("current_facility_count")).alias("usage_coverage_pct"),
        div(100 * F.col("facilities_with_locker_count"), F.col("current_facility_count")).alias("locker_count_coverage_pct"))


def quadrant_diagnosis(mart: DataFrame, coverage_floor: float = 80.0, high_coverage: float = 90.0) -> DataFrame:
    """Pressure × utilisation quadrant against lower medians of well-covered districts.

    The district mart has one row per district (a bounded dimension), so the
    percentile windows run over that small table only.
    """
    p, u, cov = F.col("households_per_facility"), F.col("weighted_monthly_usage_per_locker"), F.col("usage_coverage_pct")
    eligible = mart.filter((cov >= coverage_floor) & p.isNotNull() & u.isNotNull())
    med = eligible.agg(lower_median("households_per_facility").alias("pressure_median"),
                       lower_median("weighted_monthly_usage_per_locker").alias("utilization_median")).first()
    pm, um = med["pressure_median"], med["utilization_median"]
    pm_c = F.lit(pm).cast("double")
    um_c = F.lit(um).cast("double")
    low_cov = F.coalesce(cov < coverage_floor, F.lit(True))
    quadrant = (F.when(low_cov | u.isNull(), "DATA_CHECK")
                .when((p >= pm_c) & (u >= um_c), "EXPANSION_CANDIDATE")
                .when(F.coalesce(p < pm_c, F.lit(True)) & (u >= um_c), "HIGH_UTILIZATION")
                .when((p >= pm_c) & (u < um_c), "LOCATION_REVIEW")
                .otherwise("LOW_UTILIZATION"))

    def pct_rank(c: str) -> DataFrame:
        w = Window.orderBy(c)
        return (mart.filter(F.col(c).isNotNull())
                .select("district", F.percent_rank().over(w).alias(c + "_pr")))

    slot_cov = F.col("locker_count_coverage_pct")
    conf = (F.when((cov >= high_coverage) & (slot_cov >= high_coverage), "high")
            .when((cov >= coverage_floor) & (slot_cov >= coverage_floor), "medium").otherwise("low"))
    out = (mart.join(pct_rank("households_per_facility"), "district", "left")
           .join(pct_rank("weighted_monthly_usage_per_locker"), "district", "left"))
    return out.select(
        "district", pm_c.alias("pressure_median"), um_c.alias("utilization_median"),
        quadrant.alias("quadrant"),
        F.col("households_per_facility_pr").alias("supply_pressure_percentile"),
        F.col("weighted_monthly_usage_per_locker_pr").alias("utilization_percentile"),
        conf.alias("coverage_confidence"),
        (low_cov | F.coalesce(slot_cov < coverage_floor, F.lit(True))
         | (F.col("status_conflict_facility_count") > 0)).alias("has_data_caution"),
        # carried for downstream rules
        "households_per_facility", "weighted_monthly_usage_per_locker", "usage_coverage_pct",
        "locker_count_coverage_pct", "status_conflict_facility_count")


def balanced_panel(metrics: DataFrame, periods: list[str] = PERIODS) -> DataFrame:
    """Rows of facilities with a usage observation in every period."""
    ids = (metrics.filter(F.col("has_usage_observation") & F.col("period").isin(periods))
           .groupBy("locker_stat_id").agg(F.count_distinct("period").alias("_n"))
           .filter(F.col("_n") == len(periods)).select("locker_stat_id"))
    return metrics.join(ids, "locker_stat_id", "left_semi")


def panel_trend(metrics: DataFrame, periods: list[str] = PERIODS) -> DataFrame:
    """Per period over the balanced panel: totals, means, lower median, slot-weighted usage, change."""
    panel = balanced_panel(metrics, periods)
    m = F.col("calculated_monthly_avg_usage")
    per = panel.groupBy("period").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum(m).alias("total_monthly_usage"),
        F.avg(m).alias("avg_monthly_usage_per_facility"),
        lower_median("calculated_monthly_avg_usage").alias("median_monthly_usage"),
        F.try_divide(F.sum(F.when(F.col("locker_count").isNotNull(), m)),
                     F.sum("locker_count").cast("double")).alias("weighted_usage_per_locker"))
    order = F.array_position(F.array(*[F.lit(p) for p in periods]), F.col("period"))
    w = Window.orderBy(order)
    prev = F.lag("avg_monthly_usage_per_facility").over(w)
    return per.select("period", "facility_count", "total_monthly_usage", "avg_monthly_usage_per_facility",
                      F.col("median_monthly_usage").cast("double").alias("median_monthly_usage"),
                      "weighted_usage_per_locker",
                      pct_change(F.col("avg_monthly_usage_per_facility"), prev).alias("change_vs_previous_pct"))


def group_trend(metrics: DataFrame, periods: list[str] = PERIODS, high: int = 8, medium: int = 5,
                threshold: float = 5.0) -> DataFrame:
    """Per district: long-run and recent change of balanced-panel monthly usage, classed at ±threshold."""
    panel = balanced_panel(metrics, periods)
    m = F.col("calculated_monthly_avg_usage")
    avg_in = lambda p: F.avg(F.when(F.col("period") == p, m))
    d = panel.groupBy("district").agg(
        F.count_distinct("locker_stat_id").alias("balanced_facility_count"),
        avg_in("2021").alias("avg_monthly_usage_2021"),
        avg_in("2024").alias("avg_monthly_usage_2024"),
        avg_in("2025").alias("avg_monthly_usage_2025"))
    long_c = pct_change(F.col("avg_monthly_usage_2025"), F.col("avg_monthly_usage_2021"))
    recent_c = pct_change(F.col("avg_monthly_usage_2025"), F.col("avg_monthly_usage_2024"))
    n = F.col("balanced_facility_count")
    return (d.withColumn("usage_change_2021_2025_pct", long_c)
            .withColumn("usage_change_2024_2025_pct", recent_c)
            .withColumn("long_term_trend", trend_label(F.col("usage_change_2021_2025_pct"), threshold))
            .withColumn("recent_trend", trend_label(F.col("usage_change_2024_2025_pct"), threshold))
            .withColumn("trend_confidence", F.when(n >= high, "high").when(n >= medium, "medium").otherwise("limited")))


def _evidence(cov_conf: Column, trend_conf: Column, conflicts: Column) -> Column:
    return (F.when((cov_conf == "low") | (trend_conf == "limited"), "limited")
            .when((cov_conf == "high") & (trend_conf == "high") & (conflicts == 0), "high")
            .otherwise("medium"))


def first_pass_priority(diagnosis: DataFrame, trend: DataFrame, threshold: float = 5.0) -> DataFrame:
    """First-pass action: either trend rising promotes an expansion candidate."""
    t = trend.select("district", "usage_change_2021_2025_pct", "usage_change_2024_2025_pct", "trend_confidence")
    d = diagnosis.join(t, "district", "left")
    d = (d.withColumn("trend_confidence", F.coalesce(F.col("trend_confidence"), F.lit("limited")))
         .withColumn("long_term_signal", signal(F.col("usage_change_2021_2025_pct"), threshold))
         .withColumn("recent_signal", signal(F.col("usage_change_2024_2025_pct"), threshold)))
    q, lg, rc, tc = F.col("quadrant"), F.col("long_term_signal"), F.col("recent_signal"), F.col("trend_confidence")
    either_pos = (lg == "positive") | (rc == "positive")
    both_neg = (lg == "negative") & (rc == "negative")
    def act(name: str, order: int) -> Column:
        return F.struct(F.lit(name).alias("a"), F.lit(order).alias("o"))

    action = (F.when(q == "DATA_CHECK", act("DECIDE_AFTER_DATA", 11))
              .when((q == "EXPANSION_CANDIDATE") & (tc != "limited") & either_pos, act("EXPAND_ACTIVELY", 1))
              .when((q == "EXPANSION_CANDIDATE") & both_neg, act("CHECK_DECLINE_BEFORE_EXPANSION", 3))
              .when(q == "EXPANSION_CANDIDATE", act("EXPAND_CONDITIONALLY", 2))
              .when((q == "HIGH_UTILIZATION") & (lg == "negative"), act("KEEP_HIGH_USE_COUNTER_DECLINE", 4))
              .when(q == "HIGH_UTILIZATION", act("KEEP_AND_OPTIMIZE", 5))
              .when((q == "LOCATION_REVIEW") & (lg == "negative"), act("REVIEW_LOCATION_OPERATION_FIRST", 6))
              .when(q == "LOCATION_REVIEW", act("CHECK_SUPPLY_LOCATION_FIT", 7))
              .when(lg == "negative", act("REVIEW_LOW_USE_STRUCTURE_FIRST", 9))
              .when(either_pos, act("ACTIVATE_FIRST", 8))
              .otherwise(act("REVIEW_LOW_USE", 10)))
    return (d.withColumn("_act", action)
            .withColumn("recommended_action", F.col("_act").getField("a"))
            .withColumn("action_display_order", F.col("_act").getField("o").cast("long"))
            .withColumn("evidence_strength", _evidence(F.col("coverage_confidence"), tc, F.col("status_conflict_facility_count")))
            .drop("_act"))


def robustness_flags(priority: DataFrame, borderline_pct: float = 10.0) -> DataFrame:
    """Distance to the medians, opposing trends and the review queues."""
    dist = lambda v, m: F.try_divide(F.lit(100.0) * (F.col(v) - F.col(m)), F.when(F.col(m) != 0, F.col(m)))
    d = (priority.withColumn("pressure_distance_pct", dist("households_per_facility", "pressure_median"))
         .withColumn("utilization_distance_pct", dist("weighted_monthly_usage_per_locker", "utilization_median")))
    pb = F.coalesce(F.abs(F.col("pressure_distance_pct")) <= borderline_pct, F.lit(False))
    ub = F.coalesce(F.abs(F.col("utilization_distance_pct")) <= borderline_pct, F.lit(False))
    lg, rc = F.col("long_term_signal"), F.col("recent_signal")
    conflict = ((lg == "positive") & (rc == "negative")) | ((lg == "negative") & (rc == "positive"))
    return (d.withColumn("is_pressure_borderline", pb)
            .withColumn("is_utilization_borderline", ub)
            .withColumn("has_trend_conflict", conflict)
            .withColumn("expansion_requires_extra_review",
                        (F.col("quadrant") == "EXPANSION_CANDIDATE") & ((F.col("evidence_strength") == "limited") | conflict))
            .withColumn("needs_manual_review",
                        (F.col("coverage_confidence") == "low") | (F.col("trend_confidence") == "limited")
                        | (F.col("status_conflict_facility_count") > 0) | pb | ub | conflict))


def final_action(robust: DataFrame) -> DataFrame:
    """Final action: an expansion candidate needs the recent trend rising to be a priority."""
    q, lg, rc, tc = F.col("quadrant"), F.col("long_term_signal"), F.col("recent_signal"), F.col("trend_confidence")
    action = (F.when(q == "DATA_CHECK", "DATA_REVIEW")
              .when((q == "EXPANSION_CANDIDATE") & (tc == "limited"), "EXPANSION_AFTER_DATA_CHECK")
              .when((q == "EXPANSION_CANDIDATE") & (lg == "negative") & (rc == "negative"), "DEMAND_DECLINE_CHECK")
              .when((q == "EXPANSION_CANDIDATE") & (rc == "positive") & lg.isin("positive", "stable"), "EXPANSION_PRIORITY")
              .when(q == "EXPANSION_CANDIDATE", "EXPANSION_CONDITIONAL")
              .when((q == "HIGH_UTILIZATION") & (lg == "negative"), "MAINTAIN_AND_RECOVER")
              .when(q == "HIGH_UTILIZATION", "MAINTAIN_OPTIMIZE")
              .when((q == "LOCATION_REVIEW") & (lg == "negative"), "LOCATION_OPERATION_REVIEW")
              .when(q == "LOCATION_REVIEW", "LOCATION_FIT_CHECK")
              .when((lg == "positive") & (rc == "negative"), "ACTIVATE_AND_MONITOR")
              .when((lg == "negative") & (rc == "positive"), "RECOVERY_POTENTIAL_CHECK")
              .when(lg == "negative", "LOW_UTILIZATION_REVIEW")
              .when(lg == "positive", "ACTIVATION_PRIORITY")
              .otherwise("LOW_UTILIZATION_IMPROVEMENT"))
    a = F.col("action_code")
    tier = (F.when(a == "EXPANSION_PRIORITY", 1)
            .when(a.isin("EXPANSION_AFTER_DATA_CHECK", "DEMAND_DECLINE_CHECK", "EXPANSION_CONDITIONAL"), 2)
            .when(a == "DATA_REVIEW", 4).otherwise(3))
    pb, ub = F.col("is_pressure_borderline"), F.col("is_utilization_borderline")
    caution = (F.when(F.col("coverage_confidence") == "low", "COVERAGE")
               .when(tc == "limited", "SMALL_PANEL")
               .when(F.col("has_trend_conflict"), "TREND_CONFLICT")
               .when(F.col("status_conflict_facility_count") > 0, "STATUS_CONFLICT")
               .when(pb & ub, "BOTH_BORDERLINE")
               .when(pb, "PRESSURE_BORDERLINE")
               .when(ub, "UTILIZATION_BORDERLINE"))
    return (robust.withColumn("action_code", action)
            .withColumn("tier", tier.cast("long"))
            .withColumn("evidence", F.col("evidence_strength"))
            .withColumn("first_caution", caution))
