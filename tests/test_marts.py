"""District marts on small tables with known answers. All districts are made up for the tests."""

import pytest

from orrery.operators import marts as M
from orrery.plans import locker

MART = ("district string, households_per_facility double, weighted_monthly_usage_per_locker double, "
        "usage_coverage_pct double, locker_count_coverage_pct double, status_conflict_facility_count long")


@pytest.fixture(scope="module")
def diagnosis(spark):
    rows = [("a", 100.0, 5.0, 95.0, 95.0, 0), ("b", 200.0, 9.0, 100.0, 85.0, 0), ("c", 300.0, 1.0, 80.0, 80.0, 1),
            ("d", 50.0, 2.0, 90.0, 60.0, 0), ("e", 900.0, 9.0, 79.9, 100.0, 0), ("f", None, None, None, None, 0)]
    return {r["district"]: r for r in M.quadrant_diagnosis(spark.createDataFrame(rows, MART)).collect()}


def test_quadrants_against_lower_medians(diagnosis):
    assert {(r["pressure_median"], r["utilization_median"]) for r in diagnosis.values()} == {(100.0, 2.0)}
    assert {d: r["quadrant"] for d, r in diagnosis.items()} == {
        "a": "EXPANSION_CANDIDATE", "b": "EXPANSION_CANDIDATE", "c": "LOCATION_REVIEW", "d": "HIGH_UTILIZATION",
        "e": "DATA_CHECK", "f": "DATA_CHECK"}


def test_caution_follows_both_coverages_and_conflicts(diagnosis):
    assert {d for d, r in diagnosis.items() if r["has_data_caution"]} == {"c", "d", "e", "f"}
    assert {d: r["coverage_confidence"] for d, r in diagnosis.items()} == {
        "a": "high", "b": "medium", "c": "medium", "d": "low", "e": "low", "f": "low"}


def test_panel_needs_every_period(spark):
    rows = [(f, p, u, 10, True) for f, use in (("x", 100.0), ("y", 300.0)) for i, p in enumerate(M.PERIODS)
            for u in [use * (1 + 0.1 * i)]] + [("z", "2021", 999.0, 10, True)]
    metrics = spark.createDataFrame([("d", *r) for r in rows], "district string, locker_stat_id string, period string, "
                                    "calculated_monthly_avg_usage double, locker_count long, has_usage_observation boolean")
    trend = {r["period"]: r for r in M.panel_trend(metrics).collect()}
    assert len(trend) == 6 and all(r["facility_count"] == 2 for r in trend.values())
    assert trend["2021"]["total_monthly_usage"] == pytest.approx(400) and trend["2021"]["change_vs_previous_pct"] is None
    assert trend["2022"]["change_vs_previous_pct"] == pytest.approx(10)
    assert trend["2021"]["median_monthly_usage"] == 100 and trend["2021"]["weighted_usage_per_locker"] == pytest.approx(20)
    (group,) = M.group_trend(metrics).collect()
    assert group["usage_change_2021_2025_pct"] == pytest.approx(40) and group["long_term_trend"] == "increase"
    assert group["trend_confidence"] == "limited"


def test_tier_one_report(spark):
    final = spark.createDataFrame([("a", 1, "x", "limited", False), ("b", 1, "x", "high", True), ("c", 1, "x", "high", False),
                                   ("d", 2, "x", "limited", True)],
                                  "district string, tier long, action_code string, evidence string, has_trend_conflict boolean")
    assert sorted(r["district"] for r in locker.tier_one_violations(final).collect()) == ["a", "b"]


def test_driver_ranks(spark, tiny):
    rows = locker.district_driver_correlations(spark, tiny).orderBy("driver_rank").collect()
    assert [r["driver_rank"] for r in rows] == list(range(1, 8)) and {r["driver"] for r in rows} == set(locker.DRIVERS)
    sizes = [abs(r["rho"]) if r["rho"] is not None else -1 for r in rows]
    assert sizes == sorted(sizes, reverse=True)
    assert all(r["covered_n"] <= r["n"] for r in rows)
