import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators import forecast as FC
from orrery.plans import series as S
from tests.oracle import assert_same


def test_monthly_series_matches_sql(spark, sf):
    assert_same(S.monthly_play_series(spark, sf), sf, S.MONTHLY_PLAY_SERIES_SQL)


def test_components_sum_to_total(spark, sf):
    m = S.monthly_play_series(spark, sf)
    tot = {r.month_start: r.y for r in m.filter("series = 'total'").collect()}
    for fam in ["platform", "source"]:
        sums = {r.month_start: r["sum(y)"] for r in m.filter(f"series like '{fam}:%'").groupBy("month_start").sum("y").collect()}
        assert sums == tot


def test_hw_constant_series_is_exact():
    y = np.full(40, 7.0)
    f = FC.hw_forecast(y, 0.3, 0.3, 0.3, 12)
    assert np.allclose(f, 7.0)


def test_acf_matches_numpy(spark, sf):
    acf = {r.series: r for r in S.series_acf_period(spark, sf).collect()}
    m = S.monthly_play_series(spark, sf).filter("series = 'total'").orderBy("month_start").collect()
    y = np.array([r.y for r in m][: S.OUTER_END + 1], dtype=float)
    t = np.arange(len(y))
    b, a = np.polyfit(t, y, 1)
    r = y - (a + b * t)
    d = r - r.mean()
    for k in (3, 6, 12):
        assert abs(acf["total"][f"acf_{k}"] - (d[:-k] * d[k:]).sum() / (d * d).sum()) < 1e-9
    j = round(len(r) / 12)
    power = abs((r * np.exp(-2j * np.pi * j * t / len(r))).sum()) ** 2 / len(r)
    assert abs(acf["total"].power_12 - power) < 1e-6 * max(1.0, power)
    assert acf["total"].chosen_period in (3, 6, 12)


def test_selection_and_downstream(spark, sf):
    sel = S.forecast_selection(spark, sf)
    assert sel.filter("chosen_method is null").count() == 0
    n = sel.count()
    iv = S.forecast_intervals(spark, sf)
    assert iv.count() == 12 * n
    assert iv.filter("lower < 0 or lower > forecast").count() == 0
    bu = S.bottom_up_forecast(spark, sf)
    assert bu.filter("month_start is null").count() == 2
    assert S.forecast_retrain_trigger(spark, sf).count() == 12 * n
    rc = S.residual_checks(spark, sf).collect()
    assert len(rc) == n and all(r.p_value is None or 0 <= r.p_value <= 1 for r in rc)


def test_anomalies_keep_rows(spark, sf):
    a = S.series_anomalies(spark, sf)
    assert a.count() == S.monthly_play_series(spark, sf).count()


def test_model_fits_per_series(spark, sf):
    n = S.forecast_selection(spark, sf).count()
    stl = S.seasonal_decomposition(spark, sf)
    assert stl.filter("abs(trend + seasonal + residual - y) > 1e-6").count() == 0
    st = S.stationarity_tests(spark, sf)
    assert st.count() == 4 * n
    ar = S.arima_forecasts(spark, sf)
    assert ar.filter("rank = 1").groupBy("series").count().filter("count > 2").count() == 0
    ts = S.trend_seasonal_forecast(spark, sf)
    assert ts.count() == 12 * n


def test_holt_winters_search_is_dealt_to_tasks_and_exact(spark, sf):
    rows = FC.dealt(S.Series(spark, sf).monthly)
    assert rows.select(F.spark_partition_id()).distinct().count() > 4
    rng = np.random.default_rng(2)
    y = 50 + 10 * np.sin(np.arange(49) * np.pi / 6) + rng.normal(size=49) * 5
    mae = {(a, b, g): np.abs(FC.hw_forecast(y[:37], a, b, g, 12) - y[37:]).mean()
           for a in FC.HW_GRID for b in FC.HW_GRID for g in FC.HW_GRID}
    assert FC.hw_select(y[:37], y[37:]) == min(mae, key=mae.get)


def test_plays_are_counted_in_tasks_of_bounded_size(spark):
    plays = spark.range(2000).selectExpr("id AS play_id", "id % 500 AS song_id", "timestamp_ntz'2024-03-05 10:00:00' AS played_at",
                                         "'ios' AS platform", "'radio' AS source")
    counted = S.song_counts(plays.union(plays), 200)
    assert counted.agg(F.sum("n"), F.count("*")).first() == (2000, 500)
    assert counted.groupBy(F.spark_partition_id()).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] < 400
