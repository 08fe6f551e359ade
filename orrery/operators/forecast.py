"""Forecasting many keyed monthly series at once.

Series are long tables ``(series, month_start, y)``. Splits, naive methods,
scores, autocorrelation and robust anomalies are plain Spark aggregates and
joins. Recursive fits (Holt–Winters) run as one NumPy loop per series inside
``applyInPandas``: Spark shuffles the work by series, and each group is one
short series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = 12


def month_index(month: Column, origin: str) -> Column:
    """Whole months from ``origin`` to ``month``."""
    return F.months_between(month, F.lit(origin).cast("date")).cast("int")


def dealt(series: DataFrame, most: int = 100) -> DataFrame:
    """Series dealt to tasks by name, about ``most`` to each or fewer if cores are free.

    Without a number of tasks Spark would join them by their bytes, and a fit takes long on few bytes.
    """
    names = series.select("series").distinct().count()
    cores = series.sparkSession.sparkContext.defaultParallelism
    return series.repartition(max(names // most, min(names // 4, 4 * cores)) + 1, "series")


def scores(fc: DataFrame, by: list[str]) -> DataFrame:
    """MAE, RMSE, sMAPE, WAPE and bias (forecast − actual) per group; NULL forecasts skipped."""
    d = fc.filter(F.col("forecast").isNotNull()).withColumn("e", F.col("forecast") - F.col("actual"))
    ae = F.abs(F.col("e"))
    return d.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(ae).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        (100 * F.avg(2 * ae / F.greatest(F.abs("forecast") + F.abs("actual"), F.lit(1e-9)))).alias("smape"),
        (100 * F.sum(ae) / F.greatest(F.sum(F.abs("actual")), F.lit(1e-9))).alias("wape"),
        F.avg("e").alias("bias"))


# ---------------------------------------------------------------- Holt–Winters (additive, period 12)

def hw_fit(y: np.ndarray, alpha: float, beta: float, gamma: float, m: int = PERIOD):
    """Additive Holt–Winters over y (length ≥ 2m).

    Start: level = mean of the first m values, trend = (mean of the next m −
    mean of the first m) ÷ m, seasonal_i = y_i − level. Updates run from value
    m + 1 with the classic recursions (seasonal updated against the new level).
    Returns the final level, trend, the last m seasonals and the one-step
    predictions of values m + 1 … n.
    """
    level = y[:m].mean()
    trend = (y[m:2 * m].mean() - y[:m].mean()) / m
    season = list(y[:m] - level)
    preds = []
    for t in range(m, len(y)):
        s_old = season[t - m]
        preds.append(level + trend + s_old)
        new_level = alpha * (y[t] - s_old) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
        season.append(gamma * (y[t] - level) + (1 - gamma) * s_old)
    return level, trend, np.array(season[-m:]), np.array(preds)


def hw_forecast(y: np.ndarray, alpha: float, beta: float, gamma: float, h: int, m: int = PERIOD) -> np.ndarray:
    level, trend, season, _ = hw_fit(y, alpha, beta, gamma, m)
    return np.array([level + (k + 1) * trend + season[k % m] for k in range(h)])


HW_GRID = [0.1, 0.3, 0.5, 0.7, 0.9]


def hw_select(train: np.ndarray, valid: np.ndarray, grid=HW_GRID):
    """The (α, β, γ) with the lowest validation MAE; ties go to smaller α, then β, then γ.

    The recursions of ``hw_fit`` run for all weights at once, so the cost of NumPy's calls is shared.
    """
    m = PERIOD
    weights = np.array([(a, b, g) for a in grid for b in grid for g in grid])
    alpha, beta, gamma = weights.T
    level = np.full(len(weights), train[:m].mean())
    trend = np.full(len(weights), (train[m:2 * m].mean() - train[:m].mean()) / m)
    season = list((train[:m] - train[:m].mean())[:, None] + np.zeros(len(weights)))
    for t in range(m, len(train)):
        old = season[t % m]
        new = alpha * (train[t] - old) + (1 - alpha) * (level + trend)
        trend = beta * (new - level) + (1 - beta) * trend
        level = new
        season[t % m] = gamma * (train[t] - level) + (1 - gamma) * old
    ahead = np.array([level + (k + 1) * trend + season[(len(train) + k) % m] for k in range(len(valid))])
    best = None
    for mae, chosen in zip(np.abs(ahead - valid[:, None]).mean(axis=0).tolist(), weights.tolist()):
        if best is None or mae < best[0] - 1e-12:
            best = (mae, *chosen)
    return best[1:]


def autocorrelation(r: DataFrame, by: list[str], t: str, value: str, lags: list[int]) -> DataFrame:
    """Per group and lag k: Σ (r_t − m)(r_{t+k} − m) ÷ Σ (r_t − m)², m the group mean (full-length denominator).

    A lag is an equi-join of the group with itself shifted by k, so every
    group's work is linear in its length times the number of lags.
    """
    m = r.groupBy(*by).agg(F.avg(value).alias("_m"))
    c = r.join(m, by).select(*by, F.col(t).alias("_t"), (F.col(value) - F.col("_m")).alias("_d"))
    den = c.groupBy(*by).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"))
    a = c.select(*by, "_d", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"), "_t") \
        .withColumn("_tk", F.col("_t") + F.col("lag"))
    b = c.select(*by, F.col("_t").alias("_tk"), F.col("_d").alias("_dk"))
    num = a.join(b, [*by, "_tk"]).groupBy(*by, "lag").agg(F.sum(F.col("_d") * F.col("_dk")).alias("_num"))
    lag_grid = den.select(*by, "_den", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"))
    out = lag_grid.join(num, [*by, "lag"], "left")
    return out.select(*by, "lag", F.when(F.col("_den") > 0, F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_den")).alias("acf"))


HW_SCHEMA = ("series string, kind string, t int, value double, alpha double, beta double, gamma double")


def holt_winters_runs(series: DataFrame, inner_end: int, outer_end: int, horizon: int = 12) -> DataFrame:
    """Per series: grid search on validation, test forecasts, in-sample one-step fits and future forecasts.

    ``series`` has (series, t, y) with t = 0 … n−1 on a full calendar. Inner
    train is t ≤ inner_end, validation the next ``horizon`` values, outer
    train t ≤ outer_end and test the next ``horizon``. Output rows (kind):
    'validation' and 'test' forecasts, 'fitted' one-step predictions over
    the outer train, and 'future' forecasts after the last value, all with the
    weights chosen on validation.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        key = pdf["series"].iloc[0]
        y = pdf["y"].to_numpy(dtype="float64")
        n = len(y)
        rows = []
        inner, valid = y[:inner_end + 1], y[inner_end + 1:inner_end + 1 + horizon]
        if len(inner) < 2 * PERIOD or len(valid) == 0:
            return pd.DataFrame(rows, columns=["series", "kind", "t", "value", "alpha", "beta", "gamma"])
        a, b, g = hw_select(inner, valid)
        for k, v in enumerate(hw_forecast(inner, a, b, g, len(valid))):
            rows.append((key, "validation", inner_end + 1 + k, float(v), a, b, g))
        outer = y[:outer_end + 1]
        for k, v in enumerate(hw_forecast(outer, a, b, g, min(horizon, n - outer_end - 1))):
            rows.append((key, "test", outer_end + 1 + k, float(v), a, b, g))
        _, _, _, preds = hw_fit(outer, a, b, g)
        for k, v in enumerate(preds):
            rows.append((key, "fitted", PERIOD + k, float(v), a, b, g))
        for k, v in enumerate(hw_forecast(y, a, b, g, horizon)):
            rows.append((key, "future", n + k, float(v), a, b, g))
        return pd.DataFrame(rows, columns=["series", "kind", "t", "value", "alpha", "beta", "gamma"])

    rows = dealt(series.select("series", "t", F.col("y").cast("double").alias("y")))
    return rows.groupBy("series").applyInPandas(run, HW_SCHEMA)


def moving_average(series: DataFrame, by: list[str], order: str, value: str, n: int = 3, out: str = "ma") -> DataFrame:
    """Trailing mean of the last ``n`` values per group, NULL until ``n`` values exist."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)
    return series.withColumn(out, F.when(F.count(value).over(w) == n, F.avg(value).over(w)))
