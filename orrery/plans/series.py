"""Monthly play series and their forecasts: many series at once.

Series: the total, each platform, each source and each artist, on the full
month calendar 2021-01 … 2026-01. Splits by month: inner train up to 2024-01,
validation 2024-02 … 2025-01, outer train up to 2025-01, test 2025-02 … 2026-01.
Native Spark does counting, densifying, naive forecasts, scores, selection and
diagnostics; one NumPy Holt–Winters grid per series runs in ``applyInPandas``.
The series table and the Holt–Winters runs are written once per application
and read back, so the queries built on them do not refit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import chi2_pvalue
from ..functions.strings import norm_lower
from ..operators import forecast as FC
from ..operators.clean import one_per_key
from ..session import job_folder, ship_package
from ..sources.layers import input_version, layer
from ..sources.sinks import side_table
from ..sources.tables import read_table

ORIGIN = "2021-01-01"
END_EXCLUSIVE = "2026-02-01"
N_MONTHS = 61
INNER_END = 36
OUTER_END = 48
HORIZON = 12
PERIODS = [3, 6, 12]
PLATFORMS = ["android", "ios", "web", "desktop"]
SOURCES = ["chart", "library", "search", "recommendation", "playlist", "radio"]
METHOD_ORDER = ["holt_winters", "seasonal_naive", "naive"]

def month_of(t) -> F.Column:
    return F.add_months(F.lit(ORIGIN).cast("date"), t)


def song_counts(plays: DataFrame, most: int = 100_000) -> DataFrame:
    """Plays by month, platform, source and song, dealt by song with about ``most`` plays to a task."""
    inside = plays.filter((F.col("played_at") >= F.lit(ORIGIN).cast("timestamp_ntz"))
                          & (F.col("played_at") < F.lit(END_EXCLUSIVE).cast("timestamp_ntz")))
    return (one_per_key(inside, "play_id", most).repartition(inside.count() // most + 1, "song_id")
            .groupBy(F.trunc("played_at", "month").alias("month_start"),
                     F.coalesce(norm_lower("platform"), F.lit("unknown")).alias("platform"),
                     F.coalesce(norm_lower("source"), F.lit("unknown")).alias("source"), "song_id")
            .agg(F.count(F.lit(1)).alias("n")))


def series_counts(plays: DataFrame, songs: DataFrame, albums: DataFrame) -> DataFrame:
    """Raw monthly counts per series (only months with plays)."""
    base = song_counts(plays)
    artist = songs.select("song_id", "album_id").join(albums.select("album_id", "artist_id"), "album_id").drop("album_id")
    j = base.join(artist, "song_id", "left")
    keys = F.array(F.lit("total"), F.concat(F.lit("platform:"), F.col("platform")),
                   F.concat(F.lit("source:"), F.col("source")),
                   F.when(F.col("artist_id").isNotNull(), F.concat(F.lit("artist:"), F.col("artist_id").cast("string"))))
    x = j.select("month_start", "n", F.explode(keys).alias("series")).filter(F.col("series").isNotNull())
    return x.groupBy("series", "month_start").agg(F.sum("n").cast("long").alias("y"))


def densify(counts: DataFrame) -> DataFrame:
    """Every series on every month of the calendar, 0 where there were no plays."""
    keys = counts.select("series").distinct()
    grid = keys.select("series", F.explode(F.sequence(F.lit(0), F.lit(N_MONTHS - 1))).alias("t")) \
        .withColumn("month_start", month_of(F.col("t")))
    return (grid.join(counts, ["series", "month_start"], "left")
            .select("series", "month_start", "t", F.coalesce("y", F.lit(0)).cast("long").alias("y")))


class Series:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version = input_version(spark, root)

    def _layer(self, name: str, build) -> DataFrame:
        return layer(self.spark, self.root, self.version, f"series/{name}", build)

    @property
    def counts(self) -> DataFrame:
        t = lambda n: read_table(self.spark, self.root, n)
        return series_counts(t("plays"), t("songs"), t("albums"))

    @property
    def monthly(self) -> DataFrame:
        return self._layer("monthly", lambda: densify(self.counts))

    @property
    def hw(self) -> DataFrame:
        return self._layer("holt_winters",
                           lambda: FC.holt_winters_runs(self.monthly, INNER_END, OUTER_END, HORIZON))

    @property
    def naive(self) -> DataFrame:
        return self._layer("naive", lambda: naive_table(self.monthly))

    @property
    def forecasts(self) -> DataFrame:
        """Validation and test forecasts of every method, with actuals."""
        hw = (self.hw.filter(F.col("kind").isin("validation", "test"))
              .select("series", F.col("kind").alias("stage"), F.lit("holt_winters").alias("method"), "t",
                      F.col("value").alias("forecast")))
        act = self.monthly.select("series", "t", "month_start", F.col("y").cast("double").alias("actual"))
        return self.naive.unionByName(hw.join(act, ["series", "t"]).select(*self.naive.columns))

    @property
    def scores(self) -> DataFrame:
        return FC.scores(self.forecasts, ["series", "stage", "method"])

    @property
    def selection(self) -> DataFrame:
        return self._layer("selection", lambda: select_methods(self.scores))


def naive_table(monthly: DataFrame) -> DataFrame:
    """Naive and seasonal-naive forecasts for the validation and test years."""
    y = monthly.select("series", "t", F.col("y").cast("double").alias("y"))
    last = y.select("series", F.col("t").alias("last_t"), F.col("y").alias("last_y")).filter(
        F.col("last_t").isin(INNER_END, OUTER_END))
    stages = monthly.select("series", "t", "month_start", F.col("y").cast("double").alias("actual"),
                            F.when(F.col("t").between(INNER_END + 1, INNER_END + HORIZON), "validation")
                            .when(F.col("t").between(OUTER_END + 1, OUTER_END + HORIZON), "test").alias("stage")) \
        .filter(F.col("stage").isNotNull())
    stages = stages.withColumn("last_t", F.when(F.col("stage") == "validation", INNER_END).otherwise(OUTER_END))
    naive = stages.join(last, ["series", "last_t"]).select(
        "series", "stage", F.lit("naive").alias("method"), "t", "month_start", F.col("last_y").alias("forecast"), "actual")
    season = y.select("series", (F.col("t") + FC.PERIOD).alias("t"), F.col("y").alias("forecast"))
    seasonal = stages.join(season, ["series", "t"]).select(
        "series", "stage", F.lit("seasonal_naive").alias("method"), "t", "month_start", "forecast", "actual")
    return naive.unionByName(seasonal)


def select_methods(scores: DataFrame) -> DataFrame:
    """Per series: the lowest validation MAE (ties: holt_winters, seasonal_naive, naive) and its test scores."""
    pref = F.array_position(F.array(*[F.lit(m) for m in METHOD_ORDER]), F.col("method"))
    v = scores.filter((F.col("stage") == "validation") & F.col("mae").isNotNull())
    chosen = v.groupBy("series").agg(F.min(F.struct("mae", pref.alias("p"), "method")).alias("c")) \
        .select("series", F.col("c.method").alias("chosen_method"), F.col("c.mae").alias("validation_mae"))
    test = scores.filter(F.col("stage") == "test")
    best = test.groupBy("series").agg(F.min(F.struct("mae", pref.alias("p"), "method")).alias("b")) \
        .select("series", F.col("b.method").alias("best_test_method"))
    t = test.select("series", F.col("method").alias("chosen_method"), F.col("mae").alias("test_mae"),
                    F.col("wape").alias("test_wape"), F.col("bias").alias("test_bias"))
    return chosen.join(t, ["series", "chosen_method"], "left").join(best, "series", "left").select(
        "series", "chosen_method", "validation_mae", "test_mae", "test_wape", "test_bias", "best_test_method")


# ---------------------------------------------------------------- query entry points

def monthly_play_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plays of every series on the full calendar, written partitioned by series family."""
    m = Series(spark, root).monthly.select("series", "month_start", "y")
    path = f"{job_folder(spark, 'monthly_play_series', root)}/series"
    m.withColumn("family", F.split("series", ":").getItem(0)).write.mode("overwrite").partitionBy("family").parquet(path)
    return spark.read.parquet(path).select("series", "month_start", "y")


MONTHLY_PLAY_SERIES_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2021-01-01' and played_at < timestamp '2026-02-01'),
x as (select date_trunc('month', played_at)::date as m, coalesce(lower(trim(platform)), 'unknown') as pf,
             coalesce(lower(trim(source)), 'unknown') as src, a.artist_id
      from p left join songs s using (song_id) left join albums a on a.album_id = s.album_id),
k as (select 'total' as series, m from x union all select 'platform:' || pf, m from x
      union all select 'source:' || src, m from x
      union all select 'artist:' || cast(artist_id as varchar), m from x where artist_id is not null),
c as (select series, m, count(*) as y from k group by 1, 2),
g as (select series, cast(d as date) as m from (select distinct series from c),
      generate_series(date '2021-01-01', date '2026-01-01', interval 1 month) t(d))
select g.series, g.m as month_start, coalesce(c.y, 0) as y from g left join c using (series, m)
"""


def _detrended(monthly: DataFrame, last_t: int) -> DataFrame:
    d = monthly.filter(F.col("t") <= last_t)
    fit = d.groupBy("series").agg(F.regr_slope("y", "t").alias("b"), F.regr_intercept("y", "t").alias("a"),
                                  F.count(F.lit(1)).alias("n"))
    return d.join(fit, "series").withColumn("r", F.col("y") - (F.col("a") + F.col("b") * F.col("t")))


def series_acf_period(spark: SparkSession, root: str) -> DataFrame:
    """ACF and periodogram power of the detrended outer-train series at 3, 6 and 12 months, and the chosen period."""
    s = Series(spark, root)
    r = _detrended(s.monthly, OUTER_END)
    spread = r.groupBy("series").agg(F.stddev_pop("r").alias("sd"), F.max(F.abs("y")).alias("ymax"), F.first("n").alias("n"))
    acf = FC.autocorrelation(r, ["series"], "t", "r", PERIODS)
    n_out = OUTER_END + 1
    freq = F.round(F.lit(float(n_out)) / F.col("P")).cast("int")
    ang = F.lit(2 * 3.141592653589793) * freq * F.col("t") / F.lit(float(n_out))
    pw = (r.select("series", "t", "r", F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("P"))
          .groupBy("series", "P").agg(F.sum(F.col("r") * F.cos(ang)).alias("c"), F.sum(F.col("r") * F.sin(ang)).alias("s"))
          .select("series", F.col("P").alias("lag"), ((F.col("c") ** 2 + F.col("s") ** 2) / n_out).alias("power")))
    j = acf.join(pw, ["series", "lag"]).join(spread, "series")
    const = F.col("sd") <= 1e-9 * (F.col("ymax") + 1)
    j = j.withColumn("acf", F.when(const, None).otherwise(F.col("acf"))).withColumn(
        "power", F.when(const, None).otherwise(F.col("power")))
    w_a = Window.partitionBy("series").orderBy(F.col("acf").desc_nulls_last())
    w_p = Window.partitionBy("series").orderBy(F.col("power").desc_nulls_last())
    j = j.withColumn("score", F.rank().over(w_a) + F.rank().over(w_p))
    pick = j.groupBy("series").agg(
        F.min(F.struct("score", "lag")).getField("lag").alias("_pick"), F.bool_or(const).alias("_const"),
        *[F.max(F.when(F.col("lag") == p, F.col("acf"))).alias(f"acf_{p}") for p in PERIODS],
        *[F.max(F.when(F.col("lag") == p, F.col("power"))).alias(f"power_{p}") for p in PERIODS])
    return pick.select("series", *[f"acf_{p}" for p in PERIODS], *[f"power_{p}" for p in PERIODS],
                       F.when(F.col("_const"), 12).otherwise(F.col("_pick")).cast("int").alias("chosen_period"))


def series_anomalies(spark: SparkSession, root: str, cutoff: float = 3.5) -> DataFrame:
    """Robust z of the detrended value of every month; months beyond ±cutoff are flagged, all kept."""
    r = _detrended(Series(spark, root).monthly, N_MONTHS - 1)
    med = r.groupBy("series").agg(F.percentile("r", 0.5).alias("med"))
    r = r.join(med, "series").withColumn("dev", F.abs(F.col("r") - F.col("med")))
    mad = r.groupBy("series").agg(F.percentile("dev", 0.5).alias("mad"))
    r = r.join(mad, "series")
    z = F.when(F.col("mad") > 0, 0.6745 * (F.col("r") - F.col("med")) / F.col("mad"))
    return r.select("series", "month_start", "y", F.col("r").alias("residual"), z.alias("robust_z"),
                    F.coalesce(F.abs(z) > cutoff, F.lit(False)).alias("is_anomaly"))


def naive_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return Series(spark, root).naive.select("series", "stage", "method", "month_start", "forecast", "actual")


def smoothing_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Additive Holt–Winters forecasts with weights chosen on validation from the 5 × 5 × 5 grid."""
    s = Series(spark, root)
    act = s.monthly.select("series", "t", "month_start", F.col("y").cast("double").alias("actual"))
    hw = s.hw.filter(F.col("kind").isin("validation", "test"))
    return hw.join(act, ["series", "t"]).select(
        "series", F.col("kind").alias("stage"), F.lit("holt_winters").alias("method"), "month_start",
        F.col("value").alias("forecast"), "actual", "alpha", "beta", "gamma")


def forecast_scores(spark: SparkSession, root: str) -> DataFrame:
    return Series(spark, root).scores


def forecast_selection(spark: SparkSession, root: str) -> DataFrame:
    return Series(spark, root).selection


def chosen_forecasts(s: Series, stage: str) -> DataFrame:
    f = s.forecasts.filter(F.col("stage") == stage)
    return f.join(s.selection.select("series", F.col("chosen_method").alias("method")), ["series", "method"])


def bottom_up_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sum of component forecasts by platform and by source against the direct total forecast."""
    s = Series(spark, root)
    test = chosen_forecasts(s, "test")
    total = test.filter(F.col("series") == "total").select("month_start", F.col("forecast").alias("direct"),
                                                          "actual")
    comp = test.withColumn("level", F.split("series", ":").getItem(0)).filter(F.col("level").isin("platform", "source"))
    bu = comp.groupBy("level", "month_start").agg(F.sum("forecast").alias("bottom_up"))
    monthly = bu.join(total, "month_start")
    e_b, e_d = F.abs(F.col("bottom_up") - F.col("actual")), F.abs(F.col("direct") - F.col("actual"))
    summary = monthly.groupBy("level").agg(
        F.avg(e_b).alias("bottom_up_mae"), (100 * F.sum(e_b) / F.greatest(F.sum(F.abs("actual")), F.lit(1e-9))).alias("bottom_up_wape"),
        F.avg(e_d).alias("direct_mae"), (100 * F.sum(e_d) / F.greatest(F.sum(F.abs("actual")), F.lit(1e-9))).alias("direct_wape"))
    nulls = [F.lit(None).cast("double").alias(c) for c in ["bottom_up_mae", "bottom_up_wape", "direct_mae", "direct_wape"]]
    rows = monthly.select("level", "month_start", "bottom_up", "direct", "actual", *nulls)
    sums = summary.select("level", F.lit(None).cast("date").alias("month_start"), F.lit(None).cast("double").alias("bottom_up"),
                          F.lit(None).cast("double").alias("direct"), F.lit(None).cast("double").alias("actual"),
                          "bottom_up_mae", "bottom_up_wape", "direct_mae", "direct_wape")
    return rows.unionByName(sums)


def future_forecasts(s: Series) -> DataFrame:
    """Twelve months after the data for every method, fitted on all months."""
    y = s.monthly.select("series", "t", F.col("y").cast("double").alias("y"))
    last = y.filter(F.col("t") == N_MONTHS - 1).select("series", F.col("y").alias("last_y"))
    grid = last.select("series", "last_y", F.explode(F.sequence(F.lit(N_MONTHS), F.lit(N_MONTHS + HORIZON - 1))).alias("t"))
    naive = grid.select("series", "t", F.lit("naive").alias("method"), F.col("last_y").alias("forecast"))
    season = y.select("series", (F.col("t") + FC.PERIOD).alias("t"), F.col("y").alias("forecast")).filter(F.col("t") >= N_MONTHS)
    seasonal = season.select("series", "t", F.lit("seasonal_naive").alias("method"), "forecast")
    hw = s.hw.filter(F.col("kind") == "future").select("series", "t", F.lit("holt_winters").alias("method"),
                                                      F.col("value").alias("forecast"))
    return naive.unionByName(seasonal).unionByName(hw)


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Next twelve months per series from its chosen method, ±1.96 test-error sd (floored at 0), annual total and change."""
    s = Series(spark, root)
    chosen = s.selection.select("series", F.col("chosen_method").alias("method"))
    f = future_forecasts(s).join(chosen, ["series", "method"])
    err = chosen_forecasts(s, "test").groupBy("series").agg(F.stddev_samp(F.col("forecast") - F.col("actual")).alias("sd"))
    last_year = s.monthly.filter(F.col("t") > OUTER_END).groupBy("series").agg(F.sum("y").alias("ly"))
    w = Window.partitionBy("series")
    d = f.join(err, "series", "left").join(last_year, "series", "left").withColumn("annual_forecast", F.sum("forecast").over(w))
    band = 1.96 * F.col("sd")
    return d.select("series", month_of(F.col("t")).alias("month_start"), "method", "forecast",
                    F.greatest(F.col("forecast") - band, F.lit(0.0)).alias("lower"), (F.col("forecast") + band).alias("upper"),
                    "annual_forecast",
                    F.try_divide(100.0 * (F.col("annual_forecast") - F.col("ly")), F.when(F.col("ly") != 0, F.col("ly").cast("double"))).alias("annual_change_pct"))


def forecast_retrain_trigger(spark: SparkSession, root: str, wape_limit: float = 8.0) -> DataFrame:
    """Replay of the test year: actuals outside the validation-error band or trailing 3-month WAPE above the limit."""
    s = Series(spark, root)
    sd = chosen_forecasts(s, "validation").groupBy("series").agg(F.stddev_samp(F.col("forecast") - F.col("actual")).alias("sd"))
    t = chosen_forecasts(s, "test").join(sd, "series", "left")
    band = 1.96 * F.col("sd")
    t = t.withColumn("lower", F.greatest(F.col("forecast") - band, F.lit(0.0))).withColumn("upper", F.col("forecast") + band)
    w = Window.partitionBy("series").orderBy("t").rowsBetween(-2, 0)
    cnt = F.count(F.lit(1)).over(w)
    wape = 100 * F.sum(F.abs(F.col("forecast") - F.col("actual"))).over(w) / F.greatest(F.sum(F.abs("actual")).over(w), F.lit(1e-9))
    t = t.withColumn("wape_3m", F.when(cnt == 3, wape))
    outside = (F.col("actual") < F.col("lower")) | (F.col("actual") > F.col("upper"))
    return t.select("series", "month_start", "actual", "forecast", "lower", "upper",
                    F.coalesce(outside, F.lit(False)).alias("outside_band"), "wape_3m",
                    (F.coalesce(outside, F.lit(False)) | F.coalesce(F.col("wape_3m") > wape_limit, F.lit(False))).alias("retrain"))


def residual_checks(spark: SparkSession, root: str, lags: int = 12) -> DataFrame:
    """Ljung–Box Q at lag 12 on each series' one-step in-sample errors of its chosen method."""
    s = Series(spark, root)
    y = s.monthly.filter(F.col("t") <= OUTER_END).select("series", "t", F.col("y").cast("double").alias("y"))
    prev = y.select("series", (F.col("t") + 1).alias("t"), F.col("y").alias("pred"))
    seas = y.select("series", (F.col("t") + FC.PERIOD).alias("t"), F.col("y").alias("pred"))
    hw = s.hw.filter(F.col("kind") == "fitted").select("series", "t", F.col("value").alias("pred"))
    preds = (prev.withColumn("method", F.lit("naive")).unionByName(seas.withColumn("method", F.lit("seasonal_naive")))
             .unionByName(hw.withColumn("method", F.lit("holt_winters"))))
    chosen = s.selection.select("series", F.col("chosen_method").alias("method"))
    res = y.join(preds.join(chosen, ["series", "method"]), ["series", "t"]).withColumn("e", F.col("y") - F.col("pred"))
    acf = FC.autocorrelation(res, ["series"], "t", "e", list(range(1, lags + 1)))
    stats = res.groupBy("series", "method").agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("residual_mean"),
                                                F.stddev_samp("e").alias("residual_sd"))
    q = acf.join(stats, "series").groupBy("series").agg(
        F.sum(F.col("acf") * F.col("acf") / (F.col("n") - F.col("lag"))).alias("qs"), F.bool_or(F.col("acf").isNull()).alias("const"))
    j = stats.join(q, "series", "left")
    qv = F.when(~F.col("const"), F.col("n") * (F.col("n") + 2) * F.col("qs"))
    return j.select("series", "method", F.col("n").cast("long"), qv.alias("q"), chi2_pvalue(qv, F.lit(float(lags))).alias("p_value"),
                    "residual_mean", "residual_sd")


def calendar_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Missing months per series (between its first play and the last month) and unexpected or missing categories."""
    s = Series(spark, root)
    counts = s.counts
    last = F.lit("2026-01-01").cast("date")
    first = counts.groupBy("series").agg(F.min("month_start").alias("first"))
    grid = first.select("series", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    missing = grid.join(counts, ["series", "month_start"], "left_anti").select(
        F.lit("missing_month").alias("kind"), F.col("series").alias("subject"), F.date_format("month_start", "yyyy-MM").alias("item"))
    plays = read_table(spark, root, "plays")
    seen = (plays.select(F.explode(F.array(F.struct(F.lit("platform").alias("subject"), norm_lower("platform").alias("item")),
                                           F.struct(F.lit("source").alias("subject"), norm_lower("source").alias("item")))).alias("v"))
            .select("v.*").filter(F.col("item").isNotNull()).distinct())
    expected = spark.createDataFrame([("platform", p) for p in PLATFORMS] + [("source", x) for x in SOURCES], "subject string, item string")
    unexpected = seen.join(expected, ["subject", "item"], "left_anti").select(F.lit("unexpected_value").alias("kind"), "subject", "item")
    never = expected.join(seen, ["subject", "item"], "left_anti").select(F.lit("missing_value").alias("kind"), "subject", "item")
    return missing.unionByName(unexpected).unionByName(never)


# ---------------------------------------------------------------- per-series model fits (one NumPy fit per series)

def _grouped(s: Series, fn, schema: str) -> DataFrame:
    """Run ``fn(series_key, y)`` once per series with Spark shuffling by series; each group is one short series."""

    def run(pdf):
        pdf = pdf.sort_values("t")
        rows = fn(pdf["series"].iloc[0], pdf["y"].to_numpy(dtype="float64"))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return FC.dealt(s.monthly.select("series", "t", "y")).groupBy("series").applyInPandas(run, schema)


def seasonal_decomposition(spark: SparkSession, root: str, period: int = 12) -> DataFrame:
    """Robust STL of every monthly series: trend + seasonal + residual = y on every month."""
    from ..operators.timeseries import stl
    s = Series(spark, root)

    def fit(key, y):
        trend, season, resid = stl(y, period=period)
        return [(key, int(t), float(y[t]), float(trend[t]), float(season[t]), float(resid[t])) for t in range(len(y))]

    out = _grouped(s, fit, "series string, t int, y double, trend double, seasonal double, residual double")
    return out.select("series", month_of(F.col("t")).alias("month_start"), "y", "trend", "seasonal", "residual")


def stationarity_tests(spark: SparkSession, root: str) -> DataFrame:
    """ADF (unit root) and KPSS (level stationarity) on levels and first differences of each series."""
    from ..operators.timeseries import ADF_CRIT_5, KPSS_CRIT_5, adf, kpss
    s = Series(spark, root)

    def fit(key, y):
        rows = []
        for form, v in (("level", y), ("first_difference", np.diff(y))):
            a, la = adf(v)
            k, lk = kpss(v)
            rows.append((key, form, "adf", a, la, ADF_CRIT_5, None if a is None else bool(a < ADF_CRIT_5)))
            rows.append((key, form, "kpss", k, lk, KPSS_CRIT_5, None if k is None else bool(k < KPSS_CRIT_5)))
        return rows

    return _grouped(s, fit, "series string, form string, test string, statistic double, lags int, "
                            "critical_5pct double, stationary_at_5pct boolean")


def _batched(s: Series, fn, schema: str, most: int = 64) -> DataFrame:
    """Run ``fn(names, y)`` on batches of about ``most`` series, which share the cost of NumPy's calls.

    Few series make smaller batches, so that every core has one. Each batch is a task of its own: a fit
    takes long on few bytes, and Spark would join tasks by their bytes.
    """
    ship_package(s.spark)
    series = s.monthly.select("series").distinct().count()
    batches = max(series // most, min(series // 8, 2 * s.spark.sparkContext.defaultParallelism), 1)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot(index="series", columns="t", values="y").sort_index(axis=1)
        rows = [row for at in range(0, len(wide), most)
                for row in fn(list(wide.index[at:at + most]), wide.to_numpy(dtype="float64")[at:at + most])]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    batch = F.pmod(F.xxhash64("series"), F.lit(batches))
    return (s.monthly.select("series", "t", "y", batch.alias("batch")).repartitionByRange(batches, "batch")
            .groupBy("batch").applyInPandas(run, schema))


def arima_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA (p, q ≤ 3, d ≤ 2) and seasonal ARIMA (p, q ≤ 2; d, P, D, Q ≤ 1; period 12) per series.

    Every order is fitted on the inner train and scored on validation; orders
    are ranked per family by validation MAE, then AIC. The best order of each
    family is refitted on the outer train and its test-year MAE reported.
    """
    from ..operators.timeseries import arima_fit, arima_orders, sarima_orders

    def fit(names: list[str], y: np.ndarray) -> list[tuple]:
        valid, test = (y[:, end + 1:end + 1 + HORIZON] for end in (INNER_END, OUTER_END))
        rows = []
        for family, orders in (("arima", arima_orders()), ("sarima", sarima_orders())):
            fits = [arima_fit(y[:, :INNER_END + 1], o, HORIZON)[:2] for o in orders]
            mae = np.array([np.abs(f - valid).mean(axis=1) for f, _ in fits])
            aic = np.array([a for _, a in fits])
            order = [np.lexsort((aic[:, i], mae[:, i])) for i in range(len(names))]
            best, errors = np.array([ranked[0] for ranked in order]), np.empty(len(names))
            for j in np.unique(best):
                own = best == j
                refit = arima_fit(y[own, :OUTER_END + 1], orders[j], HORIZON)[0]
                errors[own] = np.abs(refit - test[own]).mean(axis=1)
            for i, (name, ranked) in enumerate(zip(names, order)):
                error = float(errors[i])
                rows += [(name, family, "({},{},{})({},{},{})".format(*orders[j]), rank, float(mae[j, i]), float(aic[j, i]),
                          error if rank == 1 else None) for rank, j in enumerate(ranked, start=1)]
        return rows

    return _batched(Series(spark, root), fit, "series string, family string, order_label string, rank int, "
                                              "validation_mae double, aic double, test_mae double")


def smoothing_form_search(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen forms of exponential smoothing per series, ranked by their error over the validation year.

    The best form's forecasts of both years are written beside it. Forms with multiplied
    seasons are left out for series with a month without plays before the test year.
    """
    from ..operators.smoothing import FORMS, fit_form

    def fit(names: list[str], y: np.ndarray) -> list[tuple]:
        valid, test = (y[:, end + 1:end + 1 + HORIZON] for end in (INNER_END, OUTER_END))
        rows = []
        for form in FORMS:
            own = np.flatnonzero((y[:, :OUTER_END + 1] > 0).all(axis=1) | (not form.multiplied))
            if not len(own):
                continue
            sse, ahead = fit_form(form, y[own, :INNER_END + 1], HORIZON)
            _, later = fit_form(form, y[own, :OUTER_END + 1], HORIZON)
            for j, i in enumerate(own):
                rows.append((names[i], form.name, float(sse[j]), float(np.abs(ahead[j] - valid[i]).mean()),
                             float(np.abs(later[j] - test[i]).mean()), ahead[j].tolist(), later[j].tolist()))
        return rows

    s = Series(spark, root)
    fits = s._layer("smoothing-forms", lambda: _batched(
        s, fit, "series string, form string, sse double, validation_mae double, test_mae double, "
                "validation array<double>, test array<double>"))
    ranked = fits.withColumn("form_rank", F.row_number().over(
        Window.partitionBy("series").orderBy("validation_mae", "form")).cast("int"))
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(end + 1).alias("first"), F.col(stage).alias("values"))
                       for stage, end in (("validation", INNER_END), ("test", OUTER_END))])
    best = (ranked.where("form_rank = 1").select("series", F.col("form").alias("method"), F.explode(stages).alias("f"))
            .select("series", "method", "f.stage", "f.first", F.posexplode("f.values").alias("h", "forecast"))
            .withColumn("t", F.col("first") + F.col("h")))
    actual = s.monthly.select("series", "t", "month_start", F.col("y").cast("double").alias("actual"))
    side_table(spark, "smoothing_form_search", root, "best_forecasts", best.join(actual, ["series", "t"]).select(
        "series", "stage", "method", "month_start", "forecast", "actual"))
    return ranked.select("series", "form", "sse", "validation_mae", "form_rank", "test_mae")


def trend_seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Changepoint trend with yearly and quarterly Fourier terms: 17 settings chosen on validation, test forecasts."""
    from ..operators.timeseries import TS_SETTINGS, trend_seasonal_forecast as tsf
    s = Series(spark, root)

    def fit(key, y):
        inner, valid = y[:INNER_END + 1], y[INNER_END + 1:INNER_END + 1 + HORIZON]
        best = None
        for cp, lam in TS_SETTINGS:
            f = tsf(inner, len(valid), cp, lam)
            mae = float(np.mean(np.abs(f - valid)))
            if best is None or mae < best[0] - 1e-12:
                best = (mae, cp, lam)
        outer = y[:OUTER_END + 1]
        f = tsf(outer, HORIZON, best[1], best[2])
        return [(key, OUTER_END + 1 + k, float(f[k]), float(y[OUTER_END + 1 + k]), best[1], best[2], best[0])
                for k in range(min(HORIZON, len(y) - OUTER_END - 1))]

    out = _grouped(s, fit, "series string, t int, forecast double, actual double, changepoints int, "
                           "ridge double, validation_mae double")
    return out.select("series", F.lit("test").alias("stage"), F.lit("trend_seasonal").alias("method"),
                      month_of(F.col("t")).alias("month_start"), "forecast", "actual", "changepoints", "ridge",
                      "validation_mae")


def monthly_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays per series and month with a three-month mean, yearly change, share of the total and year to date."""
    monthly = Series(spark, root).monthly
    total = monthly.filter(F.col("series") == "total").select("month_start", F.col("y").alias("total"))
    months = Window.partitionBy("series").orderBy("t")
    year_before = F.lag("y", 12).over(months)
    year = Window.partitionBy("series", F.year("month_start")).orderBy("t")
    ratio = lambda a, b: F.try_divide(100.0 * a, b.cast("double"))
    return monthly.join(total, "month_start", "left").select(
        "series", "month_start", F.col("y").alias("plays"),
        F.when(F.col("t") >= 2, F.avg("y").over(months.rowsBetween(-2, 0))).alias("moving_avg_3"),
        ratio(F.col("y") - year_before, year_before).alias("yoy_change_pct"),
        ratio(F.col("y"), F.col("total")).alias("share_pct"), F.sum("y").over(year).alias("year_to_date"))


MONTHLY_TREND_REPORT_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2021-01-01' and played_at < timestamp '2026-02-01'),
x as (select cast(date_trunc('month', played_at) as date) as month_start, coalesce(lower(trim(platform)), 'unknown') as platform,
             coalesce(lower(trim(source)), 'unknown') as source, a.artist_id
      from p left join songs s using (song_id) left join albums a using (album_id)),
c as (select 'total' as series, month_start from x union all select 'platform:' || platform, month_start from x
      union all select 'source:' || source, month_start from x
      union all select 'artist:' || artist_id, month_start from x where artist_id is not null),
n as (select series, month_start, count(*) as y from c group by all),
m as (select series, cast(month_start as date) as month_start, coalesce(y, 0) as y
      from (select distinct series from n) k cross join generate_series(date '2021-01-01', date '2026-01-01', interval 1 month) g(month_start)
      left join n using (series, month_start)),
w as (select *, row_number() over w as k, avg(y) over (w rows 2 preceding) as avg3, lag(y, 12) over w as before,
             sum(y) over (partition by series, year(month_start) order by month_start) as ytd
      from m window w as (partition by series order by month_start))
select w.series, w.month_start, w.y as plays, case when k >= 3 then avg3 end as moving_avg_3,
       100.0 * (w.y - before) / nullif(before, 0) as yoy_change_pct, 100.0 * w.y / nullif(t.y, 0) as share_pct,
       cast(ytd as bigint) as year_to_date
from w join m t on t.series = 'total' and t.month_start = w.month_start
"""
