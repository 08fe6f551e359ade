"""Statistical studies of listening: weekend effects, rank tests and correlations.

Facts are reduced to small tables (one row per day, song or member) by Spark
aggregates; ranks come from distinct-value histograms; tail probabilities are
evaluated only on the final statistic rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.events import int_field, payload
from ..functions.stats import pvalues_on_driver, t_two_sided, z_row
from ..operators.clean import one_per_key
from ..operators.ranking import average_ranks, exact_quantiles, position_desc
from ..sources.sinks import side_table
from ..sources.tables import read_table

WINDOWS = {"long": ("2025-01-01", "2025-12-31"), "short": ("2026-01-18", "2026-01-31")}


def daily_plays(plays: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar day in [start, end]: plays, distinct songs and yield; days without plays give 0 plays."""
    first, after = F.lit(start).cast("timestamp_ntz"), F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    p = (plays.filter((F.col("played_at") >= first) & (F.col("played_at") < after)).dropDuplicates(["play_id"])
         .withColumn("day", F.to_date("played_at")))
    per_song = p.groupBy("day", "song_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_song.groupBy("day").agg(F.sum("n").alias("plays"), F.count("song_id").alias("songs"))
    spark = plays.sparkSession
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    d = cal.join(per_day, "day", "left")
    return d.select("day", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
                    F.coalesce("songs", F.lit(0)).cast("long").alias("songs"),
                    F.try_divide(F.col("plays").cast("double"), F.when(F.col("songs") > 0, F.col("songs").cast("double"))).alias("yield"))


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily plays, songs and yield per weekday (1 = Monday) and weekend ÷ weekday ratios, per window."""
    plays = read_table(spark, root, "plays")
    out = None
    for name, (start, end) in WINDOWS.items():
        d = daily_plays(plays, start, end).withColumn("weekday", (F.weekday("day") + 1).cast("int"))
        d = d.withColumn("weekend", F.col("weekday") >= 6)
        prof = d.groupBy("weekday").agg(F.avg("plays").alias("mean_plays"), F.avg("songs").alias("mean_songs"),
                                        F.avg("yield").alias("mean_yield"))
        r = d.agg(*[(F.avg(F.when(F.col("weekend"), F.col(c))) / F.avg(F.when(~F.col("weekend"), F.col(c)))).alias(f"{c}_ratio")
                    for c in ["plays", "songs", "yield"]])
        ratios = r.first()
        part = prof.select(F.lit(name).alias("window"), "weekday", "mean_plays", "mean_songs", "mean_yield",
                           *[F.lit(ratios[f"{c}_ratio"]).cast("double").alias(f"{c}_ratio") for c in ["plays", "songs", "yield"]])
        out = part if out is None else out.unionByName(part)
    return out


WEEKEND_EFFECT_SQL = """
with p as (select distinct on (play_id) cast(played_at as date) as day, song_id from plays),
w as (select * from (values ('long', date '2025-01-01', date '2025-12-31'), ('short', date '2026-01-18', date '2026-01-31')) t(wn, s, e)),
cal as (select wn, cast(d as date) as day from w, generate_series(s, e, interval 1 day) g(d)),
pd as (select day, count(*) as plays, count(distinct song_id) as songs from p group by 1),
d as (select wn, day, coalesce(plays, 0) as plays, coalesce(songs, 0) as songs,
             case when songs > 0 then plays / songs end as yld, isodow(day) as weekday from cal left join pd using (day)),
r as (select wn, avg(plays) filter (where weekday >= 6) / avg(plays) filter (where weekday < 6) as plays_ratio,
             avg(songs) filter (where weekday >= 6) / avg(songs) filter (where weekday < 6) as songs_ratio,
             avg(yld) filter (where weekday >= 6) / avg(yld) filter (where weekday < 6) as yield_ratio from d group by 1)
select wn as "window", cast(weekday as integer) as weekday, avg(plays) as mean_plays, avg(songs) as mean_songs,
       avg(yld) as mean_yield, max(plays_ratio) as plays_ratio, max(songs_ratio) as songs_ratio, max(yield_ratio) as yield_ratio
from d join r using (wn) group by 1, 2
"""


def mann_whitney(df: DataFrame, value: str, is_group1: str) -> DataFrame:
    """Mann–Whitney U of group 1 with tie-corrected normal approximation and continuity correction."""
    r = average_ranks(df, value, "_rank")
    ties = df.groupBy(value).agg(F.count(F.lit(1)).alias("t")).agg(F.sum(F.pow("t", 3) - F.col("t")).alias("tt"))
    s = r.agg(F.count_if(F.col(is_group1)).alias("n1"), F.count_if(~F.col(is_group1)).alias("n2"),
              F.sum(F.when(F.col(is_group1), F.col("_rank"))).alias("r1"))
    tt = ties.first()["tt"] or 0
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.lit(float(tt)) / (n * (n - 1))))
    z = F.when(sigma > 0, (u - mu - 0.5 * F.signum(u - mu)) / sigma)
    out = s.select(F.col("n1").cast("long"), F.col("n2").cast("long"), u.alias("u"), z.alias("z"),
                   (2 * u / (n1 * n2) - 1).alias("rank_biserial"))
    return pvalues_on_driver(out, "p_value", z_row("z")).select("n1", "n2", "u", "z", "p_value", "rank_biserial")


def weekend_mann_whitney(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Weekend against weekday daily plays over a year: U, z, tie-corrected p and rank-biserial r."""
    d = daily_plays(read_table(spark, root, "plays"), f"{year}-01-01", f"{year}-12-31")
    d = d.withColumn("weekend", F.weekday("day") >= 5)
    return mann_whitney(d, "plays", "weekend")


MEASURES = ["plays", "distinct_songs", "skip_rate", "active_days", "age"]


def listener_measures(plays: DataFrame, members: DataFrame, age_year: int = 2025) -> DataFrame:
    p = one_per_key(plays, "play_id")
    timed = F.col("ms_played").isNotNull()
    per = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("distinct_songs"),
        F.try_divide(F.count_if(timed & (F.col("ms_played") < 30000)).cast("double"),
                     F.when(F.count_if(timed) > 0, F.count_if(timed).cast("double"))).alias("skip_rate"),
        F.count_distinct(F.to_date("played_at")).alias("active_days"))
    age = F.when(F.col("birth_year") >= 1920, F.lit(age_year) - F.col("birth_year"))
    return per.join(members.select("user_id", age.alias("age")), "user_id", "left")


def spearman_pairs(df: DataFrame, measures: list[str], key: str | None = None) -> DataFrame:
    """Spearman ρ for every pair of measures over rows where both are present, with n and t-based p.

    Rows are first counted per pair of measures and their two values, so popular values
    are single rows from there on. Average ranks come from a histogram of distinct
    values per pair and side (one windowed job), and all correlations from one aggregate.
    With a ``key``, rows that share it count once.
    """
    pairs = list(combinations(measures, 2))
    base = df.select(*([key] if key else []), *[F.col(m).cast("double").alias(m) for m in measures])
    base = base.dropDuplicates([key]) if key else base
    joint = (base.select(F.explode(F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(i).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")))
        for i, (a, b) in enumerate(pairs)])).alias("s")).filter(F.col("s").isNotNull())
        .groupBy("s.pair", "s.x", "s.y").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("pair").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)

    def ranks(side: str) -> DataFrame:
        hist = joint.groupBy("pair", F.col(side).alias("v")).agg(F.sum("c").alias("n"))
        return hist.select("pair", F.col("v").alias(side),
                           (F.coalesce(F.sum("n").over(w), F.lit(0)) + (F.col("n") + 1) / 2.0).alias(f"r{side}"))

    # Ranks have the mean (n + 1) / 2 whatever the ties, so the sums below are those around the mean.
    sizes = joint.groupBy("pair").agg(F.sum("c").alias("n"))
    ranked = joint.join(ranks("x"), ["pair", "x"]).join(ranks("y"), ["pair", "y"]).join(F.broadcast(sizes), "pair")
    dx, dy = F.col("rx") - (F.col("n") + 1) / 2.0, F.col("ry") - (F.col("n") + 1) / 2.0
    spread = F.sqrt(F.sum(F.col("c") * dx * dx)) * F.sqrt(F.sum(F.col("c") * dy * dy))
    stats = ranked.groupBy("pair").agg(F.sum("c").alias("n"), F.try_divide(F.sum(F.col("c") * dx * dy), spread).alias("rho"))
    names = F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                      for i, (a, b) in enumerate(pairs)])
    all_pairs = df.sparkSession.range(1).select(F.inline(names))
    out = all_pairs.join(stats, "pair", "left").select(
        "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(~F.isnan("rho"), F.col("rho")).alias("rho"))
    return pvalues_on_driver(out, "p_value", lambda d: corr_pvalue(d["rho"], d["n"]))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman matrix of per-listener measures with p-values, and drivers of plays by |ρ|."""
    m = listener_measures(read_table(spark, root, "plays"), read_table(spark, root, "members"))
    pairs = spearman_pairs(m, MEASURES, key="user_id")
    both = (pairs.select(F.col("a").alias("x"), F.col("b").alias("y"), "n", "rho", "p_value")
            .unionByName(pairs.select(F.col("b").alias("x"), F.col("a").alias("y"), "n", "rho", "p_value")))
    w = Window.partitionBy("x").orderBy(F.abs("rho").desc(), F.col("y"))
    return both.select("x", "y", F.col("n").cast("long"), "rho", "p_value",
                       F.when(F.col("x") == "plays", F.row_number().over(w)).cast("int").alias("driver_rank"))


def corr_pvalue(r, n):
    """Two-sided p of a correlation r over n pairs from t = r √(n − 2) ÷ √(1 − r²); None for n < 3."""
    if r is None or n is None or n < 3 or r != r:
        return None
    if abs(r) >= 1:
        return 0.0
    return t_two_sided(r * ((n - 2) / (1 - r * r)) ** 0.5, n - 2)


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    s = df.agg(F.count(F.lit(1)).alias("n"), F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias("r"))
    n = F.col("n").cast("double")
    s = s.select(F.col("n").cast("long"), F.when((n >= 3) & ~F.isnan("r"), F.col("r")).alias("r"))
    return pvalues_on_driver(s, "p_value", lambda d: corr_pvalue(d["r"], d["n"]))


def duration_vs_plays_pearson(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Pearson r between song length and the song's plays in the year, with a two-sided p."""
    songs = read_table(spark, root, "songs").filter(F.col("duration_seconds") > 0).select("song_id", "duration_seconds")
    lo, hi = F.lit(f"{year}-01-01").cast("timestamp_ntz"), F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")
    p = (read_table(spark, root, "plays").filter((F.col("played_at") >= lo) & (F.col("played_at") < hi))
         .dropDuplicates(["play_id"]).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")))
    j = songs.join(p, "song_id", "left").withColumn("plays", F.coalesce("plays", F.lit(0)))
    return pearson_test(j, "duration_seconds", "plays")


DURATION_VS_PLAYS_SQL = """
with p as (select song_id, count(distinct play_id) as plays from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01' group by 1),
j as (select s.duration_seconds, coalesce(p.plays, 0) as plays from songs s left join p using (song_id) where s.duration_seconds > 0)
select count(*) as n, corr(duration_seconds, plays) as r from j
"""


def correlation_sensitivity(df: DataFrame, measures: list[str], subset: str, key: str | None = None) -> DataFrame:
    """Spearman ρ of every pair on all rows against the rows where the boolean ``subset`` holds; null under three rows."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        enough = lambda c: F.when(F.col("n") >= 3, F.col(c))
        return spearman_pairs(rows, measures, key).select("a", "b", F.col("n").alias(f"n_{name}"), enough("rho").alias(f"rho_{name}"),
                                                          enough("p_value").alias(f"p_{name}"))

    return (side(df, "all").join(side(df.filter(F.col(subset)), "subset"), ["a", "b"])
            .withColumn("rho_change", F.col("rho_subset") - F.col("rho_all")))


def exposure_efficiency(df: DataFrame, key: str, output: str, exposures: list[str], min_share: float = 0.5) -> DataFrame:
    """Output per unit of each exposure (ratio of sums) for keys whose first exposure is at least its median."""
    per = df.groupBy(key).agg(F.sum(output).alias(output), *[F.sum(e).alias(e) for e in exposures])
    cut = exact_quantiles(per, exposures[0], [min_share])[0]
    kept = per.filter(F.col(exposures[0]) >= F.lit(cut)) if cut is not None else per
    return kept.select(key, output, *exposures,
                       *[F.try_divide(F.col(output).cast("double"), F.when(F.col(e) != 0, F.col(e)).cast("double"))
                         .alias(f"{output}_per_{e}") for e in exposures])


def song_exposures(app_events: DataFrame) -> DataFrame:
    """song_id and date of every card impression that names a song."""
    events = app_events.filter(F.trim("event_name") == "card_impression").dropDuplicates(["event_id"])
    return events.select(int_field(payload("props"), "song_id").alias("song_id"), F.to_date("event_ts").alias("day")) \
        .filter(F.col("song_id").isNotNull())


def song_exposure_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Plays per card impression and per day shown, for songs shown at least as often as the median song."""
    shown = (song_exposures(read_table(spark, root, "app_events")).groupBy("song_id", "day").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("song_id").agg(F.sum("n").alias("impressions"), F.count("day").alias("days_shown"),
                                     F.min("day").alias("first"), F.max("day").alias("last")))
    span = shown.agg(F.min("first").cast("timestamp_ntz").alias("a"),
                     F.date_add(F.max("last"), 1).cast("timestamp_ntz").alias("b")).first()
    plays = (read_table(spark, root, "plays").filter((F.col("played_at") >= F.lit(span["a"])) & (F.col("played_at") < F.lit(span["b"])))
             .dropDuplicates(["play_id"]).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")))
    songs = shown.join(plays, "song_id", "left").select("song_id", "impressions", "days_shown",
                                                        F.coalesce("plays", F.lit(0)).alias("plays"))
    side_table(spark, "song_exposure_efficiency", root, "rank_correlation",
               spearman_pairs(songs, ["plays", "impressions"], "song_id"))
    kept = exposure_efficiency(songs, "song_id", "plays", ["impressions", "days_shown"]).select(
        "song_id", "impressions", "days_shown", "plays", F.col("plays_per_impressions").alias("plays_per_impression"),
        F.col("plays_per_days_shown").alias("plays_per_day_shown"), F.lit(0).alias("_all"))
    return position_desc(kept, ["_all"], "plays_per_impression", "song_id", "efficiency_rank").drop("_all")


SONG_EXPOSURE_EFFICIENCY_SQL = """
with e as (select distinct on (event_id) * from app_events where trim(event_name) = 'card_impression'),
x as (select cast(json_extract_string(props, '$.song_id') as bigint) as song_id, cast(event_ts as date) as day from e
      where json_valid(props) and json_type(props, '$.song_id') in ('UBIGINT', 'BIGINT')),
s as (select song_id, count(*) as impressions, count(distinct day) as days_shown from x group by 1),
p as (select song_id, count(distinct play_id) as plays from plays
      where played_at >= (select min(day) from x) and played_at < (select max(day) from x) + interval 1 day group by 1),
j as (select s.*, coalesce(plays, 0) as plays from s left join p using (song_id)
      where impressions >= (select quantile_cont(impressions, 0.5) from s))
select song_id, impressions, days_shown, plays, plays / impressions as plays_per_impression,
       plays / days_shown as plays_per_day_shown,
       row_number() over (order by plays / impressions desc, song_id) as efficiency_rank from j
"""
