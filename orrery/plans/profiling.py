"""Profiling, cleaning, sampling and sketch queries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.strings import norm_lower
from ..operators.clean import one_per_key
from ..operators.quality import describe, duplicate_keys, profile
from ..sources.layers import input_version, layer
from ..sources.tables import read_table


def column_profile(spark: SparkSession, root: str, table: str = "plays") -> DataFrame:
    """Type, nulls, blanks, zeros and exact distinct values of every column of one table."""
    return profile(read_table(spark, root, table))


def numeric_describe(spark: SparkSession, root: str, table: str = "plays") -> DataFrame:
    """Moments, interpolated percentiles and bias-adjusted skewness of every numeric column."""
    return describe(read_table(spark, root, table))


NUMERIC_DESCRIBE_SQL = """
select * from (
""" + "\nunion all\n".join(
    f"""select '{c}' as column_name, count({c}) as count, avg({c}) as mean, stddev_samp({c}) as std,
       cast(min({c}) as double) as min, quantile_cont({c}, 0.25) as p25, quantile_cont({c}, 0.5) as p50,
       quantile_cont({c}, 0.75) as p75, quantile_cont({c}, 0.99) as p99, cast(max({c}) as double) as max,
       case when count({c}) >= 3 and stddev_samp({c}) > 0 then skewness({c}) end as skew from plays"""
    for c in ["play_id", "user_id", "song_id", "ms_played"]) + "\n)"


def member_contact_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Normalised handle and e-mail, e-mail domain, gender code and a median-imputed birth year."""
    m = read_table(spark, root, "members")
    email = F.replace(norm_lower("email"), F.lit(" at "), F.lit("@"))
    valid = email.rlike(r"^[^@]+@[^@]*\.[^@]*$")
    email_clean = F.when(valid, email)
    g = norm_lower("gender")
    by = F.col("birth_year")
    clean = F.when((by >= 1920) & (by <= 2015), by)
    d = m.select("user_id", norm_lower("username").alias("username_clean"), email_clean.alias("email_clean"),
                 F.when(g.isin("f", "female"), "F").when(g.isin("m", "male"), "M").alias("gender_code"),
                 clean.alias("birth_year_clean"), F.col("signup_channel"))
    by_channel = d.groupBy("signup_channel").agg(F.percentile("birth_year_clean", 0.5).alias("_med_ch"))
    overall = d.agg(F.percentile("birth_year_clean", 0.5).alias("m")).first()["m"]
    j = d.join(by_channel, d.signup_channel.eqNullSafe(by_channel.signup_channel), "left").drop(by_channel.signup_channel)
    return j.select("user_id", "username_clean", "email_clean",
                    F.coalesce(F.split("email_clean", "@").getItem(1), F.lit("N/A")).alias("email_domain"),
                    "gender_code", F.col("birth_year_clean").cast("long"),
                    F.coalesce(F.col("birth_year_clean").cast("double"), F.col("_med_ch"),
                               F.lit(overall).cast("double")).alias("birth_year_filled"))


MEMBER_CONTACT_CLEANING_SQL = r"""
with d as (select user_id, lower(trim(username)) as username_clean,
                  replace(lower(trim(email)), ' at ', '@') as e, lower(trim(gender)) as g,
                  case when birth_year between 1920 and 2015 then birth_year end as bc, signup_channel from members),
c as (select signup_channel, median(bc) as mc from d group by 1),
o as (select median(bc) as mo from d)
select user_id, username_clean, case when regexp_matches(e, '^[^@]+@[^@]*\.[^@]*$') then e end as email_clean,
       coalesce(split_part(case when regexp_matches(e, '^[^@]+@[^@]*\.[^@]*$') then e end, '@', 2), 'N/A') as email_domain,
       case when g in ('f', 'female') then 'F' when g in ('m', 'male') then 'M' end as gender_code,
       bc as birth_year_clean, coalesce(cast(bc as double), c.mc, o.mo) as birth_year_filled
from d left join c on d.signup_channel is not distinct from c.signup_channel, o
"""


def play_class(c: str = "platform"):
    return F.coalesce(norm_lower(c), F.lit("unknown"))


def stratified_play_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A fixed number of plays per platform, ordered by a seeded MD5 of the play id.

    The per-class limit is a ranking window that Spark turns into a partial
    top-n before the shuffle, so each class moves at most n rows per partition.
    """
    p = read_table(spark, root, "plays").dropDuplicates(["play_id"]).withColumn("class", play_class())
    key = F.md5(F.concat(F.lit(f"{seed}|"), F.col("play_id").cast("string")))
    w = Window.partitionBy("class").orderBy(key, F.col("play_id"))
    return (p.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select("play_id", "class", "user_id", "song_id", "played_at", "ms_played"))


STRATIFIED_PLAY_SAMPLE_SQL = """
with p as (select distinct on (play_id) * from plays),
c as (select *, coalesce(lower(trim(platform)), 'unknown') as class,
             row_number() over (partition by coalesce(lower(trim(platform)), 'unknown')
                                order by md5('42|' || cast(play_id as varchar)), play_id) as r from p)
select play_id, class, user_id, song_id, played_at, ms_played from c where r <= 1000
"""


def play_length_histogram(spark: SparkSession, root: str, bin_ms: int = 30000, top_bin: int = 20) -> DataFrame:
    """Listening-time histogram per platform with quartiles and Tukey whiskers on every row."""
    # Equal lengths are counted first: there are far fewer of them than plays, and a platform's plays never meet in one task.
    lengths = layer(spark, root, input_version(spark, root), "profiling/play-lengths", lambda: one_per_key(
        read_table(spark, root, "plays").select("play_id", "platform", "ms_played"), "play_id")
        .filter(F.col("ms_played").isNotNull()).groupBy(play_class().alias("platform"), "ms_played")
        .agg(F.count(F.lit(1)).alias("n")))
    q = lengths.groupBy("platform").agg(F.percentile("ms_played", [0.25, 0.5, 0.75], F.col("n")).alias("q"))
    q = F.broadcast(q.select("platform", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    wh = F.broadcast(lengths.join(q, "platform").groupBy("platform").agg(
        F.min(F.when(F.col("ms_played") >= F.col("q1") - 1.5 * iqr, F.col("ms_played"))).alias("whisker_low"),
        F.max(F.when(F.col("ms_played") <= F.col("q3") + 1.5 * iqr, F.col("ms_played"))).alias("whisker_high")))
    bins = lengths.groupBy("platform", F.least(F.floor(F.col("ms_played") / bin_ms), F.lit(top_bin)).alias("bin")) \
        .agg(F.sum("n").alias("plays"))
    tot = Window.partitionBy("platform")
    return (bins.join(q, "platform").join(wh, "platform")
            .select("platform", F.col("bin").cast("int"), F.col("plays").cast("long"),
                    (F.col("plays") / F.sum("plays").over(tot)).alias("share"), "q1", "median", "q3",
                    F.col("whisker_low").cast("long"), F.col("whisker_high").cast("long")))


PLAY_LENGTH_HISTOGRAM_SQL = """
with p as (select coalesce(lower(trim(platform)), 'unknown') as platform, ms_played
           from (select distinct on (play_id) * from plays) where ms_played is not null),
q as (select platform, quantile_cont(ms_played, 0.25) as q1, quantile_cont(ms_played, 0.5) as median,
             quantile_cont(ms_played, 0.75) as q3 from p group by 1),
w as (select p.platform, min(ms_played) filter (where ms_played >= q1 - 1.5 * (q3 - q1)) as whisker_low,
             max(ms_played) filter (where ms_played <= q3 + 1.5 * (q3 - q1)) as whisker_high
      from p join q using (platform) group by 1),
b as (select platform, cast(least(floor(ms_played / 30000), 20) as integer) as bin, count(*) as plays from p group by 1, 2)
select b.platform, b.bin, b.plays, b.plays / sum(b.plays) over (partition by b.platform) as share,
       q.q1, q.median, q.q3, w.whisker_low, w.whisker_high
from b join q using (platform) join w using (platform)
"""


def locker_line_keys(spark: SparkSession, root: str) -> DataFrame:
    from .locker import clean_sheet_lines
    return clean_sheet_lines(read_table(spark, root, "locker_sheet_rows")).drop("line_id", "locker_stat_id")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys at each landed table's declared grain, with how many distinct rows share a key."""
    t = lambda n: read_table(spark, root, n)
    pay = t("payments")
    ok = pay.filter(norm_lower("status") == "success").withColumn("status", norm_lower("status"))
    parts = [
        duplicate_keys(t("plays"), "plays", "play_id", ["play_id"]),
        duplicate_keys(t("app_events"), "app_events", "event_id", ["event_id"]),
        duplicate_keys(pay, "payments", "payment_id", ["payment_id"]),
        duplicate_keys(ok, "payments", "user_id|status", ["user_id", "status"]),
        duplicate_keys(locker_line_keys(spark, root), "locker_sheet_rows", "sheet|district|facility_name|address",
                       ["sheet", "district", "facility_name", "address"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_song_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per song and month.

    Plays are first counted per song, month and user, which spreads a hot
    song's plays over all tasks; the count of those rows is exact at any size.
    """
    p = read_table(spark, root, "plays").filter(F.col("song_id").isNotNull()).dropDuplicates(["play_id"])
    per_user = (p.groupBy("song_id", F.trunc("played_at", "month").alias("month_start"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("song_id", "month_start").agg(F.count("user_id").alias("listeners"), F.sum("n").alias("plays"))


def approx_play_quantiles(spark: SparkSession, root: str, min_plays: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listening time per song with at least 100 timed plays."""
    p = (read_table(spark, root, "plays").filter(F.col("song_id").isNotNull() & F.col("ms_played").isNotNull())
         .dropDuplicates(["play_id"]))
    g = p.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("ms_played", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.filter(F.col("n") >= min_plays).select("song_id", F.col("n").cast("long"), F.col("q")[0].alias("p50"),
                                                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
