"""Listening reports over the play log: year charts, per-user recaps and habits.

Every report works for all users at once. Plays are deduplicated by play_id
first (copies are identical rows), facts are aggregated before they meet the
catalogue, and "year Y" is the half-open range [Y-01-01, (Y+1)-01-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import one_per_key
from ..operators.ranking import position_desc, rank_desc_by_histogram
from ..sources.sinks import publish
from ..sources.tables import read_table

DEFAULT_YEAR = 2025


def ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def year_bounds(year: int):
    return ts(f"{year}-01-01 00:00:00"), ts(f"{year + 1}-01-01 00:00:00")


def unique_plays(plays: DataFrame) -> DataFrame:
    """One row per play_id (repeated loads are identical rows)."""
    return one_per_key(plays, "play_id")


def plays_in_year(plays: DataFrame, year: int) -> DataFrame:
    lo, hi = year_bounds(year)
    return unique_plays(plays.filter((F.col("played_at") >= lo) & (F.col("played_at") < hi)))


def artist_names(albums: DataFrame) -> DataFrame:
    """artist_id -> the most frequent trimmed spelling of its name (ties: smallest)."""
    spell = albums.groupBy("artist_id", F.trim("artist_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return spell.groupBy("artist_id").agg(
        F.min(F.struct(F.negative("n").alias("k"), F.col("name").alias("name"))).getField("name").alias("artist_name"))


def song_catalog(songs: DataFrame, albums: DataFrame) -> DataFrame:
    """song_id, trimmed title, duration, artist_id and artist name."""
    return (songs.select("song_id", F.trim("title").alias("title"), "duration_seconds", "album_id")
            .join(albums.select("album_id", "artist_id"), "album_id", "left")
            .join(artist_names(albums), "artist_id", "left")
            .drop("album_id"))


class Music:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def catalog(self) -> DataFrame:
        return song_catalog(self.t("songs"), self.t("albums"))


# ---------------------------------------------------------------- catalogue

def catalog_releases(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Artists ranked by releases dated in the year, with songs on them and catalogue size."""
    m = Music(spark, root)
    albums, songs = m.t("albums"), m.t("songs")
    lo, hi = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year + 1}-01-01").cast("date")
    in_year = (F.col("release_date") >= lo) & (F.col("release_date") < hi)
    per_album = songs.groupBy("album_id").agg(F.count(F.lit(1)).alias("n_songs"))
    a = albums.join(per_album, "album_id", "left")
    agg = a.groupBy("artist_id").agg(
        F.count_if(in_year).alias("releases"),
        F.coalesce(F.sum(F.when(in_year, F.col("n_songs"))), F.lit(0)).alias("songs_in_year"),
        F.count(F.lit(1)).alias("catalog_albums")).filter(F.col("releases") > 0)
    out = rank_desc_by_histogram(agg, "releases").join(artist_names(albums), "artist_id", "left")
    return out.select("artist_id", "artist_name", F.col("releases").cast("long"),
                      F.col("songs_in_year").cast("long"), F.col("catalog_albums").cast("long"), "rank")


CATALOG_RELEASES_SQL = """
with names as (
  select artist_id, name from (
    select artist_id, trim(artist_name) as name, count(*) as n,
           row_number() over (partition by artist_id order by count(*) desc, trim(artist_name)) as r
    from albums group by artist_id, trim(artist_name)) where r = 1),
per_album as (select album_id, count(*) as n_songs from songs group by album_id),
a as (select al.*, coalesce(p.n_songs, 0) as n_songs,
             release_date >= date '2025-01-01' and release_date < date '2026-01-01' as in_year
      from albums al left join per_album p using (album_id)),
agg as (select artist_id, count(*) filter (where in_year) as releases,
               coalesce(sum(n_songs) filter (where in_year), 0) as songs_in_year, count(*) as catalog_albums
        from a group by artist_id having count(*) filter (where in_year) > 0)
select artist_id, name as artist_name, releases, songs_in_year, catalog_albums,
       rank() over (order by releases desc) as rank
from agg left join names using (artist_id)
"""


# ---------------------------------------------------------------- year charts

def year_top_songs(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """The k most played known songs of the year, ties by trimmed title then id."""
    m = Music(spark, root)
    counts = plays_in_year(m.t("plays"), year).filter(F.col("song_id").isNotNull()) \
        .groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = (counts.join(m.catalog, "song_id")
           .orderBy(F.col("plays").desc(), F.col("title"), F.col("song_id")).limit(k))
    w = Window.orderBy(F.col("plays").desc(), F.col("title"), F.col("song_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "song_id", "title", "artist_name",
                      F.col("plays").cast("long"))


YEAR_TOP_SONGS_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01' and song_id is not null),
names as (select artist_id, name from (
    select artist_id, trim(artist_name) as name,
           row_number() over (partition by artist_id order by count(*) desc, trim(artist_name)) as r
    from albums group by artist_id, trim(artist_name)) where r = 1),
c as (select song_id, count(*) as plays from p group by song_id)
select cast(row_number() over (order by c.plays desc, trim(s.title), c.song_id) as integer) as rank,
       c.song_id, trim(s.title) as title, n.name as artist_name, c.plays
from c join songs s using (song_id) left join albums a using (album_id) left join names n using (artist_id)
order by rank limit 20
"""


def year_top_artists(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """The k most played artists of the year with distinct listeners."""
    m = Music(spark, root)
    per_user_song = (plays_in_year(m.t("plays"), year).filter(F.col("song_id").isNotNull())
                     .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n")))
    cat = m.catalog.select("song_id", "artist_id", "artist_name")
    per_user_artist = (per_user_song.join(cat, "song_id").filter(F.col("artist_id").isNotNull())
                       .groupBy("artist_id", "user_id").agg(F.sum("n").alias("n")))
    per_artist = per_user_artist.groupBy("artist_id").agg(F.sum("n").alias("plays"),
                                                          F.count(F.lit(1)).alias("listeners"))
    named = per_artist.join(artist_names(m.t("albums")), "artist_id", "left")
    top = named.orderBy(F.col("plays").desc(), F.col("artist_name"), F.col("artist_id")).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("artist_name"), F.col("artist_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist_id", "artist_name",
                      F.col("plays").cast("long"), F.col("listeners").cast("long"))


YEAR_TOP_ARTISTS_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01' and song_id is not null),
names as (select artist_id, name from (
    select artist_id, trim(artist_name) as name,
           row_number() over (partition by artist_id order by count(*) desc, trim(artist_name)) as r
    from albums group by artist_id, trim(artist_name)) where r = 1),
x as (select a.artist_id, p.user_id from p join songs s using (song_id) join albums a using (album_id)),
c as (select artist_id, count(*) as plays, count(distinct user_id) as listeners from x group by artist_id)
select cast(row_number() over (order by c.plays desc, n.name, c.artist_id) as integer) as rank,
       c.artist_id, n.name as artist_name, c.plays, c.listeners
from c left join names n using (artist_id) order by rank limit 20
"""


# ---------------------------------------------------------------- per-user recaps

def user_recent_plays(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 100) -> DataFrame:
    """Each user's latest k plays of the year (ties: higher play_id first); unknown songs kept."""
    m = Music(spark, root)
    p = plays_in_year(m.t("plays"), year)
    w = Window.partitionBy("user_id").orderBy(F.col("played_at").desc(), F.col("play_id").desc())
    latest = p.select("user_id", "play_id", "played_at", "song_id", F.row_number().over(w).alias("n")) \
        .filter(F.col("n") <= k)
    titles = m.t("songs").select("song_id", F.trim("title").alias("title"))
    return latest.join(titles, "song_id", "left").select(
        "user_id", F.col("n").cast("int"), "play_id", "played_at", "song_id", "title")


USER_RECENT_PLAYS_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01'),
r as (select user_id, play_id, played_at, song_id,
             row_number() over (partition by user_id order by played_at desc, play_id desc) as n from p)
select r.user_id, cast(r.n as integer) as n, r.play_id, r.played_at, r.song_id, trim(s.title) as title
from r left join songs s using (song_id) where r.n <= 100
"""


def user_top_songs(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """Per user: top k songs and top k artists of the year by plays, ties by trimmed name then id."""
    m = Music(spark, root)
    per_user_song = (plays_in_year(m.t("plays"), year).filter(F.col("song_id").isNotNull())
                     .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays")))
    cat = m.catalog
    songs = per_user_song.join(cat.select("song_id", "title", "artist_id", "artist_name"), "song_id")
    song_level = songs.select("user_id", F.lit("song").alias("level"), F.col("song_id").alias("item_id"),
                              F.col("title").alias("name"), "plays")
    artist_level = (songs.filter(F.col("artist_id").isNotNull())
                    .groupBy("user_id", "artist_id", "artist_name").agg(F.sum("plays").alias("plays"))
                    .select("user_id", F.lit("artist").alias("level"), F.col("artist_id").alias("item_id"),
                            F.col("artist_name").alias("name"), "plays"))
    both = song_level.unionByName(artist_level)
    w = Window.partitionBy("user_id", "level").orderBy(F.col("plays").desc(), F.col("name"), F.col("item_id"))
    return (both.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= k)
            .select("user_id", "level", F.col("n").cast("int"), "item_id", "name", F.col("plays").cast("long")))


def user_monthly_volume(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Plays and listened seconds per user and month of the year (unknown durations add 0)."""
    m = Music(spark, root)
    p = plays_in_year(m.t("plays"), year)
    per = p.groupBy("user_id", F.month("played_at").alias("month"), "song_id").agg(F.count(F.lit(1)).alias("n"))
    dur = m.t("songs").select("song_id", "duration_seconds")
    j = per.join(dur, "song_id", "left")
    return j.groupBy("user_id", "month").agg(
        F.sum("n").cast("long").alias("plays"),
        F.sum(F.col("n") * F.coalesce(F.col("duration_seconds"), F.lit(0))).cast("long").alias("listened_seconds")) \
        .select("user_id", F.col("month").cast("int"), "plays", "listened_seconds")


USER_MONTHLY_VOLUME_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01')
select p.user_id, cast(month(p.played_at) as integer) as month, count(*) as plays,
       cast(coalesce(sum(coalesce(s.duration_seconds, 0)), 0) as bigint) as listened_seconds
from p left join songs s using (song_id) group by 1, 2
"""


def new_artist_discoveries(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Artists a user played in the year and never before it."""
    m = Music(spark, root)
    lo, hi = year_bounds(year)
    p = unique_plays(m.t("plays").filter((F.col("played_at") < hi) & F.col("song_id").isNotNull()))
    in_year = F.col("played_at") >= lo
    per_song = p.groupBy("user_id", "song_id").agg(
        F.min("played_at").alias("first_any"),
        F.min(F.when(in_year, F.col("played_at"))).alias("first_in_year"),
        F.count_if(in_year).alias("plays"))
    cat = m.catalog.select("song_id", "artist_id").filter(F.col("artist_id").isNotNull())
    per_artist = per_song.join(cat, "song_id").groupBy("user_id", "artist_id").agg(
        F.min("first_any").alias("first_any"), F.min("first_in_year").alias("first_played_at"),
        F.sum("plays").alias("plays"))
    return per_artist.filter((F.col("plays") > 0) & (F.col("first_any") >= lo)).select(
        "user_id", "artist_id", "first_played_at", F.col("plays").cast("long"))


NEW_ARTIST_DISCOVERIES_SQL = """
with p as (select distinct on (play_id) * from plays where song_id is not null and played_at < timestamp '2026-01-01'),
x as (select p.user_id, a.artist_id, p.played_at from p join songs s using (song_id) join albums a using (album_id))
select user_id, artist_id, min(played_at) filter (where played_at >= timestamp '2025-01-01') as first_played_at,
       count(*) filter (where played_at >= timestamp '2025-01-01') as plays
from x group by 1, 2
having min(played_at) >= timestamp '2025-01-01'
"""


def artist_fan_percentile(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each listener's position among an artist's listeners (plays desc, user id asc), as a percentile.

    Positions come from histograms and id buckets, so an artist with a huge
    audience never lands in a single window partition.
    """
    m = Music(spark, root)
    per_user_song = (plays_in_year(m.t("plays"), year).filter(F.col("song_id").isNotNull())
                     .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n")))
    cat = m.catalog.select("song_id", "artist_id").filter(F.col("artist_id").isNotNull())
    fans = per_user_song.join(cat, "song_id").groupBy("artist_id", "user_id").agg(F.sum("n").alias("plays"))
    listeners = fans.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    pos = position_desc(fans, ["artist_id"], "plays", "user_id")
    return pos.join(listeners, "artist_id").select(
        "artist_id", "user_id", F.col("plays").cast("long"), "position", F.col("listeners").cast("long"),
        (F.lit(100.0) * F.col("position") / F.col("listeners")).alias("fan_percentile"))


ARTIST_FAN_PERCENTILE_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01' and song_id is not null),
f as (select a.artist_id, p.user_id, count(*) as plays from p join songs s using (song_id) join albums a using (album_id)
      group by 1, 2)
select artist_id, user_id, plays,
       row_number() over (partition by artist_id order by plays desc, user_id) as position,
       count(*) over (partition by artist_id) as listeners,
       100.0 * row_number() over (partition by artist_id order by plays desc, user_id)
             / count(*) over (partition by artist_id) as fan_percentile
from f
"""


def favourite_vs_listeners(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each user's most played song of the year against its listeners' mean plays (user included)."""
    m = Music(spark, root)
    known = m.t("songs").select("song_id")
    per = (plays_in_year(m.t("plays"), year).filter(F.col("song_id").isNotNull())
           .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
           .join(known, "song_id", "left_semi"))
    fav = per.groupBy("user_id").agg(
        F.max(F.struct(F.col("plays").alias("p"), F.negative("song_id").alias("s"))).alias("_f"))
    fav = fav.select("user_id", F.negative(F.col("_f.s")).alias("song_id"), F.col("_f.p").alias("user_plays"))
    avg = per.groupBy("song_id").agg(F.avg("plays").alias("avg_listener_plays"))
    return fav.join(avg, "song_id").select(
        "user_id", "song_id", F.col("user_plays").cast("long"), "avg_listener_plays",
        (F.col("user_plays") - F.col("avg_listener_plays")).alias("gap"))


FAVOURITE_VS_LISTENERS_SQL = """
with p as (select distinct on (play_id) * from plays
           where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01' and song_id is not null
             and song_id in (select song_id from songs)),
c as (select user_id, song_id, count(*) as plays from p group by 1, 2),
f as (select user_id, song_id, plays, row_number() over (partition by user_id order by plays desc, song_id) as r from c),
a as (select song_id, avg(plays) as avg_listener_plays from c group by 1)
select f.user_id, f.song_id, f.plays as user_plays, a.avg_listener_plays, f.plays - a.avg_listener_plays as gap
from f join a using (song_id) where r = 1
"""


def listening_time_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each user's plays by weekday (1 = Sunday) and by hour, over all years."""
    p = unique_plays(read_table(spark, root, "plays"))
    slots = p.select("user_id", F.explode(F.array(
        F.struct(F.lit("weekday").alias("unit"), F.dayofweek("played_at").alias("slot")),
        F.struct(F.lit("hour").alias("unit"), F.hour("played_at").alias("slot")))).alias("s"))
    c = slots.groupBy("user_id", F.col("s.unit").alias("unit"), F.col("s.slot").alias("slot")) \
        .agg(F.count(F.lit(1)).alias("plays"))
    tot = Window.partitionBy("user_id", "unit")
    return c.select("user_id", "unit", F.col("slot").cast("int"), F.col("plays").cast("long"),
                    (F.col("plays") / F.sum("plays").over(tot)).alias("share"))


LISTENING_TIME_MIX_SQL = """
with p as (select distinct on (play_id) * from plays),
s as (select user_id, 'weekday' as unit, cast(dayofweek(played_at) + 1 as integer) as slot from p
      union all select user_id, 'hour', cast(hour(played_at) as integer) from p),
c as (select user_id, unit, slot, count(*) as plays from s group by 1, 2, 3)
select user_id, unit, slot, plays, plays / sum(plays) over (partition by user_id, unit) as share from c
"""


def member_year_review(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per member with a play in the year: totals, favourites, new artists and best fan rank."""
    m = Music(spark, root)
    plays = plays_in_year(m.t("plays"), year)
    per_day = plays.groupBy("user_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("ms_played", F.lit(0))).alias("ms"))
    totals = per_day.groupBy("user_id").agg(F.sum("n").alias("plays"), (F.sum("ms") / 60000).alias("minutes"),
                                            F.count(F.lit(1)).alias("active_days"))
    # The larger count wins, then the smaller id or month.
    best = lambda count, key: F.max(F.struct(F.col(count).alias("n"), F.negative(key).alias("k")))
    months = (per_day.groupBy("user_id", F.month("day").alias("month")).agg(F.sum("n").alias("n"))
              .groupBy("user_id").agg(best("n", "month").alias("month")))
    songs = (plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
             .join(m.catalog.select("song_id", "artist_id"), "song_id"))
    top_song = songs.groupBy("user_id").agg(best("n", "song_id").alias("song"))
    top_artist = (songs.filter(F.col("artist_id").isNotNull()).groupBy("user_id", "artist_id").agg(F.sum("n").alias("n"))
                  .groupBy("user_id").agg(best("n", "artist_id").alias("artist")))
    new = new_artist_discoveries(spark, root, year).groupBy("user_id").agg(F.count(F.lit(1)).alias("new_artists"))
    fan = artist_fan_percentile(spark, root, year).groupBy("user_id").agg(
        F.min(F.struct("fan_percentile", F.negative("plays").alias("p"), "artist_id")).alias("fan"))
    rows = totals.join(m.t("members").select("user_id"), "user_id", "left_semi")
    for part in (months, top_song, top_artist, new, fan):
        rows = rows.join(part, "user_id", "left")
    return publish(spark, "member_year_review", root, rows.select(
        "user_id", "plays", "minutes", "active_days", F.negative("song.k").alias("top_song_id"),
        F.col("song.n").alias("top_song_plays"), F.negative("artist.k").alias("top_artist_id"),
        F.col("artist.n").alias("top_artist_plays"), F.coalesce("new_artists", F.lit(0)).alias("new_artists"),
        F.col("fan.artist_id").alias("best_fan_artist_id"), F.col("fan.fan_percentile").alias("best_fan_percentile"),
        F.negative("month.k").cast("int").alias("top_month")), key=["user_id"])


MEMBER_YEAR_REVIEW_SQL = f"""
with p as (select distinct on (play_id) * from plays where played_at >= timestamp '2025-01-01' and played_at < timestamp '2026-01-01'),
t as (select user_id, count(*) as plays, sum(coalesce(ms_played, 0)) / 60000 as minutes,
             count(distinct cast(played_at as date)) as active_days from p group by 1),
mo as (select user_id, arg_max(m, (n, -m)) as top_month from (select user_id, month(played_at) as m, count(*) as n from p group by 1, 2) group by 1),
s as (select user_id, song_id, artist_id, count(*) as n from p join songs using (song_id) left join albums using (album_id) group by 1, 2, 3),
ts as (select user_id, arg_max(song_id, (n, -song_id)) as top_song_id, max(n) as top_song_plays from s group by 1),
ta as (select user_id, arg_max(artist_id, (n, -artist_id)) as top_artist_id, max(n) as top_artist_plays
       from (select user_id, artist_id, sum(n) as n from s where artist_id is not null group by 1, 2) group by 1),
na as (select user_id, count(*) as new_artists from ({NEW_ARTIST_DISCOVERIES_SQL}) group by 1),
fa as (select user_id, arg_min(artist_id, (fan_percentile, -plays, artist_id)) as best_fan_artist_id,
              min(fan_percentile) as best_fan_percentile from ({ARTIST_FAN_PERCENTILE_SQL}) group by 1)
select t.user_id, t.plays, t.minutes, t.active_days, top_song_id, top_song_plays, top_artist_id,
       cast(top_artist_plays as bigint) as top_artist_plays, coalesce(new_artists, 0) as new_artists, best_fan_artist_id,
       best_fan_percentile, cast(top_month as integer) as top_month
from t join (select distinct user_id from members) using (user_id) left join mo using (user_id) left join ts using (user_id)
left join ta using (user_id) left join na using (user_id) left join fa using (user_id)
"""
