"""Streaming jobs over landed play and event files.

Each job reads its table as a file stream (declared schema) and processes
micro-batches with ``foreachBatch``. A batch takes at least a quarter of all
files there are, so looking up the keys of earlier batches stays in proportion
to the input, however many files wait.
Every batch writes only under ``batch_id=<n>`` with overwrite, and
deduplicates keys against batches before it, so a batch replayed after a
restart rewrites exactly the same rows: the checkpoint gives exactly-once
batch boundaries and the writes are idempotent. Results read the landed
tables back, so they do not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.events import int_field, is_object, payload, text_field
from ..functions.strings import norm_lower
from ..plans.product import TRACKING_PLAN, sessions_of
from ..session import job_folder
from ..sources.tables import read_table

PLAYS_SCHEMA = ("play_id long, user_id long, song_id long, played_at timestamp_ntz, received_at timestamp_ntz, "
                "platform string, source string, ms_played long")
EVENTS_SCHEMA = ("event_id long, user_id long, session_id string, event_name string, event_ts timestamp_ntz, "
                 "received_at timestamp_ntz, platform string, props string")
TEXT_FIELDS = ["page", "banner_id", "source", "badge", "query", "plan", "variant", "channel", "playlist_id"]
INT_FIELDS = ["banner_index", "card_index", "depth_pct", "dwell_ms", "song_id"]


def file_stream(spark: SparkSession, folder: str, name: str, schema: str, max_batches: int = 4) -> DataFrame:
    """Tables ``<name>*.parquet`` in ``folder`` as a stream of files, oldest first, with a declared schema.

    A table may be one file or a folder of part files. All files together make
    at most ``max_batches`` micro-batches.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    try:
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException:  # nothing has landed yet
        files = 0
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, -(-files // max_batches)))
            .parquet(path))


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, resuming from the checkpoint, and wait for the end."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``path`` (None when there are none)."""
    try:
        return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows; each partition's rows are gathered first, so it gets few files, more only if it is large."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


@contextmanager
def new_rows(spark: SparkSession, batch: DataFrame, key: str, paths: list[str], batch_id: int) -> Iterator[DataFrame]:
    """One row per key of the batch, without keys that earlier batches already landed.

    The rows are kept while the batch is handled, as several tables are written from them.
    """
    b = batch.dropDuplicates([key])
    landed = [prev.select(key) for p in paths if (prev := earlier(spark, p, batch_id)) is not None]
    if landed:
        b = b.join(reduce(DataFrame.unionAll, landed), key, "left_anti")
    b = b.persist()
    try:
        yield b
    finally:
        b.unpersist()


# ---------------------------------------------------------------- ingestion

def play_log_ingest(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Append arriving plays to a clean table partitioned by play date; quarantine bad rows with a reason."""
    base = job_folder(spark, "play_log_ingest", source or root)
    clean_p, bad_p = f"{base}/clean", f"{base}/quarantine"
    members = read_table(spark, root, "members").select("user_id")
    songs = read_table(spark, root, "songs").select("song_id", F.lit(True).alias("_known"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_rows(spark, batch, "play_id", [clean_p, bad_p], batch_id) as b:
            land(b.join(members.withColumn("_member", F.lit(True)), "user_id", "left"), batch_id)

    def land(b: DataFrame, batch_id: int) -> None:
        reason = (F.when(F.col("_member").isNull(), "unknown_user")
                  .when(F.col("played_at") > F.col("received_at") + F.expr("INTERVAL 1 DAY"), "device_clock_ahead"))
        b = b.withColumn("reason", reason)
        write_batch(b.filter(F.col("reason").isNotNull()).drop("_member"), bad_p, batch_id)
        ok = b.filter(F.col("reason").isNull()).join(songs, "song_id", "left")
        out = ok.select(
            "play_id", "user_id", "song_id", "played_at", "received_at", F.to_date("played_at").alias("play_date"),
            norm_lower("platform").alias("platform"), "source", "ms_played",
            F.when(F.col("ms_played").isNotNull(), F.col("ms_played") < 30000).alias("is_skip"),
            F.coalesce(F.col("_known"), F.lit(False)).alias("song_known"),
            F.expr("timestampdiff(SECOND, played_at, received_at)").cast("long").alias("lateness_seconds"))
        write_batch(out, clean_p, batch_id, ["play_date"])

    run_to_end(file_stream(spark, source or root, "plays", PLAYS_SCHEMA), f"{base}/_checkpoint", handle)
    cols = ["play_id", "user_id", "song_id", "played_at", "received_at", "play_date", "platform", "source",
            "ms_played", "is_skip", "song_known", "lateness_seconds"]
    return spark.read.parquet(clean_p).select(*cols)


def typed_events(df: DataFrame) -> DataFrame:
    v = payload(F.col("props"))
    return df.select("event_id", "user_id", "session_id", F.trim("event_name").alias("event_name"), "event_ts",
                     "received_at", F.to_date("event_ts").alias("event_date"), "platform",
                     *[text_field(v, f).alias(f) for f in TEXT_FIELDS if f not in ("source",)],
                     *[int_field(v, f).alias(f) for f in INT_FIELDS],
                     text_field(v, "source").alias("source"))


EVENT_COLS = ["event_id", "user_id", "session_id", "event_name", "event_ts", "received_at", "event_date", "platform",
              "page", "banner_id", "banner_index", "card_index", "badge", "song_id", "source", "depth_pct", "dwell_ms",
              "query", "plan", "variant", "channel", "playlist_id"]


def event_log_ingest(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Land arriving events as typed rows by event date; unparseable or unknown events go to quarantine."""
    base = job_folder(spark, "event_log_ingest", source or root)
    clean_p, bad_p = f"{base}/clean", f"{base}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_rows(spark, batch, "event_id", [clean_p, bad_p], batch_id) as b:
            land(b, batch_id)

    def land(b: DataFrame, batch_id: int) -> None:
        reason = (F.when(~is_object(payload(F.col("props"))), "unparseable_props")
                  .when(~F.trim("event_name").isin(*TRACKING_PLAN.keys()), "unknown_event"))
        b = b.withColumn("reason", reason)
        write_batch(b.filter(F.col("reason").isNotNull()), bad_p, batch_id)
        write_batch(typed_events(b.filter(F.col("reason").isNull())), clean_p, batch_id, ["event_date"])

    run_to_end(file_stream(spark, source or root, "app_events", EVENTS_SCHEMA), f"{base}/_checkpoint", handle)
    return spark.read.parquet(clean_p).select(*EVENT_COLS)


# ---------------------------------------------------------------- continuous merges and counts

def stream_play_dedupe_upsert(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Merge arriving plays into a table keyed by play_id: new ids are inserted, existing ones left as they are."""
    base = job_folder(spark, "stream_play_dedupe_upsert", source or root)
    target = f"{base}/plays"

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_rows(spark, batch, "play_id", [target], batch_id) as b:
            write_batch(b, target, batch_id)

    run_to_end(file_stream(spark, source or root, "plays", PLAYS_SCHEMA), f"{base}/_checkpoint", handle)
    return read_landed(spark, target, PLAYS_SCHEMA).select(
        "play_id", "user_id", "song_id", "played_at", "received_at", "platform", "source", "ms_played")


def _progress(spark, path, batch_id, batch: DataFrame) -> tuple:
    """Highest arrival time before this batch and after it, kept in a per-batch progress table."""
    prev = earlier(spark, path, batch_id)
    before = prev.agg(F.max("max_received")).first()[0] if prev is not None else None
    now = batch.agg(F.max("received_at")).first()[0]
    cur = max([x for x in (before, now) if x is not None], default=None)
    write_batch(spark.createDataFrame([(cur,)], "max_received timestamp_ntz"), path, batch_id)
    return before, cur


def stream_hourly_song_plays(spark: SparkSession, root: str, source: str | None = None,
                             allowed_hours: int = 24) -> DataFrame:
    """Plays and distinct listeners per song and clock hour of play time, counting arrivals up to a day after the hour.

    Counted rows are landed per batch; a window is appended to the table of
    windows once arrivals have passed its deadline (end of hour + allowance).
    The result counts all landed rows, so it also holds windows still open, and
    plays from files that came out of order after their window had closed.
    """
    base = job_folder(spark, "stream_hourly_song_plays", source or root)
    counted_p, late_p, prog_p, out_p = f"{base}/counted", f"{base}/late", f"{base}/progress", f"{base}/windows"
    deadline = F.date_trunc("hour", "played_at") + F.expr(f"INTERVAL {1 + allowed_hours} HOURS")

    def windows(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "song_id").agg(F.count(F.lit(1)).cast("long").alias("plays"),
                                                           F.count_distinct("user_id").cast("long").alias("listeners"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_rows(spark, batch, "play_id", [counted_p, late_p], batch_id) as b:
            b = b.withColumn("window_start", F.date_trunc("hour", "played_at")).withColumn("deadline", deadline)
            write_batch(b.filter(F.col("received_at") >= F.col("deadline")), late_p, batch_id)
            write_batch(b.filter(F.col("received_at") < F.col("deadline"))
                        .select("play_id", "window_start", "deadline", "song_id", "user_id"), counted_p, batch_id)
        before, cur = _progress(spark, prog_p, batch_id, batch)
        if cur is None:
            return
        rows = (spark.read.parquet(counted_p).filter(F.col("batch_id") <= batch_id)
                .filter(closing_between(F.col("deadline"), before, cur)))
        write_batch(windows(rows), out_p, batch_id)

    run_to_end(file_stream(spark, source or root, "plays", PLAYS_SCHEMA), f"{base}/_checkpoint", handle)
    counted = read_landed(spark, counted_p, "play_id long, window_start timestamp_ntz, deadline timestamp_ntz, song_id long, user_id long")
    late = read_landed(spark, late_p, PLAYS_SCHEMA)
    spark.createDataFrame([(late.count(),)], "dropped_late long").write.mode("overwrite").parquet(f"{base}/dropped_late")
    return windows(counted)


def closing_between(limit: Column, before, now) -> Column:
    """Whether a window's deadline was passed by the arrivals of one batch."""
    closing = limit <= F.lit(now).cast("timestamp_ntz")
    return closing if before is None else closing & (limit > F.lit(before).cast("timestamp_ntz"))


def stream_active_users_daily(spark: SparkSession, root: str, source: str | None = None,
                              allowed_hours: int = 48) -> DataFrame:
    """Distinct active users and events per day of event time, counting events up to two days after the day ends.

    A day is appended to the daily table once arrivals have passed its
    deadline. The result counts all landed events, so it also holds days still
    open, and events from files that came out of order after their day had closed.
    """
    base = job_folder(spark, "stream_active_users_daily", source or root)
    counted_p, days_p = f"{base}/counted", f"{base}/days"
    limit = F.date_add("day", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {allowed_hours} HOURS")

    def per_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(F.count_distinct("user_id").cast("long").alias("active_users"),
                                       F.count(F.lit(1)).cast("long").alias("events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with new_rows(spark, batch, "event_id", [counted_p, f"{base}/late"], batch_id) as b:
            b = b.filter(F.col("user_id").isNotNull()).withColumn("day", F.to_date("event_ts"))
            write_batch(b.filter(F.col("received_at") >= limit).select("event_id", "day"), f"{base}/late", batch_id)
            write_batch(b.filter(F.col("received_at") < limit).select("event_id", "day", "user_id"), counted_p, batch_id)
        before, now = _progress(spark, f"{base}/progress", batch_id, batch)
        if now is not None:
            landed = spark.read.parquet(counted_p).filter(F.col("batch_id") <= batch_id)
            write_batch(per_day(landed.filter(closing_between(limit, before, now))), days_p, batch_id)

    run_to_end(file_stream(spark, source or root, "app_events", EVENTS_SCHEMA), f"{base}/_checkpoint", handle)
    counted = read_landed(spark, counted_p, "event_id long, day date, user_id long")
    return per_day(counted)


def stream_session_engagement(spark: SparkSession, root: str, source: str | None = None,
                              max_delay_hours: int = 2) -> DataFrame:
    """Visits by a 30-minute gap over events that arrived within two hours of happening."""
    base = job_folder(spark, "stream_session_engagement", source or root)
    counted_p = f"{base}/counted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = F.col("received_at") > F.col("event_ts") + F.expr(f"INTERVAL {max_delay_hours} HOURS")
        with new_rows(spark, batch, "event_id", [counted_p, f"{base}/late"], batch_id) as b:
            b = b.filter(F.col("user_id").isNotNull())
            write_batch(b.filter(late).select("event_id"), f"{base}/late", batch_id)
            write_batch(b.filter(~late).withColumn("event_name", F.trim("event_name"))
                        .select("event_id", "user_id", "event_ts", "event_name", "props"), counted_p, batch_id)

    run_to_end(file_stream(spark, source or root, "app_events", EVENTS_SCHEMA), f"{base}/_checkpoint", handle)
    events = read_landed(spark, counted_p, "event_id long, user_id long, event_ts timestamp_ntz, event_name string, props string")
    return sessions_of(events)
