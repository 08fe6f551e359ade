import os
import tempfile

import pyarrow.parquet as pq
import pytest

from orrery.sources.tables import read_table
from orrery.streaming import jobs as J


def split_arrivals(src_table: str, name: str, parts: int) -> str:
    """Copy a table into `parts` files cut in arrival order, as a landing folder would hold them."""
    t = pq.read_table(src_table)
    order = t.sort_by([("received_at", "ascending")])
    folder = tempfile.mkdtemp(prefix="landing-")
    step = -(-order.num_rows // parts)
    for i in range(parts):
        pq.write_table(order.slice(i * step, step), os.path.join(folder, f"{name}-{i:04d}.parquet"))
        os.utime(os.path.join(folder, f"{name}-{i:04d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_dedupe_upsert_independent_of_batches(spark, sf):
    one = rows(J.stream_play_dedupe_upsert(spark, sf))
    folder = split_arrivals(os.path.join(sf, "plays.parquet"), "plays", 4)
    many = rows(J.stream_play_dedupe_upsert(spark, sf, folder))
    again = rows(J.stream_play_dedupe_upsert(spark, sf, folder))
    assert one == many == again
    assert len({r[0] for r in one}) == len(one)


def test_table_stored_as_a_folder(spark, tiny, tmp_path):
    for name in ("plays", "app_events"):
        read_table(spark, tiny, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("members", "songs"):
        read_table(spark, tiny, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (J.stream_play_dedupe_upsert, J.stream_active_users_daily):
        one = job(spark, tiny)
        key = one.columns[0]
        for _ in range(2):  # the second run resumes and finds nothing new
            many = job(spark, str(tmp_path))
            assert rows(many.select(key)) == rows(one.select(key))


def test_hourly_counts_independent_of_batches(spark, sf):
    one = rows(J.stream_hourly_song_plays(spark, sf))
    folder = split_arrivals(os.path.join(sf, "plays.parquet"), "plays", 3)
    many = rows(J.stream_hourly_song_plays(spark, sf, folder))
    assert one == many


def test_daily_counts_independent_of_batches(spark, sf):
    folder = split_arrivals(os.path.join(sf, "app_events.parquet"), "app_events", 3)
    days = rows(J.stream_active_users_daily(spark, sf, folder))
    assert days == rows(J.stream_active_users_daily(spark, sf)) and len({r[0] for r in days}) == len(days)
    closed = spark.read.parquet(f"{J.job_folder(spark, 'stream_active_users_daily', folder)}/days")
    assert closed.select("batch_id").distinct().count() == 3 and closed.groupBy("day").count().where("count > 1").count() == 0


def test_ingests_and_daily(spark, sf):
    p = J.play_log_ingest(spark, sf)
    assert p.select("play_id").distinct().count() == p.count()
    e = J.event_log_ingest(spark, sf)
    assert e.select("event_id").distinct().count() == e.count()
    d = J.stream_active_users_daily(spark, sf)
    assert d.filter("active_users > events").count() == 0
    s = J.stream_session_engagement(spark, sf)
    assert s.filter("duration_seconds < 0").count() == 0


def test_plays_without_a_song_are_counted_once(spark, tmp_path):
    """Two plays of one hour without a song, and one that closes the hour's window; made up for the test."""
    spark.sql("""SELECT id play_id, id user_id, IF(id < 2, NULL, 7L) song_id, 'web' platform, '' source, 1L ms_played,
                        TIMESTAMP_NTZ'2025-03-01 10:20:00' + make_dt_interval(9 * int(id div 2)) played_at,
                        TIMESTAMP_NTZ'2025-03-01 10:30:00' + make_dt_interval(9 * int(id div 2)) received_at
                 FROM range(3)""").write.parquet(f"{tmp_path}/plays.parquet")
    found = J.stream_hourly_song_plays(spark, str(tmp_path)).select("song_id", "plays", "listeners")
    assert rows(found) == [(7, 1, 1), (None, 2, 2)]
