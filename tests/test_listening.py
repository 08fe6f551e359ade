import pytest

from orrery.plans import listening as L
from tests.oracle import assert_same

CASES = [
    (L.catalog_releases, L.CATALOG_RELEASES_SQL),
    (L.year_top_songs, L.YEAR_TOP_SONGS_SQL),
    (L.year_top_artists, L.YEAR_TOP_ARTISTS_SQL),
    (L.user_recent_plays, L.USER_RECENT_PLAYS_SQL),
    (L.user_monthly_volume, L.USER_MONTHLY_VOLUME_SQL),
    (L.new_artist_discoveries, L.NEW_ARTIST_DISCOVERIES_SQL),
    (L.artist_fan_percentile, L.ARTIST_FAN_PERCENTILE_SQL),
    (L.favourite_vs_listeners, L.FAVOURITE_VS_LISTENERS_SQL),
    (L.listening_time_mix, L.LISTENING_TIME_MIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_user_top_songs_shape(spark, sf):
    df = L.user_top_songs(spark, sf)
    bad = df.groupBy("user_id", "level").count().filter("count > 20").count()
    assert bad == 0
    assert df.filter("n < 1 or n > 20").count() == 0
