import math

import pytest
from pyspark.sql import functions as F

from orrery.operators import ranking
from orrery.operators.clean import one_per_key
from orrery.operators.quality import profile
from orrery.plans import profiling as Q
from orrery.plans import statistics as S
from tests.oracle import assert_same, duck

CASES = [
    (Q.numeric_describe, Q.NUMERIC_DESCRIBE_SQL),
    (Q.member_contact_cleaning, Q.MEMBER_CONTACT_CLEANING_SQL),
    (Q.stratified_play_sample, Q.STRATIFIED_PLAY_SAMPLE_SQL),
    (Q.play_length_histogram, Q.PLAY_LENGTH_HISTOGRAM_SQL),
    (S.weekend_effect, S.WEEKEND_EFFECT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_pearson_statistic(spark, sf):
    got = S.duration_vs_plays_pearson(spark, sf).first()
    _, rows = duck(sf, S.DURATION_VS_PLAYS_SQL)
    n, r = rows[0]
    assert got.n == n and math.isclose(got.r, r, rel_tol=1e-9)
    assert 0 <= got.p_value <= 1


def test_profile_counts(spark, sf):
    rows = {r.column_name: r for r in Q.column_profile(spark, sf).collect()}
    _, exp = duck(sf, "select count(*), count(*) - count(song_id), count(distinct song_id) from plays")
    assert rows["song_id"].rows == exp[0][0] and rows["song_id"].nulls == exp[0][1]
    assert rows["song_id"].distinct == exp[0][2]
    assert [r.position for r in sorted(rows.values(), key=lambda r: r.position)] == list(range(1, len(rows) + 1))


def test_song_reach_exact_for_small_groups(spark, sf):
    got = {(r.song_id, r.month_start): r.listeners for r in Q.approx_song_reach(spark, sf).collect()}
    _, exp = duck(sf, """select song_id, date_trunc('month', played_at)::date, count(distinct user_id)
                         from plays where song_id is not null group by 1, 2""")
    for s, m, c in exp:
        if c < 100:
            assert got[(s, m)] == c
        else:
            assert abs(got[(s, m)] - c) <= 0.05 * c


def test_mann_whitney_small_example(spark):
    # hand-checked: x = [1, 2, 3], y = [4, 5] gives U = 0 and rank-biserial -1
    df = spark.createDataFrame([(1.0, True), (2.0, True), (3.0, True), (4.0, False), (5.0, False)], "v double, g boolean")
    r = S.mann_whitney(df, "v", "g").first()
    assert r.u == 0 and r.rank_biserial == -1 and r.n1 == 3 and r.n2 == 2


def test_spearman_perfect_monotone(spark):
    df = spark.createDataFrame([(float(i), float(i * i), float(-i)) for i in range(1, 30)], "a double, b double, c double")
    rows = {(r.a, r.b): r.rho for r in S.spearman_pairs(df, ["a", "b", "c"]).collect()}
    assert math.isclose(rows[("a", "b")], 1.0) and math.isclose(rows[("a", "c")], -1.0)


def test_spearman_matches_pandas_ranks(spark, sf):
    m = S.listener_measures(spark.read.parquet(f"{sf}/plays.parquet"), spark.read.parquet(f"{sf}/members.parquet"))
    pdf = m.toPandas()
    got = {(r.a, r.b): (r.n, r.rho) for r in S.spearman_pairs(m, S.MEASURES, key="user_id").collect()}
    for (a, b), (n, rho) in got.items():
        sub = pdf[[a, b]].dropna().astype(float)
        exp = sub[a].rank().corr(sub[b].rank())
        assert n == len(sub)
        assert (rho is None and (exp != exp)) or math.isclose(rho, exp, rel_tol=1e-9, abs_tol=1e-12)


def test_sensitivity_and_exposure(spark):
    rows = [(i, float(i), float(i * i) if i % 2 else float(-i), i % 3 == 0) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "id long, x double, y double, keep boolean")
    out = S.correlation_sensitivity(df, ["x", "y"], "keep", key="id").first()
    assert out.n_all == 30 and out.n_subset == 10
    e = spark.createDataFrame([("a", 10, 5, 1), ("a", 10, 5, 1), ("b", 3, 1, 3), ("c", 1, 0, 0)],
                              "k string, out long, shows long, days long")
    r = {x.k: x for x in S.exposure_efficiency(e, "k", "out", ["shows", "days"]).collect()}
    assert set(r) == {"a", "b"} and r["a"].out_per_shows == 2.0 and r["b"].out_per_days == 1.0


def test_any_row_of_each_key_with_few_rows_to_a_task(spark):
    df = spark.range(2000).selectExpr("id % 1000 AS k", "'x' AS v")
    found = one_per_key(df, "k", most=100)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 1000 and len(tasks) > 10


def test_distinct_values_are_found_column_by_column(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (3, " ")], "n int, s string")
    found = profile(df)
    assert {r.column_name: (r.distinct, r.nulls, r.blanks) for r in found.collect()} == {"n": (3, 0, 0), "s": (2, 1, 1)}
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_quantiles_set_the_wanted_ranges_aside(spark, monkeypatch):
    frame = type(spark.range(1))
    kept, persist = [], frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    df = spark.range(30_001).selectExpr("CAST(id AS DOUBLE) AS v")
    assert ranking.exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0]) == [0.0, 7500.0, 15000.0, 30000.0]
    # All values once, then only the few ranges that hold a quantile.
    assert len(kept) == 2


def test_spearman_counts_rows_with_one_key_once(spark):
    rows = [(i, float(i), float(i * 7 % 11)) for i in range(11)]
    found = [S.spearman_pairs(spark.createDataFrame(r, "k long, a double, b double"), ["a", "b"], key="k").first()
             for r in (rows, rows + [rows[3]] * 9)]
    assert found[0].n == found[1].n == 11 and math.isclose(found[0].rho, found[1].rho)


def test_play_lengths_are_counted_before_their_statistics(spark, tmp_path):
    # Plays made up for the test, one of them landed twice.
    rows = [(i, " IOS" if i % 2 else "ios", 1000 * i) for i in range(1, 41)] + [(40, "ios", 40000), (41, None, None)]
    spark.createDataFrame(rows, "play_id long, platform string, ms_played long").write.parquet(f"{tmp_path}/plays.parquet")
    found = Q.play_length_histogram(spark, str(tmp_path))
    assert not any("plays.parquet" in path for path in found.inputFiles())
    assert sorted((r["platform"], r["bin"], r["plays"], r["q1"], r["median"], r["whisker_high"]) for r in found.collect()) == [
        ("ios", 0, 29, 10750.0, 20500.0, 40000), ("ios", 1, 11, 10750.0, 20500.0, 40000)]
