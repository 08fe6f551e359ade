import math

import pytest
from pyspark.sql import functions as F

from orrery.functions import stats as S
from orrery.plans import experiment as X
from orrery.sources.tables import read_tables
from tests.oracle import assert_same

CASES = [
    (X.experiment_user_table, X.EXPERIMENT_USER_TABLE_SQL),
    (X.experiment_metrics, X.EXPERIMENT_METRICS_SQL),
    (X.cancellation_rates, X.CANCELLATION_RATES_SQL),
    (X.subscription_state_upsert, X.SUBSCRIPTION_STATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_upsert_is_idempotent(spark, sf):
    a = sorted(X.subscription_state_upsert(spark, sf).collect())
    b = sorted(X.subscription_state_upsert(spark, sf).collect())
    assert a == b


def test_merge_is_the_same_in_any_order(spark, sf, tmp_path):
    members, payments, subscriptions = read_tables(spark, sf, "members", "payments", "subscriptions")
    early = payments.where("paid_at < '2026-01-22'"), subscriptions.where("user_id % 2 = 0")
    late = payments.where("paid_at >= '2026-01-20'"), subscriptions
    active = payments.limit(0), subscriptions.withColumn("unsubscribed_on", F.lit(None).cast("date"))
    results = []
    for name, order in (("a", (early, late, active)), ("b", (active, late, early, late))):
        for batch in order:
            state = X.merge_subscriptions(spark, f"{tmp_path}/{name}", members, *batch)
        results.append(sorted(state.collect(), key=str))
    whole = X.subscription_state(members, payments, subscriptions).where("status != 'payment_only'")
    assert results[0] == results[1]
    assert len(results[0]) >= whole.count() == whole.select("user_id").distinct().count()


def test_window_filter_reaches_the_scan(spark, sf):
    events = X.window_events(read_tables(spark, sf, "app_events")[0])
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_ts" in plan


def test_tail_functions_textbook_values():
    # two-sided p of t = 2.0 with 10 df is 0.0734; z = 1.96 gives 0.05
    assert math.isclose(S.t_two_sided(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(S.normal_two_sided(1.959964), 0.05, rel_tol=1e-5)
    # chi-square 12 df: upper tail at 21.026 is 0.05; F(1, 10) at 4.9646 is 0.05
    assert math.isclose(S.chi2_upper(21.02607, 12), 0.05, rel_tol=1e-5)
    assert math.isclose(S.f_upper(4.964603, 1, 10), 0.05, rel_tol=1e-5)


def test_scorecard_rows(spark, sf):
    rows = {r.metric: r for r in X.experiment_scorecard(spark, sf).collect()}
    assert len(rows) == 10
    assert rows["arpu"].test == "welch_t" and rows["arpu"].levene_p is not None
    assert rows["conversion"].levene_p is None
    for r in rows.values():
        assert r.p_value is None or 0 <= r.p_value <= 1


def test_daily_trend_grid(spark, sf):
    df = X.experiment_daily_trend(spark, sf)
    assert df.count() == 28
    assert df.groupBy("ab_group", "week").count().filter("count != 7").count() == 0
