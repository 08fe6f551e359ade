"""Reports that can be stated in SQL, against that SQL."""

import pytest

from orrery.plans import experiment, listening, series, statistics
from tests.oracle import assert_same

CASES = [
    (series.monthly_trend_report, series.MONTHLY_TREND_REPORT_SQL),
    (listening.member_year_review, listening.MEMBER_YEAR_REVIEW_SQL),
    (statistics.song_exposure_efficiency, statistics.SONG_EXPOSURE_EFFICIENCY_SQL),
    (experiment.cancellation_risk_stack, experiment.CANCELLATION_RISK_STACK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)
