import math
from orrery.plans import models as MD
from orrery.session import job_folder


def test_classifier_beats_majority(spark, sf):
    s = MD.inquiry_type_classifier(spark, sf)
    rows = s.collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r.label] = counts.get(r.label, 0) + 1
    assert acc > max(counts.values()) / len(rows)
    assert all(0 <= r.prob_refund <= 1 for r in rows)
    mr = MD.classifier_margin_review(spark, sf).collect()
    assert [r.coverage_pct for r in sorted(mr, key=lambda r: -r.coverage_pct)] == [100, 90, 80, 70, 60, 50]


def test_propensity_and_demand(spark, sf):
    p = MD.subscribe_propensity(spark, sf)
    assert p.filter("score < 0 or score > 1").count() == 0
    h = MD.hourly_demand_regression(spark, sf)
    assert h.count() == 8760 and h.filter("prediction < 0").count() == 0


def test_inquiry_model_is_saved_as_a_table_of_term_weights(spark, tiny):
    rows = MD.inquiry_type_classifier(spark, tiny)
    weights = spark.read.parquet(f"{job_folder(spark, 'inquiry_type_classifier', tiny)}/model")
    assert {"id", "w0", "w1"} <= set(weights.columns) and weights.count() == weights.select("id").distinct().count()
    assert rows.filter("prob_refund < 0 or prob_refund > 1").count() == 0
