"""Synthetic rows and their neighbours against brute force, and the comparison of classifiers built on them."""

import numpy as np
from pyspark.ml import PipelineModel

from orrery.operators.resampling import near_blocks, nearest_neighbours, synthetic_rows
from orrery.plans import subscribe_models
from orrery.session import job_folder


def rows_of(spark, x):
    return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, x array<double>")


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(97, 3))
    x[40] = x[11]
    found = {r["id"]: [n["other"] for n in r["near"]] for r in nearest_neighbours(rows_of(spark, x), 5, 20).collect()}
    for i in range(len(x)):
        far = ((x - x[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        assert found[i] == np.argsort(far, kind="stable")[:5].tolist()


def test_new_rows_lie_between_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(12, 2))
    made = np.array([r["x"] for r in synthetic_rows(rows_of(spark, x), 100).collect()])
    assert made.shape == (100, 2)
    near = np.argsort(((x[:, None] - x[None]) ** 2).sum(axis=2), axis=1)[:, 1:6]

    def between(p):
        for i in range(len(x)):
            for j in near[i]:
                d = x[j] - x[i]
                t = np.clip((p - x[i]) @ d / (d @ d), 0, 1)
                if np.allclose(x[i] + t * d, p, atol=1e-9):
                    return True
        return False

    assert all(between(p) for p in made)
    assert synthetic_rows(rows_of(spark, x[:1]), 3).count() == 3
    assert synthetic_rows(rows_of(spark, x[:0]), 3).count() == 0


def test_comparison_chooses_on_validation(spark, sf):
    rows = subscribe_models.subscribe_model_comparison(spark, sf).collect()
    assert [r["candidate"] for r in rows] == list(subscribe_models.estimators())
    chosen = [r for r in rows if r["is_chosen"]]
    assert len(chosen) == 1 and chosen[0]["validation_f1"] == max(r["validation_f1"] for r in rows)
    assert all(0.05 <= r["cutoff"] <= 0.95 and 0 <= r["roc_auc"] <= 1 for r in rows)
    base = job_folder(spark, "subscribe_model_comparison", sf)
    assert PipelineModel.load(f"{base}/model").stages[-1].numFeatures > 5
    assert spark.read.parquet(f"{base}/feature_importances").count() > 0


def test_neighbours_are_found_across_cells_and_among_copies(spark):
    x = np.random.default_rng(5).integers(0, 9, size=(1500, 3)).astype(float)
    x[:400] = x[0]
    found = {r["id"]: [n["other"] for n in r["near"]] for r in nearest_neighbours(rows_of(spark, x), 4, 30).collect()}
    for i in range(0, len(x), 7):
        far = ((x - x[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        assert found[i] == np.argsort(far, kind="stable")[:4].tolist()


def test_distant_rows_are_not_compared(spark):
    x = np.random.default_rng(6).uniform(size=(6000, 2))
    compared = near_blocks(rows_of(spark, x), 5, 100).selectExpr("sum(size(seekers) * size(rows))").first()[0]
    assert compared < len(x) ** 2 / 10
