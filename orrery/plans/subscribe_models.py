"""Ways to handle few positives when predicting yearly subscription, compared on the same split."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.evaluation import roc_curve, top_features, tune_cutoff
from ..operators.ranking import consecutive_ids, position_desc
from ..operators.resampling import synthetic_rows
from ..session import job_folder
from ..sources.layers import input_version, layer
from ..sources.sinks import side_table
from .models import propensity_features, propensity_rows


def estimators() -> dict[str, object]:
    """Unfitted classifiers in order of preference at equal quality."""
    common = {"featuresCol": "scaled", "labelCol": "y"}
    return {"logistic": LogisticRegression(maxIter=100, regParam=0.01, **common),
            "logistic_weighted": LogisticRegression(maxIter=100, regParam=0.01, weightCol="w", **common),
            "logistic_smote": LogisticRegression(maxIter=100, regParam=0.01, **common),
            "forest_weighted": RandomForestClassifier(numTrees=60, maxDepth=6, weightCol="w", seed=7, **common),
            "boosted_weighted": GBTClassifier(maxIter=20, maxDepth=3, weightCol="w", seed=7, **common)}


def split_rows(rows: DataFrame) -> DataFrame:
    """Add ``part``: of each label's rows, in a fixed random order, every fifth tests and every fifth validates."""
    drawn = rows.withColumn("_draw", F.pmod(F.xxhash64("user_id", F.lit(5)), F.lit(4096)))
    placed = position_desc(drawn, ["label"], "_draw", "user_id", "_place")
    return placed.withColumn("part", F.when(F.col("_place") % 5 == 0, "test").when(F.col("_place") % 5 == 1, "validation")
                             .otherwise("train")).drop("_draw", "_place")


def dealt(rows: DataFrame, n: int, most: int = 20_000) -> DataFrame:
    """``n`` rows in files of about ``most``: a fit takes long on few bytes, by which Spark would make larger tasks."""
    return rows.repartition(n // most + 1) if n > most else rows


def importances(model, names: list[str]) -> list[tuple]:
    """(rank, feature, importance) of a fitted classifier: shares of trees' gains, or sizes of scaled features' weights."""
    trees = hasattr(model, "featureImportances")
    weights = model.featureImportances.toArray() if trees else np.abs(model.coefficients.toArray())
    return [(rank, names[j], w) for _, rank, j, w in top_features(weights, len(names))]


def held_out_measures(scored: DataFrame, cutoff: float) -> tuple:
    """Accuracy, precision, recall and F1 at a cut-off (0 when undefined), and the tie-aware AUC."""
    hit, y = F.col("score") >= cutoff, F.col("label")
    r = scored.agg(F.count_if(hit & y).alias("tp"), F.count_if(hit & ~y).alias("fp"), F.count_if(~hit & y).alias("fn"),
                   F.count(F.lit(1)).alias("n")).first()
    share = lambda a, b: float(a / b) if b else 0.0
    auc = roc_curve(scored, y, "score").select("auc").first()["auc"]
    return (share(r["n"] - r["fp"] - r["fn"], r["n"]), share(r["tp"], r["tp"] + r["fp"]),
            share(r["tp"], r["tp"] + r["fn"]), share(2 * r["tp"], 2 * r["tp"] + r["fp"] + r["fn"]), auc)


def subscribe_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Five classifiers of yearly subscription with weights or synthetic minority rows, and the one to use.

    The cut-off is tuned on validation rows, all other measures come from test rows. The chosen
    model is saved with its preprocessing, its feature importances are written beside it.
    """
    version = input_version(spark, root)
    once = lambda name, build: layer(spark, root, version, f"subscribe-models/{name}", build)
    users = propensity_rows(spark, root)
    rows = once("rows", lambda: dealt(split_rows(users).withColumn("y", F.col("label").cast("double")), users.count()))
    train = rows.where("part = 'train'")
    steps = Pipeline(stages=[*propensity_features(), StandardScaler(inputCol="features", outputCol="scaled")]).fit(train)

    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    n, few = sum(sizes.values()), sizes.get(True, 0) <= sizes.get(False, 0)
    share = {label: n / (2 * max(sizes.get(label, 0), 1)) for label in (True, False)}
    weight = F.when(F.col("label"), share[True]).otherwise(share[False])
    ready = steps.transform(train).withColumn("w", weight)
    minority = once("minority", lambda: ready.where(F.col("label") == few).select(
        vector_to_array("scaled").alias("x"), F.monotonically_increasing_id().alias("mark")))
    wanted = abs(sizes.get(True, 0) - sizes.get(False, 0))
    added = once("synthetic", lambda: dealt(synthetic_rows(consecutive_ids(minority, "mark", "id"), wanted), wanted))
    balanced = ready.select("scaled", "y").unionByName(
        added.select(array_to_vector("x").alias("scaled"), F.lit(float(few)).alias("y")))

    models, results = {}, []
    for name, estimator in estimators().items():
        model = models[name] = estimator.fit(balanced if name.endswith("smote") else ready)
        scored = once(f"scores-{name}", lambda: model.transform(steps.transform(rows.where("part != 'train'"))).select(
            "user_id", "part", "label", vector_to_array("probability")[1].alias("score")))
        cutoff, _, f1 = tune_cutoff(scored.where("part = 'validation'"), "label", "score", or_best=True)
        results.append((name, float(cutoff), float(f1), *held_out_measures(scored.where("part = 'test'"), cutoff)))
    chosen = max(results, key=lambda r: r[2])[0]

    PipelineModel([*steps.stages, models[chosen]]).write().overwrite().save(
        f"{job_folder(spark, 'subscribe_model_comparison', root)}/model")
    attributes = steps.transform(train).schema["features"].metadata["ml_attr"]["attrs"]
    names = [a["name"] for a in sorted((a for kind in attributes.values() for a in kind), key=lambda a: a["idx"])]
    side_table(spark, "subscribe_model_comparison", root, "feature_importances", spark.createDataFrame(
        importances(models[chosen], names), "rank int, feature string, importance double"))
    return spark.createDataFrame(
        [(*r, r[0] == chosen) for r in results],
        "candidate string, cutoff double, validation_f1 double, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, is_chosen boolean")
