"""Supervised models with Spark ML: inquiry-type text classifier, yearly-plan
propensity and hourly demand regression, plus their evaluation tables.

Feature steps are fitted on training rows only, inside ML pipelines, and the
fitted pipeline is saved and reloaded so new rows are scored by the same
preprocessing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.evaluation import accuracy_macro_f1, classification_report, margin_review, rmsle, roc_curve, tune_cutoff
from ..operators.term_models import Method
from ..session import job_folder
from ..sources.layers import input_version, layer
from ..sources.sinks import side_table
from ..sources.tables import read_table
from .experiment import Experiment
from .text_models import FOLDS, MessageFeatures


def _once(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    return layer(spark, root, input_version(spark, root), f"models/{name}", build)


# ---------------------------------------------------------------- inquiry type classifier

# Word unigrams and bigrams by their counts, IDF-weighted or not.
CANDIDATES = {"logistic_tfidf": Method("rare", "logistic", 60, 0.01, scaled=True),
              "naive_bayes_counts": Method("plain", "naive_bayes")}


def macro_f1(scored: DataFrame) -> dict[tuple[str, int], float]:
    """Macro F1 by candidate and fold, from the confusion counts, a table of at most classes² rows for each."""
    counts: dict[tuple[str, int], list] = {}
    for r in scored.groupBy("name", "fold", "label", "predicted").count().collect():
        counts.setdefault((r["name"], r["fold"]), []).append((r["label"], r["predicted"], r["count"]))
    return {key: accuracy_macro_f1(own)[1] for key, own in counts.items()}


def inquiry_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test-split rows with label, predicted label and the class probability map (fitted once per application).

    The candidates are compared on the train folds, and the best is fitted to all train rows. Its
    weights and terms are saved, and the test rows are scored by what was saved.
    """
    def build():
        features = MessageFeatures(spark, root)
        scores = macro_f1(features.scored(features.fit("classifier", CANDIDATES, range(FOLDS), False), CANDIDATES, range(FOLDS)))
        cv_rows = []
        for name in CANDIDATES:
            own = [scores[name, k] for k in range(FOLDS)]
            mean = sum(own) / len(own)
            cv_rows.append((name, mean, (sum((s - mean) ** 2 for s in own) / len(own)) ** 0.5, *own))
        side_table(spark, "inquiry_type_classifier", root, "cv_scores", spark.createDataFrame(
            cv_rows, "candidate string, macro_f1_mean double, macro_f1_sd double, fold0 double, fold1 double, fold2 double"))
        best = max(cv_rows, key=lambda r: (r[1], r[0]))[0]
        method = {best: CANDIDATES[best]}
        side_table(spark, "inquiry_type_classifier", root, "terms", features.terms)
        saved = side_table(spark, "inquiry_type_classifier", root, "model", features.fit("classifier-best", method, [FOLDS], False))
        scored = features.scored(spark.read.parquet(saved), method, [FOLDS])
        top = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
        shares = F.transform(top, lambda e: e / F.aggregate(top, F.lit(0.0), lambda a, x: a + x))
        return scored.select("inquiry_id", "label", F.col("predicted").alias("prediction"),
                             F.map_from_arrays(F.array(*map(F.lit, features.labels)), shares).alias("probabilities"))
    return _once(spark, root, "inquiry_scores", build)


def inquiry_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Text classifier of inquiry type chosen by three-fold macro F1; one row per test inquiry."""
    s = inquiry_scores(spark, root)
    return s.select("inquiry_id", "label", "prediction",
                    F.coalesce(F.element_at("probabilities", F.lit("refund")), F.lit(0.0)).alias("prob_refund"))


def classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support, summary rows and confusion counts of the inquiry classifier."""
    return classification_report(inquiry_type_classifier(spark, root), "label", "prediction")


def refund_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve and tie-aware AUC of refund-against-rest probabilities."""
    s = inquiry_type_classifier(spark, root)
    return roc_curve(s, F.col("label") == "refund", "prob_refund")


def classifier_margin_review(spark: SparkSession, root: str) -> DataFrame:
    """Top-two margins and quality at 100 … 50 percent coverage; the 20 least confident errors are written aside."""
    out, errors = margin_review(inquiry_scores(spark, root), "inquiry_id", "label", "probabilities")
    side_table(spark, "classifier_margin_review", root, "least_confident_errors", errors)
    return out


# ---------------------------------------------------------------- yearly-plan propensity

def propensity_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per user of the experiment: whether they took the yearly plan, and what may tell."""
    u = _once(spark, root, "experiment_users", lambda: Experiment(spark, root).users)
    age = F.when(F.col("birth_year") >= 1920, F.lit(2026) - F.col("birth_year"))
    g = F.lower(F.trim("gender"))
    return u.select("user_id", "ab_group", F.when(g.isin("f", "female"), "F").when(g.isin("m", "male"), "M")
                    .otherwise("unknown").alias("gender_code"), F.coalesce(age, F.lit(-1)).cast("double").alias("age"),
                    age.isNull().cast("double").alias("age_missing"),
                    F.col("visits").cast("double"), F.col("monthly_clicks").cast("double"),
                    F.col("yearly_clicks").cast("double"),
                    (F.col("converted") & (F.col("plan") == "yearly")).alias("label"))


def propensity_features() -> list:
    """Steps that turn ``propensity_rows`` into a feature vector."""
    return [StringIndexer(inputCols=["ab_group", "gender_code"], outputCols=["arm_i", "gender_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["arm_i", "gender_i"], outputCols=["arm_v", "gender_v"]),
            VectorAssembler(inputCols=["arm_v", "gender_v", "age", "age_missing", "visits", "monthly_clicks",
                                       "yearly_clicks"], outputCol="features")]


def subscribe_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted logistic model of choosing the yearly plan, with a cut-off tuned for positive F1."""
    d = propensity_rows(spark, root)
    from pyspark.sql import Window
    w = Window.partitionBy("label").orderBy(F.md5(F.col("user_id").cast("string")), "user_id")
    d = d.withColumn("in_test", F.row_number().over(w) % 5 == 0)
    train = d.filter(~F.col("in_test"))
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    n = sum(counts.values())
    weight = F.when(F.col("label"), F.lit(n / (2.0 * max(counts.get(True, 0), 1)))) \
        .otherwise(F.lit(n / (2.0 * max(counts.get(False, 0), 1))))
    pipe = Pipeline(stages=[
        *propensity_features(),
        LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", maxIter=100, regParam=0.01)])
    prep = lambda x: x.withColumn("y", F.col("label").cast("double")).withColumn("w", weight)
    model = pipe.fit(prep(train))
    path = f"{job_folder(spark, 'subscribe_propensity', root)}/model"
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(prep(d)).withColumn("score", vector_to_array("probability")[1])
    cut, acc, f1 = tune_cutoff(scored.filter("in_test"), "label", "score")
    held = scored.filter("in_test")
    auc = roc_curve(held, F.col("label"), "score").select("auc").first()["auc"]
    side_table(spark, "subscribe_propensity", root, "cutoff",
               spark.createDataFrame([(float(cut), acc, f1, auc)], "cutoff double, accuracy double, f1 double, auc double"))
    return scored.select("user_id", "label", "score", (F.col("score") >= F.lit(cut)).alias("predicted"), "in_test")


# ---------------------------------------------------------------- hourly demand

def hourly_counts(plays: DataFrame, start: str = "2021-01-01", end: str = "2026-01-01") -> DataFrame:
    """Distinct plays per clock hour, every hour in [start, end), zero-filled."""
    p = plays.filter((F.col("played_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("played_at") < F.lit(end).cast("timestamp_ntz")))
    c = p.dropDuplicates(["play_id"]).groupBy(F.date_trunc("hour", "played_at").alias("hour_start")).agg(F.count(F.lit(1)).alias("actual"))
    spark = plays.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("timestamp_ntz"),
                                                       (F.lit(end).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR")),
                                                       F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(c, "hour_start", "left").select("hour_start", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))


def calendar_features(df: DataFrame, ts: str = "hour_start", origin_year: int = 2021) -> DataFrame:
    h, wd, m = F.hour(ts), F.weekday(ts), F.month(ts)
    season = F.when(m.isin(12, 1, 2), 0).when(m.isin(3, 4, 5), 1).when(m.isin(6, 7, 8), 2).otherwise(3)
    return df.select("*", h.cast("double").alias("hour"), wd.cast("double").alias("weekday"),
                     (wd >= 5).cast("double").alias("weekend"), m.cast("double").alias("month"),
                     season.cast("double").alias("season"), (F.year(ts) - origin_year).cast("double").alias("year_index"),
                     (h.between(7, 9) | h.between(17, 19)).cast("double").alias("rush"))


FEATURES = ["hour", "weekday", "weekend", "month", "season", "year_index", "rush"]


def hourly_demand_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predict hourly plays of 2025 from calendar features, model chosen on 2024 by RMSLE."""
    d = _once(spark, root, "hourly", lambda: calendar_features(hourly_counts(read_table(spark, root, "plays")))
              .withColumn("log_y", F.log1p("actual")))
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    oh = OneHotEncoder(inputCols=["hour", "weekday", "month"], outputCols=["hour_v", "weekday_v", "month_v"])
    lin_asm = VectorAssembler(inputCols=["hour_v", "weekday_v", "month_v", "weekend", "season", "year_index", "rush"],
                              outputCol="features")
    cands = {
        "log_linear": Pipeline(stages=[oh, lin_asm, LinearRegression(featuresCol="features", labelCol="log_y")]),
        "random_forest": Pipeline(stages=[asm, RandomForestRegressor(featuresCol="features", labelCol="log_y", numTrees=20,
                                                                     maxDepth=8, seed=7)]),
        "boosted_trees": Pipeline(stages=[asm, GBTRegressor(featuresCol="features", labelCol="log_y", maxIter=20, maxDepth=5, seed=7)]),
    }
    year = F.year("hour_start")
    fit_rows, valid_rows = d.filter(year <= 2023), d.filter(year == 2024)
    to_pred = lambda s: s.withColumn("prediction", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    results = []
    for name, pipe in cands.items():
        m = pipe.fit(fit_rows)
        results.append((name, rmsle(to_pred(m.transform(valid_rows)), "actual", "prediction")))
    mean = fit_rows.agg(F.avg("actual")).first()[0]
    baseline = rmsle(valid_rows.withColumn("prediction", F.lit(float(mean))), "actual", "prediction")
    best = min(results, key=lambda r: r[1])[0]
    model = cands[best].fit(d.filter(year <= 2024))
    path = f"{job_folder(spark, 'hourly_demand_regression', root)}/model"
    model.write().overwrite().save(path)
    scored = to_pred(PipelineModel.load(path).transform(d.filter(year == 2025)))
    test_rmsle = rmsle(scored, "actual", "prediction")
    side_table(spark, "hourly_demand_regression", root, "rmsle",
               spark.createDataFrame(results + [("train_mean_baseline", baseline), (f"chosen:{best}:2025", test_rmsle)],
                                     "candidate string, rmsle double"))
    return scored.select("hour_start", "actual", "prediction")
