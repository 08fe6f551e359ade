"""A text corpus from raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, root) and works on all documents that the one
before it kept. ``run`` writes each stage's result and reads it back before the
next one starts, so a lost executor repeats one stage at most.

Null texts count as empty. Each row is judged by its own text, whether its id is missing or
repeated. Of rows loaded twice one stays. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import decontamination, line_dedup, mixing, quality, simhash
from orrery.llm.tables import stored
from orrery.sources.tables import read_table


def _key() -> Column:
    """Names a row by its id and text: rows alike in both share their fate."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key isn't among the ``doc_id``s of ``dropped``."""
    rows = docs.select(_key().alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(dropped.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents whose quality score lies under the cut-off learnt from ``labels``."""
    labels = (read_table(spark, root, "labels").select("doc_id", "quality")
              .join(docs.select("doc_id", _key().alias("key")), "doc_id").select(F.col("key").alias("doc_id"), "quality"))
    scored = quality.score_quality(docs.select(_key().alias("doc_id"), "text"), labels.distinct())
    return _without(docs, scored.where(F.col("score") < quality.CUTOFF))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each line in one place; documents that had text and have none left go."""
    left = line_dedup.drop_repeated_lines(docs.withColumn("_had", F.length(F.trim("text")) > 0))
    left = left.where(~F.coalesce("_had", F.lit(False)) | (F.length(F.trim("text")) > 0)).drop("_had")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group whose fingerprints are linked, the one with the smallest id.

    Of rows that share this id the one with the smallest hash of its text stays; rows without an id come last.
    """
    # Stored, as row numbers may differ each time they are worked out.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "document-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    kept = (simhash.near_duplicates(rows, "_row").join(rows.select("_row", order.alias("_order")), "_row")
            .groupBy("component_id").agg(F.min("_order")["_row"].alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    rows = docs.select(_key().alias("doc_id"), "text")
    return _without(docs, decontamination.find_benchmark_passages(rows, read_table(spark, root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the position of each document in a mix of sources by the square root of their size."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
