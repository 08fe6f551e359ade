"""Corpus jobs over a folder of tables: each reads what it needs and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontamination, embedding_dedup, filter_audit, language_model, line_dedup, mixing, page_text,
               personal_data, quality, simhash, token_counts)


def _remainder(n: int):
    """Remainder of the CRC-32 of a document's id, by which folds are dealt."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every landed web page."""
    pages = read_table(spark, root, "pages")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = quality.score_quality(docs, labels.where(_remainder(4) != 2))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= quality.CUTOFF).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those with a fixed pattern."""
    def count(kind: int):
        # Spark would pass a second parameter of the lambda the span's place in the array.
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{personal_data.KINDS[kind]}")

    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *map(count, range(4)), F.sha2(personal_data.span_text("fixed"), 256).alias("base_sha256"),
                        personal_data.span_text(F.concat("fixed", "further")).alias("spans"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, with their place."""
    return decontamination.find_benchmark_passages(read_table(spark, root, "documents"),
                                                   read_table(spark, root, "benchmark"))


def document_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under models of the training texts; a seventh is held out."""
    docs = read_table(spark, root, "documents").withColumn("learn", _remainder(7) != 2)
    scored = language_model.score_texts(docs, "learn")
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their position in a mix of sources by the square root of their size."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document its number of lines, and the numbers of those that another place keeps."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    found = line_dedup.repeated_lines(docs)
    return (sizes.join(found, "doc", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
                    F.coalesce("near", F.lit(0)).cast("int").alias("n_near"), "repeated"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order they could be applied in, per source."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document and whether they exceed a model's window.

    ``tokenizer`` defaults to the byte-level pair encoding in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts.count_tokens(read_table(spark, root, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs`` the number of runs, the one that repeats most often, and digests of the results.

    Ties go to the earlier run, then to the shorter period; without a run its columns are null.
    """
    def more(best, run):
        # Lengths over periods are compared exactly, by their cross products.
        ahead = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(ahead, run).otherwise(best)

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more)
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
