"""Writing tables: whole-table replacement with read-back verification, CSV and JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder


class GrainError(AssertionError):
    """A table broke its declared grain or a business rule."""


def replace_table(df: DataFrame, path: str, key: Sequence[str] | None = None,
                  partition_by: Sequence[str] | None = None, check: bool = True) -> tuple[DataFrame, int, int]:
    """Overwrite ``path`` with ``df`` and read it back.

    Returns the read-back frame, its row count and its count of distinct keys,
    from one aggregate over the written files. Raises ``GrainError`` when the
    key repeats and ``check`` is set.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    back = df.sparkSession.read.parquet(path)
    if key:
        stats = back.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct(*[F.col(k) for k in key]).alias("keys"),
                         F.count_if(F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1
                                    else F.col(key[0]).isNull()).alias("null_keys")).first()
        rows = stats["rows"]
        # count_distinct skips tuples with a NULL part; those rows count as their own keys
        keys = stats["keys"] + stats["null_keys"]
        if check and keys != rows:
            raise GrainError(f"{path}: {rows} rows but {keys} distinct keys over {list(key)}")
    else:
        rows = back.count()
        keys = rows
    return back, rows, keys


def publish(spark: SparkSession, job: str, source: str, df: DataFrame, key: Sequence[str] | None = None,
            table: str | None = None, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a job's table under the work folder, verify its grain, return the written rows."""
    path = f"{job_folder(spark, job, source)}/{table or job}"
    back, _, _ = replace_table(df, path, key, partition_by)
    return back


def side_table(spark: SparkSession, job: str, source: str, name: str, df: DataFrame,
               partition_by: Sequence[str] | None = None) -> str:
    """Write an auxiliary output of a job (a report or a queue); returns its path."""
    path = f"{job_folder(spark, job, source)}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, stamp: str | None = None) -> None:
    """CSV export with a header; ``stamp`` names a column to partition the files by."""
    w = df.write.mode("overwrite").option("header", True)
    if stamp:
        w = w.partitionBy(stamp)
    w.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def stage_view(df: DataFrame, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Publish a typed projection as a temporary view."""
    out = df.select(*cols) if cols else df
    out.createOrReplaceTempView(name)
    return out
