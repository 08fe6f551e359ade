"""Layers: tables that several queries of one application share.

A layer is written once under the work folder and read back. Its name holds a
fingerprint of the input files, so replaced or appended input gives new layers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder

T = TypeVar("T")
_KEPT: dict[tuple, object] = {}


def input_version(spark: SparkSession, root: str) -> str:
    """Fingerprint of the Parquet files under a folder: their paths, sizes and times.

    Spark lists the files; their content isn't read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{abs(int(row[1] or 0)):x}"


def kept(spark: SparkSession, root: str, version: str, name: str, build: Callable[[], T]) -> T:
    """A value that is worked out once per application and version of the input."""
    key = (spark.sparkContext.applicationId, root, version, name)
    if key not in _KEPT:
        _KEPT[key] = build()
    return _KEPT[key]


def layer(spark: SparkSession, root: str, version: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table that is written once per application and version of the input."""
    def write() -> DataFrame:
        path = f"{job_folder(spark, 'layers', root)}/{spark.sparkContext.applicationId}/{version}/{name}"
        build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return kept(spark, root, version, f"layer:{name}", write)
