"""Helpers shared by the corpus operators: stored intermediate tables and sorted runs of rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package, work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared work folder and read it back.

    The result starts from files, so losing an executor never recomputes what came before.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split rows that arrive sorted by ``keys`` into one table per key, across batch borders."""
    import numpy as np

    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        codes = np.stack([table[k].to_numpy() for k in keys], axis=1)
        starts = np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1
        edges = [0, *starts.tolist(), table.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            key = tuple(codes[a])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)
