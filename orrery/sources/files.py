"""Reading exported files: header CSV, CSV in an unknown legacy encoding, sheet exports, catalogue listing."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from ..session import ship_package

# Encodings tried in order for exported CSV files.
ENCODINGS = ("utf-8", "cp949")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Header CSV with quoted commas; a UTF-8 byte-order mark is dropped from the first column name."""
    r = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    r = r.schema(schema) if schema else r.option("inferSchema", False)
    df = r.csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip("﻿")) if first.startswith("﻿") else df


def file_encodings(spark: SparkSession, path: str, encodings: Sequence[str] = ENCODINGS) -> DataFrame:
    """(file, encoding, header): for each file the first encoding that decodes all of it, null if none does.

    Lines are checked where they are read, so no file has to fit into a task. That is
    right for encodings in which a line feed is never part of another character, as it is in UTF-8
    and the East Asian code pages. ``header`` is the first line as bytes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))

    @F.pandas_udf(ArrayType(BooleanType()))
    def decodes(lines: pd.Series) -> pd.Series:
        def one(line: bytes, encoding: str) -> bool:
            try:
                bytes(line).decode(encoding)
            except UnicodeDecodeError:
                return False
            return True

        return lines.map(lambda line: [one(line, e) for e in encodings])

    found = lines.select("file", "line", "place", decodes("line").alias("ok")).groupBy("file").agg(
        *[F.bool_and(F.col("ok")[i]).alias(f"ok{i}") for i in range(len(encodings))],
        F.min_by("line", "place").alias("header"))
    first = F.coalesce(*[F.when(F.col(f"ok{i}"), F.lit(e)) for i, e in enumerate(encodings)])
    return found.select("file", first.alias("encoding"), "header")


@F.pandas_udf(StringType())
def _decoded(text: pd.Series, encoding: pd.Series) -> pd.Series:
    """Texts whose bytes were read as Latin-1, in their own encoding."""
    return pd.Series([None if t is None else t.encode("latin-1").decode(e) for t, e in zip(text, encoding)], dtype=object)


def read_csv_any_encoding(spark: SparkSession, path: str, schema: str,
                          encodings: Sequence[str] = ENCODINGS) -> tuple[DataFrame, DataFrame]:
    """Rows of CSV files whose encodings and column orders differ, and the files that no encoding decodes.

    Each file is read in the first of ``encodings`` that decodes all of it, named in ``source_encoding``.
    Columns are found by their name in the header, with or without a byte-order mark, and cast to ``schema``; columns
    that a file lacks are null. Quotes, commas, line breaks and outer spaces inside quoted texts stay; empty text is null.
    """
    ship_package(spark)
    known = file_encodings(spark, path, encodings)
    kind = StructType.fromDDL(schema)
    groups: dict[tuple[str, bytes], list[str]] = {}
    for r in known.where("encoding is not null").collect():
        groups.setdefault((r["encoding"], bytes(r["header"])), []).append(r["file"])
    rows = spark.createDataFrame([], StructType([*kind.fields, StructField("source_encoding", StringType())]))
    for (encoding, header), files in groups.items():
        # Other encodings are parsed byte by byte, which Latin-1 stands for, and each text is decoded afterwards.
        plain = encoding in ("utf-8", "us-ascii")
        part = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("encoding", "UTF-8" if plain else "ISO-8859-1")
                .option("lineSep", "\r\n" if header.endswith(b"\r") else "\n").csv(files))
        names = {c if plain else c.encode("latin-1").decode(encoding): c for c in part.columns}
        names = {name.lstrip("\ufeff"): c for name, c in names.items()}

        def cell(field: StructField) -> Column:
            if field.name not in names:
                return F.lit(None)
            text = F.nullif(F.col(f"`{names[field.name]}`"), F.lit(""))
            return text if plain else _decoded(text, F.lit(encoding))

        rows = rows.unionByName(part.select(*[cell(f).cast(f.dataType).alias(f.name) for f in kind.fields],
                                            F.lit(encoding).alias("source_encoding")))
    return rows, known.where("encoding is null").select("file")


def read_sheet_export(spark: SparkSession, path: str, names: Sequence[str], sheet: str | None = None,
                      snapshot_date: str | None = None) -> DataFrame:
    """An exported sheet: the first ``len(names)`` columns renamed by position, tagged with file, sheet and date."""
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    cols = df.columns[:len(names)]
    out = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)],
                    F.col("_metadata.file_name").alias("source_file"))
    if sheet is not None:
        out = out.withColumn("sheet", F.lit(sheet))
    if snapshot_date is not None:
        out = out.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    return out


def describe_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Tables with their columns, types and row counts (one count job per table)."""
    rows = []
    for name, df in tables.items():
        n = df.count()
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, n, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(rows, "table_name string, row_count long, position int, column_name string, "
                                       "data_type string, nullable boolean")
