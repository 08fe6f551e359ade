"""Profiling and data-quality checks. Each check returns its violating rows."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _violation(df: DataFrame, name: str, key, detail) -> DataFrame:
    return df.select(F.lit(name).alias("test_name"), key.cast("string").alias("key_value"),
                     detail.cast("string").alias("detail"))


def not_null_unique(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """not_null rows (key NULL) and unique rows (one per repeated key with its row count)."""
    label = ".".join([table, "+".join(key)])
    any_null = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    nulls = _violation(df.filter(any_null), f"not_null:{label}", F.lit(None), F.lit("null key"))
    dups = (df.filter(~any_null).groupBy(*key).count().filter(F.col("count") > 1)
            .select(F.lit(f"unique:{label}").alias("test_name"), _key_text(key).alias("key_value"),
                    F.col("count").cast("string").alias("detail")))
    return nulls.unionByName(dups)


def accepted_values(df: DataFrame, key: str, col: str, values: Sequence[str], table: str) -> DataFrame:
    bad = df.filter(F.col(col).isNull() | ~F.col(col).isin(*values))
    return _violation(bad, f"accepted_values:{table}.{col}", F.col(key), F.coalesce(F.col(col), F.lit("null")))


def out_of_range(df: DataFrame, key: str, col: str, lo: float, hi: float, table: str) -> DataFrame:
    bad = df.filter((F.col(col) < lo) | (F.col(col) > hi))
    return _violation(bad, f"range:{table}.{col}", F.col(key), F.col(col))


def profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, rows, nulls, blanks, zeros, exact distinct and null share.

    One wide aggregate computes the counts in a single pass. Distinct values are found column by
    column: together, each task would hold the values of all columns.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.count_if(c == 0).alias(f"z{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"z{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"),
                     F.col(f"z{i}").alias("zeros"))
            for i, f in enumerate(fields)]
    distinct = [df.select(F.col(f"`{f.name}`").alias("v")).distinct()
                .agg(F.lit(i + 1).alias("position"), F.count("v").alias("distinct")) for i, f in enumerate(fields)]
    long = wide.select("__rows", F.inline(F.array(*rows))).join(reduce(DataFrame.unionByName, distinct), "position")
    return long.select("column_name", F.col("position").cast("int"), "data_type",
                       F.col("__rows").cast("long").alias("rows"), F.col("nulls").cast("long"),
                       F.col("blanks").cast("long"), F.col("zeros").cast("long"),
                       F.col("distinct").cast("long"),
                       F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("null_share"))


def describe(df: DataFrame, percentiles: Sequence[float] = (0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Per numeric column: count, mean, sample sd, min, interpolated percentiles, max, bias-adjusted skew.

    Moments come from one aggregate; percentiles from the exact bucketed
    quantile operator, so no task holds a whole column.
    """
    from .ranking import exact_quantiles
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    aggs = []
    for i, c in enumerate(num):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.skewness(x).alias(f"g{i}")]
    wide = df.agg(*aggs)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    rows = []
    # Columns are independent of each other, so their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(lambda c: exact_quantiles(df.select(f"`{c}`"), c, list(percentiles)), num))
    for i, (c, qs) in enumerate(zip(num, found)):
        n = F.col(f"c{i}").cast("double")
        g1 = F.col(f"g{i}")
        adj = F.when((n >= 3) & (F.col(f"s{i}") > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("count"),
                             F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                             *[F.lit(q).cast("double").alias(nm) for q, nm in zip(qs, names)],
                             F.col(f"hi{i}").alias("max"), adj.alias("skew")))
    return wide.select(F.inline(F.array(*rows)))


def duplicate_keys(df: DataFrame, table: str, grain: str, key: Sequence[str]) -> DataFrame:
    """Key values seen more than once: copies and the number of distinct full rows among them."""
    cols = df.columns
    full = F.struct(*[F.col(f"`{c}`") for c in cols])
    g = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(full).alias("distinct_rows"))
         .filter(F.col("copies") > 1))
    return g.select(F.lit(table).alias("table_name"), F.lit(grain).alias("grain"),
                    _key_text(key).alias("key_value"), F.col("copies").cast("long"),
                    F.col("distinct_rows").cast("long"))


def reconcile(a: DataFrame, b: DataFrame, key: list[str], table: str, tol: float = 1e-6) -> DataFrame:
    """Keyed two-way difference of two builds of one table.

    One row per key missing on either side, and per key and column whose
    values differ: NULL against a value is a difference (no NULL-as-zero),
    numbers compare within ``tol``. Key values are text joined by '|'.
    """
    cols = [c for c in a.columns if c not in key and c in b.columns]
    ja = a.select(*[F.col(k).alias(f"ak__{k}") for k in key], *[F.col(c).alias(f"a__{c}") for c in cols],
                  F.lit(True).alias("a__present"))
    jb = b.select(*[F.col(k).alias(f"bk__{k}") for k in key], *[F.col(c).alias(f"b__{c}") for c in cols],
                  F.lit(True).alias("b__present"))
    cond = [F.col(f"ak__{k}").eqNullSafe(F.col(f"bk__{k}")) for k in key]
    j = ja.join(jb, cond, "full").select(*[F.coalesce(f"ak__{k}", f"bk__{k}").alias(k) for k in key], "*")
    kv = _key_text(key)
    checks = []
    for c in cols:
        ta = dict(a.dtypes)[c]
        x, y = F.col(f"a__{c}"), F.col(f"b__{c}")
        if ta in ("double", "float") or ta.startswith("decimal"):
            same = (x.isNull() & y.isNull()) | (F.abs(x - y) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)))
        else:
            same = x.eqNullSafe(y)
        checks.append(F.struct(F.lit(c).alias("column_name"), x.cast("string").alias("a_value"),
                               y.cast("string").alias("b_value"),
                               F.coalesce(~same, F.lit(True)).alias("hit")))
    both = F.col("a__present").isNotNull() & F.col("b__present").isNotNull()
    diffs = (j.filter(both).select(kv.alias("key_value"), F.explode(F.array(*checks)).alias("c"))
             .filter(F.col("c.hit")).select("key_value", "c.column_name", "c.a_value", "c.b_value",
                                            F.lit("value_differs").alias("issue")))
    missing = j.filter(~both).select(kv.alias("key_value"), F.lit(None).cast("string").alias("column_name"),
                                     F.lit(None).cast("string").alias("a_value"), F.lit(None).cast("string").alias("b_value"),
                                     F.when(F.col("a__present").isNull(), "missing_in_a").otherwise("missing_in_b").alias("issue"))
    return diffs.unionByName(missing).select(F.lit(table).alias("table_name"), "*")


def row_difference(a: DataFrame, b: DataFrame, buckets: int = 4096) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables, with both numbers.

    Rows are equal if all columns are; null equals only null. Each table is first summed up
    by buckets of row fingerprints, and only rows of buckets that differ are grouped and compared.
    """
    columns = a.columns
    cells = [F.col(f"`{c}`") for c in columns]
    # A hash passes over nulls, so where they are is hashed too.
    mark = F.xxhash64(*cells, *[c.isNull() for c in cells])

    def summed(df: DataFrame, name: str) -> DataFrame:
        return (df.select(mark.alias("m")).groupBy(F.pmod("m", F.lit(buckets)).alias("bucket"))
                .agg(F.struct(F.count(F.lit(1)), F.sum(F.col("m").cast("decimal(38,0)")),
                              F.bit_xor("m")).alias(name)))

    differ = (summed(a, "x").join(summed(b, "y"), "bucket", "full").where(~F.col("x").eqNullSafe(F.col("y")))
              .select(F.col("bucket").alias("_bucket")))
    sides = (a.select(*cells, F.lit(1).alias("_1"), F.lit(0).alias("_2"))
             .unionByName(b.select(*cells, F.lit(0).alias("_1"), F.lit(1).alias("_2"))))
    return (sides.join(F.broadcast(differ), F.pmod(mark, F.lit(buckets)) == F.col("_bucket"), "left_semi").groupBy(*cells)
            .agg(F.sum("_1").alias("copies_1"), F.sum("_2").alias("copies_2")).where("copies_1 != copies_2"))


def risk_stack(df: DataFrame, rules: dict, amount: str | None = None, period: str | None = None) -> DataFrame:
    """Count how many risk conditions each row meets, and per period and count the rows and amount at stake.

    ``rules`` maps a rule name to a boolean Column; a NULL condition counts as not met.
    """
    flags = [F.coalesce(c, F.lit(False)).cast("int") for c in rules.values()]
    d = df.withColumn("risk_count", sum(flags) if flags else F.lit(0))
    keys = [period, "risk_count"] if period else ["risk_count"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    if amount:
        aggs.append(F.sum(F.col(amount)).alias("amount_at_risk"))
    return d.groupBy(*keys).agg(*aggs)
