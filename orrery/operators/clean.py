"""Row cleaning: fill-down, keeping one row per key, imputation and clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, column: str, order: str, by: Sequence[str] = (),
                 block_size: int = 1 << 16, out: str | None = None) -> DataFrame:
    """Fill NULLs in ``column`` from the nearest earlier non-NULL row by ``order``.

    The fill runs in blocks of ``block_size`` consecutive order values, so no
    task ever holds a whole group: inside a block a windowed ``last`` fills,
    and the value carried in from earlier blocks comes from a small table with
    one row per block.
    """
    out = out or column
    by = list(by)
    blk = "_ff_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ff_in", F.last(column, ignorenulls=True).over(inside))
    tails = (d.groupBy(*by, blk)
             .agg(F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order))).alias("_ff_tail")))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*by, blk, F.last("_ff_tail", ignorenulls=True).over(before).alias("_ff_carry"))
    filled = (d.join(carry, on=[*by, blk], how="left")
              .withColumn(out, F.coalesce(F.col("_ff_in"), F.col("_ff_carry"))))
    return filled.drop(blk, "_ff_in", "_ff_carry")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order``.

    Uses ``min_by`` in an aggregate, which combines map-side, so a key with
    many copies never gathers all of them in one task.
    """
    cols = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return picked.select("_row.*")


def one_per_key(df: DataFrame, key: str, most: int = 100_000) -> DataFrame:
    """Any one row of each ``key``, with about ``most`` rows to a task.

    The rows are dealt by key before they are compared, so no task holds more keys as the table grows.
    """
    return df.repartition(df.count() // most + 1, key).dropDuplicates([key])


def exact_median_by(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Exact (interpolated) median of ``value`` per group."""
    return df.groupBy(*by).agg(F.percentile(value, 0.5).alias(f"{value}_median"))


def clip_to_quantiles(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip each column to its interpolated lower and upper quantile over all rows (exact, bucketed)."""
    from .ranking import exact_quantiles
    out = df
    for c in cols:
        lo_v, hi_v = exact_quantiles(df, c, [lo, hi])
        if lo_v is None:
            continue
        out = out.withColumn(c, F.least(F.greatest(F.col(c), F.lit(float(lo_v))), F.lit(float(hi_v))))
    return out


def above_statistic(df: DataFrame, col: str, stat: str = "mean") -> DataFrame:
    """Rows above the global mean, or at least the exact median, of ``col``.

    The statistic is one aggregate row read back as a literal.
    """
    if stat == "mean":
        v = df.agg(F.avg(col)).first()[0]
        return df.filter(F.col(col) > F.lit(v))
    from .ranking import exact_quantiles
    v = exact_quantiles(df, col, [0.5])[0]
    return df.filter(F.col(col) >= F.lit(v))
