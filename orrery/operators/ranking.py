"""Exact positions and ranks inside groups that may be very large.

A plain ``row_number()`` over a group sends the whole group to one task. Here
the position is assembled from pieces that never need a whole group:

* rows ahead because their measure is larger come from a histogram of the
  measure per group (one row per distinct value);
* rows ahead with the same measure but a smaller id come from counts per
  id bucket, plus a row number inside the bucket.

An id bucket holds at most ``2**bucket_bits`` ids, so no window partition is
larger than that, whatever the skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_desc(df: DataFrame, group: Sequence[str], measure: str, tiebreak: str,
                  out: str = "position", bucket_bits: int = 12) -> DataFrame:
    """Row number by ``measure`` descending, then ``tiebreak`` ascending, within ``group``.

    ``tiebreak`` must be a long that is unique within the group.
    """
    g = list(group)
    hist = df.groupBy(*g, measure).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*g).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*g, measure, F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead_measure"))
    d = df.withColumn("_bucket", F.shiftright(F.col(tiebreak), bucket_bits))
    buckets = d.groupBy(*g, measure, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*g, measure).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*g, measure, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_ahead_bucket"))
    inside = Window.partitionBy(*g, measure, "_bucket").orderBy(tiebreak)
    d = d.withColumn("_in", F.row_number().over(inside))
    d = d.join(hist, [*g, measure]).join(buckets, [*g, measure, "_bucket"])
    return (d.withColumn(out, (F.col("_ahead_measure") + F.col("_ahead_bucket") + F.col("_in")).cast("long"))
            .drop("_bucket", "_in", "_ahead_measure", "_ahead_bucket"))


def rank_desc_by_histogram(df: DataFrame, measure: str, out: str = "rank") -> DataFrame:
    """Competition rank (1 + rows with a larger measure) over the whole table.

    Only the histogram of distinct measure values is ordered, so the global
    ordering touches one row per distinct value, not one per row.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(measure, (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("long").alias(out))
    return df.join(hist, measure)


def average_ranks(df: DataFrame, col: str, out: str, buckets: int = 256) -> DataFrame:
    """Average rank (ties share the mean of their positions) of ``col`` over all rows, 1-based.

    Ranks are assembled from the histogram of distinct values: values are cut
    into about ``buckets`` ranges at approximate quantiles, bucket offsets are
    prefix sums over a table of ``buckets`` rows, and only the distinct values
    inside one range are ordered together. No step orders the whole table in
    one task. Rows with a NULL ``col`` get a NULL rank.
    """
    hist = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in hist.approxQuantile(col, probs, 0.001) if v is not None))
    if cuts:
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        b = F.size(F.filter(arr, lambda x: x < F.col(col).cast("double")))
    else:
        b = F.lit(0)
    hist = hist.withColumn("_b", b)
    sizes = hist.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    before_b = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_bc").over(before_b), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
            .join(offsets, "_b")
            .select(col, (F.col("_off") + F.col("_in") + (F.col("_c") + 1) / 2.0).alias(out)))
    return df.join(hist, col, "left")


def values_at(hist: DataFrame, ranks: set[int], buckets: int = 256, most: int = 10_000) -> dict[int, float]:
    """Values at 0-based positions of a sorted column, given its distinct values ``v`` and their counts ``c``.

    Values are cut into ranges at approximate quantiles, and only the ranges
    that hold a wanted position are looked at again, until one has at most
    ``most`` distinct values. No more than that ever reaches the driver at once.
    """
    if not ranks:
        return {}
    if hist.limit(most + 1).count() <= most:
        found, start, left = {}, 0, sorted(ranks)
        for v, c in sorted(tuple(r) for r in hist.select("v", "c").collect()):
            start += c
            while left and left[0] < start:
                found[left.pop(0)] = v
        return found
    cuts = sorted(set(hist.approxQuantile("v", [i / buckets for i in range(1, buckets)], 0.001)))
    ends = [-math.inf, *filter(math.isfinite, cuts), math.inf]
    ranges = Bucketizer(splits=ends, inputCol="v", outputCol="b", handleInvalid="keep").transform(hist)
    wanted, start = {}, 0
    for b, n in sorted(tuple(r) for r in ranges.groupBy("b").agg(F.sum("c").alias("n")).collect()):
        inside = {r - start for r in ranks if start <= r < start + n}
        if inside:
            wanted[b] = start, inside
        start += n
    # Few ranges hold a wanted position; they are set aside once instead of being sought in all values each time.
    near = ranges.filter(F.col("b").isin(list(wanted))).persist()
    found = {}
    for b, (start, inside) in wanted.items():
        part = near.filter(F.col("b") == b).select("v", "c")
        found |= {r + start: v for r, v in values_at(part, inside, buckets, most).items()}
    near.unpersist()
    return found


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Interpolated quantiles (linear between order statistics) of ``col`` over all non-NULL rows, exactly."""
    x = F.col(col).cast("double")
    hist = df.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c")).persist()
    total = hist.agg(F.sum("c")).first()[0]
    if not total:
        hist.unpersist()
        return [None for _ in probs]
    places = [(total - 1) * p for p in probs]
    value = values_at(hist, {f(h) for h in places for f in (math.floor, math.ceil)})
    hist.unpersist()
    return [value[math.floor(h)] + (h - math.floor(h)) * (value[math.ceil(h)] - value[math.floor(h)]) for h in places]


def consecutive_ids(df: DataFrame, mark: str, out: str) -> DataFrame:
    """Numbers from 0 without gaps, and without bringing the rows in order.

    ``mark`` must have been written with the rows from ``monotonically_increasing_id``: its upper
    bits name the task, its lower 33 bits count the task's rows.
    """
    task = F.shiftright(F.col(mark), 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.col(mark).bitwiseAND((1 << 33) - 1)
    return (df.withColumn("_task", task).join(offsets, "_task")
            .withColumn(out, (F.col("_offset") + inside).cast("long")).drop("_task", "_offset", mark))
