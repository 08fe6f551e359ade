"""Two-arm tests from sufficient statistics.

Spark reduces each arm to counts, sums and squared sums; the statistics are
column arithmetic on those few rows and the tail probabilities come from
``functions.stats``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import f_row, pvalues_on_driver


def welch_columns(na: Column, ma: Column, va: Column, nb: Column, mb: Column, vb: Column) -> tuple[Column, Column]:
    """Welch t of (a − b) and its Welch–Satterthwaite degrees of freedom; NULL for zero variance or an empty arm."""
    sa, sb = va / na, vb / nb
    se2 = sa + sb
    ok = (na >= 2) & (nb >= 2) & (se2 > 0)
    t = F.when(ok, (ma - mb) / F.sqrt(se2))
    df = F.when(ok, se2 * se2 / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    return t, df


def proportion_columns(xa: Column, na: Column, xb: Column, nb: Column) -> Column:
    """Pooled two-proportion z of (a − b), no continuity correction."""
    p = (xa + xb) / (na + nb)
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    ok = (na > 0) & (nb > 0) & (se > 0)
    return F.when(ok, (xa / na - xb / nb) / se)


def levene_median(df: DataFrame, value: str, group: str) -> DataFrame:
    """Median-centred Levene (Brown–Forsythe) test across the groups: one row (statistic, p)."""
    med = df.groupBy(group).agg(F.percentile(value, 0.5).alias("_med"))
    z = df.join(med, group).select(group, F.abs(F.col(value) - F.col("_med")).alias("_z"))
    per = z.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("_z").alias("zbar"),
                               F.sum(F.col("_z") * F.col("_z")).alias("zz"))
    tot = per.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
                  (F.sum(F.col("n") * F.col("zbar")) / F.sum("n")).alias("grand"),
                  F.sum(F.col("zz") - F.col("n") * F.col("zbar") * F.col("zbar")).alias("within"),
                  F.collect_list(F.struct("n", "zbar")).alias("parts"))
    between = F.aggregate("parts", F.lit(0.0),
                          lambda acc, r: acc + r["n"] * (r["zbar"] - F.col("grand")) * (r["zbar"] - F.col("grand")))
    stat = F.when((F.col("k") > 1) & (F.col("within") > 0),
                  (F.col("N") - F.col("k")) / (F.col("k") - 1) * between / F.col("within"))
    out = tot.select(stat.alias("statistic"), (F.col("k") - 1).cast("double").alias("d1"),
                     (F.col("N") - F.col("k")).cast("double").alias("d2"))
    return pvalues_on_driver(out, "p_value", f_row("statistic", "d1", "d2")).select("statistic", "p_value")
