"""Tail probabilities of the normal, t, chi-square and F distributions.

Spark SQL has none of these, so they are vectorised pandas UDFs. They are
only ever applied to aggregated rows (one per test), never to fact tables.
The incomplete beta and gamma functions use the standard continued-fraction
and series expansions (Press et al., Numerical Recipes, 3rd ed., 6.2 and 6.4).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        de = d * c
        h *= de
        if abs(de - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _betacf(a, b, x) / a
    return 1.0 - bt * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(1000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * _EPS:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        de = d * c
        h *= de
        if abs(de - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def t_two_sided(t: float, df: float) -> float:
    if t is None or df is None or not np.isfinite(t) or not df > 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def normal_two_sided(z: float) -> float:
    if z is None or not np.isfinite(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper(q: float, df: float) -> float:
    if q is None or df is None or not np.isfinite(q) or not df > 0:
        return float("nan")
    return gammaincc(df / 2.0, q / 2.0)


def f_upper(f: float, d1: float, d2: float) -> float:
    if f is None or not np.isfinite(f) or not d1 > 0 or not d2 > 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def _vec(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*[None if pd.isna(v) else float(v) for v in vals]) for vals in zip(*series)]
    return pd.Series(out, dtype="float64").replace({np.nan: None}).astype("float64")


@pandas_udf(DoubleType())
def _t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(t_two_sided, t, df)


@pandas_udf(DoubleType())
def _z_p(z: pd.Series) -> pd.Series:
    return _vec(normal_two_sided, z)


@pandas_udf(DoubleType())
def _chi2_p(q: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(chi2_upper, q, df)


@pandas_udf(DoubleType())
def _f_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vec(f_upper, f, d1, d2)


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), None).otherwise(c)


def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t with df degrees of freedom."""
    return _nan_to_null(_t_p(t.cast("double"), df.cast("double")))


def z_pvalue(z: Column) -> Column:
    """Two-sided p of a standard normal statistic."""
    return _nan_to_null(_z_p(z.cast("double")))


def chi2_pvalue(q: Column, df: Column) -> Column:
    """Upper-tail p of chi-square with df degrees of freedom."""
    return _nan_to_null(_chi2_p(q.cast("double"), df.cast("double")))


def f_pvalue(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p of F(d1, d2)."""
    return _nan_to_null(_f_p(f.cast("double"), d1.cast("double"), d2.cast("double")))


def pvalues_on_driver(df, name: str, compute) -> "DataFrame":
    """Add a p-value column to a small table of test statistics (one row per test).

    The rows are a bounded summary, so they are evaluated on the driver with
    ``compute(row_dict) -> float | None`` instead of starting Python workers.
    """
    from pyspark.sql.types import StructField, StructType
    rows = [r.asDict() for r in df.collect()]
    vals = []
    for d in rows:
        v = compute(d)
        vals.append(None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
    schema = StructType(df.schema.fields + [StructField(name, DoubleType())])
    data = [tuple(d[f.name] for f in df.schema.fields) + (v,) for d, v in zip(rows, vals)]
    return df.sparkSession.createDataFrame(data, schema)


def t_row(stat: str, dof: str):
    return lambda d: None if d[stat] is None or d[dof] is None else t_two_sided(float(d[stat]), float(d[dof]))


def z_row(stat: str):
    return lambda d: None if d[stat] is None else normal_two_sided(float(d[stat]))


def f_row(stat: str, d1: str, d2: str):
    return lambda d: (None if d[stat] is None or d[d1] is None or d[d2] is None
                      else f_upper(float(d[stat]), float(d[d1]), float(d[d2])))
