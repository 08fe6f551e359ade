"""Order statistics found range by range."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators.ranking import exact_quantiles, values_at


def test_positions_from_narrowed_ranges(spark):
    rng = random.Random(1)
    values = [round(rng.lognormvariate(0, 2), 2) for _ in range(3000)]
    hist = spark.createDataFrame([(v,) for v in values], "v double").groupBy("v").agg(F.count("*").alias("c"))
    ranks = {0, 1, 700, 1500, 2998, 2999}
    assert values_at(hist, ranks, buckets=8, most=50) == {r: sorted(values)[r] for r in ranks}


def test_quantiles_of_ties_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (4,), (None,)], "x long")
    assert exact_quantiles(df, "x", [0.0, 0.5, 0.9, 1.0]) == pytest.approx(np.quantile([1, 1, 1, 4], [0.0, 0.5, 0.9, 1.0]))
    assert exact_quantiles(df.where("x is null"), "x", [0.5]) == [None]
