"""Smoothing and ARIMA fits on series whose answers are known."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators import smoothing
from orrery.plans import series
from orrery.session import job_folder


def plain_errors(y, m, multiplied, alpha, beta, gamma, phi, level, trend, seasons):
    """One-step errors by the textbook recursions, one value at a time."""
    errors, seasons = [], list(seasons)
    for t, value in enumerate(y):
        base, s = level + phi * trend, seasons[t]
        errors.append(value - (base * s if multiplied else base + s))
        new = alpha * (value / s if multiplied else value - s) + (1 - alpha) * base
        trend = beta * (new - level) + (1 - beta) * phi * trend
        seasons.append(gamma * (value / new if multiplied else value - new) + (1 - gamma) * s)
        level = new
    return np.array(errors)


@pytest.fixture(scope="module")
def wavy():
    rng, t = np.random.default_rng(4), np.arange(37)
    return np.array([100 + rng.normal() * 2 * t + 15 * np.sin(t * np.pi / 6 + i) + np.cumsum(rng.normal(size=37) * 3) +
                     rng.normal(size=37) * 4 for i in range(5)])


@pytest.mark.parametrize("multiplied", [False, True])
def test_errors_follow_the_recursions(wavy, multiplied):
    form = smoothing.Form("x", True, True, 6, multiplied)
    seasons = np.linspace(0.8, 1.2, 6) - (not multiplied)
    x = np.array([[0.3, 0.2, 0.4, 0.9, 95.0, 1.0, *seasons]])
    found = smoothing._run(form, x, wavy[:1])[0][0]
    assert np.allclose(found, plain_errors(wavy[0], 6, multiplied, 0.3, 0.2, 0.4, 0.9, 95.0, 1.0, seasons))


def test_constant_series_stay_constant():
    for form in smoothing.FORMS:
        sse, ahead = smoothing.fit_form(form, np.full((1, 37), 7.0), 12)
        assert sse[0] < 1e-12 and np.allclose(ahead, 7)


def test_exact_lines_and_seasons_are_continued():
    t = np.arange(49)
    line = 10 + 3.0 * t + np.tile([5, -2, 0, 1, 4, -8], 9)[:49]
    sse, ahead = smoothing.fit_form(smoothing.Form("hw", True, season=6), line[None, :37], 12)
    assert sse[0] < 1e-6 * (line ** 2).sum() and np.allclose(ahead[0], line[37:], atol=0.1)


def test_form_search_table(spark, sf):
    rows = series.smoothing_form_search(spark, sf).collect()
    y = {}
    for r in series.Series(spark, sf).monthly.orderBy("t").collect():
        y.setdefault(r["series"], []).append(r["y"])
    assert {r["series"] for r in rows} == set(y)
    for name, values in y.items():
        own = sorted((r for r in rows if r["series"] == name), key=lambda r: r["form_rank"])
        assert len(own) == (15 if min(values[:49]) > 0 else 9)
        assert own == sorted(own, key=lambda r: (r["validation_mae"], r["form"]))
    best = spark.read.parquet(f"{job_folder(spark, 'smoothing_form_search', sf)}/best_forecasts")
    errors = best.groupBy("series").pivot("stage").agg({"forecast": "count"}).collect()
    assert len(errors) == len(y) and all(r["test"] == r["validation"] == 12 for r in errors)


def test_batches_of_series_are_tasks_of_their_own(spark, sf):
    s = series.Series(spark, sf)
    names = s.monthly.select("series").distinct().count()
    fits = series._batched(s, lambda names, y: [(n,) for n in names], "series string", most=4)
    tasks = fits.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == names and len(tasks) > 4


def test_added_seasons_need_few_steps(wavy, monkeypatch):
    """Start values of additive forms are solved for, so the search has little left to do."""
    rows, run = [], smoothing._run
    monkeypatch.setattr(smoothing, "_run", lambda form, x, y, ahead=0: rows.append(len(x)) or run(form, x, y, ahead))
    smoothing.fit_form(smoothing.FORMS[11], np.tile(wavy, (8, 1)), 12)
    assert sum(rows) < 12_000 * 40
