"""Exponential smoothing in fifteen forms, fitted to many series at once.

All trends are additive; seasons are added or multiplied. Weights, damping and
start values are free and minimise the squared one-step errors together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .least_squares import best_of

STARTS = 48
# Weights tried before the search, and how many of them it starts from.
TRIED = 480
KEPT = 12


@dataclass(frozen=True)
class Form:
    """What a form consists of; ``season`` is its length, 0 without one."""

    name: str
    trend: bool = False
    damped: bool = False
    season: int = 0
    multiplied: bool = False

    def split(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weights of level, trend and season, damping, start level and trend, and start seasons by month."""
        none, parts = np.zeros(len(x)), iter(x.T)
        alpha = next(parts)
        beta = next(parts) if self.trend else none
        gamma = next(parts) if self.season else none
        phi = next(parts) if self.damped else none + 1
        level = next(parts)
        trend = next(parts) if self.trend else none
        return alpha, beta, gamma, phi, level, trend, np.array(list(parts)).reshape(self.season, len(x))

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        weights = 1 + self.trend + bool(self.season)
        least = 1e-3 if self.multiplied else -1e3
        return (np.array([0.0] * weights + [0.8] * self.damped + [-1e3] * (1 + self.trend) + [least] * self.season),
                np.array([1.0] * weights + [0.995] * self.damped + [1e3] * (1 + self.trend + self.season)))


FORMS = [Form("simple"), Form("holt", True), Form("holt_damped", True, True)] + [
    Form(f"hw_{m}_{'mul' if mul else 'add'}{'_damped' * damped}", True, damped, m, mul)
    for m in (3, 6, 12) for mul in (False, True) for damped in (False, True)]


def _run(form: Form, x: np.ndarray, y: np.ndarray, ahead: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors over each row of ``y`` and forecasts of the ``ahead`` values after it."""
    alpha, beta, gamma, phi, level, trend, seasons = form.split(np.asfortranarray(x))
    # A row per month, so that each step works on neighbours in memory.
    errors = np.empty(y.shape[::-1])
    seasons = list(seasons)
    for t, value in enumerate(np.ascontiguousarray(y.T)):
        carried = phi * trend
        base = level + carried
        if not form.season:
            errors[t] = value - base
            new = alpha * value + (1 - alpha) * base
        else:
            old = seasons[t % form.season]
            errors[t] = value - (base * old if form.multiplied else base + old)
            new = alpha * (value / old if form.multiplied else value - old) + (1 - alpha) * base
            seasons[t % form.season] = gamma * (value / new if form.multiplied else value - new) + (1 - gamma) * old
        trend = beta * (new - level) + (1 - beta) * carried
        level = new
    forecasts, sum_phi, power = np.empty((len(y), ahead)), 0.0, 1.0
    for h in range(ahead):
        power = power * phi
        sum_phi = sum_phi + power
        base = level + sum_phi * trend
        if form.season:
            season = seasons[(y.shape[1] + h) % form.season]
            base = base * season if form.multiplied else base + season
        forecasts[:, h] = base
    return errors.T, forecasts


def _starts(form: Form, y: np.ndarray) -> np.ndarray:
    """(series, starts, parameters): weights spread over their range, start values from simple averages."""
    rng = np.random.default_rng(9)
    weights = 1 + form.trend + bool(form.season)
    spread = rng.random((STARTS, weights)) ** 2
    spread[:4] = np.array([0.1, 0.5, 0.9, 0.0])[:, None]
    t = np.arange(y.shape[1]) - (y.shape[1] - 1) / 2
    slope = (y * t).sum(axis=1) / (t * t).sum() if form.trend else np.zeros(len(y))
    line = y.mean(axis=1)[:, None] + slope[:, None] * t
    columns = [np.broadcast_to(spread, (len(y), STARTS, weights))]
    if form.damped:
        columns.append(np.broadcast_to(rng.uniform(0.85, 0.99, (STARTS, 1)), (len(y), STARTS, 1)))
    state = [line[:, 0] - slope] + [slope] * form.trend
    if form.season:
        with np.errstate(all="ignore"):
            apart = y / line if form.multiplied else y - line
        apart = np.where(np.isfinite(apart), apart, float(form.multiplied))
        state += [apart[:, i::form.season].mean(axis=1) for i in range(form.season)]
    columns.append(np.broadcast_to(np.stack(state, axis=1)[:, None, :], (len(y), STARTS, len(state))))
    return np.concatenate(columns, axis=2)


def _solved_starts(form: Form, y: np.ndarray) -> np.ndarray:
    """(series, starts, parameters) for forms with added seasons or none: good weights with their best start values.

    Errors of such a form are linear in the series and in the start values. So for each set of weights one matrix gives
    the best start values of every series, and another the errors that they leave.
    """
    rng = np.random.default_rng(9)
    weights, length = 1 + form.trend + bool(form.season), y.shape[1]
    tried = rng.random((TRIED, weights)) ** 2
    tried[rng.random(tried.shape) < 0.15] = 0.0
    if form.damped:
        tried = np.hstack([tried, rng.uniform(0.8, 0.995, (TRIED, 1))])
    states = len(form.bounds()[0]) - tried.shape[1]
    # Errors for a single 1 in the series, then for a single 1 among the start values.
    ones = np.eye(length + states)
    x = np.hstack([np.repeat(tried, length + states, axis=0), np.tile(ones[:, length:], (TRIED, 1))])
    errors = _run(form, x, np.tile(ones[:, :length], (TRIED, 1)))[0].reshape(TRIED, length + states, length)
    of_series, of_states = errors[:, :length], errors[:, length:]
    best = -of_series @ np.linalg.pinv(of_states, rcond=1e-9)
    left = of_series + best @ of_states
    cost = np.stack([((y @ m) ** 2).sum(axis=1) for m in left], axis=1)
    # The best of each share of the weights, so that starts lie apart.
    shares = np.array_split(np.arange(TRIED), KEPT)
    chosen = np.stack([share[cost[:, share].argmin(axis=1)] for share in shares], axis=1)
    return np.concatenate([tried[chosen], np.einsum("nt,nkts->nks", y, best[chosen])], axis=2)


def fit_form(form: Form, y: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest sum of squared one-step errors found for each row of ``y``, and the forecasts that follow."""
    scale = np.abs(y).mean(axis=1)
    scale[scale == 0] = 1.0
    z = y / scale[:, None]
    low, high = form.bounds()
    starts = _starts(form, z) if form.multiplied else _solved_starts(form, z)
    x, cost = best_of(lambda x, which: _run(form, x, z[which])[0], starts, low, high, trial=12, steps=100,
                      finalists=8 if form.multiplied else 4)
    return cost * scale ** 2, _run(form, x, z, ahead)[1] * scale[:, None]
