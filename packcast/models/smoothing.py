"""Holt-Winters exponential smoothing, fitted to each series by least squares.

A fitted model is a struct that can be stored as a table row, and forecasting from it or updating it
is a built-in expression. The recursions are those of Hyndman and Athanasopoulos, *Forecasting:
Principles and Practice*.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    get,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from packcast.domain import SEASON_LENGTH
from packcast.functions import arrays
from packcast.functions.batched import apply_series_kernel
from packcast.models.least_squares import minimise_squares

ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"

MODEL_TYPE = (
    "struct<alpha: double, beta: double, phi: double, gamma: double, start_level: double,"
    " start_trend: double, final_level: double, final_trend: double, sse: double,"
    " season: array<double>, trend_multiplies: boolean, season_multiplies: boolean>"
)

# The error has separate valleys for a steady, a drifting and a fleeting trend, here as beta and
# phi. The search takes a few steps into each from its best alpha, then follows the deepest.
# Repeating the last value (alpha 1, beta 0) is among the starts, so no fit is worse than that.
_INITIAL_TREND_PARAMS = ((0.0, 0.98), (0.2, 0.85), (1.0, 0.3))
_INITIAL_ALPHAS = (0.03, 0.15, 0.5, 1.0)
_WARMUP_STEPS = 10


@dataclass(frozen=True)
class Smoothing:
    """The form of a model: how its trend and its season, if it has one, act on the level."""

    trend: str = ADDITIVE
    damped: bool = False
    season: str | None = None
    period: int = SEASON_LENGTH

    def __post_init__(self) -> None:
        kinds = (ADDITIVE, MULTIPLICATIVE)
        if self.trend not in kinds or self.season not in (*kinds, None):
            raise ValueError(f"Trend and season must be one of {kinds}.")


def fit_smoothing(train: Column, form: Smoothing) -> Column:
    """Choose the weights and the first level and trend that minimise the one-step ``sse``.

    The first seasonal terms are each phase's average standing within its cycle. ``season`` holds
    the terms of the coming cycle. A series that cannot be fitted, such as one with a non-positive
    value under a multiplicative form, gets nulls for all numbers.
    """
    return apply_series_kernel(partial(_fit_smoothing, form=form), MODEL_TYPE, train)


def forecast_smoothing(model: Column, steps: Column) -> Column:
    """The next ``steps`` values from a fitted model's final state; null if it was not fitted."""

    def forecasts(m: Column) -> Column:
        def at_step(step: Column) -> Column:
            reach = arrays.total(
                transform(sequence(lit(1), step), lambda k: m["phi"] ** k)
            )
            level, trend = m["final_level"], m["final_trend"]
            compounded = level * trend**reach
            summed = level + trend * reach
            base = when(m["trend_multiplies"], compounded).otherwise(summed)
            term = get(m["season"], (step - 1) % size(m["season"]))
            return when(m["season_multiplies"], base * term).otherwise(base + term)

        return when(m["sse"].isNotNull(), transform(sequence(lit(1), steps), at_step))

    return arrays.let(model, forecasts)


def update_smoothing(model: Column, values: Column) -> Column:
    """The model, of any form, after its recursion has gone on through new values.

    Its weights and starts stay; its final state, ``season`` and ``sse`` move. A null value is taken
    to be just what the model predicted, and a model that was not fitted keeps its nulls.
    """

    def update(m: Column, value: Column) -> Column:
        def combined(part: str, base: Column, term: Column) -> Column:
            return when(m[f"{part}_multiplies"], base * term).otherwise(base + term)

        def relative(part: str, change: Column, base: Column) -> Column:
            return when(m[f"{part}_multiplies"], try_divide(change, base)).otherwise(
                change
            )

        level = m["final_level"]
        trend = m["final_trend"]
        term = get(m["season"], 0)
        damped = when(m["trend_multiplies"], trend ** m["phi"]).otherwise(
            trend * m["phi"]
        )
        base = combined("trend", level, damped)
        error = coalesce(value - combined("season", base, term), lit(0.0))
        correction = m["alpha"] * relative("season", error, term)
        next_term = term + m["gamma"] * relative("season", error, base)
        return (
            m.withField("final_level", base + correction)
            .withField(
                "final_trend", damped + m["beta"] * relative("trend", correction, level)
            )
            .withField(
                "season", array_append(arrays.drop_first_n(m["season"], 1), next_term)
            )
            .withField("sse", m["sse"] + error * error)
        )

    return aggregate(values, model, update)


def _fit_smoothing(series: np.ndarray, form: Smoothing) -> dict[str, np.ndarray]:
    if MULTIPLICATIVE in (form.trend, form.season):
        series = np.where(series.min(axis=1, keepdims=True) > 0, series, np.nan)
    values = np.ascontiguousarray(series.T)
    season = _initial_seasonal_terms(values, form)
    # Parameters: alpha, beta, phi, gamma, first level, first trend.
    floor = 1e-9 if form.trend == MULTIPLICATIVE else -np.inf
    lower = np.array([0, 0, 0 if form.damped else 1, 0, floor, floor])
    upper = np.array([1, 1, 1, 1 if form.season else 0, np.inf, np.inf])
    free = np.flatnonzero(lower < upper)

    def errors_of(params: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # While scouting, the block holds every series once per starting trend.
        own = rows % len(series)
        return _run_smoothing(
            values.take(own, axis=1), params.T, season.take(own, axis=1), form
        )[0].T

    def slopes_of(
        params: np.ndarray, errors: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        nudge = 1e-7 * np.maximum(np.abs(params[:, free, None]), 1)
        nudged = errors_of(params[:, None, :] + nudge * np.eye(6)[free], rows)
        slopes = np.zeros((len(rows), 6, len(values)))
        for at, parameter in enumerate(free):
            slopes[:, parameter] = (
                np.ascontiguousarray(nudged[:, at]) - errors
            ) / nudge[:, at]
        return slopes

    def best_of(candidates: np.ndarray) -> np.ndarray:
        rows = np.arange(len(candidates))
        losses = (errors_of(candidates, rows) ** 2).sum(axis=2)
        best = candidates[
            rows, np.where(np.isfinite(losses), losses, np.inf).argmin(axis=1)
        ]
        return np.where(np.isfinite(losses).any(axis=1, keepdims=True), best, np.nan)

    descend = partial(minimise_squares, errors_of, slopes_of, lower=lower, upper=upper)
    starts = np.concatenate(
        [_starts(values, season, form, *trend) for trend in _INITIAL_TREND_PARAMS]
    )
    scouts = descend(best_of(starts), max_steps=_WARMUP_STEPS)
    params = descend(
        best_of(np.stack(np.split(scouts, len(_INITIAL_TREND_PARAMS)), axis=1))
    )

    errors, level, trend, last_season = _run_smoothing(values, params.T, season, form)
    return {
        **dict(
            zip(
                ("alpha", "beta", "phi", "gamma", "start_level", "start_trend"),
                params.T,
            )
        ),
        "final_level": level,
        "final_trend": trend,
        "sse": (errors**2).sum(axis=0),
        "season": np.roll(last_season, -len(values), axis=0).T,
        "trend_multiplies": np.full(len(series), form.trend == MULTIPLICATIVE),
        "season_multiplies": np.full(len(series), form.season == MULTIPLICATIVE),
    }


def _run_smoothing(
    values: np.ndarray, params: np.ndarray, season: np.ndarray, form: Smoothing
) -> tuple:
    """One-step errors and the last level, trend and season. Time runs along the first axis."""
    alpha, beta, phi, gamma, level, trend = np.ascontiguousarray(params)
    terms = list(season)
    errors = np.empty((len(values), *level.shape))
    for at, value in enumerate(values):
        if form.trend == MULTIPLICATIVE:
            trend = trend**phi if form.damped else trend
            base = level * trend
        else:
            trend = trend * phi
            base = level + trend
        phase = at % len(terms)
        if form.season == MULTIPLICATIVE:
            errors[at] = value - base * terms[phase]
            correction = alpha * errors[at] / terms[phase]
            terms[phase] = terms[phase] + gamma * errors[at] / base
        else:
            errors[at] = value - base - terms[phase]
            correction = alpha * errors[at]
            if form.season:
                terms[phase] = terms[phase] + gamma * errors[at]
        trend = trend + beta * (
            correction / level if form.trend == MULTIPLICATIVE else correction
        )
        level = base + correction
    return errors, level, trend, terms


def _initial_seasonal_terms(values: np.ndarray, form: Smoothing) -> np.ndarray:
    """The mean standing of each phase in the complete cycles; neutral if there is none."""
    cycles = len(values) // form.period
    if not form.season or not cycles:
        return np.full((1, values.shape[1]), float(form.season == MULTIPLICATIVE))
    by_cycle = values[: cycles * form.period].reshape(cycles, form.period, -1)
    return _remove_component(by_cycle, by_cycle.mean(axis=1, keepdims=True), form).mean(
        axis=0
    )


def _starts(
    values: np.ndarray, season: np.ndarray, form: Smoothing, beta: float, phi: float
) -> np.ndarray:
    """(series, alphas, parameters), with a flat trend and the level smoothed backward."""
    times = np.arange(len(values))
    adjusted = _remove_component(values, season[times % len(season)], form)
    phi = phi if form.damped else 1.0
    flat = float(form.trend == MULTIPLICATIVE)
    candidates = []
    for alpha in _INITIAL_ALPHAS:
        weights = (1 - alpha) ** times
        level = adjusted[0] + np.average(
            adjusted - adjusted[0], axis=0, weights=weights
        )
        candidates.append(np.broadcast_arrays(alpha, beta, phi, 0.0, level, flat))
    return np.array(candidates).transpose(2, 0, 1)


def _remove_component(
    values: np.ndarray, part: np.ndarray, form: Smoothing
) -> np.ndarray:
    return values / part if form.season == MULTIPLICATIVE else values - part
