"""Calm and turbulent market regimes from a hidden-state model of the factor series."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .factor_job import factor_series

#: Least spread of an observation within a regime, as a share of its spread over all buckets.
LEAST_DEVIATION = 0.05


@dataclass(frozen=True)
class Regimes:
    """Start and transition probabilities, and each regime's mean and deviation of every observation (rows: regimes)."""

    start: np.ndarray
    moves: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def likelihoods(seen: np.ndarray, model: Regimes) -> tuple[np.ndarray, np.ndarray]:
    """How likely each bucket's observations are in each regime, scaled to at most 1, and the log scales."""
    z = (seen[:, None, :] - model.mean) / model.deviation
    logs = -0.5 * (z ** 2).sum(2) - np.log(model.deviation).sum(1)
    top = logs.max(1)
    return np.exp(logs - top[:, None]), top


def products(steps: np.ndarray) -> np.ndarray:
    """All products ``steps[0] @ ... @ steps[i]``, each scaled to sum 1, by doubling the reach of every product in turn."""
    out, reach = steps / steps.sum((1, 2), keepdims=True), 1
    while reach < len(out):
        joined = out[:-reach] @ out[reach:]
        out = np.concatenate([out[:reach], joined / joined.sum((1, 2), keepdims=True)])
        reach *= 2
    return out


def day_posteriors(seen: np.ndarray, model: Regimes) -> tuple[np.ndarray, np.ndarray, float]:
    """Regime probabilities of every bucket of a day, expected moves between regimes, and the day's log likelihood."""
    likely, scale = likelihoods(seen, model)
    first = model.start * likely[0]
    steps = model.moves * likely[1:, None, :]
    forward = np.concatenate([first[None], first @ products(steps)]) if len(steps) else first[None]
    forward = forward / forward.sum(1, keepdims=True)
    back = products(steps[::-1].transpose(0, 2, 1)).transpose(0, 2, 1)[::-1].sum(2) if len(steps) else np.empty((0, len(first)))
    backward = np.concatenate([back, np.ones((1, len(first)))])
    both = forward * backward
    pairs = forward[:-1, :, None] * steps * backward[1:, None, :]
    grown = np.append(first.sum(), (forward[:-1, :, None] * steps).sum((1, 2)))
    return (both / both.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0),
            float(scale.sum() + np.log(grown).sum()))


def observations(day: pa.Table, columns: list[str]) -> tuple[pa.Table, np.ndarray]:
    day = day.sort_by("bucket_time")
    return day, np.column_stack([day.column(c).to_numpy() for c in columns])


def fit_regimes(series: DataFrame, columns: list[str], rounds: int = 100, least_gain: float = 1e-6) -> Regimes | None:
    """Fit two regimes by expectation maximization; the second is the one whose observations spread more.

    Each day is a sequence of its own, so days are worked on in parallel, and a
    round brings one row of sums per day together. Ends when a bucket's mean log
    likelihood gains less than ``least_gain``. None for an empty series.
    """
    k = len(columns)
    level = series.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if not level[0]:
        return None
    mean, deviation = np.array(level[1:1 + k]), np.array(level[1 + k:])
    deviation = np.where(deviation > 0, deviation, 1.0)
    model = Regimes(np.full(2, 0.5), np.array([[0.95, 0.05], [0.05, 0.95]]), np.array([mean, mean]),
                    np.array([deviation * 0.5, deviation * 1.5]))
    names = ["likelihood", *[f"s{i}" for i in range(2 + 4 + 2 + 4 * k)]]
    before = -np.inf
    for _ in range(rounds):
        def day_sums(day: pa.Table) -> pa.Table:
            _, seen = observations(day, columns)
            share, moves, likelihood = day_posteriors(seen, model)
            near = seen - mean
            sums = [likelihood, *share[0], *moves.ravel(), *share.sum(0), *(share.T @ near).ravel(), *(share.T @ near ** 2).ravel()]
            return pa.table({n: [float(s)] for n, s in zip(names, sums)})

        sums = series.groupBy("trading_day").applyInArrow(day_sums, ", ".join(f"{n} double" for n in names))
        likelihood, *rest = sums.agg(*[F.sum(n) for n in names]).first()
        start, moves, weight, first, second = np.split(np.array(rest), np.cumsum([2, 4, 2, 2 * k]))
        weight = np.maximum(weight, 1e-9)[:, None]
        off = first.reshape(2, k) / weight
        spread = np.sqrt(np.maximum(second.reshape(2, k) / weight - off ** 2, (LEAST_DEVIATION * deviation) ** 2))
        moves = moves.reshape(2, 2) + 1e-6
        model = Regimes((start + 1e-6) / (start + 1e-6).sum(), moves / moves.sum(1, keepdims=True), mean + off, spread)
        if likelihood - before < least_gain * level[0]:
            break
        before = likelihood
    calm_first = np.argsort(np.log(model.deviation).sum(1))
    return replace(model, start=model.start[calm_first], moves=model.moves[np.ix_(calm_first, calm_first)],
                   mean=model.mean[calm_first], deviation=model.deviation[calm_first])


def regime_probabilities(series: DataFrame, columns: list[str]) -> DataFrame:
    """Each bucket of a series with its observations, the probability ``p_turbulent`` and the likelier ``regime``."""
    model = fit_regimes(series, columns)
    schema = f"trading_day int, bucket_time int, {', '.join(f'{c} double' for c in columns)}, p_turbulent double"

    def posteriors(day: pa.Table) -> pa.Table:
        day, seen = observations(day, columns)
        return day.select(["trading_day", "bucket_time", *columns]).append_column("p_turbulent", pa.array(day_posteriors(seen, model)[0][:, 1]))

    out = series.groupBy("trading_day").applyInArrow(posteriors, schema)
    return out.withColumn("regime", F.when(F.col("p_turbulent") > 0.5, "turbulent").otherwise("calm"))


def volatility_regimes(snapshots: DataFrame) -> DataFrame:
    """The market's regime at every bucket, from the mean mid change and the mean spread across stocks.

    The model sees the size of both on a logarithmic scale (``move`` and
    ``width``), so that a few one-sided books, whose prices are far off, don't
    make a regime of their own. Each day starts anew.
    """
    series = factor_series(snapshots, factors=["alpha_1", "alpha_18"]).select(
        "trading_day", "bucket_time", F.log1p(F.abs("alpha_18")).alias("move"), F.log1p(F.abs("alpha_1")).alias("width"))
    return regime_probabilities(materialize(series, "regime-series"), ["move", "width"])
