"""Models of the next mid change: a stock ranking from past factor performance, and a direction classifier."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..operators.ranks import centered_moments
from ..schema import FACTOR_NAMES
from ..session import materialize
from .cross_section import copy_classes, factor_rank_ic, rows_with_next
from .factor_job import means_from_sums, weighted_sums
from .factor_stats import RIDGE_FEATURES


def factor_weights(ics: DataFrame) -> DataFrame:
    """Per day, a weight ``w_alpha_k`` for each factor: its mean rank correlation over the earlier days, 0 without any."""
    earlier = Window.orderBy("trading_day").rowsBetween(Window.unboundedPreceding, -1)
    wide = ics.groupBy("trading_day").agg(*[F.max(F.when(F.col("factor") == f, F.col("ic"))).alias(f) for f in FACTOR_NAMES])
    weights = [F.coalesce(F.avg(f).over(earlier), F.lit(0.0)).alias(f"w_{f}") for f in FACTOR_NAMES]
    # One row a day: the window over all days stays small.
    return wide.select("trading_day", F.row_number().over(Window.orderBy("trading_day")).alias("day_no"), *weights)


def rank_stocks(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per open day but the first, all stocks ranked by their factors, weighted by how well each predicted before.

    A factor's value for a stock is its mean over the stock's snapshots of the
    day, standardized over the day's stocks. Its weight comes from earlier days
    alone, so a day's ranking never uses what followed.
    """
    open_days = calendar.where("is_open").select(F.col("cal_day").cast("int").alias("trading_day")).distinct()
    keys = ["trading_day", "stock"]
    # The means, the used days and the rank correlations all come from these rows.
    rows = materialize(rows_with_next(snapshots).select(
        *keys, "n_copies", "valid_first", "valid_rest", "mid", "next_mid", *FACTOR_NAMES), "factor-rows")
    means = means_from_sums(weighted_sums(rows, keys), keys).join(open_days, "trading_day", "left_semi")
    used_days = means.select("trading_day").distinct()
    means = materialize(means.where("stock <> 0"), "stock-day-factors")
    level = means.groupBy("trading_day").agg(*[x for f in FACTOR_NAMES for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))])
    ics = factor_rank_ic(snapshots, rows).select("trading_day", "factor", "ic")
    ics = used_days.join(ics, "trading_day", "left")
    weights = materialize(factor_weights(ics), "factor-weights")
    score = " + ".join(f"w_{f} * CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0.0D END" for f in FACTOR_NAMES)
    scored = means.join(level, "trading_day").join(weights.where("day_no > 1"), "trading_day").select(
        *keys, F.expr(score).alias("score"))
    best = Window.partitionBy("trading_day").orderBy(F.desc("score"), "stock")
    return scored.withColumn("rank", F.row_number().over(best))


def fit_logistic(rows: DataFrame, features: list[str], penalty: float, steps: int = 100) -> list[float] | None:
    """Intercept and coefficients that minimize mean log loss plus ``penalty`` times their squares (not the intercept's).

    ``rows`` has the features, ``label`` (0 or 1) and a copy weight ``w``. Newton's
    method: every step is one aggregate of the gradient and the curvature over all
    rows, so only a few dozen sums reach the driver. A step that does not lower
    the loss is halved. None unless both labels occur.
    """
    xs = ["1.0D", *features]
    k = len(xs)
    cells = [(i, j) for i in range(k) for j in range(i, k)]
    ridge = np.diag([0.0] + [penalty] * (k - 1))

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = " + ".join(f"{x} * {float(b)!r}D" for x, b in zip(xs, beta))
        scored = rows.withColumn("_z", F.expr(margin)).withColumn("_p", F.expr("1 / (1 + exp(-_z))"))
        sums = scored.agg(
            F.expr("sum(w)"), F.expr("sum(w * (greatest(_z, 0) + log1p(exp(-abs(_z))) - label * _z))"),
            *[F.expr(f"sum(w * (_p - label) * {x})") for x in xs],
            *[F.expr(f"sum(w * _p * (1 - _p) * {xs[i]} * {xs[j]})") for i, j in cells]).first()
        n = sums[0]
        curve = np.zeros((k, k))
        for (i, j), v in zip(cells, sums[2 + k:]):
            curve[i, j] = curve[j, i] = v / n
        return (sums[1] / n + beta @ ridge @ beta, np.array(sums[2:2 + k]) / n + 2 * ridge @ beta, curve + 2 * ridge)

    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    beta = np.zeros(k)
    loss, slope, curve = evaluate(beta)
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-12:
            break
        new = evaluate(beta - step)
        while new[0] > loss + 1e-15 and np.abs(step).max() > 1e-12:
            step = step / 2
            new = evaluate(beta - step)
        beta, (loss, slope, curve) = beta - step, new
    return beta.tolist()


def direction_model(snapshots: DataFrame, last_training_day: int = 20250106, features: list[str] | None = None,
                    penalty: float = 0.005) -> DataFrame:
    """A logistic model of whether the mid rises or falls at the stock's next snapshot of the day.

    Rows ``term``, ``coef``: one per feature (standardized over the training rows;
    0 for a constant one), ``intercept``, and ``test_accuracy``, the share of rows
    after ``last_training_day`` that are predicted right. Unchanged mids are left
    out. All values are NULL if the training rows know only one direction, and the
    accuracy is NULL without later rows.
    """
    features = features or RIDGE_FEATURES
    weighted = copy_classes(rows_with_next(snapshots)).where("fwd_mid_change <> 0")
    rows = materialize(weighted.select((F.col("trading_day") <= last_training_day).alias("train"), "w",
                                       (F.col("fwd_mid_change") > 0).cast("double").alias("label"), *features), "direction-rows")
    spread = centered_moments(rows.where("train"), ["train"], features, [], "w", few=True).first()
    coef: dict[str, float | None] = dict.fromkeys([*features, "intercept", "test_accuracy"])
    if spread is not None:
        live = [f for f in features if spread[f"ss_{f}"] > 0]
        scale = {f: math.sqrt(spread[f"ss_{f}"] / spread["n"]) for f in live}
        standard = rows.withColumns({f: F.expr(f"({f} - {float(spread[f'_m_{f}'])!r}D) / {scale[f]!r}D") for f in live})
        beta = fit_logistic(standard.where("train"), live, penalty)
        if beta is not None:
            coef.update(dict.fromkeys(features, 0.0) | dict(zip(["intercept", *live], beta)))
            up = " + ".join([f"{beta[0]!r}D", *[f"{f} * {b!r}D" for f, b in zip(live, beta[1:])]])
            right = F.expr(f"CASE WHEN ({up} >= 0) = (label = 1) THEN w ELSE 0 END")
            coef["test_accuracy"] = standard.where("NOT train").agg(F.sum(right) / F.sum("w")).first()[0]
    return snapshots.sparkSession.createDataFrame([Row(term=t, coef=c) for t, c in coef.items()], "term string, coef double")
