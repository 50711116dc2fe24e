"""Per-day factor statistics solved from aggregated moments: PCA spectrum and ridge coefficients.

Spark aggregates the sufficient statistics (weighted means and centered
cross products) per day, which is all the data work; each day then holds one
row of moments, and a tiny dense problem (a 20 x 20 eigenvalue problem, a
6 x 6 linear system) is solved for that row with NumPy inside
``applyInPandas``.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranks import centered_moments
from ..schema import FACTOR_NAMES
from ..session import materialize
from .cross_section import copy_classes, rows_with_next
from .factor_job import factor_series

RIDGE_FEATURES = ["alpha_2", "alpha_4", "alpha_5", "alpha_10", "alpha_16", "alpha_20"]


def _cov(row: pd.Series, cols: list[str], target: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    k = len(cols)
    m = np.zeros((k, k))
    for i, a in enumerate(cols):
        m[i, i] = row[f"ss_{a}"]
        for j in range(i + 1, k):
            b = cols[j]
            m[i, j] = m[j, i] = row[f"sp_{a}_{b}"]
    xy = np.array([row[f"sp_{a}_{target}"] for a in cols]) if target else np.zeros(k)
    return m, xy


def factor_pca(snapshots: DataFrame) -> DataFrame:
    """Per day, the eigenvalues (descending) and shares of the factor series' correlation matrix.

    The observations are the day's buckets; each factor is standardized by
    its mean and population deviation over them, and factors constant that
    day are left out. Days with fewer than two buckets give no rows.
    """
    series = factor_series(snapshots).withColumn("_w", F.lit(1).cast("long"))
    pairs = list(combinations(FACTOR_NAMES, 2))
    mom = centered_moments(series, ["trading_day"], FACTOR_NAMES, pairs, "_w", few=True).where(F.col("n") >= 2)
    mom = mom.select("trading_day", "n", *[f"ss_{f}" for f in FACTOR_NAMES],
                     *[f"sp_{a}_{b}" for a, b in pairs])

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        cols = [f for f in FACTOR_NAMES if row[f"ss_{f}"] > 0]
        if not cols:
            return pd.DataFrame({"trading_day": [], "component": [], "eigenvalue": [], "share": []})
        cov, _ = _cov(row, cols)
        sd = np.sqrt(np.diag(cov))
        corr = cov / np.outer(sd, sd)
        eig = np.sort(np.linalg.eigvalsh(corr))[::-1]
        return pd.DataFrame({
            "trading_day": np.full(len(eig), int(row["trading_day"]), dtype="int32"),
            "component": np.arange(1, len(eig) + 1, dtype="int32"),
            "eigenvalue": eig,
            "share": eig / eig.sum(),
        })

    schema = "trading_day int, component int, eigenvalue double, share double"
    return mom.groupBy("trading_day").applyInPandas(spectrum, schema)


def ridge_coefficients(snapshots: DataFrame, features: list[str] | None = None, penalty: float = 0.01) -> DataFrame:
    """Per day, ridge coefficients of the next mid change on standardized book factors.

    Over rows with a next snapshot that day (``n`` of them), the features are
    standardized by the day's mean and population deviation and the target is
    centered; the coefficients minimize the squared error plus
    ``penalty * n`` times their squared norm. A constant feature gets 0. The
    ``intercept`` row is the day's mean next mid change.
    """
    features = features or RIDGE_FEATURES
    y = "fwd_mid_change"
    weighted = materialize(copy_classes(rows_with_next(snapshots)).where(F.col(y).isNotNull())
                           .select("trading_day", "w", y, *features))
    cols = features + [y]
    pairs = list(combinations(cols, 2))
    mom = centered_moments(weighted, ["trading_day"], cols, pairs, "w", few=True)
    mom = mom.select("trading_day", "n", F.col(f"_m_{y}").alias("_mean_y"),
                     *[f"ss_{c}" for c in cols], *[f"sp_{a}_{b}" for a, b in pairs])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        n = float(row["n"])
        live = [f for f in features if row[f"ss_{f}"] > 0]
        coef = dict.fromkeys(features, 0.0)
        if live:
            cov, xy = _cov(row, live, y)
            sd = np.sqrt(np.diag(cov) / n)
            xtx = cov / np.outer(sd, sd)
            xty = xy / sd
            b = np.linalg.solve(xtx + penalty * n * np.eye(len(live)), xty)
            coef.update(zip(live, b))
        names = features + ["intercept"]
        values = [coef[f] for f in features] + [float(row["_mean_y"])]
        return pd.DataFrame({"trading_day": np.full(len(names), int(row["trading_day"]), dtype="int32"),
                             "feature": names, "coef": values})

    return mom.groupBy("trading_day").applyInPandas(solve, "trading_day int, feature string, coef double")
