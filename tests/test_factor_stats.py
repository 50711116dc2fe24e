"""Per-day PCA spectrum and ridge coefficients against NumPy on a small generated book table."""

import random

import numpy as np
import pytest

from lobspark.plans import factor_job as fj
from lobspark.plans import factor_stats
from lobspark.plans.cross_section import forward_mid_return, rows_with_next, copy_classes
from snapshots import snapshot_rows


@pytest.fixture(scope="module")
def books(spark):
    rnd = random.Random(11)
    rows = []
    for day in (20240102, 20240103):
        for code in ("000001.SZ", "000002.SZ", "300750.SZ"):
            for k in range(30):
                t = 93000 + 3 * k
                px = 10000 + rnd.randint(-20, 20) * 10
                rows.append(dict(code=code, trading_day=day, trade_time=t, t_bid_vol=rnd.randint(1, 9) * 1000,
                                 t_ask_vol=rnd.randint(1, 9) * 1000,
                                 **{f"bp{i}": px - 10 * i for i in range(1, 6)},
                                 **{f"ap{i}": px + 10 * i for i in range(1, 6)},
                                 **{f"bv{i}": rnd.randint(1, 50) * 100 for i in range(1, 6)},
                                 **{f"av{i}": rnd.randint(1, 50) * 100 for i in range(1, 6)}))
    return snapshot_rows(spark, rows)


def test_pca_spectrum(books):
    series = fj.factor_series(books).toPandas()
    got = factor_stats.factor_pca(books).toPandas()
    for day, g in series.groupby("trading_day"):
        x = g[[f"alpha_{k}" for k in range(1, 21)]].to_numpy()
        x = x[:, x.std(axis=0) > 1e-12 * np.abs(x).max(axis=0).clip(min=1)]
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        want = np.sort(np.linalg.eigvalsh(z.T @ z / len(z)))[::-1]
        mine = got[got.trading_day == day].sort_values("component")
        assert np.allclose(mine.eigenvalue.to_numpy(), want, rtol=1e-6, atol=1e-8)


def test_ridge_coefficients(books):
    feats = factor_stats.RIDGE_FEATURES
    rows = copy_classes(rows_with_next(books)).where("fwd_mid_change IS NOT NULL").toPandas()
    got = factor_stats.ridge_coefficients(books).toPandas()
    assert forward_mid_return(books).count() == books.count()
    for day, g in rows.groupby("trading_day"):
        x = g[feats].to_numpy()
        y = g.fwd_mid_change.to_numpy()
        n = len(y)
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        b = np.linalg.solve(z.T @ z + 0.01 * n * np.eye(len(feats)), z.T @ (y - y.mean()))
        mine = got[got.trading_day == day].set_index("feature").coef
        assert np.allclose([mine[f] for f in feats], b, rtol=1e-6, atol=1e-9)
        assert mine["intercept"] == pytest.approx(y.mean())
