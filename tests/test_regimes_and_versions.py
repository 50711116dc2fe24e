"""Hidden regimes, book versions and run comparison on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from lobspark.plans.acceptance import accept_feed_run, compare_series
from lobspark.plans.regimes import Regimes, day_posteriors, products, regime_probabilities, volatility_regimes
from lobspark.plans.versions import version_history
from lobspark.schema import FACTOR_NAMES
from snapshots import feed_line as line
from snapshots import snapshot_rows


def slow_posteriors(seen, model):
    """Forward and backward sums over all paths, one bucket at a time."""
    likely = np.exp(-0.5 * (((seen[:, None] - model.mean) / model.deviation) ** 2).sum(2)) / model.deviation.prod(1)
    forward, backward = [model.start * likely[0]], [np.ones(2)]
    for x in likely[1:]:
        forward.append(forward[-1] @ model.moves * x)
    for x in likely[:0:-1]:
        backward.append(model.moves @ (x * backward[-1]))
    both = np.array(forward) * np.array(backward[::-1])
    return both / both.sum(1, keepdims=True), np.log(forward[-1].sum())


@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_matrix_products_give_the_path_sums(n):
    rng = np.random.default_rng(n)
    model = Regimes(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.2, 0.8]]), rng.normal(size=(2, 2)), np.array([[1.0, 0.5], [2, 1.5]]))
    seen = rng.normal(size=(n, 2))
    share, moves, likelihood = day_posteriors(seen, model)
    want = slow_posteriors(seen, model)
    assert np.allclose(share, want[0]) and likelihood == pytest.approx(want[1])
    assert moves.sum() == pytest.approx(n - 1)
    steps = rng.random((7, 2, 2))
    last = np.linalg.multi_dot(steps)
    assert np.allclose(products(steps)[-1], last / last.sum())


def test_regimes_are_recovered(spark):
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    for day in (20250102, 20250103, 20250106):
        state = 0
        for i in range(600):
            state = 1 - state if rng.random() < 0.02 else state
            truth[day, 93000 + i] = state
            rows.append((day, 93000 + i, float(rng.normal(0, 3 if state else 1)), float(rng.normal(14 if state else 10, 1))))
    series = spark.createDataFrame(rows, "trading_day int, bucket_time int, x double, y double")
    got = regime_probabilities(series, ["x", "y"]).collect()
    assert len(got) == len(rows)
    right = np.mean([(r.regime == "turbulent") == bool(truth[r.trading_day, r.bucket_time]) for r in got])
    assert right > 0.97


def test_regimes_of_few_and_no_snapshots(spark):
    one = snapshot_rows(spark, [{"trading_day": 20250102, "trade_time": 93000, "code": "1", "ap1": 5}])
    assert volatility_regimes(one).count() == 1
    assert volatility_regimes(one.limit(0)).count() == 0


def test_version_history(spark):
    def row(second, price, **more):
        return {"trading_day": 20250102, "trade_time": 93000, "code": "1.SZ", "recv_ts": dt.datetime(2025, 1, 2, 9, 30, second),
                "bp1": price, **more}

    rows = [row(1, 10), row(1, 10), row(2, 10, mic="X", code="1"), row(3, 11), row(4, 10), row(4, None), row(9, 7, code="SZ")]
    got = [tuple(r)[3:8] for r in version_history(snapshot_rows(spark, rows)).orderBy("version_no").collect()]

    def at(second):
        return dt.datetime(2025, 1, 2, 9, 30, second)

    assert got == [(1, at(1), at(3), 3, 10), (2, at(3), at(4), 1, 11), (3, at(4), at(4), 1, 0), (4, at(4), None, 1, 10)]


def test_series_comparison(spark):
    def series(rows):
        return spark.createDataFrame([(d, t, *[v] * 20) for d, t, v in rows],
                                     "trading_day int, bucket_time int, " + ", ".join(f"{f} double" for f in FACTOR_NAMES))

    old = series([(1, 1, 100.0), (1, 2, 100.0), (2, 1, 5.0), (3, 1, 0.0)])
    new = series([(1, 1, 101.0), (1, 2, 102.0), (2, 1, 5.0), (2, 2, 5.0), (3, 1, 0.0)])
    got = {r.trading_day: tuple(r)[2:] for r in compare_series(new, old).where("factor = 'alpha_7'").collect()}
    assert got == {1: (2, 0, 1, 2.0, False), 2: (1, 1, 0, None, False), 3: (1, 0, 0, None, True)}


def test_file_order_only_moves_change_factors(spark):
    """The later snapshot comes first in its file, so each run takes the other one as previous row."""
    rows = [("a", 1, line(20240102, 93003, "1", 100)), ("a", 2, line(20240102, 93000, "1", 150)), ("b", 1, line(20240103, 93000, "1", 150)),
            ("b", 2, line(20250106, 93000, "1", 150))]
    report = accept_feed_run(spark.createDataFrame(rows, "file_path string, line_no int, line string")).collect()
    assert {r.factor for r in report if r.n_beyond} == {"alpha_17", "alpha_18"}
    assert {r.trading_day for r in report if r.n_missing} == {20250106}
    assert {(r.trading_day, r.factor): r.max_diff for r in report}[20240102, "alpha_17"] == 50.0
