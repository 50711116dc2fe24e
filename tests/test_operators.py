"""The skew-safe operators against brute-force answers on small random tables."""

import random
from bisect import bisect_left

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lobspark.operators.ranks import centered_moments, group_median, pearson, value_ranks
from lobspark.operators.sequence import collapse_copies, expand_copies, with_neighbor, with_running_totals
from lobspark.plans.grid import GRID_POINTS, grid_index_at_or_after


def _sequence_rows(seed=1, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = 93000 + rnd.choice([0, 1, 59, 100, 101, 159, 200, 230, 1000])
        rows.append((rnd.choice([1, 2, 3]), rnd.choice([20240102, 20240103]), t, i, float(rnd.randint(0, 9))))
    return rows


@pytest.fixture(scope="module")
def seq_df(spark):
    return spark.createDataFrame(_sequence_rows(), "stock int, trading_day int, trade_time int, seq int, v double")


@pytest.mark.parametrize("direction", ["prev", "next"])
@pytest.mark.parametrize("across_days", [True, False])
@pytest.mark.parametrize("lag", [1, 4, 20])
def test_neighbor_matches_sorted_shift(seq_df, direction, across_days, lag):
    order = ["trading_day", "trade_time", "seq"]
    got = with_neighbor(seq_df, ["v", "seq"], order, direction=direction, across_days=across_days, prefix="n_", lag=lag)
    got = {r["seq"]: r["n_seq"] for r in got.collect()}
    pdf = pd.DataFrame(_sequence_rows(), columns=["stock", "trading_day", "trade_time", "seq", "v"])
    keys = ["stock"] if across_days else ["stock", "trading_day"]
    pdf = pdf.sort_values(keys + order)
    shifted = pdf.groupby(keys)["seq"].shift(lag if direction == "prev" else -lag)
    want = {s: (None if pd.isna(x) else int(x)) for s, x in zip(pdf["seq"], shifted)}
    assert got == want


@pytest.mark.parametrize("across_days", [True, False])
def test_running_totals_match_cumulative_sums(seq_df, across_days):
    order = ["trading_day", "trade_time", "seq"]
    got = with_running_totals(seq_df, {"c": F.col("v")}, order, across_days=across_days)
    got = {r["seq"]: r["c"] for r in got.collect()}
    pdf = pd.DataFrame(_sequence_rows(), columns=["stock", "trading_day", "trade_time", "seq", "v"])
    keys = ["stock"] if across_days else ["stock", "trading_day"]
    pdf = pdf.sort_values(keys + order)
    pdf["c"] = pdf.groupby(keys)["v"].cumsum()
    assert got == dict(zip(pdf["seq"], pdf["c"]))


def test_copies_collapse_and_expand(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (1, "a")], "x int, y string")
    collapsed = collapse_copies(df)
    got = {(r["x"], r["y"]): r["n_copies"] for r in collapsed.collect()}
    assert got == {(1, None): 2, (2, "a"): 1, (1, "a"): 1}
    assert expand_copies(collapsed).count() == 4


@pytest.fixture(scope="module")
def ranked_input(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b"]), float(rnd.randint(-20, 20)), rnd.randint(1, 3)) for _ in range(400)]
    rows.append(("c", None, 1))
    return rows, spark.createDataFrame(rows, "g string, x double, w int")


def test_value_ranks_match_counts(ranked_input, spark):
    """Groups span several partitions: without adaptive execution the range partitions stay apart."""
    rows, df = ranked_input
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = value_ranks(df, ["g"], "x", "w").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for r in got:
        same = [(x, w) for g, x, w in rows if g == r["g"] and x is not None]
        assert r["below"] == sum(w for x, w in same if x < r["x"])
        assert r["w"] == sum(w for x, w in same if x == r["x"])
        assert r["n"] == sum(w for _, w in same)
    assert {r["g"] for r in got} == {"a", "b"}


def test_group_median_matches_numpy(ranked_input):
    rows, df = ranked_input
    got = {r["g"]: r["median_x"] for r in group_median(df, ["g"], "x", "w").collect()}
    for g in ("a", "b"):
        expanded = [x for gg, x, w in rows if gg == g for _ in range(w)]
        assert got[g] == pytest.approx(float(np.median(expanded)))


def test_weighted_correlation_matches_numpy(spark):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=200)
    y = 0.5 * x + rnd.normal(size=200)
    w = rnd.integers(1, 4, size=200)
    df = spark.createDataFrame([("g", float(a), float(b), int(c)) for a, b, c in zip(x, y, w)],
                               "g string, x double, y double, w long")
    mom = centered_moments(df, ["g"], ["x", "y"], [("x", "y")], "w")
    got = mom.select(pearson(F.col("sp_x_y"), F.col("ss_x"), F.col("ss_y")).alias("r")).first()["r"]
    want = np.corrcoef(np.repeat(x, w), np.repeat(y, w))[0, 1]
    assert got == pytest.approx(want, rel=1e-12)


def _grid():
    pts = []
    for start, end in ((93000, 113000), (130000, 150000)):
        h, m, s = start // 10000, start // 100 % 100, 0
        while h * 10000 + m * 100 + s <= end:
            pts.append(h * 10000 + m * 100 + s)
            s += 3
            if s >= 60:
                s, m = s - 60, m + 1
            if m >= 60:
                m, h = 0, h + 1
    return pts


def test_grid_index_matches_search(spark):
    pts = _grid()
    assert len(pts) == GRID_POINTS
    times = list(range(92950, 93220)) + [93075, 112959, 112999, 113000, 113001, 125999, 130000, 145959,
                                         150000, 150001, 0, 93000000, 99999]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = dict(df.select("t", grid_index_at_or_after(F.col("t")).alias("i")).collect())
    assert got == {t: bisect_left(pts, t) for t in times}
