"""The factor job on hand-made books: every factor, the lag rules, buckets, day bounds and merging."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lobspark.plans import book_state, cross_section
from lobspark.plans import factor_job as fj
from lobspark.functions.times import session_bucket
from lobspark.schema import LEVEL_FACTORS
from snapshots import book, snapshot_rows

R1 = dict(code="000001.SZ", trade_time=93000, t_bid_vol=6000, t_ask_vol=4000,
          **book({"bp": [1000, 990, 980, 970, 960], "bv": [100, 200, 300, 400, 500],
                  "ap": [1010, 1020, 1030, 1040, 1050], "av": [300, 200, 200, 200, 100]}))
R2 = dict(code="000001.SZ", trade_time=93003, t_bid_vol=5000, t_ask_vol=5000,
          **book({"bp": [1010, 1000, 990, 980, 970], "bv": [200] * 5,
                  "ap": [1030, 1040, 1050, 1060, 1070], "av": [400] * 5}))
R3 = dict(code="000002.SZ", trade_time=93000, t_bid_vol=3000, t_ask_vol=9000,
          **book({"bp": [2000, 1990, 1980, 1970, 1960], "bv": [100] * 5,
                  "ap": [2020, 2030, 2040, 2050, 2060], "av": [100] * 5}))
# No asks at all: the one-sided book of a limit-up stock.
R4 = dict(code="000002.SZ", trade_time=93003, t_bid_vol=8000, t_ask_vol=0,
          **book({"bp": [2200, 2190, 2180, 2170, 2160], "bv": [100] * 5, "ap": [0] * 5, "av": [0] * 5}))

# Level-weighted depth asymmetry of R1, with level 3 weighted 0.333333 (not 1/3).
_BW = 100 / 1 + 200 / 2 + 300 * 0.333333 + 400 / 4 + 500 / 5
_AW = 300 / 1 + 200 / 2 + 200 * 0.333333 + 200 / 4 + 100 / 5
ALPHA16_R1 = (_BW - _AW) / (_BW + _AW + 1e-7)

# Expected factors of R1..R4 and the two bucket means, from the factor definitions.
EXPECTED = {
    "alpha_1": [10, 20, 20, -2200, 15, -1090],
    "alpha_2": [0.00995024876, 0.0196078431, 0.00995024876, -2, 0.00995024876, -0.990196078],
    "alpha_3": [1005, 1020, 2010, 1100, 1507.5, 1060],
    "alpha_4": [-0.5, -0.333333333, 0, 0.999999999, -0.25, 0.333333333],
    "alpha_5": [0.2, -0.333333333, 0, 1, 0.1, 0.333333333],
    "alpha_6": [1500, 1000, 500, 500, 1000, 750],
    "alpha_7": [1000, 2000, 500, 0, 750, 1000],
    "alpha_8": [500, -1000, 0, 500, 250, -250],
    "alpha_9": [1.5, 0.5, 1, 5e9, 1.25, 2.5e9],
    "alpha_10": [0.2, 0, -0.5, 1, -0.15, 0.5],
    "alpha_11": [973.333333, 990, 1980, 2180, 1476.66667, 1585],
    "alpha_12": [1026, 1050, 2040, 0, 1533, 525],
    "alpha_13": [994.4, 1030, 2010, 2180, 1502.2, 1605],
    "alpha_14": [52.6666666, 60, 60, -2180, 56.3333333, -1060],
    "alpha_15": [100, -200, 0, 100, 50, -50],
    "alpha_16": [ALPHA16_R1, -0.333333333, 0, 1, ALPHA16_R1 / 2, 0.333333333],
    "alpha_17": [0, 20, 0, -2020, 0, -1000],
    "alpha_18": [0, 15, 0, -910, 0, -447.5],
    "alpha_19": [0, -1, 0, 5e9, 0, 2.5e9],
    "alpha_20": [0.004, 0.00666666667, 0.02, -4.4, 0.012, -2.19666667],
}


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)


@pytest.fixture(scope="module")
def worked(spark):
    rows = [dict(r, trading_day=20240102) for r in (R1, R2, R3, R4)]
    return snapshot_rows(spark, rows)


def test_every_factor_per_snapshot(worked):
    got = fj.snapshot_factors(worked).orderBy("stock", "trade_time").collect()
    assert len(got) == 4
    for k, values in EXPECTED.items():
        for row, want in zip(got, values[:4]):
            assert close(row[k], want), (k, row["stock"], row["trade_time"], row[k], want)


def test_cross_section_means(worked):
    got = {r["bucket_time"]: r for r in fj.factor_series(worked).collect()}
    assert sorted(got) == [93000, 93003]
    for k, values in EXPECTED.items():
        assert close(got[93000][k], values[4]), k
        assert close(got[93003][k], values[5]), k
    assert got[93000]["n_rows"] == 2


def test_result_ignores_row_order_and_partitioning(worked, spark):
    base = sorted(fj.factor_series(worked).collect())
    shuffled = worked.repartition(3).orderBy(F.rand(7))
    again = sorted(fj.factor_series(shuffled).collect())
    for a, b in zip(base, again):
        for k in a.asDict():
            assert close(a[k], b[k])


def test_session_buckets(spark):
    cases = [(0, 90000), (85959, 90000), (91500, 91500), (93001, 93001), (93075, 93115),
             (113000, 113000), (113001, 113000), (125959, 113000), (130000, 130000),
             (150000, 150000), (150003, 150000), (93000000, 150000)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t int")
    got = dict(df.select("t", session_bucket("t").alias("b")).collect())
    assert got == dict(cases)


def test_day_bounds(spark):
    days = [20140101, 20240102, 20240230, 20250104, 20131231, 20250105, 20260101]
    df = spark.createDataFrame([(d,) for d in days], "trading_day int")
    kept = sorted(r[0] for r in fj.filter_days(df, 20140101, 20250104).collect())
    assert kept == [20140101, 20240102, 20240230, 20250104]
    assert fj.filter_days(df).count() == len(days)


LAG_ROWS = [
    # code, day, time, ap1, alpha_17, alpha_17 with the daily reset (None: dropped by the day bounds)
    ("000001.SZ", 20131231, 150000, 900, None, None),
    ("000001.SZ", 20240102, 93000, 1000, 0, 0),
    ("000001.SZ", 20240102, 113000, 1010, 10, 10),
    ("000001.SZ", 20240102, 113003, 1030, 20, 20),
    ("000001.SZ", 20240102, 130000, 1060, 30, 30),
    ("000001.SZ", 20240103, 93000, 1100, 40, 0),
    ("000002.SZ", 20240102, 0, 500, 0, 0),
    ("000002.SZ", 20240102, 93000, 550, 0, 0),
    ("000002.SZ", 20240102, 93003, 560, 10, 10),
]


@pytest.mark.parametrize("reset_daily", [False, True])
def test_previous_row_rules(spark, reset_daily):
    rows = [dict(code=c, trading_day=d, trade_time=t, ap1=a, bp1=a - 10, bv1=100, av1=100)
            for c, d, t, a, _, _ in LAG_ROWS]
    random.Random(3).shuffle(rows)
    df = snapshot_rows(spark, rows)
    got = {(r["stock"], r["trading_day"], r["trade_time"]): r["alpha_17"]
           for r in fj.snapshot_factors(df, reset_daily=reset_daily, day_range=(20140101, 20250104)).collect()}
    want = {(int(c[:6]), d, t): (r if reset_daily else a) for c, d, t, _, a, r in LAG_ROWS if a is not None}
    assert got == want


def test_repeats_count_and_follow_their_twin(spark):
    first = dict(R1, trading_day=20240102)
    second = dict(R2, trading_day=20240102)
    df = snapshot_rows(spark, [first, second, second, second])
    rows = fj.snapshot_factors(df).where("trade_time = 93003").collect()
    assert sorted(r["alpha_17"] for r in rows) == [0, 0, 20]
    series = {r["bucket_time"]: r for r in fj.factor_series(df).collect()}
    assert series[93003]["n_rows"] == 3
    assert close(series[93003]["alpha_17"], 20 / 3)


def test_non_finite_rows_leave_the_means_but_stay_previous_rows(spark):
    rows = [dict(code="000001.SZ", trading_day=20240102, trade_time=t, ap1=a, bp1=a - 10, bv1=100, av1=100)
            for t, a in [(93000, 1000), (93003, 1010), (93006, 1030)]]
    df = snapshot_rows(spark, rows)
    factors = fj.factor_rows(df)
    # Made-up corruption for the test: one factor of the middle row becomes NaN.
    broken = factors.withColumn("alpha_5", F.when(F.col("trade_time") == 93003, F.lit(float("nan")))
                                .otherwise(F.col("alpha_5")))
    broken = broken.withColumns({
        "valid_first": fj.all_finite(fj.FACTOR_NAMES), "valid_rest": fj.all_finite(LEVEL_FACTORS)})
    series = {r["bucket_time"]: r for r in fj.series_from_rows(broken).collect()}
    assert 93003 not in series
    assert close(series[93006]["alpha_17"], 20)


def test_partials_merge_to_the_whole(spark, worked):
    batch1 = worked.where(F.col("code") == "000001.SZ")
    batch2 = worked.where(F.col("code") == "000002.SZ")
    merged = {r["bucket_time"]: r for r in fj.merge_partials(fj.partial_sums(batch1), fj.partial_sums(batch2)).collect()}
    whole = {r["bucket_time"]: r for r in fj.factor_series(worked).collect()}
    for b in whole:
        for k in whole[b].asDict():
            assert close(merged[b][k], whole[b][k])


def test_merged_mean_is_total_over_count(spark):
    # Batch 1 has 10, 20 (same stock) and 30; batch 2 has 100: the mean is 40.
    rows = [dict(code=c, trading_day=20240102, trade_time=93000, recv_ts=None, ap1=v, bp1=0)
            for c, v in [("000001.SZ", 10), ("000001.SZ", 20), ("000002.SZ", 30), ("000003.SZ", 100)]]
    df = snapshot_rows(spark, rows)
    b1 = fj.partial_sums(df.where(F.col("code") != "000003.SZ"))
    b2 = fj.partial_sums(df.where(F.col("code") == "000003.SZ"))
    got = fj.merge_partials(b1, b2).collect()[0]
    assert got["n_rows"] == 4 and close(got["alpha_1"], 40)


def test_session_bounds_are_parameters(spark):
    sessions = ((9 * 3600 + 30 * 60, 11 * 3600 + 30 * 60),)
    df = spark.createDataFrame([(t,) for t in (91500, 93000, 120000)], "t int")
    got = [r[0] for r in df.select(session_bucket("t", sessions)).collect()]
    assert got == [93000, 93000, 113000]


def test_bucket_and_code_expressions_agree_in_both_forms(spark):
    from lobspark.functions.codes import stock_number

    df = spark.createDataFrame([(t, c) for t, c in [(0, " 000001.SZ"), (93075, "000001.sz"), (113001, "SZ1"),
                                                    (125959, "600519.SH"), (150003, "99999999999.SZ")]],
                               "t int, code string")
    got = df.select(session_bucket("t").alias("a"), session_bucket(F.col("t")).alias("b"),
                    stock_number("code").alias("c"), stock_number(F.col("code")).alias("d")).collect()
    assert all(r["a"] == r["b"] and r["c"] == r["d"] for r in got)
    assert [r["c"] for r in got] == [0, 1, 0, 600519, 0]


def test_sessions_and_days_follow_their_parameters(spark):
    times = [(20250101, 100000), (20250102, 91500), (20250102, 120000), (20250103, 145703), (20250108, 100000)]
    rows = snapshot_rows(spark, [dict(code="000001.SZ", trading_day=d, trade_time=t) for d, t in times])
    got = fj.factor_series(rows, day_range=(20250102, 20250107), sessions=((34200, 41400), (46800, 53820))).collect()
    assert sorted((r["trading_day"], r["bucket_time"]) for r in got) == [(20250102, 93000), (20250102, 113000), (20250103, 145700)]


def test_snapshots_are_scanned_once(spark, tmp_path):
    """The per-minute table of previous rows comes from the same scan and shuffle as the rows."""
    snapshot_rows(spark, [{"trading_day": 20240102, "trade_time": 93000, "code": "1"}]).write.parquet(str(tmp_path / "s"))
    series = fj.factor_series(spark.read.parquet(str(tmp_path / "s")))
    assert series.count() == 1
    series.collect()
    plan = series._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("lag", [2, 5])
def test_lag_counts_every_copy(spark, lag):
    """Change factors ``lag`` rows back equal a plain lag over all copies, also around rows repeated more often than that."""
    rng = random.Random(lag)
    rows, want, seen = [], {}, {}
    for i in range(60):
        code, day, t = f"{rng.choice([1, 2])}.SZ", 20240102 + i // 30, 93000 + i % 30 * 40
        price = rng.randrange(100, 200)
        for _ in range(rng.choice([1, 1, 1, 3, 9])):
            rows.append({"trading_day": day, "trade_time": t, "code": code, "recv_ts": dt.datetime(2024, 1, 2, 0, i), "ap1": price})
            earlier = seen.setdefault(code, [])
            want.setdefault((code, day, t), []).append(float(price - earlier[-lag]) if len(earlier) >= lag else 0.0)
            earlier.append(price)
    rng.shuffle(rows)
    table = snapshot_rows(spark, rows)
    got = {}
    for r in fj.snapshot_factors(table, lag=lag, factors=["alpha_1", "alpha_17"]).collect():
        got.setdefault((r["code"], r["trading_day"], r["trade_time"]), []).append(r["alpha_17"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_epsilon_that_cancels_a_volume(spark):
    """A denominator of exactly 0 makes the factor infinite, so the row is left out instead of failing the job."""
    rows = [{"trading_day": 20240102, "trade_time": 93000, "code": c, **book({"bv": [b], "av": [a]})}
            for c, b, a in (("1", 5, -1), ("2", 6, 2))]
    got = fj.snapshot_factors(snapshot_rows(spark, rows), eps=1, factors=["alpha_5", "alpha_9"]).collect()
    assert [(r["code"], r["alpha_5"], r["alpha_9"]) for r in got] == [("2", 4 / 9, 2.0)]


def _wide_shuffles(node):
    own = node.nodeName() == "Exchange" and node.output().length() > 50
    return own + sum(_wide_shuffles(node.children().apply(i)) for i in range(node.children().length()))


def test_whole_rows_are_moved_once(spark):
    rows = snapshot_rows(spark, [dict(code="000001.SZ", trading_day=20240102, trade_time=t, ap1=1010, bp1=1000) for t in (93000, 93003)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (fj.factor_series, cross_section.forward_mid_return, book_state.realized_variance, book_state.one_sided_episodes):
            assert _wide_shuffles(job(rows)._jdf.queryExecution().executedPlan()) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
