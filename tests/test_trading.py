"""Trading and prediction jobs on hand-worked rows, made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from lobspark.plans import cross_section, prediction
from lobspark.plans.prediction import direction_model, fit_logistic, rank_stocks
from lobspark.plans.trading import (
    TRADING_TIMES,
    books_at_trading_times,
    imbalance_backtest,
    order_flow_impact,
    round_trip_cost,
    trade_minute_bars,
)
from lobspark.session import materialize
from snapshots import book, snapshot_rows

DAY = 20250102


def quotes(time, bid, ask, code="1", day=DAY, **more):
    return {"trading_day": day, "trade_time": time, "code": code, "bp1": bid, "ap1": ask, **more}


def test_minute_bars_add_up_over_empty_minutes(spark):
    def trade(time, price, trades, volume, value, **more):
        return quotes(time, 1, 2, last_px=price, num_trades=trades, total_volume=volume, total_value=value, **more)

    rows = [trade(93000, 100, 1, 10, 1000), trade(93030, 130, 3, 30, 3400), trade(93059, 90, 3, 30, 3400), trade(93500, 110, 5, 50, 5700),
            trade(93501, 0, 9, 99, 9999), trade(93502, 105, None, 99, 9999), trade(130000, 120, 4, 40, 4500), trade(91500, 5, 1, 1, 1),
            trade(93000, 100, 1, 10, 1000, code="x"), trade(93500, 110, 5, 50, 5700, recv_ts=dt.datetime(2000, 1, 1, 0, 0, 3))]
    got = sorted(tuple(r) for r in trade_minute_bars(snapshot_rows(spark, rows)).collect())
    assert got == [(1, DAY, 930, 100, 130, 90, 90, 3, 30, 3400, 3400 / 30), (1, DAY, 935, 110, 110, 110, 110, 2, 20, 2300, 115.0),
                   (1, DAY, 1300, 120, 120, 120, 120, -1, -10, -1200, None)]
    assert sum(r[8] for r in got) == 40


def test_round_trip_takes_part_of_a_level(spark):
    # Buying 2 units (20000 in price units): 10000 at 100, then 10000 at 125; selling: all at 80.
    deep = quotes(93000, 80, 100, **book({"bp": [80], "bv": [1000], "ap": [100, 0, 125], "av": [100, 50, 1000]}))
    thin = quotes(93003, 80, 100, **book({"bp": [80], "bv": [1], "ap": [100], "av": [1000]}))
    unused = [quotes(93006, 0, 100), quotes(120000, 80, 100), quotes(93009, 80, 100, code="SZ9")]
    got = {r.amount: r for r in round_trip_cost(snapshot_rows(spark, [deep, deep, thin, *unused]), amounts=(2, 500)).collect()}
    shares = 10000 / 100 + 10000 / 125
    assert (got[2].n_rows, got[2].n_filled) == (3, 2)
    assert got[2].mean_cost_bp == pytest.approx((20000 / shares - 80) / 90 * 10000)
    assert (got[500].n_rows, got[500].n_filled, got[500].mean_cost_bp) == (3, 0, None)


def test_order_flow_impact(spark):
    rows = [quotes(93000, 100, 102, bv1=5, av1=5), quotes(93010, 100, 102, bv1=9, av1=5),  # flow +4, move 0
            quotes(93100, 101, 103, bv1=3, av1=7),  # bid rises: +3; ask rises: +5; flow 8, move 1
            quotes(93200, 99, 103, bv1=2, av1=8),  # bid falls: -3; ask volume grows: -1; flow -4, move -1
            quotes(93000, 100, 102, code="2"), quotes(93100, 100, 104, code="2")]
    flows, moves = np.array([4.0, 8, -4]), np.array([0.0, 1, -1])
    want = np.polyfit(flows, moves, 1)[0], np.corrcoef(flows, moves)[0, 1] ** 2
    for table in (rows, [*rows, rows[1], rows[1], rows[3]]):
        stamped = [{**r, "recv_ts": dt.datetime(2000, 1, 1)} for r in table]
        got = {r.stock: r for r in order_flow_impact(snapshot_rows(spark, stamped)).collect()}
        assert (got[1].n_minutes, got[1].impact, got[1].r2) == (3, pytest.approx(want[0]), pytest.approx(want[1]))
        assert (got[2].n_minutes, got[2].impact, got[2].r2) == (2, None, None)


def test_backtest_returns(spark):
    """Five stocks, of which 5 has the most bids and 1 the fewest; only their prices matter."""
    rows = [quotes(93100, 100, 102, code=str(c), bv1=c * 10, av1=50) for c in range(1, 6)]
    rows += [quotes(93501, 110, 112, code="5", bv1=50, av1=50), quotes(94000, 96, 98, code="1", bv1=10, av1=50)]
    books = books_at_trading_times(snapshot_rows(spark, rows))
    assert len(TRADING_TIMES) == 48 and books.count() == 5 * 48
    got = imbalance_backtest(snapshot_rows(spark, rows)).collect()
    assert [(r.trading_day, r.n_periods, r.n_positions) for r in got] == [(DAY, 47, 94)]
    # The moves fall into the first period; in the other 46 nothing moves and net returns pay the spread.
    gross = (111 / 101 - 1) + (1 - 97 / 101)
    later = (110 / 112 - 1) + (1 - 98 / 96)
    assert got[0].gross_return == pytest.approx(gross)
    assert got[0].net_return == pytest.approx((110 / 102 - 1) + (1 - 98 / 100) + 46 * later)
    assert imbalance_backtest(snapshot_rows(spark, rows[:4])).count() == 0


def random_books(days, rng, stocks=8, rows=12):
    out = []
    for day in days:
        for code in range(1, stocks + 1):
            for i in range(rows):
                bid = rng.randrange(900, 1100)
                out.append(quotes(93000 + i, bid, bid + rng.randrange(1, 20), code=str(code), day=day, t_bid_vol=rng.randrange(9999),
                                  t_ask_vol=rng.randrange(9999), bv1=rng.randrange(1, 500), av1=rng.randrange(1, 500)))
    return out


def test_ranking_uses_earlier_days_only(spark):
    days = [20250102, 20250103, 20250106, 20250107]
    calendar = spark.createDataFrame([(d, d != 20250103) for d in days], "cal_day long, is_open boolean")
    rows = random_books(days, random.Random(1))
    before = {(r.trading_day, r.stock): (r.score, r.rank) for r in rank_stocks(snapshot_rows(spark, rows), calendar).collect()}
    assert {d for d, _ in before} == {20250106, 20250107}
    for day in (20250106, 20250107):
        ranked = sorted((v[1], -v[0]) for (d, _), v in before.items() if d == day)
        assert [r for r, _ in ranked] == list(range(1, 9)) and ranked == sorted(ranked, key=lambda x: x[1])
    # Other prices on the last day change its own scores but no weight and no earlier day.
    changed = [r for r in rows if r["trading_day"] != 20250107] + random_books([20250107], random.Random(2))
    after = {(r.trading_day, r.stock): (r.score, r.rank) for r in rank_stocks(snapshot_rows(spark, changed), calendar).collect()}
    assert all(after[k] == pytest.approx(v) for k, v in before.items() if k[0] == 20250106)
    assert any(after[k][0] != pytest.approx(v[0]) for k, v in before.items() if k[0] == 20250107)


def test_logistic_coefficients_reach_the_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    y = (x @ [1.5, -0.7] + 0.3 + rng.logistic(size=400) > 0).astype(float)
    w = rng.integers(1, 4, 400)
    table = spark.createDataFrame([(float(a), float(b), float(c), int(d)) for (a, b), c, d in zip(x, y, w)], "a double, b double, label double, w long")
    beta = np.array(fit_logistic(table, ["a", "b"], 0.005))

    def loss(b):
        z = b[0] + x @ b[1:]
        return (w * (np.logaddexp(0, z) - y * z)).sum() / w.sum() + 0.005 * (b[1:] ** 2).sum()

    steps = np.eye(3) * 1e-4
    slope = [(loss(beta + s) - loss(beta - s)) / 2e-4 for s in steps]
    assert np.abs(slope).max() < 1e-8
    assert fit_logistic(table.where("label = 1"), ["a", "b"], 0.005) is None


def test_direction_model(spark):
    got = {r.term: r.coef for r in direction_model(snapshot_rows(spark, random_books([20250102, 20250107], random.Random(4)))).collect()}
    assert len(got) == 8 and 0 <= got["test_accuracy"] <= 1 and got["intercept"] is not None
    only = [quotes(93000, 10, 12), quotes(93003, 11, 13)]
    assert {r.coef for r in direction_model(snapshot_rows(spark, only)).collect()} == {None}
    assert direction_model(snapshot_rows(spark, only).limit(0)).count() == 8


def test_stock_ranking_reads_snapshots_once(spark, tmp_path, monkeypatch):
    rows = [dict(code=f"00000{s}.SZ", trading_day=day, trade_time=93000 + i, ap1=1010 + i * s, bp1=1000, av1=100 * s, bv1=100 + i)
            for s in (1, 2, 3) for day in (20240102, 20240103) for i in range(4)]
    snapshot_rows(spark, rows + rows[:1]).write.parquet(str(tmp_path / "rows"))
    calendar = spark.createDataFrame([(20240102, True), (20240103, True)], "cal_day int, is_open boolean")
    read = []

    def seen(df, *name):
        read.append(any(str(tmp_path) in f for f in df.inputFiles()))
        return materialize(df, *name)

    for module in (prediction, cross_section):
        monkeypatch.setattr(module, "materialize", seen)
    ranked = rank_stocks(spark.read.parquet(str(tmp_path / "rows")), calendar)
    assert sorted((r.trading_day, r.rank) for r in ranked.collect()) == [(20240103, 1), (20240103, 2), (20240103, 3)]
    assert sum(read) == 1 and not any(str(tmp_path) in f for f in ranked.inputFiles())
