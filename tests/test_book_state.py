"""Per stock-day book statistics on hand-made rows."""

from lobspark.plans import book_state
from snapshots import snapshot_rows


def _row(t, **kw):
    base = dict(code="000001.SZ", trading_day=20240102, trade_time=t, bp1=1000, ap1=1010, bv1=100, av1=100)
    base.update(kw)
    return base


def test_gaps_count_raw_times_and_skip_lunch(spark):
    # 93075 is not a valid time but reads as 09:31:15, the same second as 93115.
    df = snapshot_rows(spark, [_row(t) for t in (93000, 93075, 93115, 93200, 113000, 130000, 130100)])
    r = book_state.gap_report(df).collect()[0]
    assert r["n_times"] == 7
    assert r["max_gap_s"] == 41400 - 34320
    assert r["n_gaps_30"] == 4


def test_close_and_auction_books_take_the_last_row(spark):
    df = snapshot_rows(spark, [_row(92000, ap1=990), _row(92500, ap1=1000, bp1=1000), _row(145957),
                               _row(150000, ap1=1020), _row(150003, ap1=1030), _row(0, ap1=5)])
    close = book_state.closing_state(df).collect()[0]
    assert (close["trade_time"], close["ap1"]) == (150000, 1020)
    auction = book_state.opening_auction_state(df).collect()[0]
    assert (auction["trade_time"], auction["crossed"]) == (92500, True)


def test_one_sided_episodes(spark):
    no_ask = dict(ap1=0, av1=0)
    rows = [_row(93000), _row(93003, **no_ask), _row(93006, **no_ask), _row(93009), _row(93012, **no_ask),
            _row(93015, ap1=0, av1=0, bp1=0, bv1=0), _row(93018, **no_ask)]
    got = [(r["episode_no"], r["side"], r["start_time"], r["end_time"], r["n_rows"])
           for r in book_state.one_sided_episodes(snapshot_rows(spark, rows)).orderBy("episode_no").collect()]
    assert got == [(1, "ask", 93003, 93006, 2), (2, "ask", 93012, 93012, 1), (3, "ask", 93018, 93018, 1)]
