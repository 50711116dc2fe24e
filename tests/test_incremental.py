"""Day-at-a-time partial table: a day's first row follows the previous day's last row; reapplying replaces."""

import os
import tempfile

from lobspark.plans import factor_job as fj
from lobspark.plans import incremental
from snapshots import snapshot_rows


def test_days_applied_in_turn_equal_the_whole_series(spark):
    rows = []
    for day, base in ((20240102, 1000), (20240103, 1100), (20240104, 1200)):
        for i, t in enumerate((93000, 93003, 130000)):
            rows.append(dict(code="000001.SZ", trading_day=day, trade_time=t, ap1=base + 10 * i, bp1=base - 10,
                             bv1=100 + i, av1=200))
            rows.append(dict(code="000002.SZ", trading_day=day, trade_time=t, ap1=base + 20 * i, bp1=base - 20,
                             bv1=300, av1=100 + i))
    rows.append(dict(rows[-1]))
    df = snapshot_rows(spark, rows)
    state = os.path.join(tempfile.mkdtemp(prefix="incr-"), "state")
    for day in (20240102, 20240103, 20240104, 20240103):
        incremental.apply_day(spark, df, day, state)
    got = {(r["trading_day"], r["bucket_time"]): r for r in incremental.stored_series(spark, state).collect()}
    want = {(r["trading_day"], r["bucket_time"]): r for r in fj.factor_series(df).collect()}
    assert sorted(got) == sorted(want)
    for k in want:
        for c in want[k].asDict():
            assert abs(got[k][c] - want[k][c]) <= 1e-9 * max(1.0, abs(want[k][c])), (k, c)


def test_a_days_rows_are_read_and_moved_once(spark, monkeypatch):
    rows = [dict(code=c, trading_day=day, trade_time=93000 + i, ap1=1010 + i, bp1=1000, bv1=100, av1=200)
            for c in ("000001.SZ", "000002.SZ") for day in (20240102, 20240103) for i in range(3)]
    path = os.path.join(tempfile.mkdtemp(prefix="incr-"), "rows")
    snapshot_rows(spark, rows).write.parquet(path)
    state = os.path.join(os.path.dirname(path), "state")
    plans, write = [], incremental._write_day

    def seen(df, *where):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        write(df, *where)

    monkeypatch.setattr(incremental, "_write_day", seen)
    for day in (20240102, 20240103):
        incremental.apply_day(spark, spark.read.parquet(path), day, state)
    # For each day there is a plan for the sums and one for the last rows.
    assert "ReusedExchange" in plans[0] and "ReusedExchange" in plans[2]
    wide = [x for x in plans[2].split("\n") if "REPARTITION_BY_COL" in x and "ReusedExchange" not in x]
    assert len(wide) == 1
