"""Curated load: distinct rows with copy counts, quarantined bad date-times, idempotent reloads."""

import datetime as dt
import os
import tempfile

from lobspark.plans import curated
from snapshots import snapshot_rows


def test_load_twice_keeps_one_copy_and_quarantines_bad_times(spark):
    good = dict(code="000001.SZ", trading_day=20240102, trade_time=93000, ap1=1010, bp1=1000,
                recv_ts=dt.datetime(2024, 1, 2, 9, 30, 1))
    rows = [good, good, dict(good, trade_time=93001),
            dict(good, trading_day=20240230),   # no such date
            dict(good, trade_time=93075)]       # 75 seconds
    df = snapshot_rows(spark, rows)
    out = os.path.join(tempfile.mkdtemp(prefix="curated-"), "t")
    curated.load_snapshots(df, out)
    curated.load_snapshots(df, out)
    table = sorted((r["trade_time"], r["n_copies"], r["stock"]) for r in curated.read_curated(spark, out).collect())
    assert table == [(93000, 2, 1), (93001, 1, 1)]
    bad = sorted((r["trading_day"], r["trade_time"]) for r in
                 curated.read_curated(spark, out, curated.QUARANTINE).collect())
    assert bad == [(20240102, 93075), (20240230, 93000)]


def test_a_corrected_reload_empties_the_quarantine(spark, tmp_path):
    bad = snapshot_rows(spark, [dict(code="000001.SZ", trading_day=20240102, trade_time=999999)])
    good = snapshot_rows(spark, [dict(code="000001.SZ", trading_day=20240102, trade_time=93000)])
    curated.load_snapshots(bad, str(tmp_path))
    assert curated.read_curated(spark, str(tmp_path), curated.QUARANTINE).count() == 1
    curated.load_snapshots(good, str(tmp_path))
    assert curated.read_curated(spark, str(tmp_path), curated.QUARANTINE).count() == 0
    assert curated.read_curated(spark, str(tmp_path)).count() == 1
