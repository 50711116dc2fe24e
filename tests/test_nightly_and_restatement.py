"""The nightly index run and the restatement of late data: their written outputs on small made-up feeds."""

import datetime as dt
import os

from lobspark.plans.nightly import run_index_job
from lobspark.plans.restatement import restate_late_data
from lobspark.sources.daily_files import read_daily_files
from snapshots import feed_line as line
from snapshots import snapshot_rows


def night(spark):
    files = {
        "a.csv": ["TradingDay,TradeTime", line(20250102, 93000, "000001.SZ", 100), line(20250102, 93003, " 000001.sz ", 700),
                  line(20250102, 93003, "000001.SZ", 103), "", line(20250104, 93003, "000001.SZ", 500)],
        "b.csv": [line(20250102, 93003, "000002.SZ", 9), line(20250103, 93000, "000001.SZ", 104), line(20250103, 93000, "999999.SZ", 1)],
        "c.csv": ["junk"],
    }
    lines = spark.createDataFrame([(f, i, x) for f, rows in files.items() for i, x in enumerate(rows, 1)],
                                  "file_path string, line_no int, line string")
    instruments = spark.createDataFrame([("000001.SZ",), ("000002.SZ",)], "code string")
    spell = ("IX300", "000001", 20250101, None)
    members = spark.createDataFrame([spell, spell, ("IX300", "000002.SZ", 20240101, 20250101), ("IX500", "000002.SZ", 20240101, None)],
                                    "index_code string, code string, from_day int, to_day int")
    calendar = spark.createDataFrame([(20250102, True), (20250103, True), (20250104, False)], "cal_day long, is_open boolean")
    return lines, instruments, members, calendar


def test_nightly_run_accounts_for_every_line(spark, tmp_path):
    out = str(tmp_path / "night")
    series = {(r.trading_day, r.bucket_time): (r.n_rows, r.alpha_1, r.alpha_17) for r in run_index_job(*night(spark), out).collect()}
    # A code with a leading space is known to the master but has no leading digits, so it is no member's row.
    assert series == {(20250102, 93000): (1, 100.0, 0.0), (20250102, 93003): (1, 103.0, 3.0), (20250103, 93000): (1, 104.0, 1.0)}
    read = spark.read.parquet
    assert {(r.file_path, r.line_no, r.reason) for r in read(f"{out}/quarantine").collect()} == {
        ("a.csv", 1, "bad_day"), ("a.csv", 5, "blank"), ("c.csv", 1, "bad_day")}
    assert {(r.file_path, r.line_no, r.reason) for r in read(f"{out}/set_aside").collect()} == {
        ("a.csv", 6, "closed_day"), ("b.csv", 3, "unknown_code")}
    counts = {r.file_path: tuple(r)[1:] for r in read(f"{out}/file_counts").collect()}
    assert counts == {"a.csv": (6, 2, 1, 1, 2), "b.csv": (3, 0, 1, 1, 1), "c.csv": (1, 1, 0, 0, 0)}
    assert all(n == sum(parts) for n, *parts in counts.values())
    assert sorted(f for f in os.listdir(f"{out}/daily") if f.endswith(".csv") and f[0] != ".") == ["0102.csv", "0103.csv"]


def test_nightly_run_without_lines(spark, tmp_path):
    lines, *tables = night(spark)
    assert run_index_job(lines.limit(0), *tables, str(tmp_path / "night")).count() == 0
    assert spark.read.parquet(str(tmp_path / "night" / "file_counts")).count() == 0


def snap(day, time, ask, late=False, code="1"):
    d = dt.datetime(2025, 1, day % 100, 15 if late else 10, 30, 1 if late else 0)
    return {"trading_day": day, "trade_time": time, "recv_ts": d, "code": code, "ap1": ask}


def test_only_files_with_changes_are_written_again(spark, tmp_path):
    rows = [snap(20250102, 93000, 1000), snap(20250102, 93003, 1000), snap(20250103, 93000, 1000), snap(20250106, 93000, 1000),
            snap(20250103, 93000, 1500, late=True, code="2"), snap(20250106, 93000, 1001, late=True, code="2"),
            {**snap(20250102, 93000, 5), "trading_day": 20240230}]
    out = str(tmp_path / "daily")
    changes = restate_late_data(snapshot_rows(spark, [r for r in rows if r["trading_day"] != 20250106]), out).collect()
    listed = {(r.trading_day, r.factor): (r.first_value, r.final_value) for r in changes}
    assert listed[20250103, "alpha_1"] == (1000.0, 1250.0)
    assert listed[20240230, "alpha_1"] == (None, 5.0)
    assert (20250102, "alpha_17") in listed and (20250102, "alpha_1") not in listed
    files = {(r.mmdd, r.tradeTime): r.alpha_1 for r in read_daily_files(spark, out).collect()}
    assert files == {("0102", "093000"): 1000, ("0102", "093003"): 1000, ("0103", "093000"): 1250, ("0230", "093000"): 5}


def test_small_changes_leave_the_published_files(spark, tmp_path):
    rows = [snap(20250102, 93000, 1000), snap(20250103, 93000, 1000), snap(20250103, 93000, 1001, late=True),
            snap(20250106, 93000, 1000), snap(20250106, 93003, 2000, late=True)]
    out = tmp_path / "daily"
    changes = restate_late_data(snapshot_rows(spark, rows), str(out)).collect()
    assert {r.trading_day for r in changes if r.factor != "alpha_17" and r.factor != "alpha_18"} == {20250106}
    assert restate_late_data(snapshot_rows(spark, [r for r in rows if r["recv_ts"].hour < 15]), str(out)).count() == 0
    assert sorted(p.name for p in out.glob("*.csv")) == ["0102.csv", "0103.csv", "0106.csv"]
