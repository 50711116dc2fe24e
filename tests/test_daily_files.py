"""The per-day CSV sink: file names, header, order, 32-bit values, and both replacement modes."""

import os
import tempfile

from lobspark.sources.daily_files import read_daily_files, write_daily_files


def series(spark, rows):
    cols = ", ".join(f"alpha_{k} double" for k in range(1, 21))
    return spark.createDataFrame([(d, t, *([v] * 20)) for d, t, v in rows],
                                 f"trading_day int, bucket_time int, {cols}")


def test_one_sorted_file_per_month_day(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="daily-"), "out")
    rows = [(20240102, 93003, 2.5), (20240102, 93000, 1.0), (20250102, 91500, 7.0), (20240103, 130000, 0.1)]
    write_daily_files(series(spark, rows), out)
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["0102.csv", "0103.csv"]
    with open(os.path.join(out, "0102.csv")) as f:
        text = f.read().splitlines()
    assert text[0] == "tradeTime," + ",".join(f"alpha_{k}" for k in range(1, 21))
    assert [line.split(",")[0] for line in text[1:]] == ["093000", "093003", "091500"]
    back = {(r["mmdd"], r["line_no"]): r for r in read_daily_files(spark, out).collect()}
    assert back[("0102", 3)]["tradeTime"] == "091500" and back[("0102", 3)]["alpha_7"] == 7.0
    assert abs(back[("0103", 1)]["alpha_1"] - 0.1) < 1e-7


def test_whole_folder_replaced_or_only_present_days(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="daily-"), "out")
    write_daily_files(series(spark, [(20240102, 93000, 1.0), (20240103, 93000, 2.0)]), out)
    write_daily_files(series(spark, [(20240103, 93000, 3.0), (20240104, 93000, 4.0)]), out, replace="days")
    files = sorted(f for f in os.listdir(out) if not f.startswith("."))
    assert files == ["0102.csv", "0103.csv", "0104.csv"]
    back = {r["mmdd"]: r["alpha_1"] for r in read_daily_files(spark, out).collect()}
    assert back == {"0102": 1.0, "0103": 3.0, "0104": 4.0}
    write_daily_files(series(spark, [(20240103, 93000, 5.0)]), out)
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["0103.csv"]
