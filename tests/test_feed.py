"""Raw feed lines: positional parsing, dirty lines, quarantine reasons, recursive file reading."""

import os
import tempfile

import pytest

from lobspark.jobs import factor_job_from_csv
from lobspark.plans.feed_job import feed_factor_series

# A well-formed line (made up for the test): day, time, arrival, market, code,
# seven unused fields, both book totals, three unused fields, levels 1-5, levels 6-10.
GOOD = ("20240102,093000,0,XSHE,000001.SZ,0,0,0,0,0,0,0,6000,4000,0,0,0,"
        "1000,100,1010,300,990,200,1020,200,980,300,1030,200,970,400,1040,200,960,500,1050,100,"
        + ",".join(["0"] * 20))


def with_field(line, pos, value):
    f = line.split(",")
    f[pos] = value
    return ",".join(f)


CASES = [
    # name, line, parsed bp1 (None: rejected), strict keeps it, quarantine reason
    ("header", "TradingDay,TradeTime,RecvTime,MIC,SecurityID", None, False, "bad_day"),
    ("blank", "", None, False, "blank"),
    ("carriage return only", "\r", None, False, "blank"),
    ("good", GOOD, 1000, True, None),
    ("good with CR", GOOD + "\r", 1000, True, None),
    ("empty bp1", with_field(GOOD, 17, ""), 0, False, None),
    ("negative bp1", with_field(GOOD, 17, "-5"), -5, True, None),
    ("decimal bp1", with_field(GOOD, 17, "12.5"), None, False, "bad_number"),
    ("overflow bp1", with_field(GOOD, 17, "99999999999999999999"), None, False, "bad_number"),
    ("20 fields", ",".join(GOOD.split(",")[:20]), 1000, False, None),
    ("59 fields", GOOD + ",1,2", 1000, True, None),
    ("junk in field 6", with_field(GOOD, 6, "x" * 2000), 1000, True, None),
    ("CR after a number", with_field(GOOD, 17, "77\r"), None, False, "bad_number"),
    ("CR after the day", with_field(GOOD, 0, "20240102\r"), None, False, "bad_day"),
    ("seven-digit day", with_field(GOOD, 0, "2024010"), None, False, "bad_day"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, c[1]) for i, c in enumerate(CASES)],
                                 "file_path string, line_no int, line string")


def test_ten_level_series_from_lines(spark):
    fields = GOOD.split(",")
    fields[37:41] = ["950", "600", "1060", "700"]
    df = spark.createDataFrame([("f", 1, ",".join(fields))], "file_path string, line_no int, line string")
    five = feed_factor_series(df).first()
    ten = feed_factor_series(df, levels=10).first()
    assert ten["alpha_6"] == five["alpha_6"] + 600 and ten["alpha_7"] == five["alpha_7"] + 700
    assert ten["alpha_1"] == five["alpha_1"]
