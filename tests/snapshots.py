"""Builders of small snapshot tables for tests, in the book_snapshots layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from lobspark.schema import NUMERIC_COLS

SCHEMA = T.StructType(
    [
        T.StructField("trading_day", T.IntegerType(), False),
        T.StructField("trade_time", T.IntegerType(), False),
        T.StructField("recv_ts", T.TimestampNTZType(), False),
        T.StructField("mic", T.StringType()),
        T.StructField("code", T.StringType(), False),
    ]
    + [T.StructField(c, T.LongType()) for c in NUMERIC_COLS]
)


def book(levels: dict[str, list[int]]) -> dict[str, int]:
    """Level columns from lists ``bp``, ``bv``, ``ap``, ``av`` (level 1 first)."""
    out = {}
    for name, values in levels.items():
        for i, v in enumerate(values, start=1):
            out[f"{name}{i}"] = v
    return out


def snapshot_rows(spark, rows: list[dict]):
    """A book_snapshots DataFrame; missing numeric fields are 0, ``recv_ts`` defaults from day and time."""
    out = []
    for r in rows:
        day, t = r["trading_day"], r["trade_time"]
        recv = r.get("recv_ts") or dt.datetime(2000, 1, 1) + dt.timedelta(seconds=len(out))
        vals = [day, t, recv, r.get("mic", "XSHE"), r["code"]]
        vals += [r.get(c, 0) for c in NUMERIC_COLS]
        out.append(tuple(vals))
    return spark.createDataFrame(out, SCHEMA)


def feed_line(day, time, code, ask):
    """A feed line (made up for the test) with one price and nothing else."""
    fields = ["0"] * 57
    fields[0], fields[1], fields[2], fields[4], fields[19] = str(day), str(time), f"{day}{time}000", code, str(ask)
    return ",".join(fields)
