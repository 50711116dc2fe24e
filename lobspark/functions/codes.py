"""Instrument-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stock_number(code: Column | str) -> Column:
    """Integer of the code's leading ASCII digits; 0 when it starts otherwise.

    ``000001.SZ`` gives 1 and ``600519.SH`` gives 600519, so the exchange
    suffix and its case never matter; `` 000001.SZ`` (leading space) and
    ``SZ1234`` give 0. A digit run too long for an int also gives 0.
    """
    if isinstance(code, str):
        return F.expr(stock_number_sql(code))
    digits = F.regexp_extract(code, r"^([0-9]+)", 1)
    number = F.when(digits == "", F.lit(None)).otherwise(digits.try_cast("int"))
    return F.coalesce(number, F.lit(0)).cast("int")


def stock_number_sql(code: str) -> str:
    """SQL text of :func:`stock_number` for a column name."""
    return f"CAST(coalesce(try_cast(nullif(regexp_extract({code}, '^([0-9]+)', 1), '') AS INT), 0) AS INT)"


def master_code(code: Column | str) -> Column:
    """A snapshot code as the instrument master spells it: trimmed, upper case."""
    return F.upper(F.trim(_col(code)))
