"""Plain SQL statements of the feed parser's results, for checking the Spark plans.

Each constant is one self-contained DuckDB query over a view ``quote_lines``
(``file_path``, ``line_no``, ``line``).
"""

from __future__ import annotations

from ..schema import FEED_NUMERIC, FEED_POS
from ..plans import factor_sql
from .feed import REQUIRED_FIELDS, USED_NUMBER_FIELDS, deeper_levels, level_position

SPLIT = """split AS (
  SELECT file_path, line_no, line, t, string_split(t, ',') AS f
  FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
        FROM quote_lines)
)"""


def _bad(pos: int) -> str:
    s = f"f[{pos + 1}]"
    return (f"({s} IS NOT NULL AND {s} <> '' AND NOT (regexp_full_match({s}, '-?[0-9]+') "
            f"AND TRY_CAST({s} AS BIGINT) IS NOT NULL))")


_TIME = f"f[{FEED_POS['trade_time'] + 1}]"
_REASON = f"""CASE WHEN t = '' THEN 'blank'
  WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{{8}}'), false) THEN 'bad_day'
  WHEN {' OR '.join(_bad(p) for p in USED_NUMBER_FIELDS)}
    OR ({_TIME} IS NOT NULL AND {_TIME} <> '' AND TRY_CAST({_TIME} AS INTEGER) IS NULL) THEN 'bad_number'
  END"""


def _num(pos: int) -> str:
    s = f"f[{pos + 1}]"
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN 0 ELSE TRY_CAST({s} AS BIGINT) END"


def _parse(strict: bool) -> str:
    extra = ""
    if strict:
        conds = [f"len(f) >= {max(REQUIRED_FIELDS) + 1}"] + [f"f[{p + 1}] <> ''" for p in REQUIRED_FIELDS]
        extra = " AND " + " AND ".join(conds)
    nums = ",\n  ".join(f"{_num(FEED_POS[c])} AS {c}" for c in FEED_NUMERIC)
    code = f"coalesce(f[{FEED_POS['code'] + 1}], '')"
    return f"""SELECT file_path, line_no, CAST(f[1] AS INTEGER) AS trading_day,
  CAST({_num(FEED_POS['trade_time'])} AS INTEGER) AS trade_time,
  coalesce(f[{FEED_POS['recv_time'] + 1}], '') AS recv_time,
  COALESCE(TRY_CAST(NULLIF(regexp_extract({code}, '^([0-9]+)', 1), '') AS INTEGER), 0) AS code,
  {nums}
FROM split WHERE ({_REASON}) IS NULL{extra}"""


# One row per field of each non-blank line.
CSV_FIELD_SPLIT_SQL = f"""WITH {SPLIT}
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS field_no, f[i] AS value
FROM (SELECT *, generate_subscripts(f, 1) AS i FROM split WHERE t <> '')"""

# Typed rows of the accepted lines.
SNAPSHOT_PARSE_SQL = f"WITH {SPLIT}\n{_parse(strict=False)}"
# Typed rows of the accepted lines that also have every used field.
SNAPSHOT_PARSE_STRICT_SQL = f"WITH {SPLIT}\n{_parse(strict=True)}"

# The same as a subquery over the split lines, for statements that bring their own.
PARSED_ROWS = _parse(strict=False)

# The factor series of the accepted lines, a stock's rows ordered by day, time,
# arrival-time text, file and line.
FEED_FACTOR_SERIES_SQL = factor_sql.feed_series(
    f"{SPLIT},\nclean AS (SELECT code AS stock, * FROM ({_parse(strict=False)}))"
)
# Rejected lines and the first reason that applies.
MALFORMED_LINE_QUARANTINE_SQL = f"""WITH {SPLIT}
SELECT file_path, line_no, reason, line
FROM (SELECT *, {_REASON} AS reason FROM split) WHERE reason IS NOT NULL"""

# The daily files of the feed's factor series: per month-day, in day and time order.
FEED_DAILY_FACTOR_FILES_SQL = factor_sql.daily_lines(FEED_FACTOR_SERIES_SQL)


def _custom_series(first: int, last: int, lag: int, eps: str) -> str:
    deeper = {c: level_position(c) for c in deeper_levels(10)}
    weights = {i: "0.333333e0" if i == 3 else f"(1e0 / {i})" for i in range(1, 11)}
    depth = {s: " + ".join(f"{s}v{i}::DOUBLE" for i in weights) for s in "ba"}
    weighted = {s: " + ".join(f"{s}v{i}::DOUBLE * {w}" for i, w in weights.items()) for s in "ba"}
    order = "OVER (PARTITION BY code ORDER BY trading_day, trade_time, recv_time, file_path, line_no)"
    change = "CASE WHEN coalesce(p.trade_time, 0) = 0 THEN 0e0 ELSE {0} - p.{0} END"
    source = f"WITH {SPLIT}\n{_parse(strict=False)}".replace("FROM quote_lines", "FROM archive_lines").replace(
        "\nFROM split WHERE", "".join(f",\n  {_num(p)} AS {c}" for c, p in deeper.items()) + "\nFROM split WHERE")
    return f"""WITH parsed AS ({source} AND NOT ({' OR '.join(f"coalesce({_bad(p)}, false)" for p in deeper.values())})),
rows AS (
  SELECT *, (ap1::DOUBLE + bp1::DOUBLE) / 2 AS mid, {depth['b']} AS bids, {depth['a']} AS asks,
    {weighted['b']} AS near_bids, {weighted['a']} AS near_asks, bids / (asks + {eps}) AS ratio
  FROM parsed WHERE trading_day BETWEEN {first} AND {last}
),
lagged AS (
  SELECT *, lag(struct_pack(trade_time := trade_time, ap1 := ap1, mid := mid, ratio := ratio), {lag}) {order} AS p FROM rows
)
SELECT trading_day, {factor_sql.bucket_sql('trade_time')} AS bucket_time, count(*) AS n_rows,
  avg((bids - asks) / (bids + asks + {eps})) AS alpha_5,
  avg(ratio) AS alpha_9,
  avg((near_bids - near_asks) / (near_bids + near_asks + {eps})) AS alpha_16,
  avg({change.format('ap1')}) AS alpha_17,
  avg({change.format('mid')}) AS alpha_18,
  avg({change.format('ratio')}) AS alpha_19
FROM lagged GROUP BY ALL"""


# Six factors of the archived feed over ten levels, with a lag of 20 rows and epsilon 1.
CUSTOM_FACTOR_SERIES_SQL = _custom_series(20240103, 20250106, 20, "1e0")

# The daily files' data lines of the archive's factor series.
ARCHIVE_DAILY_FILES_SQL = FEED_DAILY_FACTOR_FILES_SQL.replace("FROM quote_lines", "FROM archive_lines")
