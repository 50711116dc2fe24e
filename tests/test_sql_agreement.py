"""Jobs on the given tables against the plain SQL statements kept beside them (run in DuckDB).

The tables come from ``$TEST_DATA_DIR/sf0.001`` (and the folder of odd rows
when present).
"""

import os

import duckdb
import pytest

from frames import assert_same_rows
from lobspark import jobs
from lobspark.plans import (
    book_state_sql,
    cross_section_sql,
    factor_sql,
    factor_views_sql,
    nightly_sql,
    reports_sql,
    restatement_sql,
    trading_sql,
    versions_sql,
)
from lobspark.sources import feed_sql

TABLES = ["book_snapshots", "quote_lines", "archive_lines", "instruments", "index_members", "exchange_calendar"]

CASES = {
    "factor_series": factor_sql.FACTOR_SERIES_SQL,
    "factor_series_daily_reset": factor_sql.FACTOR_SERIES_DAILY_RESET_SQL,
    "factor_series_levels_10": factor_sql.FACTOR_SERIES_LEVELS_10_SQL,
    "snapshot_factors": factor_sql.SNAPSHOT_FACTORS_SQL,
    "previous_snapshot": factor_sql.PREVIOUS_SNAPSHOT_SQL,
    "book_measures": factor_sql.BOOK_MEASURES_SQL,
    "session_bucket": factor_sql.SESSION_BUCKET_SQL,
    "snapshot_parse": feed_sql.SNAPSHOT_PARSE_SQL,
    "malformed_line_quarantine": feed_sql.MALFORMED_LINE_QUARANTINE_SQL,
    "factor_job_custom_parameters": feed_sql.CUSTOM_FACTOR_SERIES_SQL,
    "nightly_index_factor_run": nightly_sql.NIGHTLY_INDEX_FACTOR_RUN_SQL,
    "late_data_restatement": restatement_sql.LATE_DATA_RESTATEMENT_SQL,
    "factor_run_acceptance": versions_sql.RUN_ACCEPTANCE_SQL,
    "snapshot_version_history": versions_sql.VERSION_HISTORY_SQL,
    "trade_minute_bars": trading_sql.TRADE_MINUTE_BARS_SQL,
    "round_trip_cost_by_size": trading_sql.ROUND_TRIP_COST_SQL,
    "order_flow_price_impact": trading_sql.ORDER_FLOW_PRICE_IMPACT_SQL,
    "imbalance_long_short_backtest": trading_sql.IMBALANCE_BACKTEST_SQL,
    "data_quality_summary": reports_sql.DATA_QUALITY_SUMMARY_SQL,
    "late_arrival_report": reports_sql.LATE_ARRIVAL_REPORT_SQL,
    "index_membership_asof": reports_sql.INDEX_MEMBERSHIP_ASOF_SQL,
    "one_sided_episodes": book_state_sql.ONE_SIDED_EPISODES_SQL,
    "realized_volatility_daily": book_state_sql.REALIZED_VOLATILITY_DAILY_SQL,
    "industry_factor_series": factor_views_sql.INDUSTRY_FACTOR_SERIES_SQL,
    "cross_section_median": cross_section_sql.CROSS_SECTION_MEDIAN_SQL,
    "factor_decile_returns": cross_section_sql.FACTOR_DECILE_RETURNS_SQL,
    "grid_asof_panel": cross_section_sql.GRID_ASOF_PANEL_SQL,
}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    want = con.execute(CASES[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(got, want[list(got.columns)])
