"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet file per table (``book_snapshots.parquet``,
``quote_lines.parquet``, ``instruments.parquet``, ``index_members.parquet``,
``exchange_calendar.parquet``). Every job reads whole tables and leaves the
work to Spark; nothing is collected to the driver. Jobs that write files put
them under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.codes import stock_number
from .functions.factors import book_measures as measure_exprs
from .functions.times import mmdd_label, session_bucket as bucket_expr, time_label
from .plans import (
    acceptance,
    book_state,
    cross_section,
    curated,
    factor_stats,
    factor_views,
    grid,
    incremental,
    nightly,
    prediction,
    regimes,
    reports,
    restatement,
    trading,
    versions,
)
from .plans import factor_job as fj
from .plans.feed_job import feed_factor_series
from .session import materialize, scratch_path
from .sources import daily_files, feed
from .schema import level_cols
from .sources.snapshots import prepare_snapshots, read_snapshots, read_table

BOUNDED_DAYS = fj.BOUNDED_DAY_RANGE


# ---------------------------------------------------------------- factor series

def factor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and session bucket, the mean of the 20 factors over all snapshots."""
    return fj.factor_series(read_snapshots(spark, folder))


def factor_series_daily_reset(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series with each stock's previous row confined to the same day."""
    return fj.factor_series(read_snapshots(spark, folder), reset_daily=True)


def factor_series_levels_10(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series over all ten book levels."""
    return fj.factor_series(read_snapshots(spark, folder), levels=10)


def factor_series_bounded_days(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series after keeping days 20140101..20250104 before the lag."""
    return fj.factor_series(read_snapshots(spark, folder), day_range=BOUNDED_DAYS)


def factor_series_custom_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series of continuous trading alone, without the closing auction, over four days.

    Sessions are 09:30:00-11:30:00 and 13:00:00-14:57:00, days 20250102 to 20250107.
    """
    return fj.factor_series(read_snapshots(spark, folder), day_range=(20250102, 20250107),
                            sessions=((34200, 41400), (46800, 53820)))


def spread_mid_change_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket, the mean best spread and the mean mid-price change."""
    out = fj.factor_series(read_snapshots(spark, folder), factors=["alpha_1", "alpha_18"])
    return out.select("trading_day", "bucket_time", "n_rows",
                      F.col("alpha_1").alias("mean_spread"), F.col("alpha_18").alias("mean_mid_change"))


def snapshot_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot with its session bucket and 20 factors, before averaging."""
    return fj.snapshot_factors(read_snapshots(spark, folder))


def partial_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket, the row count and the 20 factor sums (mergeable)."""
    return fj.partial_sums(read_snapshots(spark, folder))


def merged_partials(spark: SparkSession, folder: str, n_batches: int = 2) -> DataFrame:
    """Partial sums of separate batches of stocks, merged into the factor means.

    The batches split the stocks by a hash of the stock number; together they
    hold every row, and each stock's rows stay in one batch so its previous
    rows are unchanged.
    """
    snaps = read_snapshots(spark, folder)
    batch = F.pmod(F.xxhash64(stock_number("code")), F.lit(n_batches))
    parts = [fj.partial_sums(snaps.where(batch == b)) for b in range(n_batches)]
    return fj.merge_partials(*parts)


def finite_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, rows in and rows removed by the non-finite factor check."""
    return fj.finite_filter_counts(read_snapshots(spark, folder))


def bucket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket: rows, distinct stocks, and stocks with several rows."""
    return fj.bucket_coverage(read_snapshots(spark, folder))


def time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Month-day and six-digit time labels of each day and bucket of the factor series."""
    keys = fj.factor_series(read_snapshots(spark, folder), factors=[]).select("trading_day", "bucket_time")
    return keys.select("trading_day", "bucket_time",
                       mmdd_label("trading_day").alias("mmdd"), time_label("bucket_time").alias("time_label"))


# ------------------------------------------------------------- per-row building blocks

def book_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot (repeats kept): depths, notionals, mid, weighted depths, depth ratio."""
    rows = prepare_snapshots(read_snapshots(spark, folder), cols=level_cols(5))
    m = measure_exprs(5)
    return rows.select("stock", "code", "trading_day", "trade_time", "recv_ts",
                       *[m[k].alias(k) for k in m])


def previous_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot with its stock's previous snapshot, across lunch and days."""
    return fj.previous_rows(read_snapshots(spark, folder))


def previous_snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot with its stock's previous snapshot of the same day."""
    return fj.previous_rows(read_snapshots(spark, folder), reset_daily=True)


def session_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw trade_time with its clamped session bucket."""
    times = read_snapshots(spark, folder).select("trade_time").distinct()
    return times.select("trade_time", bucket_expr("trade_time").alias("bucket_time"))


def code_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct code spelling with its integer stock number."""
    codes = read_snapshots(spark, folder).select("code").distinct()
    return codes.select("code", stock_number("code").alias("stock"))


def day_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose trading day lies in 20140101..20250104, compared as integers."""
    rows = read_snapshots(spark, folder).select("code", "trading_day", "trade_time", "recv_ts")
    return fj.filter_days(rows, *BOUNDED_DAYS)


# ------------------------------------------------------------------ raw feed lines

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_lines")


def csv_field_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank feed line split into its positional fields."""
    return feed.split_fields(_lines(spark, folder))


def snapshot_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines parsed by position into typed snapshot rows; malformed lines dropped."""
    return feed.parse_lines(_lines(spark, folder))


def snapshot_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As ``snapshot_parse``, also dropping lines with a missing or empty used field."""
    return feed.parse_lines(_lines(spark, folder), strict=True)


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: every feed line the parser rejects, with the first reason that applies."""
    return materialize(feed.quarantine_lines(_lines(spark, folder)), "quarantine")


def factor_series_from_lines(lines: DataFrame) -> DataFrame:
    """The factor series of raw feed lines (file_path, line_no, line)."""
    return feed_factor_series(lines)


def feed_factor_series_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series of the feed lines that have every used field filled."""
    return feed_factor_series(_lines(spark, folder), strict=True)


def factor_job_from_csv(spark: SparkSession, input_path: str, **options) -> DataFrame:
    """The factor series of every feed file under ``input_path``, read recursively.

    Options: ``levels``, ``reset_daily``, ``strict``, ``day_range``, ``sessions``,
    ``lag``, ``eps`` and ``factors``.
    """
    return feed_factor_series(feed.read_feed_rows(spark, input_path), **options)


def factor_job_custom_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Six factors of the archived feed over ten levels, changes against the 20th earlier snapshot, epsilon 1.

    Days 20240103 to 20250106. With snapshots every three seconds, 20 rows are
    about a minute of trading.
    """
    return feed_factor_series(
        read_table(spark, folder, "archive_lines"), levels=10, day_range=(20240103, 20250106), lag=20, eps=1.0,
        factors=["alpha_5", "alpha_9", "alpha_16", "alpha_17", "alpha_18", "alpha_19"])


def run_factor_job(spark: SparkSession, input_path: str, output_path: str, **options) -> None:
    """The whole job: every feed file under ``input_path`` to one ``MMDD.csv`` per day in ``output_path``.

    The output folder is replaced as a whole, so days absent from this run
    disappear and a rerun after a stop leaves exactly a clean run's files.
    Takes the options of :func:`factor_job_from_csv`.
    """
    daily_files.write_daily_files(factor_job_from_csv(spark, input_path, **options), output_path)


def nightly_index_factor_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run on the feed lines: quarantine, set-aside rows, IX300's daily factor files and counts per file."""
    return nightly.run_index_job(
        _lines(spark, folder), read_table(spark, folder, "instruments"), read_table(spark, folder, "index_members"),
        read_table(spark, folder, "exchange_calendar"), scratch_path(spark, "nightly"))


# ------------------------------------------------------------------ file outputs

def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Factor means changed by snapshots that arrived after 15:30:00, with their daily files written again."""
    return restatement.restate_late_data(read_snapshots(spark, folder), scratch_path(spark, "daily-files"))



def write_factor_files(spark: SparkSession, folder: str, output: str, replace: str = "all",
                       first_day: int | None = None) -> None:
    """Compute the factor series of ``folder``'s snapshots and write it as daily files to ``output``.

    ``first_day`` keeps only snapshots of that day and later (before the lag).
    """
    snaps = read_snapshots(spark, folder)
    if first_day is not None:
        snaps = snaps.where(F.col("trading_day") >= first_day)
    daily_files.write_daily_files(fj.factor_series(snaps), output, replace=replace)


def daily_factor_files(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series written as one MMDD.csv per month-day (folder replaced), read back."""
    out = scratch_path(spark, "daily-files")
    write_factor_files(spark, folder, out)
    return daily_files.read_daily_files(spark, out)


def daily_files_day_overwrite(spark: SparkSession, folder: str, second_run_from: int = 20250106) -> DataFrame:
    """Daily files of all days, then a second run on later days replacing only its month-days."""
    out = scratch_path(spark, "daily-files")
    write_factor_files(spark, folder, out)
    write_factor_files(spark, folder, out, replace="days", first_day=second_run_from)
    return daily_files.read_daily_files(spark, out)


def daily_files_two_years(spark: SparkSession, folder: str) -> DataFrame:
    """Daily files of the archive's factor series, read back; equal month-days of two years share a file."""
    out = scratch_path(spark, "daily-files")
    daily_files.write_daily_files(feed_factor_series(read_table(spark, folder, "archive_lines")), out)
    return daily_files.read_daily_files(spark, out)


def incremental_factor_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the snapshots one trading day at a time to a stored partial table, then reapply one day.

    The day list is one small value per trading day; each application is a
    Spark job over that day's rows and the stored per-stock last rows.
    """
    state = scratch_path(spark, "partials")
    snaps = read_snapshots(spark, folder)
    days = sorted(r[0] for r in snaps.select("trading_day").distinct().collect())
    for day in days:
        incremental.apply_day(spark, snaps, day, state)
    if days:
        incremental.apply_day(spark, snaps, days[len(days) // 2], state)
    return incremental.stored_series(spark, state)


def curated_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshots into the curated day-partitioned table (twice, as a rerun would) and read it."""
    out = scratch_path(spark, "curated")
    snaps = read_snapshots(spark, folder)
    curated.load_snapshots(snaps, out)
    curated.load_snapshots(snaps, out)
    return curated.read_curated(spark, out)


# ------------------------------------------------------------------ feed monitoring

def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshot rows with their number of copies."""
    return reports.snapshot_dedup(read_snapshots(spark, folder))


def duplicate_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows, distinct rows, repeats, and distinct rows sharing code and time."""
    return reports.duplicate_report(read_snapshots(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows arriving over five minutes after their event time, early rows, worst delay."""
    return reports.late_arrival_report(read_snapshots(spark, folder))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: snapshot rows with each kind of defect."""
    return reports.quality_summary(read_snapshots(spark, folder))


def unknown_instrument_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code spellings that match no instrument of the master."""
    return reports.unknown_instruments(read_snapshots(spark, folder), read_table(spark, folder, "instruments"))


def listing_period_check(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of instruments dated outside their listing period."""
    return reports.listing_period_violations(read_snapshots(spark, folder),
                                             read_table(spark, folder, "instruments"))


def calendar_day_check(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot days that are not open trading days of the exchange calendar."""
    return reports.calendar_day_check(read_snapshots(spark, folder), read_table(spark, folder, "exchange_calendar"))


def index_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Index joins and leaves inside the calendar's date range."""
    return reports.membership_changes(read_table(spark, folder, "index_members"),
                                      read_table(spark, folder, "exchange_calendar"))


def index_membership_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Per index and open day, the member stocks in force."""
    return reports.membership_asof(read_table(spark, folder, "index_members"),
                                   read_table(spark, folder, "exchange_calendar"))


def index_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per index and open day, members with and without snapshots."""
    return reports.index_coverage(read_snapshots(spark, folder), read_table(spark, folder, "index_members"),
                                  read_table(spark, folder, "exchange_calendar"))


# ------------------------------------------------------------------ per stock and day

def mid_ohlc_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, open, high, low and close of the continuous-session mid."""
    return book_state.mid_ohlc(read_snapshots(spark, folder))


def closing_book_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, the book of the last snapshot at or before 15:00:00."""
    return book_state.closing_state(read_snapshots(spark, folder))


def opening_auction_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, the last call-auction book and whether it is crossed."""
    return book_state.opening_auction_state(read_snapshots(spark, folder))


def realized_volatility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, the realized variance of mid log returns."""
    return book_state.realized_variance(read_snapshots(spark, folder))


def depth_profile_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock, day and level 1-10, mean volumes and empty-level shares."""
    return book_state.depth_profile(read_snapshots(spark, folder))


def snapshot_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, the longest silence between continuous-session snapshots."""
    return book_state.gap_report(read_snapshots(spark, folder))


def one_sided_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of a stock's day with one side of the book empty."""
    return book_state.one_sided_episodes(read_snapshots(spark, folder))


# ------------------------------------------------------------------ grouped factor views

def stock_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day: rows, time range, spread and imbalance statistics."""
    return factor_views.stock_day_summary(read_snapshots(spark, folder))


def stock_minute_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock, day and minute, the mean of each factor."""
    return factor_views.stock_minute_factors(read_snapshots(spark, folder))


def factor_series_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The factor series resampled to one row per day and minute."""
    return factor_views.minute_bars(read_snapshots(spark, folder))


def intraday_spread_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Relative spread, depth and imbalance by minute of the day, over all days and stocks."""
    return factor_views.intraday_spread_profile(read_snapshots(spark, folder))


def index_factor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per index, day and bucket, the mean factors over the index's members that day."""
    return factor_views.index_factor_series(read_snapshots(spark, folder), read_table(spark, folder, "index_members"))


def index_weighted_factor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per index, day and bucket, the index-weight-weighted mean factors over member rows."""
    return factor_views.index_weighted_factor_series(read_snapshots(spark, folder),
                                                     read_table(spark, folder, "index_members"))


def industry_factor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry, day and bucket, the mean factors."""
    return factor_views.industry_factor_series(read_snapshots(spark, folder), read_table(spark, folder, "instruments"))


# ------------------------------------------------------------------ per-snapshot analytics

def forward_mid_return(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the mid change to the stock's next snapshot of the day."""
    return cross_section.forward_mid_return(read_snapshots(spark, folder))


def cross_section_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Relative spread and imbalance standardized within each day and bucket."""
    return cross_section.cross_section_zscores(read_snapshots(spark, folder))


def cross_section_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket, the exact medians of relative spread and imbalance."""
    return cross_section.cross_section_median(read_snapshots(spark, folder))


def factor_decile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, imbalance deciles with their mean next mid change."""
    return cross_section.factor_decile_returns(read_snapshots(spark, folder))


def top_imbalance_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket, the five snapshots with the largest absolute imbalance."""
    return cross_section.top_imbalance(read_snapshots(spark, folder))


def widest_spread_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten stocks with the widest mean relative spread (at least 20 rows)."""
    return cross_section.widest_spread(read_snapshots(spark, folder))


def factor_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, the lag-one autocorrelation of the five-level imbalance."""
    return cross_section.factor_autocorrelation(read_snapshots(spark, folder))


def factor_correlation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the correlation of every pair of factors."""
    return cross_section.factor_correlations(read_snapshots(spark, folder))


def factor_rank_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and factor, the rank correlation with the next mid change."""
    return cross_section.factor_rank_ic(read_snapshots(spark, folder))


def robust_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose relative spread is far from the stock-day median."""
    return cross_section.robust_outliers(read_snapshots(spark, folder))


def approx_factor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, 1%, 50% and 99% quantiles of relative spread and imbalance."""
    return cross_section.approx_quantiles(read_snapshots(spark, folder))


def approx_distinct_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and bucket, rows and an estimate of distinct stocks."""
    return cross_section.approx_distinct_stocks(read_snapshots(spark, folder))


def approx_top_active_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten stocks with the most snapshots."""
    return cross_section.top_active_stocks(read_snapshots(spark, folder))


def grid_asof_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's best quotes carried forward onto a regular 3-second grid within each day."""
    return grid.asof_panel(read_snapshots(spark, folder))


def grid_asof_factor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-sectional single-snapshot factor means on the 3-second grid."""
    return grid.asof_factor_series(read_snapshots(spark, folder))


def factor_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the principal-component spectrum of the cross-sectional factor series."""
    return factor_stats.factor_pca(read_snapshots(spark, folder))


def return_ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, ridge coefficients of the next mid change on six standardized book factors."""
    return factor_stats.ridge_coefficients(read_snapshots(spark, folder))


def factor_run_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the factor run agrees with the file-by-file run it replaces, per day and factor of the archive."""
    return acceptance.accept_feed_run(read_table(spark, folder, "archive_lines"))


def snapshot_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each stock's book at each time, with the period in which it was the latest known."""
    return versions.version_history(read_snapshots(spark, folder))


# ------------------------------------------------------------------ trading and prediction

def trade_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Trade bars per stock, day and minute from last prices and running totals."""
    return trading.trade_minute_bars(read_snapshots(spark, folder))


def round_trip_cost_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock, day and order amount, the mean cost of buying and at once selling."""
    return trading.round_trip_cost(read_snapshots(spark, folder))


def order_flow_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and day, how far the mid moves per unit of net order flow."""
    return trading.order_flow_impact(read_snapshots(spark, folder))


def imbalance_long_short_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return of buying the stocks with the highest book imbalance and selling the lowest."""
    return trading.imbalance_backtest(read_snapshots(spark, folder))


def multi_factor_stock_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All stocks ranked per day by their factors, each weighted by how well it predicted on earlier days."""
    return prediction.rank_stocks(read_snapshots(spark, folder), read_table(spark, folder, "exchange_calendar"))


def direction_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and test accuracy of a logistic model of the next mid change's direction."""
    return prediction.direction_model(read_snapshots(spark, folder))


def volatility_regime_hmm(spark: SparkSession, folder: str) -> DataFrame:
    """The market's calm or turbulent regime at every bucket, from a hidden-state model."""
    return regimes.volatility_regimes(read_snapshots(spark, folder))
