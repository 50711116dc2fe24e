"""What trading on the book would have cost or earned: bars, price impact, round-trip costs and a backtest.

Orders within a stock's day are those of :mod:`.book_state`. First and last
rows of a minute or a five-minute period come from map-side aggregates, so a
busy stock never has to fit in one task; windows run over the few periods of
a stock's day or over the stocks of one period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.factors import EPS
from ..functions.times import in_continuous_session
from ..operators.sequence import collapse_copies, with_neighbor
from ..schema import EVENT_ORDER, level_cols
from ..sources.snapshots import prepare_snapshots, snapshots_by_minute
from .book_state import KEYS, order_key

#: Price units in one currency unit.
PRICE_UNITS = 10_000
#: Every five minutes of continuous trading, from five minutes after each open.
TRADING_TIMES = [m // 60 * 10000 + m % 60 * 100 for m in [*range(9 * 60 + 35, 11 * 60 + 31, 5), *range(13 * 60 + 5, 15 * 60 + 1, 5)]]


def _listed(rows: DataFrame) -> DataFrame:
    """Rows whose code names a stock."""
    return rows.where(F.col("stock") != 0)


def _quoted(rows: DataFrame) -> DataFrame:
    return rows.where(in_continuous_session("trade_time") & (F.col("bp1") > 0) & (F.col("ap1") > 0))


def _minute() -> Column:
    return F.floor(F.col("trade_time") / 100).cast("int").alias("minute")


def trade_minute_bars(snapshots: DataFrame) -> DataFrame:
    """Trade bars per stock, day and minute with any row: prices, and what the day's running totals gained.

    A minute's trades, volume and value are its last totals less those of the
    stock's minute before it that day, however long ago, so they add up to the
    day's last totals. Rows without a last price or with a missing total are left
    out; vwap is NULL unless volume is above 0.
    """
    totals = ["num_trades", "total_volume", "total_value"]
    told = snapshots.where(" AND ".join(f"{c} IS NOT NULL" for c in totals))
    rows = _listed(prepare_snapshots(told)).where(in_continuous_session("trade_time") & (F.col("last_px") > 0))
    bars = rows.groupBy(*KEYS, _minute()).agg(
        F.min_by("last_px", order_key()).alias("open_px"), F.max("last_px").alias("high_px"), F.min("last_px").alias("low_px"),
        F.max_by(F.struct("last_px", *totals), order_key()).alias("_last"))
    day = Window.partitionBy(*KEYS).orderBy("minute")
    gained = [(F.col(f"_last.{c}") - F.coalesce(F.lag(f"_last.{c}").over(day), F.lit(0))).alias(name)
              for c, name in zip(totals, ("trades", "volume", "value"))]
    out = bars.select(*KEYS, "minute", "open_px", "high_px", "low_px", F.col("_last.last_px").alias("close_px"), *gained)
    return out.withColumn("vwap", F.when(F.col("volume") > 0, F.col("value") / F.col("volume")))


def order_flow_impact(snapshots: DataFrame) -> DataFrame:
    """Per stock and day, how far the mid moves per unit of net order flow at the best quotes, from minute totals.

    Flow counts volume that joins or leaves the best bid and ask between
    consecutive rows: buying interest adds, selling interest subtracts. The
    impact is the slope of the minutes' mid moves on their flows, r2 the square of
    their correlation; both are NULL with under three minutes or a constant flow,
    r2 also with a constant move. An exact repeat adds no flow and no move.
    """
    best = ["bp1", "bv1", "ap1", "av1"]
    distinct = collapse_copies(_quoted(_listed(prepare_snapshots(snapshots_by_minute(snapshots)).drop("code"))))
    rows = with_neighbor(distinct, best, EVENT_ORDER, across_days=False, prefix="p_")
    flow = " ".join([
        "CASE WHEN bp1 >= p_bp1 THEN bv1 ELSE 0 END - CASE WHEN bp1 <= p_bp1 THEN p_bv1 ELSE 0 END",
        "- CASE WHEN ap1 <= p_ap1 THEN av1 ELSE 0 END + CASE WHEN ap1 >= p_ap1 THEN p_av1 ELSE 0 END"])
    first = F.col("p_bp1").isNull()
    minutes = rows.groupBy(*KEYS, _minute()).agg(
        F.sum(F.when(first, 0).otherwise(F.expr(flow))).cast("double").alias("flow"),
        F.sum(F.when(first, 0).otherwise(F.col("ap1") + F.col("bp1") - F.col("p_ap1") - F.col("p_bp1")) / 2).alias("move"))
    fit = minutes.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_minutes"), F.var_pop("flow").alias("_ff"), F.var_pop("move").alias("_mm"),
        F.covar_pop("flow", "move").alias("_fm"))
    enough = (F.col("n_minutes") >= 3) & (F.col("_ff") > 0)
    return fit.select(*KEYS, "n_minutes", F.when(enough, F.col("_fm") / F.col("_ff")).alias("impact"),
                      F.when(enough & (F.col("_mm") > 0), F.col("_fm") / F.col("_ff") * F.col("_fm") / F.col("_mm")).alias("r2"))


def _average_price(side: str, amount: int, levels: int) -> str:
    """SQL text of the mean price of taking levels in order until exactly ``amount`` is traded; needs ``_<side>value<i>``."""
    taken, shares = "0.0D", []
    for i in range(1, levels + 1):
        value = f"_{side}value{i}"
        part = f"greatest(least({value}, {amount}D - ({taken})), 0.0D)"
        shares.append(f"CASE WHEN {value} > 0 THEN {part} / {side}p{i} ELSE 0.0D END")
        taken = f"_{side}until{i}"
    return f"{amount}D / ({' + '.join(shares)})"


def round_trip_cost(snapshots: DataFrame, amounts: tuple[int, ...] = (20_000, 100_000, 500_000), levels: int = 10) -> DataFrame:
    """Per stock, day and order amount (currency units), the mean cost of buying and at once selling, in basis points.

    A buy takes ask levels from the best on until exactly the amount is spent, a
    sell takes bid levels until it is received; shares may be fractions, and levels
    without a price or volume are skipped. Rows whose two sides both hold the
    amount are filled (``n_filled`` of ``n_rows``); the mean is over those.
    """
    rows = _quoted(_listed(prepare_snapshots(snapshots, cols=level_cols(levels))))
    sides = [f"{s}p{i}" for s in "ab" for i in range(1, levels + 1)]
    value = {c: F.expr(f"CASE WHEN {c} > 0 AND {c[0]}v{c[2:]} > 0 THEN CAST({c} AS DOUBLE) * {c[0]}v{c[2:]} ELSE 0.0D END")
             for c in sides}
    rows = rows.withColumns({f"_{c[0]}value{c[2:]}": v for c, v in value.items()})
    rows = rows.withColumns({f"_{s}until{i}": F.expr(" + ".join(f"_{s}value{j}" for j in range(1, i + 1)))
                             for s in "ab" for i in range(1, levels + 1)})
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for amount in amounts:
        units = amount * PRICE_UNITS
        filled = f"_auntil{levels} >= {units} AND _buntil{levels} >= {units}"
        cost = f"({_average_price('a', units, levels)} - {_average_price('b', units, levels)}) / ((ap1 + bp1) / 2.0D) * 10000"
        rows = rows.withColumn(f"_cost{amount}", F.expr(f"CASE WHEN {filled} THEN {cost} END"))
        aggs += [F.count(f"_cost{amount}").alias(f"_n{amount}"), F.avg(f"_cost{amount}").alias(f"_mean{amount}")]
    unfolded = F.inline(F.array(*[
        F.struct(F.lit(a).cast("long").alias("amount"), F.col("n_rows"), F.col(f"_n{a}").alias("n_filled"), F.col(f"_mean{a}").alias("mean_cost_bp"))
        for a in amounts]))
    return rows.groupBy(*KEYS).agg(*aggs).select(*KEYS, unfolded)


def books_at_trading_times(snapshots: DataFrame) -> DataFrame:
    """Per stock, day and trading time, the best quotes and imbalance of its latest row, with the quotes one time later.

    A row counts for the first trading time at or after it; times without a new
    row carry the last book forward.
    """
    depth = {s: " + ".join(f"CAST({s}v{i} AS DOUBLE)" for i in range(1, 6)) for s in "ba"}
    imbalance = F.expr(f"({depth['b']} - ({depth['a']})) / ({depth['b']} + {depth['a']} + CAST({EPS!r} AS DOUBLE))")
    slot = F.expr("CASE " + " ".join(f"WHEN trade_time <= {t} THEN {i}" for i, t in enumerate(TRADING_TIMES)) + " END")
    rows = _listed(prepare_snapshots(snapshots)).where(F.col("trade_time") >= 93000).withColumn("slot", slot).where("slot IS NOT NULL")
    rows = rows.withColumn("alpha_5", imbalance)
    last = rows.groupBy(*KEYS, "slot").agg(F.max_by(F.struct("bp1", "ap1", "alpha_5"), order_key()).alias("book"))
    day = Window.partitionBy(*KEYS).orderBy("slot")
    # Each book stands until the stock's next one, or to the end of the day.
    until = F.coalesce(F.lead("slot").over(day), F.lit(len(TRADING_TIMES))) - 1
    held = last.withColumn("until", until).select(*KEYS, "book", F.explode(F.sequence("slot", "until")).alias("slot"))
    return held.withColumn("later", F.lead("book").over(day))


def imbalance_backtest(snapshots: DataFrame, groups: int = 5) -> DataFrame:
    """Per day, the return of holding the stocks with the highest imbalance and selling the lowest, period by period.

    At every trading time but the last, the top and the bottom ``1 / groups`` of
    the stocks quoted now and at the next time are bought and sold. Gross returns
    are between mids; net returns pay the spread both ways. A period's return is
    the mean over bought plus the mean over sold stocks, and a day's the sum.
    """
    books = books_at_trading_times(snapshots)
    quoted = " AND ".join(f"{b}.{p} > 0" for b in ("book", "later") for p in ("bp1", "ap1"))
    period = Window.partitionBy("trading_day", "slot")
    ranked = books.where(quoted).select(
        "trading_day", "slot", F.row_number().over(period.orderBy("book.alpha_5", "stock")).alias("at"),
        F.floor(F.count(F.lit(1)).over(period) / groups).alias("k"), F.count(F.lit(1)).over(period).alias("n"),
        F.expr("(later.ap1 + later.bp1) / (book.ap1 + book.bp1) - 1").alias("rise"),
        F.expr("later.bp1 / book.ap1 - 1").alias("long_net"), F.expr("1 - later.ap1 / book.bp1").alias("short_net"))
    bought = F.col("at") > F.col("n") - F.col("k")
    sold = F.col("at") <= F.col("k")
    periods = ranked.where(bought | sold).groupBy("trading_day", "slot").agg(
        F.count(F.lit(1)).alias("positions"),
        (F.avg(F.when(bought, F.col("rise"))) + F.avg(F.when(sold, -F.col("rise")))).alias("gross"),
        (F.avg(F.when(bought, F.col("long_net"))) + F.avg(F.when(sold, F.col("short_net")))).alias("net"))
    return periods.groupBy("trading_day").agg(
        F.count(F.lit(1)).alias("n_periods"), F.sum("positions").alias("n_positions"),
        F.sum("gross").alias("gross_return"), F.sum("net").alias("net_return"))
