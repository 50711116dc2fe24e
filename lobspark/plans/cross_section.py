"""Per-snapshot analytics: forward returns, standardization, medians, ranks, correlations.

The rows are those of ``snapshot_factors``: every snapshot with its 20
factors, repeats kept, rows with a non-finite factor left out. They are
handled as distinct rows with copy counts. A distinct row with ``k`` copies
stands for three kinds of copy, each with a weight:

* the first copy, which follows the previous distinct row (real change
  factors);
* the ``k - 2`` middle copies, which follow and precede a twin (change
  factors and forward change 0);
* the last copy, which precedes the next distinct row (real forward change).

:func:`copy_classes` turns each distinct row into those (at most three)
weighted rows, so statistics over millions of repeats cost three rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranks import centered_moments, group_median, pearson, value_ranks
from ..operators.sequence import with_neighbor
from ..schema import CHANGE_FACTORS, EVENT_ORDER, FACTOR_NAMES
from ..session import materialize
from .factor_job import factor_rows

#: Parts of a day's values of one factor that are ranked apart.
RANK_PARTS = 32


def rows_with_next(snapshots: DataFrame) -> DataFrame:
    """Distinct factor rows (code kept) with ``next_mid``, the mid of the stock's next distinct row that day."""
    return factor_rows(snapshots, keep_code=True, with_next=True)


def copy_classes(rows: DataFrame, with_forward: bool = True) -> DataFrame:
    """Weighted rows (weight ``w``) standing for every valid copy of each distinct factor row.

    Change factors are 0 for all but the first copy; ``fwd_mid_change`` (with
    ``with_forward``) is 0 for all but the last copy, whose value is the next
    distinct row's mid minus this one's (NULL on a stock's last row of the day).
    """
    k = F.col("n_copies")
    real_fwd = (F.col("next_mid") - F.col("mid")) if with_forward else F.lit(None).cast("double")

    def cls(weight: Column, first: bool, fwd: Column, valid: str) -> Column:
        return F.struct(weight.cast("long").alias("w"), F.lit(first).alias("_first"),
                        fwd.cast("double").alias("fwd_mid_change"), F.col(valid).alias("_valid"))

    classes = F.array(
        cls(F.lit(1), True, F.when(k == 1, real_fwd).otherwise(F.lit(0.0)), "valid_first"),
        cls(F.greatest(k - 2, F.lit(0)), False, F.lit(0.0), "valid_rest"),
        cls(F.when(k >= 2, F.lit(1)).otherwise(F.lit(0)), False, real_fwd, "valid_rest"),
    )
    out = rows.select("*", F.explode(classes).alias("_c")).select("*", "_c.*").drop("_c")
    out = out.where((F.col("w") > 0) & F.col("_valid"))
    return out.withColumns({f: F.when(F.col("_first"), F.col(f)).otherwise(F.lit(0.0)) for f in CHANGE_FACTORS})


def expand(weighted: DataFrame) -> DataFrame:
    """One row per copy of each weighted row."""
    return weighted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))


def forward_mid_return(snapshots: DataFrame) -> DataFrame:
    """Per snapshot (repeats kept): its mid and the change to the stock's next snapshot of the day."""
    out = expand(copy_classes(rows_with_next(snapshots)))
    return out.select("stock", "code", "trading_day", "trade_time", "recv_ts", "mid", "fwd_mid_change")


def _with_moments(weighted: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    mom = centered_moments(weighted, keys, cols, [], "w")
    return weighted.join(mom, keys)


def cross_section_zscores(snapshots: DataFrame, cols: tuple[str, ...] = ("alpha_2", "alpha_5")) -> DataFrame:
    """Per snapshot: relative spread and imbalance standardized within their day and bucket."""
    keys = ["trading_day", "bucket_time"]
    weighted = materialize(copy_classes(factor_rows(snapshots, keep_code=True), with_forward=False))
    joined = _with_moments(weighted, keys, list(cols))
    zs = {}
    for c in cols:
        sd = F.sqrt(F.col(f"ss_{c}") / F.col("n"))
        zs[f"z_{c}"] = F.when(sd > 0, (F.col(c) - F.col(f"_m_{c}")) / sd)
    out = expand(joined.withColumns(zs))
    return out.select("stock", "code", "trading_day", "trade_time", "recv_ts", "bucket_time", *zs)


def cross_section_median(snapshots: DataFrame, cols: tuple[str, ...] = ("alpha_2", "alpha_5")) -> DataFrame:
    """Per day and bucket: rows and the exact medians of relative spread and imbalance.

    Both factors go through one median computation, stacked with a factor
    name as an extra group key.
    """
    keys = ["trading_day", "bucket_time"]
    weighted = copy_classes(factor_rows(snapshots), with_forward=False)
    stacked = weighted.select(*keys, "w", F.explode(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(c).alias("x")) for c in cols])).alias("_f"))
    stacked = stacked.select(*keys, "w", "_f.factor", "_f.x")
    med = group_median(stacked, [*keys, "factor"], "x", "w", out="m")
    wide = med.groupBy(*keys).agg(
        F.max(F.when(F.col("factor") == cols[0], F.col("n"))).cast("long").alias("n_rows"),
        *[F.max(F.when(F.col("factor") == c, F.col("m"))).alias(f"median_{c}") for c in cols])
    return wide.select(*keys, "n_rows", *[f"median_{c}" for c in cols])


def factor_decile_returns(snapshots: DataFrame, n_groups: int = 10) -> DataFrame:
    """Per day: imbalance deciles (by least rank) with their mean imbalance and mean forward mid change."""
    weighted = materialize(copy_classes(rows_with_next(snapshots)).where(F.col("fwd_mid_change").isNotNull())
                           .select("trading_day", "w", "alpha_5", "fwd_mid_change"))
    ranked = value_ranks(weighted, ["trading_day"], "alpha_5", "w")
    ranked = ranked.withColumn("decile", (F.floor(n_groups * F.col("below") / F.col("n")) + 1).cast("int"))
    # The decile is a step function of the value: keep each decile's least value per day.
    bounds = ranked.groupBy("trading_day", "decile").agg(F.min("alpha_5").alias("lo"))
    per_day = bounds.groupBy("trading_day").agg(
        F.array_sort(F.collect_list(F.struct("lo", "decile"))).alias("_bounds")
    )
    v = F.col("alpha_5")
    tagged = weighted.join(F.broadcast(per_day), "trading_day").withColumn(
        "decile", F.element_at(F.filter("_bounds", lambda b: b["lo"] <= v), -1)["decile"]
    )
    w = F.col("w")
    return tagged.groupBy("trading_day", "decile").agg(
        F.sum(w).alias("n_rows"),
        (F.sum(w * F.col("alpha_5")) / F.sum(w)).alias("mean_alpha_5"),
        (F.sum(w * F.col("fwd_mid_change")) / F.sum(w)).alias("mean_fwd_mid_change"),
    )


def top_imbalance(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per day and bucket, the ``k`` snapshots with the largest absolute five-level imbalance.

    At most ``k`` copies of a row can be among them, so no more are
    expanded; the rank filter lets Spark keep only ``k`` rows per bucket in
    each task before the shuffle.
    """
    weighted = copy_classes(factor_rows(snapshots), with_forward=False)
    capped = weighted.withColumn("w", F.least(F.col("w"), F.lit(k)))
    rows = expand(capped)
    w = Window.partitionBy("trading_day", "bucket_time").orderBy(
        F.abs("alpha_5").desc(), F.col("stock"), F.col("trade_time"), F.col("recv_ts"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trading_day", "bucket_time", F.col("rank").cast("int"), "stock", "trade_time", "alpha_5")


def widest_spread(snapshots: DataFrame, k: int = 10, min_rows: int = 20) -> DataFrame:
    """Per day, the ``k`` stocks with the widest mean relative spread among those with ``min_rows`` rows."""
    weighted = copy_classes(factor_rows(snapshots), with_forward=False)
    per_stock = weighted.groupBy("stock", "trading_day").agg(
        F.sum("w").alias("n_rows"), (F.sum(F.col("w") * F.col("alpha_2")) / F.sum("w")).alias("mean_rel_spread")
    ).where(F.col("n_rows") >= min_rows)
    w = Window.partitionBy("trading_day").orderBy(F.col("mean_rel_spread").desc(), F.col("stock"))
    ranked = per_stock.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trading_day", F.col("rank").cast("int"), "stock", F.col("n_rows").cast("long"),
                         "mean_rel_spread")


def factor_autocorrelation(snapshots: DataFrame, col: str = "alpha_5") -> DataFrame:
    """Per stock and day, the lag-one autocorrelation of ``col`` over consecutive snapshots."""
    rows = factor_rows(snapshots, factors=[col])
    rows = with_neighbor(rows, [col], EVENT_ORDER, direction="prev", across_days=False, prefix="p_")
    k = F.col("n_copies")
    pairs = F.array(
        F.struct(F.lit(1).cast("long").alias("w"), F.col(f"p_{col}").alias("x"), F.col(col).alias("y")),
        F.struct((k - 1).cast("long").alias("w"), F.col(col).alias("x"), F.col(col).alias("y")),
    )
    keys = ["stock", "trading_day"]
    p = rows.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.*")
    p = materialize(p.where((F.col("w") > 0) & F.col("x").isNotNull()))
    mom = centered_moments(p, keys, ["x", "y"], [("x", "y")], "w")
    acf = F.when(F.col("n") >= 3, pearson(F.col("sp_x_y"), F.col("ss_x"), F.col("ss_y")))
    days = rows.select(*keys).distinct()
    out = days.join(mom, keys, "left")
    return out.select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_pairs"), acf.alias("acf1"))


def factor_correlations(snapshots: DataFrame) -> DataFrame:
    """Per day, the Pearson correlation of every pair of the 20 factors over all snapshots."""
    weighted = materialize(copy_classes(factor_rows(snapshots), with_forward=False)
                           .select("trading_day", "w", *FACTOR_NAMES))
    pairs = list(combinations(FACTOR_NAMES, 2))
    mom = centered_moments(weighted, ["trading_day"], FACTOR_NAMES, pairs, "w", few=True)
    items = F.array(*[
        F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                 pearson(F.col(f"sp_{a}_{b}"), F.col(f"ss_{a}"), F.col(f"ss_{b}")).alias("corr"))
        for a, b in pairs
    ])
    out = mom.select("trading_day", F.col("n").cast("long").alias("n"), F.explode(items).alias("_i"))
    return out.select("trading_day", "_i.factor_a", "_i.factor_b", "n", "_i.corr")


def factor_rank_ic(snapshots: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per day and factor, the rank correlation of the factor with the next mid change (ties share mean ranks).

    Each factor's values of a day are cut into RANK_PARTS parts of about equal
    size. A part ranks its own values, and only its sums are put behind those of
    the parts before it, so every value is moved once and none is looked up again.
    ``rows`` is a stored table of the snapshots' :func:`rows_with_next`, where there is one already.
    """
    weighted = (copy_classes(rows_with_next(snapshots) if rows is None else rows).where(F.col("fwd_mid_change").isNotNull())
                .select("trading_day", "w", "fwd_mid_change", *FACTOR_NAMES))
    if rows is None:
        weighted = materialize(weighted)
    centered = F.col("below") + (F.col("w") + 1) / 2 - (F.col("n") + 1) / 2
    # Few changes differ; as a stored table Spark knows how few, and leaves the snapshots where they are.
    yr = materialize(value_ranks(weighted, ["trading_day"], "fwd_mid_change", "w")
                     .select("trading_day", "fwd_mid_change", centered.alias("ry"), F.col("w").alias("ny"), "n"), "change-ranks")
    cuts = [i / RANK_PARTS for i in range(1, RANK_PARTS)]
    bounds = weighted.groupBy("trading_day").agg(*[F.percentile_approx(f, cuts, 1000).alias(f"_b_{f}") for f in FACTOR_NAMES])
    rows = weighted.join(F.broadcast(bounds), "trading_day").join(yr, ["trading_day", "fwd_mid_change"])
    keys = ["trading_day", "factor", "part"]
    long = rows.select("trading_day", "w", (F.col("w") * F.col("ry")).alias("wy"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("factor"), F.expr(f"size(filter(_b_{f}, b -> b < {f}))").alias("part"), F.col(f).alias("x"))
        for i, f in enumerate(FACTOR_NAMES)])))
    values = long.repartition(*keys).groupBy(*keys, "x").agg(F.sum("w").alias("w"), F.sum("wy").alias("wy"))
    smaller = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    rank, w = F.coalesce(F.sum("w").over(smaller), F.lit(0)) + (F.col("w") + 1) / 2, F.col("w")
    parts = values.withColumn("r", rank).groupBy(*keys).agg(
        F.sum("w").alias("w"), F.sum("wy").alias("wy"), F.sum(F.col("wy") * F.col("r")).alias("wyr"),
        F.sum(w * F.col("r")).alias("wr"), F.sum(w * F.col("r") * F.col("r")).alias("wrr"))
    days = yr.groupBy("trading_day").agg(F.first("n").alias("n"), F.sum(F.col("ny") * F.col("ry") * F.col("ry")).alias("syy"))
    before = Window.partitionBy("trading_day", "factor").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("w").over(before), F.lit(0)) - (F.col("n") + 1) / 2
    mom = parts.join(F.broadcast(days), "trading_day").withColumn("c", shift).groupBy("trading_day", "factor").agg(
        F.first("n").alias("n"), F.first("syy").alias("syy"), F.sum(F.col("wyr") + F.col("c") * F.col("wy")).alias("sxy"),
        F.sum(F.col("wrr") + 2 * F.col("c") * F.col("wr") + F.col("c") * F.col("c") * w).alias("sxx"))
    # A factor with one value has rank sums of exactly 0.
    ic = F.when(F.col("n") >= 3, pearson(F.col("sxy"), F.col("sxx"), F.col("syy")))
    names = F.array(*[F.lit(f) for f in FACTOR_NAMES])
    return mom.select("trading_day", F.get(names, F.col("factor")).alias("factor"), F.col("n").cast("long").alias("n"), ic.alias("ic"))


def robust_outliers(snapshots: DataFrame, k: float = 10.0) -> DataFrame:
    """Snapshots whose relative spread is over ``k`` median absolute deviations from the stock-day median."""
    keys = ["stock", "trading_day"]
    weighted = materialize(copy_classes(factor_rows(snapshots, keep_code=True), with_forward=False)
                           .select(*keys, "code", "trade_time", "recv_ts", "w", "alpha_2"))
    m = group_median(weighted, keys, "alpha_2", "w", out="m").drop("n")
    with_m = weighted.join(m, keys).withColumn("_dev", F.abs(F.col("alpha_2") - F.col("m")))
    mad = group_median(with_m, keys, "_dev", "w", out="mad").drop("n")
    flagged = with_m.join(mad, keys).where((F.col("mad") > 0) & (F.col("_dev") > k * F.col("mad")))
    out = expand(flagged)
    return out.select("stock", "code", "trading_day", "trade_time", "recv_ts", "alpha_2", "m", "mad")


def approx_quantiles(snapshots: DataFrame, cols: tuple[str, ...] = ("alpha_2", "alpha_5"),
                     qs: tuple[float, ...] = (0.01, 0.5, 0.99)) -> DataFrame:
    """Per day, factor and level q: a value whose rank is at q of the day's rows.

    The ranks are exact (see :func:`value_ranks`), which is within any
    stated rank error; the value returned covers rank ``max(1, ceil(q n))``.
    """
    weighted = materialize(copy_classes(factor_rows(snapshots), with_forward=False)
                           .select("trading_day", "w", *cols))
    outs = []
    for c in cols:
        r = value_ranks(weighted, ["trading_day"], c, "w")
        for q in qs:
            pos = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1))
            hit = r.where((F.col("below") < pos) & (F.col("below") + F.col("w") >= pos))
            outs.append(hit.select("trading_day", F.lit(c).alias("factor"), F.lit(q).alias("q"),
                                   F.col(c).alias("value")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def approx_distinct_stocks(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and bucket of the factor series: rows, and a HyperLogLog estimate of distinct stocks."""
    weighted = copy_classes(factor_rows(snapshots), with_forward=False)
    return weighted.groupBy("trading_day", "bucket_time").agg(
        F.sum("w").alias("n_rows"),
        F.approx_count_distinct("stock", rsd).cast("double").alias("n_stocks_est"),
    )


def top_active_stocks(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` stocks with the most snapshots (counts are exact, so within any error bound)."""
    from ..functions.codes import stock_number

    counts = snapshots.groupBy("trading_day", stock_number("code").alias("stock")).agg(
        F.count(F.lit(1)).alias("n_est"))
    w = Window.partitionBy("trading_day").orderBy(F.col("n_est").desc(), F.col("stock"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trading_day", F.col("rank").cast("int"), "stock", "n_est")
