"""The shared book measures and the 20 order-book factors as Column expressions.

The expressions are written as Spark SQL expression text and turned into
Columns with ``F.expr``: Spark parses each one once, and the whole factor
block still compiles into one generated-code stage. Integer prices and
volumes are turned into doubles before any product, so nothing can overflow;
the literals carry a ``D`` suffix so they are doubles, never decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-7
_EPS = "1.0E-7D"


def level_weight(i: int) -> float:
    """Weight of book level i in the level-weighted depths: 1/i, with 1/3 written as 0.333333."""
    return 0.333333 if i == 3 else 1.0 / i


def _weight_sql(i: int) -> str:
    return "0.333333D" if i == 3 else f"(1.0D / {i})"


def _d(name: str) -> str:
    return f"CAST({name} AS DOUBLE)"


def _sum(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def _ratio(top: str, bottom: str, eps: float) -> str:
    """``top / (bottom + eps)``.

    Volumes are whole numbers, so the default epsilon never cancels one. Another
    may; the quotient is then infinite or not a number, not an error.
    """
    if eps == EPS:
        return f"{top} / ({bottom} + {_EPS})"
    whole = f"({bottom} + {float(eps)!r}D)"
    return f"(CASE WHEN {whole} = 0 THEN ({top}) * double('inf') ELSE ({top}) / {whole} END)"


def book_measure_sql(levels: int = 5, eps: float = EPS) -> dict[str, str]:
    """SQL text of the depths, notionals, mid, level-weighted depths and depth ratio."""
    rng = range(1, levels + 1)
    bid_depth = _sum([_d(f"bv{i}") for i in rng])
    ask_depth = _sum([_d(f"av{i}") for i in rng])
    return {
        "bid_depth": bid_depth,
        "ask_depth": ask_depth,
        "bid_notional": _sum([f"{_d(f'bp{i}')} * {_d(f'bv{i}')}" for i in rng]),
        "ask_notional": _sum([f"{_d(f'ap{i}')} * {_d(f'av{i}')}" for i in rng]),
        "mid": f"({_d('ap1')} + {_d('bp1')}) / 2",
        "bid_wdepth": _sum([f"{_d(f'bv{i}')} * {_weight_sql(i)}" for i in rng]),
        "ask_wdepth": _sum([f"{_d(f'av{i}')} * {_weight_sql(i)}" for i in rng]),
        "depth_ratio": _ratio(bid_depth, ask_depth, eps),
    }


def book_measures(levels: int = 5, names: list[str] | None = None, eps: float = EPS) -> dict[str, Column]:
    """Depths, notionals, mid, level-weighted depths and depth ratio over levels 1..levels."""
    sql = book_measure_sql(levels, eps)
    return {k: F.expr(v) for k, v in sql.items() if names is None or k in names}


def level_factor_sql(levels: int = 5, eps: float = EPS) -> dict[str, str]:
    """SQL text of alpha_1..alpha_16 and alpha_20; expects the columns of :func:`book_measures`."""
    spread = f"({_d('ap1')} - {_d('bp1')})"
    bv1, av1 = _d("bv1"), _d("av1")
    tb, ta = _d("t_bid_vol"), _d("t_ask_vol")
    return {
        "alpha_1": spread,
        "alpha_2": _ratio(spread, "mid", eps),
        "alpha_3": "mid",
        "alpha_4": _ratio(f"({bv1} - {av1})", f"{bv1} + {av1}", eps),
        "alpha_5": _ratio("(bid_depth - ask_depth)", "bid_depth + ask_depth", eps),
        "alpha_6": "bid_depth",
        "alpha_7": "ask_depth",
        "alpha_8": "bid_depth - ask_depth",
        "alpha_9": _ratio("bid_depth", "ask_depth", eps),
        "alpha_10": _ratio(f"({tb} - {ta})", f"{tb} + {ta}", eps),
        "alpha_11": _ratio("bid_notional", "bid_depth", eps),
        "alpha_12": _ratio("ask_notional", "ask_depth", eps),
        "alpha_13": _ratio("(bid_notional + ask_notional)", "bid_depth + ask_depth", eps),
        "alpha_14": f"{_ratio('ask_notional', 'ask_depth', eps)} - {_ratio('bid_notional', 'bid_depth', eps)}",
        "alpha_15": f"(bid_depth - ask_depth) / {float(levels)}D",
        "alpha_16": _ratio("(bid_wdepth - ask_wdepth)", "bid_wdepth + ask_wdepth", eps),
        "alpha_20": _ratio(spread, "bid_depth + ask_depth", eps),
    }


def level_factors(levels: int = 5, eps: float = EPS) -> dict[str, Column]:
    """alpha_1..alpha_16 and alpha_20, which depend on one snapshot only.

    Expects the columns of :func:`book_measures` to be present.
    """
    return {k: F.expr(v) for k, v in level_factor_sql(levels, eps).items()}


def change_factors(prefix: str = "prev_") -> dict[str, Column]:
    """alpha_17..alpha_19: change of best ask, mid and depth ratio since the previous snapshot.

    0 when the previous values are NULL (no previous row, or one at time 0).
    """
    return {
        "alpha_17": F.expr(f"coalesce({_d('ap1')} - CAST({prefix}ap1 AS DOUBLE), 0.0D)"),
        "alpha_18": F.expr(f"coalesce(mid - {prefix}mid, 0.0D)"),
        "alpha_19": F.expr(f"coalesce(depth_ratio - {prefix}depth_ratio, 0.0D)"),
    }


def is_finite(c: Column | str) -> Column:
    """True for a finite double; false for NaN and both infinities."""
    c = F.col(c) if isinstance(c, str) else c
    return F.abs(c) < F.lit(float("inf"))


def all_finite(cols: list[str]) -> Column:
    """True when every column is a finite double (``abs(x) < inf`` is false for NaN too)."""
    return F.expr(" AND ".join(f"abs({c}) < double('inf')" for c in cols) or "true")
