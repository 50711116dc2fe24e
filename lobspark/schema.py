"""Column layout of the order-book snapshot tables.

The feed carries 57 positional fields. The snapshot table keeps them under
the names below, in the feed's order; the 52 numeric ones are listed in
``NUMERIC_COLS``.
"""

from __future__ import annotations

MAX_LEVELS = 10

HEADER_NUMERIC = [
    "pre_close_px",
    "open_px",
    "high_px",
    "low_px",
    "last_px",
    "num_trades",
    "total_volume",
    "t_bid_vol",
    "t_ask_vol",
    "total_value",
    "wavg_bid_px",
    "wavg_ask_px",
]


def level_cols(levels: int = MAX_LEVELS) -> list[str]:
    """Book columns ``bp1, bv1, ap1, av1, ...`` for levels 1..levels, in feed order."""
    out: list[str] = []
    for i in range(1, levels + 1):
        out += [f"bp{i}", f"bv{i}", f"ap{i}", f"av{i}"]
    return out


NUMERIC_COLS = HEADER_NUMERIC + level_cols(MAX_LEVELS)
KEY_COLS = ["trading_day", "trade_time", "recv_ts", "mic", "code"]
SNAPSHOT_COLS = KEY_COLS + NUMERIC_COLS
# The same columns with their types, for tables that may hold no file yet.
SNAPSHOT_TYPES = ", ".join(["trading_day int, trade_time int, recv_ts timestamp_ntz, mic string, code string", *(f"{c} long" for c in NUMERIC_COLS)])

# Order of "the stock's previous row": day, time, arrival, then every numeric
# column in table order as the final tie-break.
EVENT_ORDER = ["trading_day", "trade_time", "recv_ts"] + NUMERIC_COLS

FACTOR_NAMES = [f"alpha_{k}" for k in range(1, 21)]
# Factors that compare a snapshot with the stock's previous snapshot.
CHANGE_FACTORS = ["alpha_17", "alpha_18", "alpha_19"]
LEVEL_FACTORS = [f for f in FACTOR_NAMES if f not in CHANGE_FACTORS]

# Feed positions (0-based) of the fields that the factor job uses.
FEED_POS = {
    "trading_day": 0,
    "trade_time": 1,
    "recv_time": 2,
    "code": 4,
    "t_bid_vol": 12,
    "t_ask_vol": 13,
}
for _i in range(1, 6):
    for _j, _name in enumerate(("bp", "bv", "ap", "av")):
        FEED_POS[f"{_name}{_i}"] = 13 + 4 * _i + _j
FEED_NUMERIC = ["t_bid_vol", "t_ask_vol"] + level_cols(5)
