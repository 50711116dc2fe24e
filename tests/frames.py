"""Comparison of two result tables, ignoring row order, with a float tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, bool)).any():
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v)).astype(str)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[ns]").astype(str)
        else:
            out[c] = s.map(lambda v: None if v is None else str(v)).astype(str)
    return pd.DataFrame(out)


def _int_like(s: pd.Series) -> bool:
    v = s.dropna()
    return bool(len(v) == 0 or np.all(np.isfinite(v)) and np.all(v == np.round(v)) and v.abs().max() < 2**53)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9,
                     keys: list[str] | None = None) -> None:
    """Assert that two tables hold the same rows in any order.

    Columns must match by name. Numbers compare with the given relative and
    absolute tolerance (NaN equals NaN, NULL equals NULL); everything else
    compares as text.
    """
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _normalize(got), _normalize(want)
    exact = [c for c in g.columns if g[c].dtype != "float64" or (_int_like(g[c]) and _int_like(w[c]))]
    floats = [c for c in g.columns if c not in exact]
    order = (keys or exact) + [c for c in g.columns if c not in (keys or exact)]
    sort_g = g.copy()
    sort_w = w.copy()
    for c in floats:
        sort_g[c] = g[c].round(6)
        sort_w[c] = w[c].round(6)
    idx_g = sort_g.sort_values(order, na_position="first", kind="mergesort").index
    idx_w = sort_w.sort_values(order, na_position="first", kind="mergesort").index
    g, w = g.loc[idx_g].reset_index(drop=True), w.loc[idx_w].reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if a.dtype == "float64" and b.dtype == "float64":
            av, bv = a.to_numpy(), b.to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True) | (np.isinf(av) & (av == bv))
            if not ok.all():
                bad = np.where(~ok)[0][:5]
                raise AssertionError(f"column {c} differs in {int((~ok).sum())} rows, e.g.\n"
                                     f"{g.loc[bad].to_string()}\nvs\n{w.loc[bad].to_string()}")
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
            if not ok.all():
                bad = np.where(~ok)[0][:5]
                raise AssertionError(f"column {c} differs in {int((~ok).sum())} rows, e.g.\n"
                                     f"{g.loc[bad].to_string()}\nvs\n{w.loc[bad].to_string()}")
