"""Row-set comparison of a Spark result with a pandas frame."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            if any(isinstance(v, date) for v in s):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    a, e = _norm(actual), _norm(expected[list(actual.columns)])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a = a.sort_values(keys).reset_index(drop=True)
    e = e.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=tol, atol=tol) | both_nan
            assert close.all(), f"column {c}: {np.flatnonzero(~close)[:5]} {xv[~close][:5]} vs {yv[~close][:5]}"
        else:
            xs = [None if v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else v for v in x]
            ys = [None if v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else v for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (p is None and q is None)]
            assert not bad, f"column {c}: rows {bad[:5]} {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"
