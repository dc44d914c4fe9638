"""Helpers to compare a Spark result with rows computed another way (DuckDB or by hand)."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Make date, timestamp and numeric columns comparable across engines."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        sample = s.dropna()
        first = sample.iloc[0] if len(sample) else None
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif isinstance(first, (dt.date, dt.datetime, pd.Timestamp)):
            conv = pd.to_datetime(s, utc=isinstance(first, dt.datetime) and first.tzinfo is not None)
            out[c] = conv.dt.tz_localize(None) if getattr(conv.dt, "tz", None) else conv
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rtol: float = 1e-9, atol: float = 1e-6):
    """Assert equal multisets of rows (order ignored), floats within tolerance."""
    cols = list(actual.columns)
    assert cols == list(expected.columns) or set(cols) == set(expected.columns), (cols, list(expected.columns))
    a = normalize(actual[cols])
    b = normalize(expected[cols])
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    order = list(key) if key else cols
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    b = b.sort_values(order, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=rtol, atol=atol)
