"""Comparing result tables as multisets of rows."""

from __future__ import annotations

import datetime

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif any(type(x) is datetime.date for x in s):
            out[c] = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    out = out.astype(object).where(out.notna(), None)
    return out


def as_multiset(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in normalise(df).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = as_multiset(got), as_multiset(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert all(_eq(x, y) for x, y in zip(a, b)), f"row {a} differs from {b}"


def _eq(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return abs(float(x) - float(y)) < 1e-9
    return x == y
