"""Percentage shares of counts, of all counted rows or within each year.

The totals are window sums over the aggregated counts, never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tollboard.functions.percent import percent_label, percent_sql
from tollboard.operators.counts import compare_counts, count_by


def add_shares(counts: DataFrame, within: Sequence[str] = (), total_col: str | None = None) -> DataFrame:
    """Add ``pct``: each row's ``n`` as a share of the ``n`` summed within ``within``."""
    name = total_col or "_total"
    part = f"PARTITION BY {', '.join(f'`{c}`' for c in within)}" if within else ""
    out = counts.selectExpr("*", f"SUM(n) OVER ({part}) AS {name}")
    out = out.selectExpr("*", f"{percent_sql('n', name)} AS pct")
    return out if total_col else out.drop(name)


def share_by(df: DataFrame, key: str, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``by..., key, n, pct``: each non-null value's share of all rows with a non-null key."""
    return add_shares(count_by(df, key, weight, by), within=by)


def compare_shares(
    df: DataFrame,
    key: str,
    start: int | Column,
    end: int | Column,
    weight: str | None = None,
    by: Sequence[str] = (),
    period: str = "year",
) -> DataFrame:
    """``by..., year, key, n, pct``: shares within each of the two comparison years."""
    return add_shares(compare_counts(df, key, start, end, weight, by, period), within=[*by, period])


def percent_table(df: DataFrame, key: str, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``key, n, total, pct, label``: shares with their total and a label such as ``33.3%``."""
    out = add_shares(count_by(df, key, weight, by), within=by, total_col="total")
    return out.withColumn("label", percent_label("pct")).select(*by, key, "n", "total", "pct", "label")
