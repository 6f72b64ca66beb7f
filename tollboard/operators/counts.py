"""Row counts per key value, pooled or per comparison year.

A partial hash aggregate runs before the shuffle, so a hot key (one area holding a tenth of
all rows) collapses to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.operators.filters import filter_year_pair
from tollboard.operators.weights import tally


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_by(
    df: DataFrame, key: str | Sequence[str], weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """``by..., key..., n``: rows per observed non-null value. Values compare exactly."""
    keys = _keys(key)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*by, *keys).agg(tally(weight))


def compare_counts(
    df: DataFrame,
    key: str | Sequence[str],
    start: int | Column,
    end: int | Column,
    weight: str | None = None,
    by: Sequence[str] = (),
    period: str = "year",
) -> DataFrame:
    """``by..., year, key..., n`` for the two comparison years; absent combinations have no row."""
    return count_by(filter_year_pair(df, start, end, period), [period, *_keys(key)], weight, by)
