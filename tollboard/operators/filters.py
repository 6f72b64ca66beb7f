"""Row filters. None of them shuffles; on year-partitioned storage the year tests prune partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.schema import YEAR_FLOOR


def filter_after_year(df: DataFrame, floor: int = YEAR_FLOOR, period: str = "year") -> DataFrame:
    """Rows whose year is strictly after ``floor``; a null year is dropped."""
    return df.where(F.col(period) > F.lit(floor))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in any of ``subset`` (default: every column).

    Text such as ``''``, ``'NA'`` or ``'-9'`` is a value, not a null.
    """
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def filter_year_pair(
    df: DataFrame, start: int | Column, end: int | Column, period: str = "year"
) -> DataFrame:
    """Rows of exactly the two comparison years, in either order; equal years keep one copy."""
    return df.where(F.col(period).isin(start, end))


def select_year(df: DataFrame, year: int, *cols: str, period: str = "year") -> DataFrame:
    """Rows of one year, optionally projected to ``cols`` in the given order."""
    out = df.where(F.col(period) == F.lit(year))
    return out.select(*cols) if cols else out
