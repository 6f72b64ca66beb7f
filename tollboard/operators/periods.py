"""The raw year range and the two comparison years checked against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_bounds(raw: DataFrame, period: str = "year", by: tuple[str, ...] = ()) -> DataFrame:
    """Smallest and largest non-null year, before any cleaning: ``min_year, max_year``.

    Only the year column is read; the global form is one partial aggregate per task and a
    one-row final merge.
    """
    y = F.col(period)
    return raw.groupBy(*by).agg(F.min(y).cast("int").alias("min_year"), F.max(y).cast("int").alias("max_year"))


def _unset(v: int | None) -> bool:
    return v is None or v == 0


def resolve_years(
    raw: DataFrame, start: int | None = None, end: int | None = None, period: str = "year"
) -> tuple[int, int]:
    """Settle the comparison years and check them against the raw range.

    ``None`` or ``0`` means unset: start then takes the smallest and end the largest year. The
    only checks are ``smallest <= start`` and ``end <= largest``; reversed or equal years pass.
    A table without a year is an error. Collects one row of two integers.
    """
    row = year_bounds(raw, period).first()
    lo, hi = (row["min_year"], row["max_year"]) if row is not None else (None, None)
    return check_years(lo, hi, start, end)


def check_years(lo: int | None, hi: int | None, start: int | None = None, end: int | None = None) -> tuple[int, int]:
    """:func:`resolve_years` given the raw bounds ``lo`` and ``hi`` (None when there is no year)."""
    if lo is None or hi is None:
        raise ValueError("no year in the records: comparison years cannot be resolved")
    s = lo if _unset(start) else int(start)
    e = hi if _unset(end) else int(end)
    if not lo <= s:
        raise ValueError(f"start year {s} lies before the first year of the data ({lo})")
    if not e <= hi:
        raise ValueError(f"end year {e} lies after the last year of the data ({hi})")
    return s, e


def resolved_years_frame(spark, start: int, end: int) -> DataFrame:
    """The resolved pair as a one-row table ``start_year, end_year``."""
    return spark.range(1).select(
        F.lit(start).cast("int").alias("start_year"), F.lit(end).cast("int").alias("end_year")
    )


def resolve_year_columns(start: Column, end: Column, min_year: Column, max_year: Column) -> dict[str, Column]:
    """Column form of :func:`resolve_years` for tables of requests: years, validity and reason."""
    s = F.when(start.isNull() | (start == 0), min_year).otherwise(start)
    e = F.when(end.isNull() | (end == 0), max_year).otherwise(end)
    valid = (min_year <= s) & (e <= max_year)
    reason = F.when(valid, F.lit(None).cast("string")).when(s < min_year, F.lit("start_before_data")).otherwise(
        F.lit("end_after_data")
    )
    return {"start_year": s.cast("int"), "end_year": e.cast("int"), "valid": valid, "reason": reason}
