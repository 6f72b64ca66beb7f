"""Percentage shares with one decimal, halves rounded up.

Shares are computed in whole tenths of a percent with exact integer arithmetic,
``(2000 * n + total) div (2 * total)``, so the rounding never depends on floating point: counts 1
and 15 give 6.3 and 93.8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_tenths_sql(n: str, total: str) -> str:
    """SQL text of the share ``n / total`` in tenths of a percent, rounded half up (bigint)."""
    return f"(CAST({n} AS BIGINT) * 2000 + {total}) div (CAST({total} AS BIGINT) * 2)"


def percent_sql(n: str, total: str) -> str:
    """SQL text of the share as a double with one decimal."""
    return f"CAST(({share_tenths_sql(n, total)}) / 10.0 AS DOUBLE)"


def percent_label(pct: Column | str) -> Column:
    """Label text with exactly one decimal and a percent sign, such as ``33.3%``."""
    return F.format_string("%.1f%%", F.col(pct) if isinstance(pct, str) else pct)
