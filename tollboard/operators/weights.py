"""Counting either fact rows or pre-aggregated counts with the same code.

Every counting operator takes ``weight``: ``None`` counts rows, a column name sums that column.
Reports therefore run unchanged on clean fact rows and on the small per-year summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tally_sql(weight: str | None) -> str:
    """SQL text of the count: rows, or the sum of the ``weight`` column."""
    return "COUNT(1)" if weight is None else f"CAST(SUM(`{weight}`) AS BIGINT)"


def tally(weight: str | None) -> Column:
    return F.expr(tally_sql(weight) + " AS n")


def settle(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Place a small aggregated table so later steps need no further shuffle.

    Without groups the table goes to one partition, which satisfies every later aggregate,
    window and join; with groups it is hash-partitioned by them, so each group's work stays in
    one task. Use only on tables whose size is bounded by distinct values, not by records.
    """
    if not by:
        return df.repartition(1)
    return df.repartition(*[F.col(b) for b in by])
