"""Bounded samples of a table, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowest_hashes(df: DataFrame, order: Column, n: int, *ties: str) -> DataFrame:
    """The ``n`` rows with the lowest values of the 64-bit hash ``order``; all rows, if fewer.

    Sorting alone would send ``n`` rows of every partition to one task. Only hashes below a bound that
    about ``4 * n`` rows of the whole table keep take part, so what is sent does not grow with the table.
    """
    total = df.count()
    if total > 8 * n:
        df = df.where(order < F.lit(-(2**63) + 2**64 * 4 * n // total))
    return df.orderBy(order, *ties).limit(n)
