"""Orderings made checkable: each adds a 1-based ``ordinal`` column.

Ordinals are computed on aggregated rows, never on fact rows. Without ``by`` the window is
global and runs in one task, which is sized by the number of distinct values of a category
(states, hours, weekdays, local areas), not by the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _q(name: str) -> str:
    return f"`{name}`"


def sql_text(values: Sequence[str]) -> str:
    """Text values as SQL string literals."""
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def with_ordinal(df: DataFrame, *order: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``ordinal``, the row's position in ``order`` within each ``by`` group, from 1.

    ``order`` items are column names (ascending) or SQL ordering text such as ``"n DESC"``.
    """
    keys = [_q(o) if o.isidentifier() else o for o in order]
    part = f"PARTITION BY {', '.join(_q(b) for b in by)} " if by else ""
    return df.selectExpr("*", f"CAST(row_number() OVER ({part}ORDER BY {', '.join(keys)}) AS INT) AS ordinal")


def order_by_count(counts: DataFrame, *ties: str, by: Sequence[str] = ()) -> DataFrame:
    """Smallest count first; ties broken by ``ties`` in order."""
    return with_ordinal(counts, "n", *ties, by=by)


def order_by_key(counts: DataFrame, *keys: str, by: Sequence[str] = ()) -> DataFrame:
    """Ascending by the keys themselves (numbers as numbers, text in code-point order)."""
    return with_ordinal(counts, *keys, by=by)


def list_position(key: str, order: Sequence[str]) -> str:
    """SQL text: 1-based position of ``key`` in ``order``, null when it is not listed."""
    return f"nullif(array_position(array({sql_text(order)}), {_q(key)}), 0)"


def order_by_list(counts: DataFrame, key: str, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Listed values first in list order, then the others in code-point order."""
    return with_ordinal(counts, f"{list_position(key, order)} ASC NULLS LAST", key, by=by)
