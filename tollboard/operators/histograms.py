"""Fixed-width histograms from zero to just past the largest value.

With ``M`` the largest edge value and ``L = width * ceil(M / width)``, the bins start at
``0, width, ..., L``; each is ``[start, start + width)`` except the last, which also counts its
right edge. Negative values and values past the last edge count nowhere; no bins exist when
``L < 0``. Values are first pre-aggregated to one row per distinct value (a partial hash
aggregate before the shuffle), so everything after the first aggregate runs on a table whose
size is set by the number of distinct values, not by the number of records; that table is
placed once (see :func:`tollboard.operators.weights.settle`) and needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.operators.filters import filter_year_pair
from tollboard.operators.weights import settle, tally_sql
from tollboard.schema import BIN_WIDTH


def _q(names: Sequence[str]) -> list[str]:
    return [f"`{c}`" for c in names]


# Bins are generated in chunks of this many, so no single array grows with an outlying maximum.
BINS_PER_CHUNK = 4096


def _bin_starts(df: DataFrame, keep: Sequence[str], width: int) -> DataFrame:
    """``keep..., bin_start`` for ``bin_start`` in ``0, width, ..., _last`` (rows with ``_last >= 0``)."""
    span = width * BINS_PER_CHUNK
    chunks = df.where("_last >= 0").selectExpr(
        *_q(keep), "_last", f"explode(sequence(CAST(0 AS BIGINT), _last div {span})) AS _chunk"
    )
    return chunks.selectExpr(
        *_q(keep),
        f"explode(sequence(_chunk * {span}, least(_last, _chunk * {span} + {span - width}), "
        f"CAST({width} AS BIGINT))) AS bin_start",
    )


def _value_table(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    split: Sequence[str],
    weight: str | None,
    edges_from: str | None,
    edges: DataFrame | None,
) -> DataFrame:
    """``by..., split..., value, n, _emax``: counts per value and the largest edge value with it."""
    keys = [*by, *split, value]
    if edges is None:
        edge = edges_from or value
        return df.groupBy(*keys).agg(
            _expr(tally_sql(weight) + " AS n"), _expr(f"CAST(MAX(`{edge}`) AS BIGINT) AS _emax")
        )
    edge_col = edges_from or value
    vals = (
        df.where(f"`{value}` IS NOT NULL")
        .groupBy(*keys)
        .agg(_expr(tally_sql(weight) + " AS n"), _expr("CAST(NULL AS BIGINT) AS _emax"))
    )
    nulls = [f"CAST(NULL AS {df.schema[c].dataType.simpleString()}) AS `{c}`" for c in [*split, value]]
    tops = edges.groupBy(*by).agg(_expr(f"CAST(MAX(`{edge_col}`) AS BIGINT) AS _emax"))
    tops = tops.selectExpr(*_q(by), *nulls, "CAST(0 AS BIGINT) AS n", "_emax")
    return vals.unionByName(tops)


def _expr(text: str) -> Column:
    return F.expr(text)


def histogram_bins(df: DataFrame, value: str, width: int = BIN_WIDTH, by: Sequence[str] = ()) -> DataFrame:
    """``by..., bin_start, bin_end``: the bin edges for the non-null values of ``value``."""
    tops = df.groupBy(*by).agg(_expr(f"CAST(MAX(`{value}`) AS BIGINT) AS _emax"))
    lasts = tops.selectExpr(*_q(by), f"CAST(ceil(_emax / {width}) * {width} AS BIGINT) AS _last")
    return _bin_starts(lasts, by, width).selectExpr("*", f"bin_start + {width} AS bin_end")


def histogram(
    df: DataFrame,
    value: str,
    width: int = BIN_WIDTH,
    by: Sequence[str] = (),
    weight: str | None = None,
    edges_from: str | None = None,
    edges: DataFrame | None = None,
    split: Sequence[str] = (),
    placed: bool = False,
) -> DataFrame:
    """``by..., split..., bin_start, bin_end, n``: exact bin counts, empty bins included.

    ``edges_from`` takes the largest edge from another column of the same rows; ``edges`` takes
    it from another table with the same ``by`` columns (its ``edges_from`` or ``value`` column).
    Each ``by`` group has its own edges; ``split`` groups (each non-null value observed) share
    the edges of their ``by`` group and get one histogram each. ``placed`` says the input is
    already placed by ``by`` (see :func:`tollboard.operators.weights.settle`).
    """
    table = _value_table(df, value, by, split, weight, edges_from, edges)
    if not placed:
        table = settle(table, by)
    part = f"PARTITION BY {', '.join(_q(by))}" if by else ""
    values = table.selectExpr(
        "*", f"CAST(ceil(MAX(_emax) OVER ({part}) / {width}) * {width} AS BIGINT) AS _last"
    )
    v = f"CAST(`{value}` AS BIGINT)"
    counted = (
        values.where(f"{v} IS NOT NULL AND {v} >= 0 AND {v} <= _last + {width}")
        .selectExpr(*_q([*by, *split]), f"least(floor({v} / {width}) * {width}, _last) AS bin_start", "n")
        .groupBy(*by, *split, "bin_start")
        .agg(_expr("CAST(SUM(n) AS BIGINT) AS n"))
    )
    groups = values
    for c in split:
        groups = groups.where(f"`{c}` IS NOT NULL")
    lasts = groups.groupBy(*by, *split).agg(_expr("MAX(_last) AS _last"))
    bins = _bin_starts(lasts, [*by, *split], width)
    out = bins.join(counted, on=[*by, *split, "bin_start"], how="left")
    return out.selectExpr(
        *_q([*by, *split]), "bin_start", f"bin_start + {width} AS bin_end", "coalesce(n, CAST(0 AS BIGINT)) AS n"
    )


def compare_histograms(
    df: DataFrame,
    value: str,
    start: int | Column,
    end: int | Column,
    width: int = BIN_WIDTH,
    by: Sequence[str] = (),
    weight: str | None = None,
    period: str = "year",
) -> DataFrame:
    """``by..., year, bin_start, bin_end, n``: one histogram per comparison year, own edges each."""
    return histogram(filter_year_pair(df, start, end, period), value, width, [*by, period], weight)
