"""Category relabelling. Matches are exact: case and white space count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollboard.schema import INVOLVED, INVOLVEMENT_COLUMNS, OTHER_LABEL, PRIMARY_ROAD_USERS


def collapse_categories(
    c: Column | str, keep: Sequence[str] = PRIMARY_ROAD_USERS, other: str = OTHER_LABEL
) -> Column:
    """Keep values found in ``keep``; everything else, null included, becomes ``other``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*keep), col).otherwise(F.lit(other))


def any_flag(cols: Sequence[str] = INVOLVEMENT_COLUMNS, match: str = INVOLVED) -> Column:
    """``yes`` when any listed column equals ``match`` exactly, otherwise ``no`` (nulls included)."""
    hit = F.lit(False)
    for name in cols:
        hit = hit | F.coalesce(F.col(name) == F.lit(match), F.lit(False))
    return F.when(hit, F.lit("yes")).otherwise(F.lit("no"))
