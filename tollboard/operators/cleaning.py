"""From raw death records to the clean rows that every report reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.functions.categories import any_flag, collapse_categories
from tollboard.functions.clock import extract_hour, extract_minutes
from tollboard.operators.filters import drop_incomplete, filter_after_year
from tollboard.schema import (
    INVOLVEMENT_COLUMNS,
    OTHER_LABEL,
    PRIMARY_ROAD_USERS,
    YEAR_FLOOR,
)


def derived_columns(
    keep: Sequence[str] = PRIMARY_ROAD_USERS,
    other: str = OTHER_LABEL,
    involvement_columns: Sequence[str] = INVOLVEMENT_COLUMNS,
) -> dict[str, Column]:
    """The columns that cleaning adds or replaces, by name."""
    return {
        "road_user": collapse_categories("road_user", keep, other),
        "hour": extract_hour("time"),
        "minutes": extract_minutes("time"),
        "involvement": any_flag(involvement_columns),
    }


def is_clean(columns: Sequence[str], floor: int = YEAR_FLOOR) -> Column:
    """Whether ``clean_records`` keeps a raw record that has these columns."""
    kept = F.col("year") > F.lit(floor)
    for value in [*map(F.col, columns), extract_hour("time"), extract_minutes("time")]:
        kept = kept & value.isNotNull()
    return F.coalesce(kept, F.lit(False))


def clean_records(
    raw: DataFrame,
    floor: int = YEAR_FLOOR,
    keep: Sequence[str] = PRIMARY_ROAD_USERS,
    other: str = OTHER_LABEL,
    involvement_columns: Sequence[str] = INVOLVEMENT_COLUMNS,
    on_error: str = "drop",
) -> DataFrame:
    """Year floor, null drop over every column, clock split, role collapse and involvement flag.

    The steps run in that order, so a missing road user drops the row instead of becoming
    ``Other`` and a malformed time in an early year never matters. A time whose first two ``:``
    parts are not integers is dropped (``on_error="drop"``) or stops the job (``"raise"``).
    All of it is one narrow projection: no shuffle, fully code-generated.
    """
    if on_error not in ("drop", "raise"):
        raise ValueError("on_error must be 'drop' or 'raise'")
    kept = drop_incomplete(filter_after_year(raw, floor))
    out = kept.withColumns(derived_columns(keep, other, involvement_columns))
    bad_time = F.col("hour").isNull() | F.col("minutes").isNull()
    if on_error == "raise":
        msg = F.concat(F.lit("time is not H:M text: "), F.col("time"))
        return out.withColumn("hour", F.when(bad_time, F.raise_error(msg).cast("int")).otherwise(F.col("hour")))
    return out.where(~bad_time)
