"""What cleaning makes of every raw record, and why it drops the ones it drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.functions.clock import extract_hour, extract_minutes
from tollboard.schema import YEAR_FLOOR

#: Stands in for the column name when a record lacks more than one value.
SEVERAL = "several"


def missing_column(columns: list[str]) -> Column:
    """The only column of a row that is null, ``several`` if more are, null if none is."""
    absent = F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in columns]))
    return F.when(F.size(absent) > 1, F.lit(SEVERAL)).otherwise(F.get(absent, 0))


def cleaning_audit(raw: DataFrame, floor: int = YEAR_FLOOR) -> DataFrame:
    """Raw records per year, outcome and missing column: ``year, outcome, column_name, n``.

    A record has the first outcome that applies: ``year_floor`` (no year, or one that reports leave
    out), ``missing_value`` (a null in any column), ``bad_time`` (hour or minutes cannot be read) or
    ``kept``. ``column_name`` says which value is missing and is null for the other outcomes. Every
    record is counted once, so ``n`` adds up to the table's rows, and that of ``kept`` to the rows
    that ``clean_records`` returns.
    """
    late_enough = F.coalesce(F.col("year") > floor, F.lit(False))
    outcome = (
        F.when(~late_enough, F.lit("year_floor"))
        .when(F.col("_missing").isNotNull(), F.lit("missing_value"))
        .when(extract_hour("time").isNull() | extract_minutes("time").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept"))
    )
    judged = raw.withColumn("_missing", missing_column(raw.columns)).select(
        "year", outcome.alias("outcome"), F.when(late_enough, F.col("_missing")).alias("column_name")
    )
    return judged.groupBy("year", "outcome", "column_name").agg(F.count(F.lit(1)).alias("n"))
