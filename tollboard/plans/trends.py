"""Reports of change: how counts grew as records came in, and how they moved between years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.functions.percent import percent_sql
from tollboard.plans.summary import summary_counts

#: Name and only label of the field that counts all deaths of a year.
TOTAL = "total"


def utc_month(moment: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(moment) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")


def revision_history(clean: DataFrame) -> DataFrame:
    """How each year's count of deaths grew: ``year, load_month, added, known, pct``.

    One row per year and month in which records of that year were loaded: ``added`` in that month,
    ``known`` up to its end, ``pct`` the share of what is known today. The last row of a year says
    100 and equals the yearly report; how late it comes tells how complete a recent year is.

    The records are counted per year and month first, so the windows run over that small table.
    """
    added = clean.groupBy("year", utc_month(F.col("loaded_at")).alias("load_month")).agg(F.count(F.lit(1)).alias("added"))
    known = added.selectExpr(
        "*",
        "SUM(added) OVER (PARTITION BY year ORDER BY load_month) AS known",
        "SUM(added) OVER (PARTITION BY year) AS total",
    )
    return known.selectExpr("year", "load_month", "added", "known", f"{percent_sql('known', 'total')} AS pct")


def yearly_changes(clean: DataFrame) -> DataFrame:
    """Change of every category from one year to the next.

    Output: ``field, label, year, n, previous_n, change, pct_change``, one row where the category
    has deaths in the year or in the one before, from the second year of the data on. A year without
    deaths counts as 0, and ``pct_change`` is null after such a year. The field ``total`` counts all
    deaths, so the changes of any other field add up to its change.

    Every yearly count is put down twice, once for its own year and once as the previous count of
    the next; adding up pairs them without a join, also where one side is absent.
    """
    counts = summary_counts(clean).selectExpr(
        f"if(field = 'year', '{TOTAL}', field) AS field", f"if(field = 'year', '{TOTAL}', label) AS label", "year", "n"
    )
    placed = counts.selectExpr("field", "label", "stack(2, year, n, 0L, year + 1, 0L, n) AS (year, n, previous_n)")
    paired = placed.groupBy("field", "label", "year").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
    # the table is bounded by years times distinct values, so one task can hold it
    span = paired.selectExpr("*", "MIN(year) OVER () AS first_year", "MAX(if(n > 0, year, NULL)) OVER () AS last_year")
    return span.where("year > first_year AND year <= last_year").selectExpr(
        "field", "label", "year", "n", "previous_n", "n - previous_n AS change",
        "if(previous_n = 0, NULL, 100 * (n - previous_n) / CAST(previous_n AS DOUBLE)) AS pct_change",
    )
