"""From a table of deaths to a table of fatal crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns that describe a crash rather than a person who died in it.
CRASH_COLUMNS = (
    "year", "month", "state", "dayweek", "time", "crash_type", "bus_involvement", "rigid_truck_involvement",
    "articulated_truck_involvement", "speed_limit", "lga_name", "road_type",
)


def fatal_crashes(deaths: DataFrame) -> DataFrame:
    """One row per crash: ``crash_id``, its ``deaths``, and the columns that describe it.

    The deaths of a crash may disagree or lack values, so each column is settled by itself: the most
    frequent value that is not null, in a tie the smallest. Rows with the same record id are one death.
    Values are counted inside each task before they are shuffled.
    """
    settled = [F.mode(name, True).alias(name) for name in CRASH_COLUMNS]
    return deaths.dropDuplicates(["record_id"]).groupBy("crash_id").agg(F.count(F.lit(1)).alias("deaths"), *settled)
