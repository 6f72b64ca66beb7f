"""Merging deliveries into the history, so that each death is held once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.schema import DEATH_RECORD_COLUMNS
from tollboard.sources.deliveries import parsed_records


def latest_delivered(files: DataFrame) -> DataFrame:
    """The newest delivered row of each record id, in the layout of the history.

    Rows of a later file win, in a tie those of the larger file id, then the larger row number. Rows
    without a record id belong to no known death and are left out.
    """
    loaded = parsed_records(files).where("reason IS NULL AND record_id IS NOT NULL")
    newest = loaded.withColumnRenamed("received_at", "loaded_at").groupBy("record_id").agg(
        F.max_by(F.struct(*DEATH_RECORD_COLUMNS), F.struct("loaded_at", "file_id", "row_number")).alias("_row")
    )
    return newest.select("_row.*")


def merge_deliveries(history: DataFrame, files: DataFrame) -> DataFrame:
    """One row per record id found in the history or the deliveries.

    A delivered row replaces the history's as a whole: its nulls are not filled from older rows.
    Copies of a history row count once, so repeated appends and resent files add nothing, and merging
    the same files into the result again returns the same rows. A history row without a record id
    cannot be matched and is left out.

    The history is shuffled once by record id; dropping its copies and leaving out replaced rows both
    use that placement. Ids are nearly unique, so no task gets a large group.
    """
    newest = latest_delivered(files)
    known = history.select(*DEATH_RECORD_COLUMNS).where("record_id IS NOT NULL").dropDuplicates(["record_id"])
    return known.join(newest, "record_id", "left_anti").select(*DEATH_RECORD_COLUMNS).unionByName(newest)
