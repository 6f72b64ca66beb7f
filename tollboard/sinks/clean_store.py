"""The clean records stored as a table partitioned by year.

Later reports that need a few years read only those folders: a year filter on the stored table
becomes a partition filter, and the null drop that forces a full-width read of the raw records
is already done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollboard.schema import CLEAN_COLUMNS, CLEAN_EXTRA_FIELDS, DEATH_RECORD_FIELDS


def write_clean_store(clean: DataFrame, path: str) -> None:
    """Write the clean rows partitioned by year, replacing what an earlier run stored.

    Rows are first placed by year, so each task writes few files per year folder. A year larger
    than Spark's advisory partition size is split over several tasks and files.
    """
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)


def read_clean_store(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """The stored clean rows in clean-record column order and types; ``years`` prunes folders."""
    stored = spark.read.option("basePath", path).parquet(path)
    if years is not None:
        stored = stored.where(F.col("year").isin(*years))
    types = dict(DEATH_RECORD_FIELDS + CLEAN_EXTRA_FIELDS)
    return stored.select(*[F.col(c).cast(types[c]).alias(c) for c in CLEAN_COLUMNS])
