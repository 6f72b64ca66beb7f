"""Readers for the stored tables, with their declared column types bound by name.

Parquet scans keep Spark's column pruning and filter pushdown: a report that needs three
columns reads three columns, and a year filter reaches the scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollboard.schema import DEATH_RECORD_FIELDS, DELIVERY_FIELDS, REQUEST_FIELDS


def _typed(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of death records, one row per death, in declared column order."""
    return _typed(spark.read.parquet(table_path(data_dir, "death_records")), DEATH_RECORD_FIELDS)


def read_death_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per delivery, the whole file text in ``content``."""
    return _typed(spark.read.parquet(table_path(data_dir, "death_files")), DELIVERY_FIELDS)


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to compute the reports for two chosen comparison years."""
    return _typed(spark.read.parquet(table_path(data_dir, "run_requests")), REQUEST_FIELDS)
