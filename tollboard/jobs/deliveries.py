"""Jobs over the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollboard.plans import merge
from tollboard.plans import refresh as P
from tollboard.session import fresh_dir
from tollboard.sources import deliveries as D
from tollboard.sources import read_death_files, read_death_records


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file parsed into typed death records, columns bound by header name."""
    return D.csv_scan(read_death_files(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the delivered files and records that cannot be loaded, with the reason for each, in a
    quarantine table that replaces the last run's, and read it back."""
    out = out_dir or fresh_dir(spark, "quarantine")
    D.rejected_rows(read_death_files(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: records held, loaded and rejected."""
    return D.delivery_audit(read_death_files(spark, data_dir))


def append_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the delivered records to the history, recompute and store every report."""
    out = out_dir or fresh_dir(spark, "append-refresh")
    return P.append_refresh(spark, read_death_records(spark, data_dir), read_death_files(spark, data_dir), out)


def per_file_site_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report computed separately for each delivered file."""
    return P.per_file_bundle(read_death_files(spark, data_dir))


def merge_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the history with the deliveries merged in, each death once, and read it back.

    ``out_dir`` must not be the folder that the history is read from.
    """
    out = out_dir or fresh_dir(spark, "merged-history")
    merged = merge.merge_deliveries(read_death_records(spark, data_dir), read_death_files(spark, data_dir))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
