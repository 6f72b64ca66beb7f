"""Stored report tables: one table per report name, replaced as a whole on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollboard.plans.bundle import BUNDLE_COLUMNS


def report_sink(bundle: DataFrame, path: str) -> None:
    """Write the bundle as one stored table per report (``report=<name>`` folders).

    The write replaces everything stored under ``path`` before, so a report that has no rows
    in this run leaves no old rows behind, and rerunning never doubles the rows.
    """
    bundle.write.mode("overwrite").partitionBy("report").parquet(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored report tables as one long table in bundle column order."""
    stored = spark.read.option("basePath", path).parquet(path)
    return stored.selectExpr(
        "CAST(report AS STRING) AS report",
        "CAST(year AS INT) AS year",
        "label",
        "CAST(ordinal AS INT) AS ordinal",
        "CAST(n AS BIGINT) AS n",
        "CAST(pct AS DOUBLE) AS pct",
    ).select(*BUNDLE_COLUMNS)
