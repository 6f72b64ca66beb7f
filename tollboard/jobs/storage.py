"""Jobs that write and read back: the raw download, the report tables, the clean store, full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollboard.operators import clean_records, year_bounds
from tollboard.operators.periods import check_years
from tollboard.plans import refresh as P
from tollboard.plans.bundle import report_bundle
from tollboard.session import fresh_dir
from tollboard.sinks import (
    csv_export as export,
    read_clean_store,
    read_csv_records,
    read_reports,
    report_sink as sink,
    write_clean_store,
)
from tollboard.sources import read_death_records

# The comparison years of the published example run.
EXAMPLE_START_YEAR = 2015
EXAMPLE_END_YEAR = 2022


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the raw records as headed CSV files and read the folder back."""
    out = out_dir or fresh_dir(spark, "download")
    export(read_death_records(spark, data_dir), out)
    return read_csv_records(spark, out)


def report_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every report under its name, replacing an earlier run, and read them back."""
    out = out_dir or fresh_dir(spark, "reports")
    sink(report_bundle(read_death_records(spark, data_dir)), out)
    return read_reports(spark, out)


def clean_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean records partitioned by year and read the table back."""
    out = out_dir or fresh_dir(spark, "clean")
    write_clean_store(clean_records(read_death_records(spark, data_dir)), out)
    return read_clean_store(spark, out)


def clean_store_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Store the clean records by year and compute every report from the stored table.

    The comparison years are settled and checked against all records, before cleaning.
    """
    raw = read_death_records(spark, data_dir)
    bounds = year_bounds(raw).first()
    years = check_years(bounds["min_year"], bounds["max_year"], start, end)
    out = out_dir or fresh_dir(spark, "clean")
    write_clean_store(clean_records(raw), out)
    return P.reports_from_store(spark, out, *years)


def site_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The default run: years from the data, every report stored, raw records exported."""
    out = out_dir or fresh_dir(spark, "site")
    return P.site_refresh(spark, read_death_records(spark, data_dir), out)


def site_refresh_chosen_years(
    spark: SparkSession,
    data_dir: str,
    start: int = EXAMPLE_START_YEAR,
    end: int = EXAMPLE_END_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """The full run for two comparison years chosen by the user (checked against the data)."""
    out = out_dir or fresh_dir(spark, "site")
    return P.site_refresh(spark, read_death_records(spark, data_dir), out, start, end)


def site_refresh_from_csv(
    spark: SparkSession, path: str, start: int | None = None, end: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """The full run on a CSV file or folder instead of the stored history.

    Each file is bound by its own header. Records that cannot be loaded, and files that lack a column
    the reports read, are left out and stored in ``<out_dir>/rejected``.
    """
    out = out_dir or fresh_dir(spark, "site")
    return P.refresh_from_files(spark, path, out, start, end)
