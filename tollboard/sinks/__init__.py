"""Sinks: the raw CSV download, the stored report tables and the year-partitioned clean store."""

from tollboard.sinks.clean_store import read_clean_store, write_clean_store
from tollboard.sinks.csv_export import csv_export, read_csv_records
from tollboard.sinks.reports import read_reports, report_sink

__all__ = [
    "csv_export",
    "read_clean_store",
    "read_csv_records",
    "read_reports",
    "report_sink",
    "write_clean_store",
]
