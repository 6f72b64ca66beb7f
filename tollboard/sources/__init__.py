"""Sources: the stored tables, delivered CSV files held as text, and CSV files on disk."""

from tollboard.sources.tables import read_death_files, read_death_records, read_run_requests

__all__ = ["read_death_files", "read_death_records", "read_run_requests"]
