"""Runnable jobs: each reads the stored tables from a data folder and returns its result table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``death_records.parquet``,
``death_files.parquet`` and ``run_requests.parquet``. Jobs that compare two years use the
years the data defaults to (its first and last year) unless a job says otherwise.
"""
