"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

from tollboard.jobs import reports as J
from tollboard.operators import clean_records, count_by
from tollboard.sources import read_death_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_narrow_and_pushes_the_year_floor(spark, data_root):
    clean = clean_records(read_death_records(spark, f"{data_root}/sf0.001"))
    plan = _plan(clean)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(year), GreaterThan(year,2006)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(count_by(read_death_records(spark, f"{data_root}/sf0.001"), "lga_name"))
    assert "partial_count" in plan
    assert "ReadSchema: struct<lga_name:string>" in plan


def test_bundle_reads_the_records_once_and_never_again(spark, data_root):
    bundle = J.report_bundle(spark, f"{data_root}/sf0.001")
    bundle.collect()
    plan = _plan(bundle)
    assert "Scan parquet" not in plan and "FileScan" not in plan
    assert len(re.findall(r"(?<!Broadcast)Exchange", plan)) == 0
    assert "PythonUDF" not in plan


def test_no_python_workers_anywhere(spark, data_root):
    from tollboard.jobs import deliveries

    for df in (
        J.fatalities_by_age(spark, f"{data_root}/sf0.001"),
        deliveries.csv_scan(spark, f"{data_root}/sf0.001"),
    ):
        plan = _plan(df)
        assert "Python" not in plan


def test_reports_from_the_clean_store_equal_those_from_the_records(spark, data_root, scratch):
    from tests.frames import assert_same_rows
    from tollboard.jobs import storage
    from tollboard.plans.bundle import report_bundle
    from tollboard.sinks import read_clean_store

    folder = f"{data_root}/sf0.001"
    for n, years in enumerate([(None, None), (2015, 2022), (2020, 2020)]):
        stored = storage.clean_store_reports(spark, folder, f"{scratch}/{n}", *years)
        assert_same_rows(stored.toPandas(), report_bundle(read_death_records(spark, folder), *years).toPandas())
    plan = _plan(read_clean_store(spark, f"{scratch}/0", [2015, 2022]).groupBy("state").count())
    assert "PartitionFilters: [year" in plan and "ReadSchema: struct<state:string>" in plan
