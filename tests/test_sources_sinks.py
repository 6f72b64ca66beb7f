"""Delivered CSV parsing, the raw CSV download, stored report tables and the clean store."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

from pyspark.sql import functions as F

from tests import golden as G
from tollboard.operators import clean_records
from tollboard.plans.bundle import report_bundle
from tollboard.schema import DELIVERED_COLUMNS
from tollboard.sinks import (
    csv_export,
    read_clean_store,
    read_csv_records,
    read_reports,
    report_sink,
    write_clean_store,
)
from tollboard.sinks.csv_export import FILE_RECORDS

HEADER = ",".join(DELIVERED_COLUMNS)
# A made-up record in header order.
ROW = ["71", "81", "2025", "3", "WA", "Sunday", "14:47", "Single", "no", "no", "no", "100",
       "Driver", "Male", "82", "Evford (S)", "Arterial Road"]


def _files(spark, contents):
    rows = [(i + 1, f"f{i}.csv", "WA", dt.datetime(2025, 8, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, provider string, received_at timestamp, content string")


def _line(values):
    return ",".join(values)


def test_csv_export_round_trip(spark, scratch):
    # made-up records with awkward text: commas, quotes, line breaks, edge spaces and a token
    lga = (
        F.when(F.col("record_id") == 2, F.lit('A "quoted", name\nwith break'))
        .when(F.col("record_id") == 3, F.lit("  spaced  "))
        .when(F.col("record_id") == 4, F.lit("NA"))
        .otherwise(F.col("lga_name"))
    )
    raw = G.golden_records(spark).withColumn("lga_name", lga)
    csv_export(raw, scratch)
    back = {r.record_id: r for r in read_csv_records(spark, scratch).collect()}
    orig = {r.record_id: r for r in raw.collect()}
    assert set(back) == set(orig)
    assert back[2].lga_name == 'A "quoted", name\nwith break'
    assert back[3].lga_name == "  spaced  "
    assert back[4].lga_name is None
    assert back[10].time is None and back[11].road_user is None
    assert back[5].loaded_at == orig[5].loaded_at
    for k in orig:
        if k != 4:
            assert back[k] == orig[k]


def test_report_sink_replaces_earlier_runs(spark, scratch):
    raw = G.golden_raw(spark)
    first = report_bundle(raw, 2015, 2022)
    report_sink(first, scratch)
    report_sink(first, scratch)
    stored = read_reports(spark, scratch)
    assert stored.count() == first.count()
    fewer = report_bundle(raw.where("year <> 2018"), 2015, 2022)
    report_sink(fewer, scratch)
    assert read_reports(spark, scratch).where("label = '2018'").count() == 0


def test_clean_store_partitions_by_year(spark, scratch):
    clean = clean_records(G.golden_records(spark))
    write_clean_store(clean, scratch)
    write_clean_store(clean, scratch)
    back = read_clean_store(spark, scratch)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
    assert back.columns == clean.columns
    folders = sorted(p for p in os.listdir(scratch.removeprefix("file:")) if p.startswith("year="))
    assert folders == ["year=2015", "year=2018", "year=2022"]
    plan = read_clean_store(spark, scratch, [2015])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2015" in plan


def test_a_large_year_is_stored_in_several_files(spark, scratch):
    rows = clean_records(G.golden_records(spark)).where("year = 2018").limit(1)
    many = rows.crossJoin(spark.range(0, 60_000, 1, 8)).withColumn("lga_name", F.sha2(F.col("id").cast("string"), 512)).drop("id")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_clean_store(many, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for f in os.listdir(scratch.removeprefix("file:") + "/year=2018") if f.endswith(".parquet")]
    assert len(files) > 1
    assert read_clean_store(spark, scratch).count() == 60_000


def test_rejected_rows_are_stored(spark, data_root, scratch):
    from tollboard.jobs.deliveries import rejected_rows

    returned = rejected_rows(spark, f"{data_root}/sf0.001", scratch)
    assert sorted(map(str, returned.collect())) == sorted(map(str, spark.read.parquet(scratch).collect()))
    assert returned.count() > 0


def test_csv_export_splits_a_large_partition_into_files(spark, scratch):
    csv_export(spark.range(0, 2 * FILE_RECORDS + 1, numPartitions=1), scratch)
    written = spark.read.option("header", True).csv(scratch).groupBy(F.input_file_name()).count()
    assert sorted(row["count"] for row in written.collect()) == [1, FILE_RECORDS, FILE_RECORDS]
