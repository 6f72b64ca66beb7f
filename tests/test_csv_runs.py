"""Reports on CSV files of one's own, and the parameters of the operator jobs."""

from __future__ import annotations

import pytest

from tollboard.jobs import operators, storage
from tollboard.plans.bundle import report_bundle
from tollboard.schema import REPORT_COLUMNS
from tollboard.sinks import csv_export
from tollboard.sources import read_death_records


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reports_from_an_export_equal_those_from_the_table(spark, data_root, scratch):
    raw = read_death_records(spark, f"{data_root}/sf0.001")
    csv_export(raw, f"{scratch}/export")
    want = report_bundle(raw)
    got = storage.site_refresh_from_csv(spark, f"{scratch}/export", out_dir=f"{scratch}/site")
    assert _rows(got.select(want.columns)) == _rows(want)
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/site/download").count() == raw.count()


def test_only_report_columns_are_needed_and_bad_integers_are_set_aside(spark, scratch):
    # invented records; the last two have a malformed age and a missing remark
    good = "2010,NSW,Monday,8:30,Single,no,no,no,60,Driver,Male,40,seen"
    lines = [",".join([*REPORT_COLUMNS, "remark"]), good, good.replace(",40,", ",4O,"), good.replace("seen", "NA")]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/own")
    got = storage.site_refresh_from_csv(spark, f"{scratch}/own", out_dir=f"{scratch}/site")
    assert {r.n for r in got.where("report = 'fatalities_by_state'").collect()} == {1}
    assert [r.age for r in spark.read.parquet(f"{scratch}/site/rejected").collect()] == ["4O"]
    spark.createDataFrame([("year,state\n2010,NSW",)], "value string").write.text(f"{scratch}/short")
    with pytest.raises(ValueError, match="lacks the columns"):
        storage.site_refresh_from_csv(spark, f"{scratch}/short", out_dir=f"{scratch}/none")


def test_operator_jobs_take_years_columns_and_categories(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (operators.compare_counts, operators.compare_shares, operators.filter_year_pair):
        assert {r.year for r in job(spark, folder, start=2010, end=2012).select("year").collect()} == {2010, 2012}
    assert operators.select_year(spark, folder, 2011, ["year", "age"]).columns == ["year", "age"]
    whole = operators.drop_incomplete(spark, folder, ["age"])
    assert whole.where("age is null").count() == 0 < whole.where("gender is null").count()
    groups = operators.collapse_categories(spark, folder, ["Driver"]).where("road_user is not null")
    assert {r[0] for r in groups.select("road_user_group").distinct().collect()} == {"Driver", "Other"}


def test_files_are_bound_by_their_own_headers(spark, scratch):
    # invented records: three files with different column orders, one column too many in one of them
    record = dict(zip(REPORT_COLUMNS, "2010,NSW,Monday,8:30,Single,no,no,no,60,Driver,Male,40".split(",")))
    layouts = [list(REPORT_COLUMNS), list(REPORT_COLUMNS)[::-1], ["remarks", *REPORT_COLUMNS[5:], *REPORT_COLUMNS[:5]]]
    files = []
    for names in layouts:
        row = [{"remarks": '"a, ""b""\nc"', **record}[name] for name in names]
        files.append("﻿" + "\r\n".join([",".join(names), ",".join(row), "", ",".join([*row, "more"])]))
    files.append(files[2].replace('"a, ""b""\nc"', "NA"))
    files.append("year,state\n2010,NSW")
    for number, text in enumerate(files):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/own/part={number}")
    got = storage.site_refresh_from_csv(spark, f"{scratch}/own", out_dir=f"{scratch}/site")
    assert {(r.label, r.n) for r in got.where("report = 'fatalities_by_state'").collect()} == {("NSW", 3)}
    assert {(r.label, r.n) for r in got.where("report = 'fatalities_by_gender'").collect()} == {("Male", 3)}
    rejected = spark.read.parquet(f"{scratch}/site/rejected").groupBy("reason").count().collect()
    assert {tuple(r) for r in rejected} == {("too_many_fields", 4), ("missing_column", 1)}
    download = spark.read.csv(f"{scratch}/site/download", header=True, multiLine=True, escape='"')
    assert sorted(str(r.remarks) for r in download.collect()) == ["None", "None", "None", 'a, "b"\nc']
