"""Edge cases of cleaning, clock splitting, shares, histograms and year checks."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import golden as G
from tollboard.functions import any_flag, collapse_categories, extract_hour, extract_minutes, percent_label
from tollboard.operators import (
    clean_records,
    count_by,
    filter_after_year,
    filter_year_pair,
    histogram,
    histogram_bins,
    order_by_count,
    order_by_list,
    percent_table,
    resolve_years,
    select_year,
    share_by,
    year_bounds,
)
from tollboard.schema import WEEKDAYS


def test_clock_text_is_split_not_parsed(spark):
    times = ["7:05", "07:05:59", "25:61", "-1:30", "1230", "7:", "12:3O", ":", "--:--", "7.5:10", " 7 : 5 ", None]
    df = spark.createDataFrame([(t,) for t in times], "time string")
    got = [(r.h, r.m) for r in df.select(extract_hour("time").alias("h"), extract_minutes("time").alias("m")).collect()]
    assert got == [
        (7, 5), (7, 5), (25, 61), (-1, 30), (1230, None), (7, None), (12, None),
        (None, None), (None, None), (None, 10), (7, 5), (None, None),
    ]


def test_integer_text_out_of_range_is_not_an_hour(spark):
    df = spark.createDataFrame([("99999999999:10",)], "time string")
    assert df.select(extract_hour("time")).first()[0] is None


def test_matches_are_exact(spark):
    users = ["Driver", "driver", " Driver", "PEDESTRIAN", "Pedal cyclist", "Other/-9", None]
    df = spark.createDataFrame([(u,) for u in users], "road_user string")
    got = [r[0] for r in df.select(collapse_categories("road_user")).collect()]
    assert got == ["Driver", "Other", "Other", "Other", "Other", "Other", "Other"]
    flags = spark.createDataFrame(
        [("yes", None, None), ("Yes", "YES ", "no"), (None, None, None), ("-9", "no", "yes")],
        "bus_involvement string, rigid_truck_involvement string, articulated_truck_involvement string",
    )
    assert [r[0] for r in flags.select(any_flag()).collect()] == ["yes", "no", "no", "yes"]


def test_malformed_time_is_dropped_or_raises(spark):
    raw = G.golden_raw(spark)
    bad = raw.where("record_id = 2").withColumn("time", F.lit("1230")).withColumn("record_id", F.lit(99).cast("bigint"))
    mixed = raw.unionByName(bad)
    assert 99 not in [r.record_id for r in clean_records(mixed).collect()]
    with pytest.raises(Exception):
        clean_records(mixed, on_error="raise").collect()
    early = raw.where("record_id = 1").withColumn("time", F.lit("1230"))
    assert clean_records(early, on_error="raise").count() == 0


def test_year_floor_is_exclusive_and_nulls_drop(spark):
    raw = G.golden_raw(spark)
    assert sorted(r.year for r in filter_after_year(raw).collect())[0] == 2015
    seven = raw.where("record_id = 2").withColumn("year", F.lit(2007))
    assert clean_records(seven).count() == 1
    assert [r.record_id for r in select_year(raw, 2018).collect()] == [6]
    assert sorted(r.record_id for r in filter_year_pair(raw, 2023, 2006).collect()) == [1, 12]


def test_shares_round_half_up_in_tenths(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 15, "k string")
    got = {r.k: r.pct for r in share_by(df, "k").collect()}
    assert got == {"a": 6.3, "b": 93.8}
    labels = {r.k: r.label for r in percent_table(df, "k").collect()}
    assert labels == {"a": "6.3%", "b": "93.8%"}
    one = spark.createDataFrame([("a",)], "k string")
    assert percent_table(one, "k").first().label == "100.0%"
    assert spark.range(1).select(percent_label(F.lit(0.0))).first()[0] == "0.0%"


def test_resolve_years_checks_one_side_only(spark):
    raw = G.golden_raw(spark)
    assert resolve_years(raw, 0, 0) == (2006, 2023)
    assert resolve_years(raw, 2022, 2015) == (2022, 2015)
    assert resolve_years(raw, 2015, 2015) == (2015, 2015)
    with pytest.raises(ValueError):
        resolve_years(raw, 2005, None)
    with pytest.raises(ValueError):
        resolve_years(raw, None, 2024)
    with pytest.raises(ValueError):
        resolve_years(raw.where("year IS NULL"))
    bounds = year_bounds(raw.where("year IS NULL")).first()
    assert bounds.min_year is None and bounds.max_year is None


def test_histogram_edges(spark):
    ages = spark.createDataFrame([(100,), (3,)], "age int")
    assert histogram_bins(ages, "age").count() == 21
    assert histogram_bins(spark.createDataFrame([(101,)], "age int"), "age").count() == 22
    negative = spark.createDataFrame([(-9,), (-9,)], "age int")
    assert histogram(negative, "age").count() == 0
    assert histogram_bins(spark.createDataFrame([(None,)], "age int"), "age").count() == 0
    both = spark.createDataFrame([(106, 100), (5, 100)], "age int, speed_limit int")
    got = {r.bin_start: r.n for r in histogram(both, "age", edges_from="speed_limit").collect()}
    assert sum(got.values()) == 1 and got[5] == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-20, max_value=130), min_size=1, max_size=60))
def test_histogram_equals_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = sorted((r.bin_start, r.n) for r in histogram(df, "v").collect())
    top = max(values)
    last = 5 * -(-top // 5)
    if last < 0:
        assert rows == []
        return
    edges = np.arange(0, last + 10, 5)
    counts, _ = np.histogram(values, bins=edges)
    assert rows == list(zip(edges[:-1].tolist(), counts.tolist()))


def test_orderings(spark):
    df = spark.createDataFrame([(d,) for d in ["Sun", "Monday", "monday", "Sunday", "Monday", "Friday "]], "d string")
    rows = order_by_list(count_by(df, "d"), "d", WEEKDAYS).orderBy("ordinal").collect()
    assert [r.d for r in rows] == ["Monday", "Sunday", "Friday ", "Sun", "monday"]
    counted = order_by_count(count_by(df, "d"), "d").orderBy("ordinal").collect()
    assert [r.d for r in counted][-1] == "Monday" and [r.ordinal for r in counted] == [1, 2, 3, 4, 5]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=40), st.integers(1, 6))
def test_counts_ignore_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    one = sorted(tuple(r) for r in count_by(df, "k").collect())
    many = sorted(tuple(r) for r in count_by(df.repartition(parts), "k").collect())
    assert one == many
    assert sum(n for _, n in one) == sum(k is not None for k in keys)


def test_cleaning_is_idempotent_on_its_own_columns(spark):
    clean = clean_records(G.golden_raw(spark))
    again = clean_records(clean.drop("hour", "minutes", "involvement"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_bins_of_a_large_maximum_span_chunks_exactly(spark):
    df = spark.createDataFrame([(50_000,), (0,), (20_480,)], "v int")
    rows = sorted((r.bin_start, r.n) for r in histogram(df, "v").collect())
    assert [b for b, _ in rows] == list(range(0, 50_005, 5))
    assert {b: n for b, n in rows if n} == {0: 1, 20_480: 1, 50_000: 1}
    assert histogram_bins(df, "v").count() == 10_001
