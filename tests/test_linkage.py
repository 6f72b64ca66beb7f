"""Linking delivered deaths without ids to the history."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from tollboard.plans.linkage import DESCRIPTION, PARTS, by_place, link_records, needed_keys
from tollboard.sources import read_death_records


def test_damaged_records_find_their_death_and_new_ones_none(spark, data_root):
    records = read_death_records(spark, f"{data_root}/sf0.001")
    history = records.where("record_id % 2 = 0")
    # for the test, every record loses one value, and every third has a wrong age, speed limit or area
    lost, wrong = F.col("record_id") % 15, F.col("record_id") % 9
    damaged = {"age": F.col("age") + 1, "speed_limit": F.col("speed_limit") + 10, "lga_name": F.lit("Elsewhere")}
    values = []
    for i, c in enumerate(DESCRIPTION):
        value = F.when(wrong == 3 * list(damaged).index(c), damaged[c]).otherwise(F.col(c)) if c in damaged else F.col(c)
        values.append(F.when(lost != i, value).alias(c))
    delivered = records.dropDuplicates(["record_id"]).select(F.col("record_id").alias("file_id"), F.lit(1).alias("row_number"), *values)
    links = link_records(history, delivered).collect()
    known = {row[0] for row in history.select("record_id").distinct().collect()}
    untouched = {i for i in known if i % 3}
    right = {r.file_id for r in links if r.file_id == r.record_id}
    assert len(links) - len(right) <= 0.02 * len(links)
    assert len(right & untouched) >= 0.97 * len(untouched) and len(right) >= 0.8 * len(known)


def test_doubtful_rows_are_left_out(spark, data_root):
    history = read_death_records(spark, f"{data_root}/sf0.001").dropDuplicates(["record_id"])
    whole = history.where(" AND ".join(f"{c} IS NOT NULL" for c in DESCRIPTION)).orderBy("record_id").first()
    values = [F.lit(whole[c]).cast(history.schema[c].dataType).alias(c) for c in DESCRIPTION]
    changes = {
        1: {},
        2: {},  # the same death, sent again
        3: {"age": F.lit(whole["age"] + 20)},  # somebody else in the same crash
        4: dict.fromkeys(DESCRIPTION, F.lit(None)),
        5: dict.fromkeys(DESCRIPTION[4:], F.lit(None)),
    }
    rows = [
        spark.range(1).select(F.lit(i).alias("file_id"), F.lit(1).alias("row_number"), *[change[c].cast(history.schema[c].dataType).alias(c) if c in change else v for c, v in zip(DESCRIPTION, values)])
        for i, change in changes.items()
    ]
    delivered = rows[0]
    for row in rows[1:]:
        delivered = delivered.union(row)
    got = {(r.file_id, r.record_id) for r in link_records(history.union(history), delivered).collect()}
    assert got == {(1, whole["record_id"]), (2, whole["record_id"])}
    twin = history.where(F.col("record_id") == whole["record_id"]).withColumn("record_id", F.lit(-1).cast("long"))
    assert link_records(history.union(twin), delivered).count() == 0  # two deaths fit equally well
    assert link_records(history.limit(0), delivered).count() == 0 and link_records(history, delivered.limit(0)).count() == 0


def test_every_acceptable_pair_is_found_with_few_copies_of_a_row():
    bits = dict.fromkeys(DESCRIPTION, 2.0) | {"time": 11.0, "lga_name": 6.5}
    for spare, copies in ((-1.0, 0), (0.0, 1), (10.0, 1), (12.0, 2), (100.0, 3)):
        places = by_place(needed_keys(bits, spare), bits)
        assert len(places) == copies
        for lost in (x for size in range(3) for x in combinations(PARTS, size)):
            affordable = sum(min(bits[c] for c in part) for part in lost) <= spare
            found = any(not set(key) & set(lost) for part, keys in places.items() for key in keys if part in key)
            assert found or not affordable


def test_rows_are_shuffled_once_before_they_are_compared(spark, data_root):
    history = read_death_records(spark, f"{data_root}/sf0.001")
    delivered = history.select(F.col("record_id").alias("file_id"), F.lit(1).alias("row_number"), *DESCRIPTION)
    plan = link_records(history, delivered)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # one brings rows together, one picks the best pair of each row
