"""Merging deliveries, and streaming jobs that are stopped and started again."""

from __future__ import annotations

import datetime

from tests.frames import as_multiset
from tollboard.plans.merge import merge_deliveries
from tollboard.schema import  DELIVERY_SCHEMA
from tollboard.streaming import resent_files


def moment(day: int) -> datetime.datetime:
    return datetime.datetime(2025, 7, day, tzinfo=datetime.timezone.utc)


def test_resent_files_name_their_original(spark, scratch):
    # invented file texts
    batches = [
        [(2, 1, "a"), (1, 2, "a"), (3, 2, "b"), (9, 1, None)],
        [(4, 3, "A"), (5, 3, "b"), (6, 4, "a"), (10, 4, None), (11, 4, "c"), (12, 4, "c")],
        [(7, 5, "b"), (8, 5, "b ")],
    ]
    for batch in batches:
        rows = [(i, f"file {i}", "NSW", moment(day), text) for i, day, text in batch]
        spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        resent_files(spark, f"{scratch}/landing", scratch, f"{scratch}/checkpoint")
    got = spark.read.parquet(f"{scratch}/resent").toPandas()
    assert [row[::2] for row in as_multiset(got)] == [(1, 2), (12, 11), (5, 3), (6, 2), (7, 3)]
    assert got.set_index("file_id")["received_at"][5].day == 3
