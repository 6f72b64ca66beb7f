"""Death records from headed CSV files of one's own, for running the reports on them.

Every file is read with its own header, so the files of a folder may order their columns differently
and carry extra ones. They are parsed as the delivered files are (see ``sources.deliveries``): a file
is read by one task and must fit in its memory, and its records then flow on as ordinary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollboard.functions.clock import parse_int
from tollboard.schema import DELIVERED_FIELDS, INTEGER_COLUMNS, MISSING_TOKENS, REPORT_COLUMNS
from tollboard.sources.deliveries import records_of, unquoted_fields

NUMBERS = {name: kind.simpleString() for name, kind in DELIVERED_FIELDS if name in INTEGER_COLUMNS and name in REPORT_COLUMNS}


def parse_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV file or folder, as text, with what is wrong with it.

    Columns: ``file``, ``row_number`` (from 1, within the file), ``header`` and ``fields`` (all names
    and values of the record), the columns that reports read, ``whole`` (true if no value of the
    record is missing, else null), ``reason`` and ``column_name``. The reason is null for a record
    that loads, ``too_many_fields`` for one longer than its header, ``bad_integer`` where a year, age
    or speed limit is no integer. A file that lacks columns which reports read has one row,
    ``missing_column``, with their names.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), records_of(F.col("value")).alias("_lines"))
    files = files.select("file", "_lines", unquoted_fields(F.coalesce(F.get("_lines", 0), F.lit(""))).alias("header"))
    absent = F.array_except(F.array(*[F.lit(name) for name in REPORT_COLUMNS]), "header")
    files = files.withColumn("_absent", F.when(F.size(absent) > 0, F.array_join(absent, ", ")))
    # where the columns that reports read stand in this file, looked up once instead of for every record
    files = files.withColumn("_places", F.transform(F.array(*[F.lit(name) for name in REPORT_COLUMNS]), lambda name: F.array_position("header", name).cast("int") - 1))
    # a file that gives no records keeps one line, to say so
    lines = F.when(F.col("_absent").isNull(), F.slice("_lines", 2, 2147483647)).otherwise(F.array(F.lit("")))
    rows = files.select("file", "header", "_absent", "_places", F.posexplode_outer(lines).alias("_at", "_line")).where("_line IS NOT NULL")
    rows = rows.withColumn("_texts", unquoted_fields(F.col("_line")))
    values = F.transform("_texts", lambda text: F.when(~text.isin(*MISSING_TOKENS), text))
    rows = rows.select("file", "header", "_absent", "_places", (F.col("_at") + 1).alias("row_number"), values.alias("fields"))
    rows = rows.withColumns({name: F.get("fields", F.get("_places", F.lit(i))) for i, name in enumerate(REPORT_COLUMNS)})
    bad = F.lit(None).cast("string")
    for name in reversed(NUMBERS):
        bad = F.when(F.col(name).isNotNull() & parse_int(name, NUMBERS[name]).isNull(), F.lit(name)).otherwise(bad)
    too_many = F.size("fields") > F.size("header")
    reason = F.when(F.col("_absent").isNotNull(), "missing_column").when(too_many, "too_many_fields").when(bad.isNotNull(), "bad_integer")
    whole = (F.size("fields") == F.size("header")) & F.forall("fields", lambda value: value.isNotNull())
    return rows.select(
        "file", F.when(F.col("_absent").isNull(), F.col("row_number")).alias("row_number"), "header", "fields", *REPORT_COLUMNS,
        F.when(whole, True).alias("whole"), reason.alias("reason"),
        F.coalesce("_absent", F.when(~too_many, bad)).alias("column_name"),
    )


def field(name: str) -> F.Column:
    """The value that a parsed record has in the column called ``name``, null if it has none."""
    at = F.array_position("header", F.lit(name)).cast("int")
    return F.when(at > 0, F.get("fields", at - 1))


def loaded_records(parsed: DataFrame) -> DataFrame:
    """The records that load, typed, with the columns that reports read.

    ``whole`` stands in for all other columns: it is null where one of them is missing, so a rule over
    all columns treats the record as it would in a table with its file's header.
    """
    records = parsed.where("reason IS NULL").select(*REPORT_COLUMNS, "whole")
    return records.withColumns({name: parse_int(name, kind) for name, kind in NUMBERS.items()})


def all_columns(parsed: DataFrame) -> DataFrame:
    """The records that load, as text, under every column name that any of their files has.

    The names are collected to plan the table: as many as it has columns.
    """
    records = parsed.where("reason IS NULL")
    names = records.select("header").distinct().select(F.explode("header").alias("name")).distinct()
    extra = sorted({row["name"] for row in names.collect()} - set(REPORT_COLUMNS))
    return records.select(*REPORT_COLUMNS, *[field(name).alias(name) for name in extra])
