"""One spelling for every category value, so that reports do not split or misplace deaths over case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollboard.schema import INVOLVED, INVOLVEMENT_COLUMNS, PRIMARY_ROAD_USERS, WEEKDAYS
from tollboard.session import fresh_dir

CATEGORY_COLUMNS = ("state", "dayweek", "crash_type", *INVOLVEMENT_COLUMNS, "road_user", "gender", "lga_name", "road_type")
#: The spellings that reports look for.
REPORTED = {"dayweek": WEEKDAYS, "road_user": PRIMARY_ROAD_USERS} | dict.fromkeys(INVOLVEMENT_COLUMNS, (INVOLVED,))


def sameness(value: Column) -> Column:
    """Equal for spellings of the same value: without spaces at the ends, in lower case."""
    return F.lower(F.trim(value))


def spelling_changes(records: DataFrame) -> DataFrame:
    """``column, value, spelling``: the category values to replace, and by what.

    A value is spelled as reports look for it, else as most rows have it, in a tie the first in
    code-point order. All columns are counted in one pass over the records.
    """
    values = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("value")) for name in CATEGORY_COLUMNS])
    counts = records.select(F.explode(values).alias("v")).select("v.*").where("value IS NOT NULL").groupBy("column", "value").count()
    alike = Window.partitionBy("column", sameness(F.col("value"))).orderBy(F.desc("count"), "value")
    spelling = F.first("value").over(alike)
    for name, spellings in REPORTED.items():
        for known in spellings:
            same = (F.col("column") == name) & (sameness(F.col("value")) == known.lower())
            spelling = F.when(same, F.lit(known)).otherwise(spelling)
    return counts.select("column", "value", spelling.alias("spelling")).where("value <> spelling")


def unify_spellings(records: DataFrame) -> DataFrame:
    """The records with one spelling for all values that differ in case or outer spaces only.

    Nothing else is merged, nulls and other columns stay, and a second run changes nothing.

    The changes are stored in the shared folder first. Spark then knows their size: it sends them to the
    records where they stay below its broadcast limit, and joins by value where they do not.
    """
    path = fresh_dir(records.sparkSession, "spellings")
    spelling_changes(records).write.partitionBy("column").parquet(path)
    schema = "value string, spelling string, column string"
    changes = records.sparkSession.read.schema(schema).parquet(path)
    out = records
    for name in CATEGORY_COLUMNS:
        own = changes.where(F.col("column") == name).select(F.col("value").alias(name), F.col("spelling").alias("_spelling"))
        out = out.join(own, name, "left").withColumn(name, F.coalesce("_spelling", name)).drop("_spelling")
    return out.select(*records.columns)
