"""Jobs that apply one operator to the stored death records, as the reports use it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollboard import operators as O
from tollboard.functions import any_flag as any_flag_col
from tollboard.functions import collapse_categories as collapse_col
from tollboard.functions import extract_hour as hour_col
from tollboard.functions import extract_minutes as minutes_col
from tollboard.operators import crashes, spellings
from tollboard.operators.periods import resolved_years_frame
from tollboard.schema import PRIMARY_ROAD_USERS, WEEKDAYS
from tollboard.sources import read_death_records


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_death_records(spark, data_dir)


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest year in the raw records, before cleaning."""
    return O.year_bounds(_raw(spark, data_dir))


def resolve_years(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """The comparison years settled from the parameters or the data and checked against it."""
    s, e = O.resolve_years(_raw(spark, data_dir), start, end)
    return resolved_years_frame(spark, s, e)


def count_by(spark: SparkSession, data_dir: str, key: str = "lga_name") -> DataFrame:
    """Records per local area (or another key); the largest area holds a tenth of the rows."""
    return O.count_by(_raw(spark, data_dir), key)


def compare_counts(
    spark: SparkSession, data_dir: str, key: str = "state", start: int | None = None, end: int | None = None
) -> DataFrame:
    """Records per state (or another key) in each of two comparison years (default: the first and last)."""
    raw = _raw(spark, data_dir)
    s, e = O.resolve_years(raw, start, end)
    return O.compare_counts(raw, key, s, e).select("year", key, "n")


def histogram_bins(spark: SparkSession, data_dir: str, value: str = "age") -> DataFrame:
    """Five-wide bin edges from zero to just past the largest age."""
    return O.histogram_bins(_raw(spark, data_dir), value)


def histogram(spark: SparkSession, data_dir: str, value: str = "age") -> DataFrame:
    """Five-wide histogram of the raw ages, empty bins included."""
    return O.histogram(_raw(spark, data_dir), value)


def compare_histograms(
    spark: SparkSession, data_dir: str, value: str = "age", start: int | None = None, end: int | None = None
) -> DataFrame:
    """One raw age histogram per comparison year (default: the first and last), each with its own edges."""
    raw = _raw(spark, data_dir)
    s, e = O.resolve_years(raw, start, end)
    return O.compare_histograms(raw, value, s, e)


def share_by(spark: SparkSession, data_dir: str, key: str = "crash_type") -> DataFrame:
    """Each crash type's (or another key's) count and share of the raw records."""
    return O.share_by(_raw(spark, data_dir), key).select(key, "n", "pct")


def compare_shares(
    spark: SparkSession, data_dir: str, key: str = "gender", start: int | None = None, end: int | None = None
) -> DataFrame:
    """Each gender's (or another key's) share within each comparison year (default: the first and last)."""
    raw = _raw(spark, data_dir)
    s, e = O.resolve_years(raw, start, end)
    return O.compare_shares(raw, key, s, e).select("year", key, "n", "pct")


def order_by_count(spark: SparkSession, data_dir: str, key: str = "lga_name") -> DataFrame:
    """Local areas from fewest records to most, with their position."""
    counts = O.count_by(_raw(spark, data_dir), key)
    return O.order_by_count(counts, key).select(key, "n", "ordinal")


def order_by_key(spark: SparkSession, data_dir: str, key: str = "speed_limit") -> DataFrame:
    """Records per speed limit, ordered by the limit as a number."""
    counts = O.count_by(_raw(spark, data_dir), key)
    return O.order_by_key(counts, key).select(key, "n", "ordinal")


def order_by_list(spark: SparkSession, data_dir: str, key: str = "dayweek", order=WEEKDAYS) -> DataFrame:
    """Records per weekday in calendar order, unlisted spellings last."""
    counts = O.count_by(_raw(spark, data_dir), key)
    return O.order_by_list(counts, key, order).select(key, "n", "ordinal")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows every report reads."""
    return O.clean_records(_raw(spark, data_dir))


def filter_after_year(spark: SparkSession, data_dir: str, floor: int = 2006) -> DataFrame:
    """Records strictly after the floor year."""
    return O.filter_after_year(_raw(spark, data_dir), floor)


def drop_incomplete(spark: SparkSession, data_dir: str, subset: Sequence[str] | None = None) -> DataFrame:
    """Records with no missing value in any column, or in any of ``subset``."""
    return O.drop_incomplete(_raw(spark, data_dir), subset)


def filter_year_pair(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Records of two comparison years (default: the first and last)."""
    raw = _raw(spark, data_dir)
    s, e = O.resolve_years(raw, start, end)
    return O.filter_year_pair(raw, s, e)


def select_year(spark: SparkSession, data_dir: str, year: int | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """Records of one year, by default the data's first, with all columns or those named."""
    raw = _raw(spark, data_dir)
    if year is None:
        year = O.resolve_years(raw)[0]
    return O.select_year(raw, year, *columns)


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's hour of day from its clock text."""
    return _raw(spark, data_dir).select("record_id", "time", hour_col("time").alias("hour"))


def extract_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's minutes from its clock text."""
    return _raw(spark, data_dir).select("record_id", "time", minutes_col("time").alias("minutes"))


def collapse_categories(spark: SparkSession, data_dir: str, keep: Sequence[str] = PRIMARY_ROAD_USERS) -> DataFrame:
    """Each record's road-user role and its group: one of the roles to keep, or Other."""
    raw = _raw(spark, data_dir)
    return raw.select("record_id", "road_user", collapse_col("road_user", keep).alias("road_user_group"))


def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's three involvement flags and whether any of them is exactly 'yes'."""
    raw = _raw(spark, data_dir)
    flags = ["bus_involvement", "rigid_truck_involvement", "articulated_truck_involvement"]
    return raw.select("record_id", *flags, any_flag_col(flags).alias("involvement"))


def percent_label(spark: SparkSession, data_dir: str, key: str = "crash_type") -> DataFrame:
    """Each crash type's share as a one-decimal percentage and its label text."""
    return O.percent_table(_raw(spark, data_dir), key)


def fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fatal crash, its columns settled from the deaths in it."""
    return crashes.fatal_crashes(_raw(spark, data_dir))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records with one spelling for each category value."""
    return spellings.unify_spellings(_raw(spark, data_dir))
