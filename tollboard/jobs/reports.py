"""Jobs for the named reports over the stored death records.

Each report job cleans the records and computes its one report directly from the clean rows.
Comparison reports resolve their years from the raw records first (the data's first and last
year unless given), exactly as the full report run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollboard.operators import clean_records, resolve_years
from tollboard.operators.audit import cleaning_audit as audit
from tollboard.plans import reports as R
from tollboard.plans import trends
from tollboard.plans.bundle import report_bundle as bundle_plan
from tollboard.plans.summary import report_summary as summary_plan
from tollboard.sources import read_death_records


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_death_records(spark, data_dir))


def _compare(spark: SparkSession, data_dir: str, report, start: int | None, end: int | None) -> DataFrame:
    raw = read_death_records(spark, data_dir)
    s, e = resolve_years(raw, start, end)
    return report(clean_records(raw), s, e)


def fatalities_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_year(_clean(spark, data_dir))


def fatalities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_state(_clean(spark, data_dir))


def fatalities_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_hour(_clean(spark, data_dir))


def fatalities_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_gender(_clean(spark, data_dir))


def fatalities_by_road_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_road_user(_clean(spark, data_dir))


def fatalities_by_crash_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_crash_type(_clean(spark, data_dir))


def fatalities_by_dayweek(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_dayweek(_clean(spark, data_dir))


def fatalities_by_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_involvement(_clean(spark, data_dir))


def fatalities_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_age(_clean(spark, data_dir))


def fatalities_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_speed_limit(_clean(spark, data_dir))


def fatalities_by_speed_limit_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatalities_by_speed_limit_corrected(_clean(spark, data_dir))


def fatalities_by_state_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_state_compare, start, end)


def fatalities_by_hour_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_hour_compare, start, end)


def fatalities_by_gender_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_gender_compare, start, end)


def fatalities_by_road_user_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_road_user_compare, start, end)


def fatalities_by_crash_type_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_crash_type_compare, start, end)


def fatalities_by_dayweek_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_dayweek_compare, start, end)


def fatalities_by_age_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_age_compare, start, end)


def fatalities_by_speed_limit_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_speed_limit_compare, start, end)


def fatalities_by_year_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.fatalities_by_year_compare, start, end)


def involvement_compare(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return _compare(spark, data_dir, R.involvement_compare, start, end)


def state_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_year_trend(_clean(spark, data_dir))


def hour_by_dayweek(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hour_by_dayweek(_clean(spark, data_dir))


def yearly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_shares(_clean(spark, data_dir))


def yearly_age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_age_histograms(_clean(spark, data_dir))


def age_histogram_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.age_histogram_by_gender(_clean(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per field, year and value: the table every report can be derived from."""
    return summary_plan(_clean(spark, data_dir))


def report_bundle(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """All nineteen reports in one long table, from one cleaning."""
    return bundle_plan(read_death_records(spark, data_dir), start, end)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(_clean(spark, data_dir))


def lga_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lga_share_by_year(_clean(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each year's count of deaths grew, month by month, as records were appended."""
    return trends.revision_history(_clean(spark, data_dir))


def yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the deaths of every category from each year to the next."""
    return trends.yearly_changes(_clean(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record accounted for: kept, or dropped by which rule and for which column."""
    return audit(read_death_records(spark, data_dir))
