"""The named reports behind the road-death pages.

Pooled reports cover all clean years; comparison reports cover two chosen years. Every report
takes the clean rows and counts them, or (with ``weight="n"``) takes a pre-aggregated table with
the same columns and sums its counts. ``by`` adds grouping columns, so the same report runs per delivered file or
per requested year pair. Comparison years are integers or columns of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.operators.counts import compare_counts, count_by
from tollboard.operators.histograms import compare_histograms, histogram
from tollboard.operators.ordering import list_position, with_ordinal
from tollboard.operators.shares import add_shares, compare_shares, share_by
from tollboard.schema import BIN_WIDTH, WEEKDAYS

Years = int | Column
By = Sequence[str]


def _pooled_count(df: DataFrame, key: str, weight: str | None, by: By) -> DataFrame:
    return count_by(df, key, weight, by)


# ---- pooled over all clean years -------------------------------------------------------------


def fatalities_by_year(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Deaths per year: the yearly trend. ``year, n, ordinal`` by year."""
    out = with_ordinal(_pooled_count(clean, "year", weight, by), "year", by=by)
    return out.select(*by, "year", "n", "ordinal")


def fatalities_by_state(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Deaths per state, fewest first. ``state, n, ordinal`` by n, then state."""
    out = with_ordinal(_pooled_count(clean, "state", weight, by), "n", "state", by=by)
    return out.select(*by, "state", "n", "ordinal")


def fatalities_by_hour(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Deaths per recorded hour (not range-checked). ``hour, n, ordinal`` by hour."""
    out = with_ordinal(_pooled_count(clean, "hour", weight, by), "hour", by=by)
    return out.select(*by, "hour", "n", "ordinal")


def _pooled_share(clean: DataFrame, key: str, weight: str | None, by: By) -> DataFrame:
    out = with_ordinal(share_by(clean, key, weight, by), key, by=by)
    return out.select(*by, key, "n", "pct", "ordinal")


def fatalities_by_gender(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Each gender's count and share of all clean rows, ordered by gender."""
    return _pooled_share(clean, "gender", weight, by)


def fatalities_by_road_user(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Each collapsed road-user role's count and share (five roles at most)."""
    return _pooled_share(clean, "road_user", weight, by)


def fatalities_by_crash_type(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Each crash type's count and share."""
    return _pooled_share(clean, "crash_type", weight, by)


def fatalities_by_involvement(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Count and share of deaths with and without a bus or truck involved."""
    return _pooled_share(clean, "involvement", weight, by)


def fatalities_by_dayweek(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Each weekday's count and share, Monday to Sunday first, unlisted spellings after."""
    shares = share_by(clean, "dayweek", weight, by)
    out = with_ordinal(shares, f"{list_position('dayweek', WEEKDAYS)} ASC NULLS LAST", "dayweek", by=by)
    return out.select(*by, "dayweek", "n", "pct", "ordinal")


def _binned(hist: DataFrame, by: By, period: Sequence[str] = ()) -> DataFrame:
    out = with_ordinal(hist, *period, "bin_start", by=by)
    return out.select(*by, *period, "bin_start", "bin_end", "n", "ordinal")


def fatalities_by_age(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Five-year age histogram, empty bins included."""
    return _binned(histogram(clean, "age", BIN_WIDTH, by, weight), by)


def fatalities_by_speed_limit(
    clean: DataFrame, weight: str | None = None, by: By = (), edges: DataFrame | None = None
) -> DataFrame:
    """The speed-limit chart as originally published: **ages** counted into bins whose edges come
    from the speed limits. Kept for parity with that chart; the histogram the page promises is
    :func:`fatalities_by_speed_limit_corrected`. ``edges`` supplies the speed limits when the ages
    come from a separate table (the summary keeps each field apart).
    """
    if edges is None:
        hist = histogram(clean, "age", BIN_WIDTH, by, weight, edges_from="speed_limit")
    else:
        hist = histogram(clean, "age", BIN_WIDTH, by, weight, edges_from="speed_limit", edges=edges)
    return _binned(hist, by)


def fatalities_by_speed_limit_corrected(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Five-year histogram of posted speed limits; the placeholder -9 counts in no bin."""
    return _binned(histogram(clean, "speed_limit", BIN_WIDTH, by, weight), by)


# ---- two comparison years --------------------------------------------------------------------


def fatalities_by_year_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Total deaths in each comparison year that has clean rows."""
    counts = compare_counts(clean, [], start, end, weight, by)
    return with_ordinal(counts, "year", by=by).select(*by, "year", "n", "ordinal")


def fatalities_by_state_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Deaths per state in each comparison year, ordered by n, then state, then year."""
    counts = compare_counts(clean, "state", start, end, weight, by)
    return with_ordinal(counts, "n", "state", "year", by=by).select(*by, "year", "state", "n", "ordinal")


def fatalities_by_hour_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Deaths per hour in each comparison year, ordered by n, then hour, then year."""
    counts = compare_counts(clean, "hour", start, end, weight, by)
    return with_ordinal(counts, "n", "hour", "year", by=by).select(*by, "year", "hour", "n", "ordinal")


def _compare_share(clean: DataFrame, key: str, start: Years, end: Years, weight: str | None, by: By) -> DataFrame:
    out = with_ordinal(compare_shares(clean, key, start, end, weight, by), "year", key, by=by)
    return out.select(*by, "year", key, "n", "pct", "ordinal")


def fatalities_by_gender_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Each gender's share within each comparison year."""
    return _compare_share(clean, "gender", start, end, weight, by)


def fatalities_by_road_user_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Each collapsed road-user role's share within each comparison year."""
    return _compare_share(clean, "road_user", start, end, weight, by)


def fatalities_by_crash_type_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Each crash type's share within each comparison year."""
    return _compare_share(clean, "crash_type", start, end, weight, by)


def fatalities_by_dayweek_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Each weekday's share within each comparison year, alphabetical (not calendar) order."""
    return _compare_share(clean, "dayweek", start, end, weight, by)


def involvement_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Share of deaths with and without a bus or truck within each comparison year."""
    return _compare_share(clean, "involvement", start, end, weight, by)


def fatalities_by_age_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Age histogram of each comparison year, with edges from that year's oldest age."""
    hist = compare_histograms(clean, "age", start, end, BIN_WIDTH, by, weight)
    return _binned(hist, by, period=["year"])


def fatalities_by_speed_limit_compare(
    clean: DataFrame, start: Years, end: Years, weight: str | None = None, by: By = ()
) -> DataFrame:
    """Deaths per exact posted limit in each comparison year; not binned, not range-filtered."""
    counts = compare_counts(clean, "speed_limit", start, end, weight, by)
    return with_ordinal(counts, "year", "speed_limit", by=by).select(*by, "year", "speed_limit", "n", "ordinal")


# ---- every year, and combined fields ----------------------------------------------------------


def state_year_trend(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Deaths per state in every year: ``year, state, n``."""
    return count_by(clean, ["year", "state"], weight, by).select(*by, "year", "state", "n")


def hour_by_dayweek(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Deaths per weekday and hour together: ``dayweek, hour, n``."""
    return count_by(clean, ["dayweek", "hour"], weight, by).select(*by, "dayweek", "hour", "n")


SHARE_FIELDS = ("gender", "road_user", "crash_type", "dayweek")


def yearly_shares(clean: DataFrame, fields: Sequence[str] = SHARE_FIELDS) -> DataFrame:
    """Every category's share within every year, for several fields: ``field, year, label, n, pct``.

    The fields are stacked into one ``(field, label)`` pair per row and pass through one
    aggregate, so the clean rows are read once whatever the number of fields.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    stacked = clean.selectExpr("year", f"stack({len(fields)}, {pairs}) AS (field, label)")
    counts = count_by(stacked, ["field", "year", "label"])
    return add_shares(counts, within=["field", "year"]).select("field", "year", "label", "n", "pct")


def yearly_age_histograms(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Age histogram for every year, each with edges from its own oldest age."""
    hist = histogram(clean, "age", BIN_WIDTH, [*by, "year"], weight)
    return hist.select(*by, "year", "bin_start", "bin_end", "n")


def age_histogram_by_gender(clean: DataFrame, weight: str | None = None, by: By = ()) -> DataFrame:
    """Age histogram for each gender on bins shared by all genders."""
    hist = histogram(clean, "age", BIN_WIDTH, by, weight, split=["gender"])
    return hist.select(*by, "gender", "bin_start", "bin_end", "n")


def monthly_trend(clean: DataFrame) -> DataFrame:
    """``year, month, n``: deaths per year and month occurring together."""
    return clean.groupBy("year", "month").agg(F.count("*").alias("n"))


def lga_share_by_year(clean: DataFrame) -> DataFrame:
    """``year, lga_name, n, pct, rank``: each local area's share of its year's deaths, largest first.

    Shares and ranks are windows over the counts, one row per year and area.
    """
    shares = add_shares(clean.groupBy("year", "lga_name").agg(F.count("*").alias("n")), within=["year"])
    return shares.selectExpr("*", "CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, lga_name) AS INT) AS rank")
