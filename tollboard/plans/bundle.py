"""All nineteen reports in one long table, from one cleaning and one summary.

Columns: ``report, year, label, ordinal, n, pct``. ``year`` is null for pooled reports,
``label`` is the report's key as text (``bin_start`` for histograms, the year for the yearly
reports) and ``pct`` is null where a report has no share. Every branch of the union reads the
same summary aggregate, so Spark plans one scan of the records and reuses its shuffle output
for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollboard.functions.percent import percent_sql
from tollboard.operators.histograms import histogram
from tollboard.operators.ordering import list_position
from tollboard.operators.periods import check_years
from tollboard.operators.weights import settle
from tollboard.plans.summary import clean_part, raw_year_bounds, summary_with_raw_years
from tollboard.schema import BIN_WIDTH, WEEKDAYS
from tollboard.session import materialize

BUNDLE_COLUMNS = ["report", "year", "label", "ordinal", "n", "pct"]

POOLED_REPORTS = [
    "fatalities_by_year",
    "fatalities_by_state",
    "fatalities_by_hour",
    "fatalities_by_gender",
    "fatalities_by_road_user",
    "fatalities_by_crash_type",
    "fatalities_by_dayweek",
    "fatalities_by_age",
    "fatalities_by_speed_limit",
    "fatalities_by_speed_limit_corrected",
]
COMPARE_REPORTS = [
    "fatalities_by_state_compare",
    "fatalities_by_hour_compare",
    "fatalities_by_gender_compare",
    "fatalities_by_road_user_compare",
    "fatalities_by_crash_type_compare",
    "fatalities_by_dayweek_compare",
    "fatalities_by_age_compare",
    "fatalities_by_speed_limit_compare",
    "fatalities_by_year_compare",
]
REPORT_NAMES = POOLED_REPORTS + COMPARE_REPORTS


# How each report orders its rows, as four generic sort keys (s1, s2, s3, s4), and whether it
# carries a share. Keys are SQL over the summary columns; null keys are unused.
_WEEKDAY_RANK = f"coalesce({list_position('label', WEEKDAYS)}, {len(WEEKDAYS) + 1})"
_POOLED = {
    # field: (s1, s2, s3, s4, share)
    "year": ("num", None, None, None, False),
    "state": ("n", "label", None, None, False),
    "hour": ("num", None, None, None, False),
    "gender": (None, "label", None, None, True),
    "road_user": (None, "label", None, None, True),
    "crash_type": (None, "label", None, None, True),
    "dayweek": (_WEEKDAY_RANK, "label", None, None, True),
}
_COMPARED = {
    "state": ("n", "label", "year", None, False),
    "hour": ("n", None, "num", "year", False),
    "gender": ("year", "label", None, None, True),
    "road_user": ("year", "label", None, None, True),
    "crash_type": ("year", "label", None, None, True),
    "dayweek": ("year", "label", None, None, True),
    "speed_limit": ("year", None, "num", None, False),
    "year": ("year", None, None, None, False),
}
# Histogram reports: (source field, values pooled or per comparison year, edges field).
_HISTOGRAMS = {
    "fatalities_by_age": ("age", "pooled", "age"),
    "fatalities_by_speed_limit": ("age", "pooled", "speed_limit"),
    "fatalities_by_speed_limit_corrected": ("speed_limit", "pooled", "speed_limit"),
    "fatalities_by_age_compare": ("age", "compared", "age"),
}
_LONG = ["report", "year", "label", "n", "s1", "s2", "s3", "s4", "share"]


def _case(by_field: dict, pos: int, cast: str) -> str:
    whens = " ".join(f"WHEN '{f}' THEN {spec[pos]}" for f, spec in by_field.items() if spec[pos] is not None)
    return f"CAST(CASE field {whens} END AS {cast})" if whens else f"CAST(NULL AS {cast})"


def _keyed(rows: DataFrame, by_field: dict, suffix: str, year: str, by: Sequence[str]) -> DataFrame:
    fields = ", ".join(f"'{f}'" for f in by_field)
    shares = ", ".join(f"'{f}'" for f, spec in by_field.items() if spec[4]) or "''"
    return rows.where(f"field IN ({fields})").selectExpr(
        *[f"`{b}`" for b in by],
        f"concat('fatalities_by_', field, '{suffix}') AS report",
        f"CAST({year} AS INT) AS year",
        "label",
        "n",
        _case(by_field, 0, "BIGINT") + " AS s1",
        _case(by_field, 1, "STRING") + " AS s2",
        _case(by_field, 2, "BIGINT") + " AS s3",
        _case(by_field, 3, "BIGINT") + " AS s4",
        f"field IN ({shares}) AS share",
    )


def _histogram_rows(pooled: DataFrame, compared: DataFrame, by: Sequence[str]) -> DataFrame:
    q = [f"`{b}`" for b in by]
    parts = []
    for report, (field, scope, edges) in _HISTOGRAMS.items():
        src = pooled if scope == "pooled" else compared
        hyear = "0" if scope == "pooled" else "year"
        parts.append(
            src.where(f"field = '{field}'").selectExpr(
                *q, f"'{report}' AS report", f"CAST({hyear} AS INT) AS hyear", "num AS value", "n",
                "num AS emax" if edges == field else "CAST(NULL AS BIGINT) AS emax",
            )
        )
        if edges != field:
            parts.append(
                src.where(f"field = '{edges}'").selectExpr(
                    *q, f"'{report}' AS report", f"CAST({hyear} AS INT) AS hyear",
                    "CAST(NULL AS BIGINT) AS value", "CAST(0 AS BIGINT) AS n", "num AS emax",
                )
            )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    hist = histogram(
        values, "value", BIN_WIDTH, by=[*by, "report", "hyear"], weight="n", edges_from="emax", placed=True
    )
    return hist.selectExpr(
        *q,
        "report",
        "CAST(nullif(hyear, 0) AS INT) AS year",
        "CAST(bin_start AS STRING) AS label",
        "n",
        "CASE WHEN hyear = 0 THEN bin_start ELSE hyear END AS s1",
        "CAST(NULL AS STRING) AS s2",
        "CASE WHEN hyear = 0 THEN CAST(NULL AS BIGINT) ELSE bin_start END AS s3",
        "CAST(NULL AS BIGINT) AS s4",
        "false AS share",
    )


def _year_sql(v: int | str) -> str:
    return f"CAST({int(v)} AS INT)" if isinstance(v, int) else f"`{v}`"


def bundle_from_summary(
    summary: DataFrame,
    start: int | str,
    end: int | str,
    by: Sequence[str] = (),
    reports: Sequence[str] = REPORT_NAMES,
    stored: bool = False,
) -> DataFrame:
    """Derive the reports from a summary ``by..., field, year, label, num, n``.

    Comparison years are integers, or names of columns the summary holds per ``by`` group: one
    pair per delivered file or request.

    The reports are computed together as one long table: one pooled aggregate, one filter to
    the comparison years, one shared histogram step keyed by report and year, then one share
    window and one ordinal window, each partitioned by report. The summary is stored once
    and placed in one partition, so none of these steps shuffles again, or hashed by ``by``;
    ``stored`` says the caller has already done so (see :func:`stored_summary`).
    """
    q = [f"`{b}`" for b in by]
    base = summary.selectExpr(
        *q, "field", "year", "label", "num", "n",
        f"{_year_sql(start)} AS _start", f"{_year_sql(end)} AS _end",
    )
    placed = base if stored else materialize(settle(base, by))
    if not by:
        # one stored partition; a narrow coalesce tells the planner so, and no later step shuffles
        placed = placed.coalesce(1)
    pooled = placed.groupBy(*by, "field", "label", "num").agg(F.expr("CAST(SUM(n) AS BIGINT) AS n"))
    compared = placed.where("year IN (_start, _end)")
    rows = (
        _keyed(pooled, _POOLED, "", "NULL", by)
        .unionByName(_keyed(compared, _COMPARED, "_compare", "year", by))
        .unionByName(_histogram_rows(pooled, compared, by))
    )
    if set(reports) != set(REPORT_NAMES):
        rows = rows.where(F.col("report").isin(*reports))
    part = ", ".join([*q, "report"])
    out = rows.selectExpr(
        *q, *_LONG,
        f"CASE WHEN share THEN {percent_sql('n', f'SUM(n) OVER (PARTITION BY {part}, year)')} END AS pct",
        f"CAST(row_number() OVER (PARTITION BY {part} ORDER BY s1, s2, s3, s4) AS INT) AS ordinal",
    )
    return out.selectExpr(*q, "report", "year", "label", "ordinal", "n", "pct")


def stored_summary(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary with raw-year counts, computed in one scan, placed and stored."""
    return materialize(settle(summary_with_raw_years(raw, by), by))


def report_bundle(raw: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Resolve the comparison years on the raw rows, clean once and compute every report.

    One scan of the records feeds both the raw year range and the clean summary; the years
    are checked on the driver (two integers), and the reports come from the stored summary.
    """
    summary = stored_summary(raw)
    bounds = raw_year_bounds(summary).first()
    s, e = check_years(bounds["min_year"], bounds["max_year"], start, end)
    return bundle_from_summary(clean_part(summary), s, e, stored=True)
