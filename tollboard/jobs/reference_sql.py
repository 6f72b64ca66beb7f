"""Reference SQL (DuckDB dialect) stating what the jobs return, over the tables as views.

Each constant is a complete query over ``death_records`` (and ``run_requests`` where named),
written independently of the Spark code so that tests can compare the two. Integer text is
recognised with a regular expression before casting, because a plain cast in DuckDB rounds
``7.5`` and reads ``1e2``.
"""

from __future__ import annotations


def _int(x: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({x}) AS {t}) END)"


HOUR_SQL = _int("string_split(time, ':')[1]")
MINUTES_SQL = _int("string_split(time, ':')[2]")

RAW_COLUMNS = (
    "record_id, crash_id, year, month, state, dayweek, time, crash_type, bus_involvement, "
    "rigid_truck_involvement, articulated_truck_involvement, speed_limit, road_user, gender, age, "
    "lga_name, road_type, loaded_at"
)
_NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in RAW_COLUMNS.split(","))

# The clean rows, the raw year bounds and the default comparison years, as CTEs.
CLEAN_CTES = f"""
bounds AS (SELECT CAST(min(year) AS INTEGER) AS lo, CAST(max(year) AS INTEGER) AS hi FROM death_records),
split_rows AS (
  SELECT *, {HOUR_SQL} AS hour, {MINUTES_SQL} AS minutes
  FROM death_records WHERE year > 2006 AND {_NOT_NULL}
),
clean AS (
  SELECT record_id, crash_id, year, month, state, dayweek, time, crash_type, bus_involvement,
         rigid_truck_involvement, articulated_truck_involvement, speed_limit,
         CASE WHEN road_user IN ('Driver', 'Passenger', 'Motorcycle rider', 'Pedestrian')
              THEN road_user ELSE 'Other' END AS road_user,
         gender, age, lga_name, road_type, loaded_at, hour, minutes,
         CASE WHEN bus_involvement = 'yes' OR rigid_truck_involvement = 'yes'
                   OR articulated_truck_involvement = 'yes' THEN 'yes' ELSE 'no' END AS involvement
  FROM split_rows WHERE hour IS NOT NULL AND minutes IS NOT NULL
),
pair AS (SELECT lo AS y FROM bounds UNION SELECT hi FROM bounds)
"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTES.strip()}\n{body.strip()}\n"


def _pct(n: str, total: str) -> str:
    return f"CAST(((CAST({n} AS BIGINT) * 2000 + {total}) // (CAST({total} AS BIGINT) * 2)) / 10.0 AS DOUBLE)"


def _histogram(src: str, value: str, edges: str | None = None, by: str | None = None, ordinal: bool = True) -> str:
    """Histogram of ``value`` over the rows of CTE ``src`` (edges from ``edges``), per ``by``."""
    edges = edges or value
    g = f"{by}, " if by else ""
    gb = f"GROUP BY {by}" if by else ""
    on = f"USING ({by}, bin_start)" if by else "USING (bin_start)"
    lj = f"JOIN lastb USING ({by})" if by else ", lastb"
    order = f"ORDER BY {by}, bin_start" if by else "ORDER BY bin_start"
    ord_col = f", CAST(row_number() OVER ({order}) AS INTEGER) AS ordinal" if ordinal else ""
    return f"""
lastb AS (SELECT {g}CAST(ceil(max({edges}) / 5.0) * 5 AS BIGINT) AS L FROM {src} {gb}),
bins AS (SELECT {g}CAST(unnest(generate_series(0, L, 5)) AS BIGINT) AS bin_start FROM lastb WHERE L >= 0),
counted AS (
  SELECT {g}CAST(least(floor({value} / 5.0) * 5, L) AS BIGINT) AS bin_start, count(*) AS n
  FROM {src} {lj}
  WHERE {value} IS NOT NULL AND {value} >= 0 AND {value} <= L + 5
  GROUP BY ALL
)
SELECT {g}bin_start, bin_start + 5 AS bin_end, CAST(coalesce(n, 0) AS BIGINT) AS n{ord_col}
FROM bins LEFT JOIN counted {on}
"""


YEAR_BOUNDS = """
SELECT CAST(min(year) AS INTEGER) AS min_year, CAST(max(year) AS INTEGER) AS max_year FROM death_records
"""

RESOLVE_YEARS = _with("SELECT lo AS start_year, hi AS end_year FROM bounds")

COUNT_BY = """
SELECT lga_name, count(*) AS n FROM death_records WHERE lga_name IS NOT NULL GROUP BY lga_name
"""

COMPARE_COUNTS = _with("""
SELECT year, state, count(*) AS n FROM death_records
WHERE year IN (SELECT y FROM pair) AND state IS NOT NULL GROUP BY year, state
""")

HISTOGRAM_BINS = """
WITH lastb AS (SELECT CAST(ceil(max(age) / 5.0) * 5 AS BIGINT) AS L FROM death_records)
SELECT bin_start, bin_start + 5 AS bin_end
FROM (SELECT CAST(unnest(generate_series(0, L, 5)) AS BIGINT) AS bin_start FROM lastb WHERE L >= 0)
"""

HISTOGRAM = "WITH " + _histogram("death_records", "age", ordinal=False).strip()

COMPARE_HISTOGRAMS = _with(
    ", vals AS (SELECT year, age FROM death_records WHERE year IN (SELECT y FROM pair) AND age IS NOT NULL),"
    + _histogram("vals", "age", by="year", ordinal=False)
)

SHARE_BY = """
WITH c AS (SELECT crash_type, count(*) AS n FROM death_records WHERE crash_type IS NOT NULL GROUP BY 1)
SELECT crash_type, n, """ + _pct("n", "(SELECT sum(n) FROM c)") + """ AS pct FROM c
"""

COMPARE_SHARES = _with(
    """, c AS (SELECT year, gender, count(*) AS n FROM death_records
         WHERE year IN (SELECT y FROM pair) AND gender IS NOT NULL GROUP BY 1, 2)
SELECT year, gender, n, """ + _pct("n", "sum(n) OVER (PARTITION BY year)") + " AS pct FROM c"
)

ORDER_BY_COUNT = """
WITH c AS (SELECT lga_name, count(*) AS n FROM death_records WHERE lga_name IS NOT NULL GROUP BY 1)
SELECT lga_name, n, CAST(row_number() OVER (ORDER BY n, lga_name) AS INTEGER) AS ordinal FROM c
"""

ORDER_BY_KEY = """
WITH c AS (SELECT speed_limit, count(*) AS n FROM death_records WHERE speed_limit IS NOT NULL GROUP BY 1)
SELECT speed_limit, n, CAST(row_number() OVER (ORDER BY speed_limit) AS INTEGER) AS ordinal FROM c
"""

WEEKDAY_RANK = (
    "coalesce(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], "
    "dayweek), 8)"
)

ORDER_BY_LIST = f"""
WITH c AS (SELECT dayweek, count(*) AS n FROM death_records WHERE dayweek IS NOT NULL GROUP BY 1)
SELECT dayweek, n, CAST(row_number() OVER (ORDER BY {WEEKDAY_RANK}, dayweek) AS INTEGER) AS ordinal FROM c
"""

CLEAN_RECORDS = _with("SELECT * FROM clean")

FILTER_AFTER_YEAR = f"SELECT {RAW_COLUMNS} FROM death_records WHERE year > 2006"

DROP_INCOMPLETE = f"SELECT {RAW_COLUMNS} FROM death_records WHERE {_NOT_NULL}"

FILTER_YEAR_PAIR = _with(f"SELECT {RAW_COLUMNS} FROM death_records WHERE year IN (SELECT y FROM pair)")

SELECT_YEAR = _with(f"SELECT {RAW_COLUMNS} FROM death_records WHERE year = (SELECT lo FROM bounds)")

EXTRACT_HOUR = f"SELECT record_id, time, {HOUR_SQL} AS hour FROM death_records"

EXTRACT_MINUTES = f"SELECT record_id, time, {MINUTES_SQL} AS minutes FROM death_records"

COLLAPSE_CATEGORIES = """
SELECT record_id, road_user,
       CASE WHEN road_user IN ('Driver', 'Passenger', 'Motorcycle rider', 'Pedestrian')
            THEN road_user ELSE 'Other' END AS road_user_group
FROM death_records
"""

ANY_FLAG = """
SELECT record_id, bus_involvement, rigid_truck_involvement, articulated_truck_involvement,
       CASE WHEN coalesce(bus_involvement = 'yes', false) OR coalesce(rigid_truck_involvement = 'yes', false)
                 OR coalesce(articulated_truck_involvement = 'yes', false) THEN 'yes' ELSE 'no' END AS involvement
FROM death_records
"""

PERCENT_LABEL = """
WITH c AS (SELECT crash_type, count(*) AS n FROM death_records WHERE crash_type IS NOT NULL GROUP BY 1),
t AS (SELECT crash_type, n, CAST((SELECT sum(n) FROM c) AS BIGINT) AS total FROM c)
SELECT crash_type, n, total, """ + _pct("n", "total") + " AS pct, printf('%.1f%%', " + _pct("n", "total") + """) AS label
FROM t
"""


def _pooled(key: str, order: str, share: bool) -> str:
    pct = f", {_pct('n', 'sum(n) OVER ()')} AS pct" if share else ""
    return _with(f"""
, c AS (SELECT {key}, count(*) AS n FROM clean GROUP BY 1)
SELECT {key}, n{pct}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS ordinal FROM c
""")


def _compared(key: str, order: str, share: bool) -> str:
    pct = f", {_pct('n', 'sum(n) OVER (PARTITION BY year)')} AS pct" if share else ""
    keys = f"year, {key}" if key != "year" else "year"
    return _with(f"""
, c AS (SELECT {keys}, count(*) AS n FROM clean WHERE year IN (SELECT y FROM pair) GROUP BY ALL)
SELECT {keys}, n{pct}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS ordinal FROM c
""")


FATALITIES_BY_YEAR = _pooled("year", "year", False)
FATALITIES_BY_STATE = _pooled("state", "n, state", False)
FATALITIES_BY_HOUR = _pooled("hour", "hour", False)
FATALITIES_BY_GENDER = _pooled("gender", "gender", True)
FATALITIES_BY_ROAD_USER = _pooled("road_user", "road_user", True)
FATALITIES_BY_CRASH_TYPE = _pooled("crash_type", "crash_type", True)
FATALITIES_BY_INVOLVEMENT = _pooled("involvement", "involvement", True)
FATALITIES_BY_DAYWEEK = _pooled("dayweek", f"{WEEKDAY_RANK}, dayweek", True)
FATALITIES_BY_AGE = _with("," + _histogram("clean", "age"))
FATALITIES_BY_SPEED_LIMIT = _with("," + _histogram("clean", "age", edges="speed_limit"))
FATALITIES_BY_SPEED_LIMIT_CORRECTED = _with("," + _histogram("clean", "speed_limit"))

FATALITIES_BY_STATE_COMPARE = _compared("state", "n, state, year", False)
FATALITIES_BY_HOUR_COMPARE = _compared("hour", "n, hour, year", False)
FATALITIES_BY_GENDER_COMPARE = _compared("gender", "year, gender", True)
FATALITIES_BY_ROAD_USER_COMPARE = _compared("road_user", "year, road_user", True)
FATALITIES_BY_CRASH_TYPE_COMPARE = _compared("crash_type", "year, crash_type", True)
FATALITIES_BY_DAYWEEK_COMPARE = _compared("dayweek", "year, dayweek", True)
INVOLVEMENT_COMPARE = _compared("involvement", "year, involvement", True)
FATALITIES_BY_SPEED_LIMIT_COMPARE = _compared("speed_limit", "year, speed_limit", False)
FATALITIES_BY_YEAR_COMPARE = _compared("year", "year", False)
FATALITIES_BY_AGE_COMPARE = _with(
    ", vals AS (SELECT year, age FROM clean WHERE year IN (SELECT y FROM pair))," + _histogram("vals", "age", by="year")
)

STATE_YEAR_TREND = _with("SELECT year, state, count(*) AS n FROM clean GROUP BY 1, 2")

MONTHLY_TREND = _with("SELECT year, month, count(*) AS n FROM clean GROUP BY 1, 2")

LGA_SHARE_BY_YEAR = _with(f"""
, c AS (SELECT year, lga_name, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT year, lga_name, n, {_pct('n', 'sum(n) OVER (PARTITION BY year)')} AS pct,
       CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, lga_name) AS INTEGER) AS rank FROM c
""")

HOUR_BY_DAYWEEK = _with("SELECT dayweek, hour, count(*) AS n FROM clean GROUP BY 1, 2")

YEARLY_SHARES = _with(f"""
, stacked AS (
  SELECT 'gender' AS field, year, gender AS label FROM clean
  UNION ALL SELECT 'road_user', year, road_user FROM clean
  UNION ALL SELECT 'crash_type', year, crash_type FROM clean
  UNION ALL SELECT 'dayweek', year, dayweek FROM clean
), c AS (SELECT field, year, label, count(*) AS n FROM stacked GROUP BY 1, 2, 3)
SELECT field, year, label, n, {_pct('n', 'sum(n) OVER (PARTITION BY field, year)')} AS pct FROM c
""")

YEARLY_AGE_HISTOGRAMS = _with("," + _histogram("clean", "age", by="year", ordinal=False))

AGE_HISTOGRAM_BY_GENDER = _with("""
, lastb AS (SELECT CAST(ceil(max(age) / 5.0) * 5 AS BIGINT) AS L FROM clean),
genders AS (SELECT DISTINCT gender FROM clean),
bins AS (SELECT gender, CAST(unnest(generate_series(0, L, 5)) AS BIGINT) AS bin_start FROM genders, lastb WHERE L >= 0),
counted AS (
  SELECT gender, CAST(least(floor(age / 5.0) * 5, L) AS BIGINT) AS bin_start, count(*) AS n
  FROM clean, lastb WHERE age >= 0 AND age <= L + 5 GROUP BY ALL
)
SELECT gender, bin_start, bin_start + 5 AS bin_end, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN counted USING (gender, bin_start)
""")

REPORT_SUMMARY = _with("""
SELECT field, year, label, count(*) AS n FROM (
  SELECT 'year' AS field, year, CAST(year AS VARCHAR) AS label FROM clean
  UNION ALL SELECT 'state', year, state FROM clean
  UNION ALL SELECT 'hour', year, CAST(hour AS VARCHAR) FROM clean
  UNION ALL SELECT 'gender', year, gender FROM clean
  UNION ALL SELECT 'road_user', year, road_user FROM clean
  UNION ALL SELECT 'crash_type', year, crash_type FROM clean
  UNION ALL SELECT 'dayweek', year, dayweek FROM clean
  UNION ALL SELECT 'age', year, CAST(age AS VARCHAR) FROM clean
  UNION ALL SELECT 'speed_limit', year, CAST(speed_limit AS VARCHAR) FROM clean
) GROUP BY 1, 2, 3
""")

REQUEST_VALIDATION = _with("""
, r AS (SELECT DISTINCT request_id, start_year, end_year FROM run_requests),
resolved AS (
  SELECT request_id,
         CAST(CASE WHEN start_year IS NULL OR start_year = 0 THEN (SELECT lo FROM bounds) ELSE start_year END AS INTEGER) AS start_year,
         CAST(CASE WHEN end_year IS NULL OR end_year = 0 THEN (SELECT hi FROM bounds) ELSE end_year END AS INTEGER) AS end_year
  FROM r
)
SELECT request_id, start_year, end_year,
       (SELECT lo FROM bounds) <= start_year AND end_year <= (SELECT hi FROM bounds) AS valid,
       CASE WHEN (SELECT lo FROM bounds) <= start_year AND end_year <= (SELECT hi FROM bounds) THEN NULL
            WHEN start_year < (SELECT lo FROM bounds) THEN 'start_before_data' ELSE 'end_after_data' END AS reason
FROM resolved
""")

REVISION_HISTORY = _with(f"""
, added AS (
  SELECT year, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month, count(*) AS added
  FROM clean GROUP BY 1, 2
), known AS (
  SELECT a.year, a.load_month, a.added, CAST(sum(b.added) AS BIGINT) AS known
  FROM added a JOIN added b ON a.year = b.year AND b.load_month <= a.load_month GROUP BY 1, 2, 3
), total AS (SELECT year, CAST(count(*) AS BIGINT) AS t FROM clean GROUP BY 1)
SELECT year, load_month, added, known, {_pct('known', 't')} AS pct FROM known JOIN total USING (year)
""")

YEARLY_CHANGES = REPORT_SUMMARY.replace("SELECT field, year, label, count(*) AS n FROM (", """
, counts AS (SELECT if(field = 'year', 'total', field) AS field, year,
                    if(field = 'year', 'total', label) AS label, count(*) AS n FROM (""").rstrip() + """)
, span AS (SELECT min(year) AS f, max(year) AS l FROM counts)
SELECT field, label, CAST(y AS INTEGER) AS year, coalesce(c.n, 0) AS n, coalesce(p.n, 0) AS previous_n,
       coalesce(c.n, 0) - coalesce(p.n, 0) AS change,
       100.0 * (coalesce(c.n, 0) - coalesce(p.n, 0)) / CAST(p.n AS DOUBLE) AS pct_change
FROM (SELECT DISTINCT field, label, unnest([year, year + 1]) AS y FROM counts) k
LEFT JOIN (SELECT field, label, year AS y, n FROM counts) c USING (field, label, y)
LEFT JOIN (SELECT field, label, year + 1 AS y, n FROM counts) p USING (field, label, y), span
WHERE y > f AND y <= l
"""

CLEANING_AUDIT = f"""
WITH judged AS (
  SELECT year, {HOUR_SQL} IS NULL OR {MINUTES_SQL} IS NULL AS bad_time,
         list_filter([{', '.join(f"CASE WHEN {c.strip()} IS NULL THEN '{c.strip()}' END" for c in RAW_COLUMNS.split(','))}],
                     lambda x: x IS NOT NULL) AS absent
  FROM death_records
)
SELECT year,
       CASE WHEN year IS NULL OR year <= 2006 THEN 'year_floor' WHEN len(absent) > 0 THEN 'missing_value'
            WHEN bad_time THEN 'bad_time' ELSE 'kept' END AS outcome,
       CASE WHEN year > 2006 AND len(absent) = 1 THEN absent[1] WHEN year > 2006 AND len(absent) > 1 THEN 'several' END AS column_name,
       count(*) AS n
FROM judged GROUP BY 1, 2, 3
"""

_CRASH_COLUMNS = (
    "year", "month", "state", "dayweek", "time", "crash_type", "bus_involvement", "rigid_truck_involvement",
    "articulated_truck_involvement", "speed_limit", "lga_name", "road_type",
)
FATAL_CRASHES = (
    "WITH deaths AS (SELECT DISTINCT * FROM death_records), "
    + ", ".join(f"""
{c}s AS (SELECT crash_id, {c} FROM (SELECT crash_id, {c}, count(*) AS n FROM deaths WHERE {c} IS NOT NULL GROUP BY 1, 2)
         QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY n DESC, {c}) = 1)""" for c in _CRASH_COLUMNS)
    + f"""
SELECT crash_id, n AS deaths, {', '.join(_CRASH_COLUMNS)} FROM (SELECT crash_id, count(*) AS n FROM deaths GROUP BY 1)
""" + "\n".join(f"LEFT JOIN {c}s USING (crash_id)" for c in _CRASH_COLUMNS)
)


def _unified(column: str, reported: tuple[str, ...] = ()) -> tuple[str, str]:
    """A CTE that gives each value of ``column`` its spelling, and the join that applies it."""
    known = " ".join(f"WHEN lower(trim({column}, ' ')) = '{v.lower()}' THEN '{v}'" for v in reported)
    common = f"first_value({column}) OVER (PARTITION BY lower(trim({column}, ' ')) ORDER BY n DESC, {column})"
    chosen = f"CASE {known} ELSE {common} END" if known else common
    cte = f"{column}s AS (SELECT {column}, {chosen} AS spelling FROM (SELECT {column}, count(*) AS n FROM death_records WHERE {column} IS NOT NULL GROUP BY 1))"
    return cte, f"LEFT JOIN {column}s ON {column}s.{column} = r.{column}"


_CATEGORIES = {
    "state": (), "dayweek": ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"), "crash_type": (),
    "bus_involvement": ("yes",), "rigid_truck_involvement": ("yes",), "articulated_truck_involvement": ("yes",),
    "road_user": ("Driver", "Passenger", "Motorcycle rider", "Pedestrian"), "gender": (), "lga_name": (), "road_type": (),
}
_UNIFIED = {column: _unified(column, reported) for column, reported in _CATEGORIES.items()}
UNIFY_SPELLINGS = (
    "WITH " + ",\n".join(cte for cte, _ in _UNIFIED.values()) + "\nSELECT "
    + ", ".join(f"{c}s.spelling AS {c}" if c in _UNIFIED else f"r.{c}" for c in map(str.strip, RAW_COLUMNS.split(",")))
    + "\nFROM death_records r\n" + "\n".join(join for _, join in _UNIFIED.values())
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "year_bounds": YEAR_BOUNDS,
        "resolve_years": RESOLVE_YEARS,
        "count_by": COUNT_BY,
        "compare_counts": COMPARE_COUNTS,
        "histogram_bins": HISTOGRAM_BINS,
        "histogram": HISTOGRAM,
        "compare_histograms": COMPARE_HISTOGRAMS,
        "share_by": SHARE_BY,
        "compare_shares": COMPARE_SHARES,
        "order_by_count": ORDER_BY_COUNT,
        "order_by_key": ORDER_BY_KEY,
        "order_by_list": ORDER_BY_LIST,
        "clean_records": CLEAN_RECORDS,
        "filter_after_year": FILTER_AFTER_YEAR,
        "drop_incomplete": DROP_INCOMPLETE,
        "filter_year_pair": FILTER_YEAR_PAIR,
        "select_year": SELECT_YEAR,
        "extract_hour": EXTRACT_HOUR,
        "extract_minutes": EXTRACT_MINUTES,
        "collapse_categories": COLLAPSE_CATEGORIES,
        "any_flag": ANY_FLAG,
        "percent_label": PERCENT_LABEL,
        "fatalities_by_year": FATALITIES_BY_YEAR,
        "fatalities_by_state": FATALITIES_BY_STATE,
        "fatalities_by_hour": FATALITIES_BY_HOUR,
        "fatalities_by_gender": FATALITIES_BY_GENDER,
        "fatalities_by_road_user": FATALITIES_BY_ROAD_USER,
        "fatalities_by_crash_type": FATALITIES_BY_CRASH_TYPE,
        "fatalities_by_involvement": FATALITIES_BY_INVOLVEMENT,
        "fatalities_by_dayweek": FATALITIES_BY_DAYWEEK,
        "fatalities_by_age": FATALITIES_BY_AGE,
        "fatalities_by_speed_limit": FATALITIES_BY_SPEED_LIMIT,
        "fatalities_by_speed_limit_corrected": FATALITIES_BY_SPEED_LIMIT_CORRECTED,
        "fatalities_by_state_compare": FATALITIES_BY_STATE_COMPARE,
        "fatalities_by_hour_compare": FATALITIES_BY_HOUR_COMPARE,
        "fatalities_by_gender_compare": FATALITIES_BY_GENDER_COMPARE,
        "fatalities_by_road_user_compare": FATALITIES_BY_ROAD_USER_COMPARE,
        "fatalities_by_crash_type_compare": FATALITIES_BY_CRASH_TYPE_COMPARE,
        "fatalities_by_dayweek_compare": FATALITIES_BY_DAYWEEK_COMPARE,
        "involvement_compare": INVOLVEMENT_COMPARE,
        "fatalities_by_age_compare": FATALITIES_BY_AGE_COMPARE,
        "fatalities_by_speed_limit_compare": FATALITIES_BY_SPEED_LIMIT_COMPARE,
        "fatalities_by_year_compare": FATALITIES_BY_YEAR_COMPARE,
        "state_year_trend": STATE_YEAR_TREND,
        "monthly_trend": MONTHLY_TREND,
        "lga_share_by_year": LGA_SHARE_BY_YEAR,
        "hour_by_dayweek": HOUR_BY_DAYWEEK,
        "yearly_shares": YEARLY_SHARES,
        "yearly_age_histograms": YEARLY_AGE_HISTOGRAMS,
        "age_histogram_by_gender": AGE_HISTOGRAM_BY_GENDER,
        "report_summary": REPORT_SUMMARY,
        "clean_store": CLEAN_RECORDS,
        "revision_history": REVISION_HISTORY,
        "yearly_changes": YEARLY_CHANGES,
        "cleaning_audit": CLEANING_AUDIT,
        "fatal_crashes": FATAL_CRASHES,
        "unify_spellings": UNIFY_SPELLINGS,
    }
