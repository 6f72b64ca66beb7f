"""Column layout, declared types and the fixed vocabulary of the road-death records."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored history of fatality records, one row per death, in declared column order.
DEATH_RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("crash_id", T.LongType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("state", T.StringType()),
    ("dayweek", T.StringType()),
    ("time", T.StringType()),
    ("crash_type", T.StringType()),
    ("bus_involvement", T.StringType()),
    ("rigid_truck_involvement", T.StringType()),
    ("articulated_truck_involvement", T.StringType()),
    ("speed_limit", T.IntegerType()),
    ("road_user", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("lga_name", T.StringType()),
    ("road_type", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
DEATH_RECORD_COLUMNS = [name for name, _ in DEATH_RECORD_FIELDS]
DEATH_RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DEATH_RECORD_FIELDS])

# A delivered CSV file carries every record column except the load time.
DELIVERED_FIELDS = [(n, t) for n, t in DEATH_RECORD_FIELDS if n != "loaded_at"]
DELIVERED_COLUMNS = [n for n, _ in DELIVERED_FIELDS]
INTEGER_COLUMNS = [n for n, t in DELIVERED_FIELDS if isinstance(t, (T.IntegerType, T.LongType))]

DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("file_id", T.LongType()),
    ("file_name", T.StringType()),
    ("provider", T.StringType()),
    ("received_at", T.TimestampType()),
    ("content", T.StringType()),
]
DELIVERY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DELIVERY_FIELDS])

REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("requested_by", T.StringType()),
    ("start_year", T.IntegerType()),
    ("end_year", T.IntegerType()),
    ("debug", T.BooleanType()),
]

# Derived by cleaning, appended after the stored columns.
CLEAN_EXTRA_FIELDS: list[tuple[str, T.DataType]] = [
    ("hour", T.IntegerType()),
    ("minutes", T.IntegerType()),
    ("involvement", T.StringType()),
]
CLEAN_COLUMNS = DEATH_RECORD_COLUMNS + [n for n, _ in CLEAN_EXTRA_FIELDS]

# Years up to and including this one are left out of every report (the test is strictly greater).
YEAR_FLOOR = 2006
# Width of every histogram bin.
BIN_WIDTH = 5
# Road-user roles reported by name; every other role is reported as OTHER_LABEL.
PRIMARY_ROAD_USERS = ("Driver", "Passenger", "Motorcycle rider", "Pedestrian")
OTHER_LABEL = "Other"
# A death involves a heavy vehicle when any of these flags is exactly "yes".
INVOLVEMENT_COLUMNS = ("bus_involvement", "rigid_truck_involvement", "articulated_truck_involvement")
INVOLVED = "yes"
# The stored columns that the reports read.
REPORT_COLUMNS = ("year", "state", "dayweek", "time", "crash_type", *INVOLVEMENT_COLUMNS, "speed_limit", "road_user", "gender", "age")
# Calendar order of the weekday report.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Field text that a CSV reader treats as a missing value (the usual pandas defaults, without "None").
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Fields the report summary counts per year, with whether their labels are numbers.
SUMMARY_FIELDS: list[tuple[str, bool]] = [
    ("year", True),
    ("state", False),
    ("hour", True),
    ("gender", False),
    ("road_user", False),
    ("crash_type", False),
    ("dayweek", False),
    ("age", True),
    ("speed_limit", True),
]
