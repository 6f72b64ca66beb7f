"""A twelve-row fixture of death records with hand-derived report results.

All rows are made up for the tests. Cleaning keeps records 2 to 9: record 1 is in the floor
year 2006, record 10 has no time, record 11 has no road user and record 12 has no note.
Records 4 and 7 become Other; records 3, 6 and 7 involve a heavy vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "record_id bigint, year int, state string, dayweek string, time string, crash_type string, "
    "bus_involvement string, rigid_truck_involvement string, articulated_truck_involvement string, "
    "speed_limit int, road_user string, gender string, age int, note string"
)

ROWS = [
    (1, 2006, "NSW", "Monday", "10:00", "Single", "no", "no", "no", 60, "Driver", "Male", 40, "ok"),
    (2, 2015, "NSW", "Monday", "0:05", "Single", "no", "no", "no", 100, "Driver", "Male", 0, "ok"),
    (3, 2015, "NSW", "Friday", "07:30:00", "Multiple", "yes", "no", "no", 60, "Passenger", "Female", 4, "ok"),
    (4, 2015, "Vic", "Sunday", "7:45", "Single", "Yes", "no", "no", 100, "Pedal cyclist", "Male", 5, "ok"),
    (5, 2015, "Qld", "Friday", "23:59", "Pedestrian", "no", "-9", "no", -9, "Pedestrian", "Male", 20, "ok"),
    (6, 2018, "NSW", "Wednesday", "12:00", "Multiple", "no", "yes", "yes", 80, "Motorcycle rider", "Male", 105, "ok"),
    (7, 2022, "NSW", "Saturday", "7:00", "Single", "no", "no", "yes", 100, "driver", "Female", 21, "ok"),
    (8, 2022, "Vic", "Funday", "25:61", "Multiple", "no", "no", "no", 50, "Driver", "Male", -9, "ok"),
    (9, 2022, "Vic", "Monday", "23:10", "Single", "no", "no", "no", 50, "Driver", "Unspecified", 19, "ok"),
    (10, 2022, "WA", "Tuesday", None, "Single", "no", "no", "no", 110, "Driver", "Male", 30, "ok"),
    (11, 2022, "WA", "Tuesday", "9:00", "Single", "no", "no", "no", 110, None, "Male", 30, "ok"),
    (12, 2023, "SA", "Thursday", "9:00", "Single", "no", "no", "no", 110, "Driver", "Male", 30, None),
]


def golden_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, SCHEMA)


START, END = 2015, 2022

# Expected rows in ordinal order: (label, n) or (label, n, pct); compare rows carry the year.
POOLED = {
    "fatalities_by_year": [(2015, 4), (2018, 1), (2022, 3)],
    "fatalities_by_state": [("Qld", 1), ("Vic", 3), ("NSW", 4)],
    "fatalities_by_hour": [(0, 1), (7, 3), (12, 1), (23, 2), (25, 1)],
    "fatalities_by_gender": [("Female", 2, 25.0), ("Male", 5, 62.5), ("Unspecified", 1, 12.5)],
    "fatalities_by_road_user": [
        ("Driver", 3, 37.5), ("Motorcycle rider", 1, 12.5), ("Other", 2, 25.0),
        ("Passenger", 1, 12.5), ("Pedestrian", 1, 12.5),
    ],
    "fatalities_by_crash_type": [("Multiple", 3, 37.5), ("Pedestrian", 1, 12.5), ("Single", 4, 50.0)],
    "fatalities_by_dayweek": [
        ("Monday", 2, 25.0), ("Wednesday", 1, 12.5), ("Friday", 2, 25.0),
        ("Saturday", 1, 12.5), ("Sunday", 1, 12.5), ("Funday", 1, 12.5),
    ],
}
# Histograms: number of bins and the non-empty ones as {bin_start: n}.
HISTOGRAMS = {
    "fatalities_by_age": (22, {0: 2, 5: 1, 15: 1, 20: 2, 105: 1}),
    "fatalities_by_speed_limit": (21, {0: 2, 5: 1, 15: 1, 20: 2, 100: 1}),
    "fatalities_by_speed_limit_corrected": (21, {50: 2, 60: 1, 80: 1, 100: 3}),
}
COMPARED = {
    "fatalities_by_state_compare": [
        (2022, "NSW", 1), (2015, "Qld", 1), (2015, "Vic", 1), (2015, "NSW", 2), (2022, "Vic", 2),
    ],
    "fatalities_by_hour_compare": [
        (2015, 0, 1), (2022, 7, 1), (2015, 23, 1), (2022, 23, 1), (2022, 25, 1), (2015, 7, 2),
    ],
    "fatalities_by_gender_compare": [
        (2015, "Female", 1, 25.0), (2015, "Male", 3, 75.0),
        (2022, "Female", 1, 33.3), (2022, "Male", 1, 33.3), (2022, "Unspecified", 1, 33.3),
    ],
    "fatalities_by_road_user_compare": [
        (2015, "Driver", 1, 25.0), (2015, "Other", 1, 25.0), (2015, "Passenger", 1, 25.0),
        (2015, "Pedestrian", 1, 25.0), (2022, "Driver", 2, 66.7), (2022, "Other", 1, 33.3),
    ],
    "fatalities_by_crash_type_compare": [
        (2015, "Multiple", 1, 25.0), (2015, "Pedestrian", 1, 25.0), (2015, "Single", 2, 50.0),
        (2022, "Multiple", 1, 33.3), (2022, "Single", 2, 66.7),
    ],
    "fatalities_by_dayweek_compare": [
        (2015, "Friday", 2, 50.0), (2015, "Monday", 1, 25.0), (2015, "Sunday", 1, 25.0),
        (2022, "Funday", 1, 33.3), (2022, "Monday", 1, 33.3), (2022, "Saturday", 1, 33.3),
    ],
    "fatalities_by_speed_limit_compare": [
        (2015, -9, 1), (2015, 60, 1), (2015, 100, 2), (2022, 50, 2), (2022, 100, 1),
    ],
    "fatalities_by_year_compare": [(2015, 2015, 4), (2022, 2022, 3)],
}
AGE_COMPARE = {2015: (5, {0: 2, 5: 1, 20: 1}), 2022: (6, {15: 1, 20: 1})}


def golden_records(spark: SparkSession) -> DataFrame:
    """The fixture in the stored record layout (made-up filler for the columns it lacks)."""
    from pyspark.sql import functions as F

    from tollboard.schema import DEATH_RECORD_FIELDS

    raw = golden_raw(spark).where("note IS NOT NULL").drop("note")
    full = raw.withColumns(
        {
            "crash_id": F.col("record_id") + 1000,
            "month": F.lit(1),
            "lga_name": F.lit("Ashmont (M)"),
            "road_type": F.lit("Local Road"),
            "loaded_at": F.lit("2015-01-05 00:26:21.123456").cast("timestamp"),
        }
    )
    return full.select(*[F.col(n).cast(t) for n, t in DEATH_RECORD_FIELDS])
