"""A nine-row case built by hand that covers the fan-out, boundary and NULL rules.

All values are made up for the tests.  Calendar: Monday 2024-01-01 to Sunday
2024-01-14; run_ts 2024-02-01 06:00:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.sources.tables import Tables

RUN_TS = "2024-02-01 06:00:00"
LOADED = dt.datetime(2023, 12, 1)


def d(day: int, month: int = 1) -> dt.date:
    return dt.date(2024, month, day)


EXPECTED = [
    (d(1), 1, "A", 100, 1, "1.00"),
    (d(2), 2, "A", 100, 1, "0.25"),
    (d(2), 2, "A", 100, 1, "0.50"),
    (d(3), 3, "A", 101, 1, "0.50"),
    (d(3), 3, "A", 101, 1, "0.50"),
    (d(7), 7, "A", 102, 2, "0.25"),
    (d(7), 7, "A", 102, 2, "0.25"),
    (d(8), 1, "A", 100, 1, "1.00"),
    (d(13), 6, "A", 100, 1, "0.75"),
]


def golden_tables(spark: SparkSession) -> Tables:
    schools = spark.createDataFrame(
        [(1, "S1", "École Un", "A"), (2, "S2", "École Deux", "A"), (2, "S2", "Autre", "B")],
        "school_id int, code string, school_name string, source_db string",
    )
    child_school = spark.createDataFrame(
        [(10, 100, 1, LOADED), (11, 101, 1, LOADED), (12, 102, 2, LOADED), (13, 103, 1, LOADED)],
        "child_school_id bigint, person_id int, school_id int, created_at timestamp_ntz",
    )
    type_codes = spark.createDataFrame(
        [(10, "A", "REGULIER"), (11, "A", "REGULIER"), (12, "A", "OCCASIONNEL")],
        "type_id bigint, source_db string, type_name string",
    )
    enrollment = spark.createDataFrame(
        [(10, "A", d(1), None), (11, "A", d(1), None), (11, "A", d(1), None), (12, "A", d(1), None),
         (13, "A", d(1), None)],
        "child_school_id bigint, source_db string, start_date date, end_date date",
    )
    schedule = spark.createDataFrame(
        [
            (1, 1, 10, "A", d(1), d(8), LOADED),
            (2, 2, 11, "A", d(1), d(7), LOADED),
            (3, 3, 12, "A", d(1), d(7), LOADED),
            (4, 4, 13, "A", d(1), d(7), LOADED),
            (5, 5, 10, "A", d(1), None, LOADED),
            (6, 6, 10, "A", d(10), d(3), LOADED),
            (7, 7, 10, "A", d(12), d(31), LOADED),
        ],
        "schedule_key_id bigint, schedule_id bigint, child_school_id bigint, source_db string, "
        "start_applies_to date, end_applies_to date, loaded_at timestamp_ntz",
    )
    detail_rows = [
        (1, "A", 1, 480, 1020), (1, "A", 2, 480, 720), (1, "A", 3, 480, 845), (1, "A", 4, 1320, 360),
        (1, "A", 8, 480, 1020), (1, "B", 5, 480, 1020), (2, "A", 3, 480, 780), (3, "A", 7, 480, 600),
        (4, "A", 1, 480, 1020), (5, "A", 1, 480, 1020), (6, "A", 5, 480, 1020), (7, "A", 6, 480, 900),
    ]
    schedule_detail = spark.createDataFrame(
        [(100 + i, k, db, day, i_m, o_m, LOADED) for i, (k, db, day, i_m, o_m) in enumerate(detail_rows)],
        "detail_id bigint, schedule_key_id bigint, source_db string, day_number int, in_minute int, "
        "out_minute int, loaded_at timestamp_ntz",
    )
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    day_calendar = spark.createDataFrame(
        [(x, x.isoweekday(), DAY_LABELS[x.isoweekday() - 1]) for x in days],
        "cal_date date, day_of_week int, day_name string",
    )
    fte_bands = spark.createDataFrame(
        [(0.0, 4.0, 0.25), (4.0, 6.0, 0.5), (6.5, 8.0, 0.75), (8.01, 12.0, 1.0)],
        "min_hours double, max_hours double, fte double",
    )
    return Tables(schools, child_school, schedule, schedule_detail, type_codes, enrollment, day_calendar, fte_bands)
