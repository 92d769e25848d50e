"""Quality checks on made-up faulty calendars and band files."""

from __future__ import annotations

import datetime as dt

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.operators.quality import band_coverage, calendar_check, unbanded_hours


def test_calendar_faults_are_reported(spark):
    # Made-up faults: 2024-01-03 missing, 2024-01-05 twice, a wrong number and a wrong label.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    rows = [(d, d.isoweekday(), DAY_LABELS[d.isoweekday() - 1]) for d in days if d.day != 3]
    rows.append((dt.date(2024, 1, 5), 5, "VENDREDI"))
    rows = [(d, 1 if d.day == 2 else n, "lundi" if d.day == 6 else label) for d, n, label in rows]
    cal = spark.createDataFrame(rows, "cal_date date, day_of_week int, day_name string")
    got = sorted((r.cal_date.day, r.issue) for r in calendar_check(spark, cal).collect())
    assert got == [(2, "day_of_week"), (3, "missing"), (5, "repeated"), (6, "day_name")]


def test_band_faults_are_reported(spark):
    bands = spark.createDataFrame(
        [(0.0, 3.0, 0.25), (3.0, 5.0, 0.5), (4.5, 7.5, 0.75), (8.0, 10.0, 0.9), (12.0, 11.0, 1.0), (None, 2.0, 9.9)],
        "min_hours double, max_hours double, fte double",
    )
    got = sorted(tuple(r) for r in band_coverage(bands).collect())
    assert got == sorted([
        ("shared_bound", 3.0, 3.0, 0.25, 0.5),
        ("overlap", 5.0, 4.5, 0.5, 0.75),
        ("gap", 7.5, 8.0, 0.75, 0.9),
        ("gap", 10.0, 12.0, 0.9, 1.0),
        ("reversed", 12.0, 11.0, 1.0, 1.0),
    ])


def test_unbanded_hours_counts_misses_and_double_hits(spark):
    detail = spark.createDataFrame(
        [(1, 1, "A", 1, 480, 660), (2, 1, "A", 1, 480, 660), (3, 1, "A", 2, 480, 510), (4, 1, "A", 3, None, 600),
         (5, 1, "A", 4, 480, 1320)],
        "detail_id bigint, schedule_key_id bigint, source_db string, day_number int, in_minute int, out_minute int",
    )
    bands = spark.createDataFrame([(0.0, 3.0, 0.25), (3.0, 5.0, 0.5)], "min_hours double, max_hours double, fte double")
    got = sorted(((r.hours if r.hours is not None else -1.0), r.bands, r.slots) for r in unbanded_hours(detail, bands).collect())
    assert got == [(-1.0, 0, 1), (3.0, 2, 2), (14.0, 0, 1)]
