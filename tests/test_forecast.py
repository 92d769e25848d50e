"""The forecast reproduces a steady weekly pattern held out after the forecast start."""

from __future__ import annotations

import datetime as dt

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.plans.forecast import fte_forecast
from ftegrid.plans.daily_fte import daily_fte
from tests.golden import golden_tables


def test_forecast_matches_held_out_weeks(spark):
    t = golden_tables(spark)
    # Made-up steady schedule: child 10 every Monday and Wednesday, Jan to Apr 2024.
    start, end = dt.date(2024, 1, 1), dt.date(2024, 4, 28)
    schedule = spark.createDataFrame(
        [(1, 1, 10, "A", start, end, dt.datetime(2023, 12, 1))], t.schedule.schema
    )
    detail = spark.createDataFrame(
        [(1, 1, "A", 1, 480, 1020, dt.datetime(2023, 12, 1)), (2, 1, "A", 3, 480, 720, dt.datetime(2023, 12, 1))],
        t.schedule_detail.schema,
    )
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    cal = spark.createDataFrame([(d, d.isoweekday(), DAY_LABELS[d.isoweekday() - 1]) for d in days], t.day_calendar.schema)
    steady = t.replace(schedule=schedule, schedule_detail=detail, day_calendar=cal)
    cut = "2024-03-04"
    out = fte_forecast(steady, cut, "2024-03-01 06:00:00", half_life_weeks=8, horizon_days=28).collect()
    assert len(out) == 8
    for r in out:
        assert r.forecast_fte == r.scheduled_fte
    assert {r.cal_date.isoweekday() for r in out} == {1, 3}
    assert daily_fte(steady, "2024-03-01 06:00:00").count() > 0
