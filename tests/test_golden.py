"""The daily FTE job on the hand-built case, and its steps' row counts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ftegrid.operators.bands import band_lookup
from ftegrid.plans.daily_fte import daily_fte, slots_of, weekly_expand_slots
from ftegrid.plans.sql_chain import daily_fte_sql
from ftegrid.operators.sizing import expand_copies
from tests.golden import EXPECTED, RUN_TS, golden_tables


def as_tuples(df):
    return sorted(
        (r.cal_date, r.day_number, r.source_db, r.person_id, r.school_id, str(r.fte)) for r in df.collect()
    )


def test_golden_rows(spark):
    out = daily_fte(golden_tables(spark), RUN_TS)
    assert as_tuples(out) == sorted(EXPECTED)
    assert {r.extract_date for r in out.collect()} == {dt.date(2024, 2, 1)}
    assert out.agg(F.sum("fte")).first()[0] == decimal.Decimal("5.00")


def test_golden_sql_chain_agrees(spark):
    assert as_tuples(daily_fte_sql(spark, golden_tables(spark), RUN_TS)) == sorted(EXPECTED)


def test_golden_step_counts(spark):
    t = golden_tables(spark)
    assert expand_copies(slots_of(t, RUN_TS)).count() == 12
    assert weekly_expand_slots(t, RUN_TS).count() == 10


def test_band_lookup_keeps_rows_and_takes_lower_band(spark):
    t = golden_tables(spark)
    slots = expand_copies(slots_of(t, RUN_TS))
    looked = band_lookup(slots, t.fte_bands)
    assert looked.count() == slots.count()
    four_hours = looked.where(F.col("hours") == 4.0).select("fte").distinct().collect()
    assert [r.fte for r in four_hours] == [0.25]
    assert looked.where(F.col("hours") < 0).where(F.col("fte").isNotNull()).count() == 0


def test_fte_that_does_not_fit_raises(spark):
    t = golden_tables(spark)
    bad = t.replace(fte_bands=spark.createDataFrame([(0.0, 12.0, 10.0)], "min_hours double, max_hours double, fte double"))
    with pytest.raises(Exception):
        daily_fte(bad, RUN_TS).collect()


def test_mislabelled_calendar_is_followed_exactly(spark):
    # Made-up calendar fault for the test: 2024-01-03 (a Wednesday) labelled LUNDI.
    t = golden_tables(spark)
    cal = t.day_calendar.withColumn(
        "day_name", F.when(F.col("cal_date") == dt.date(2024, 1, 3), "LUNDI").otherwise(F.col("day_name"))
    )
    out = daily_fte(t.replace(day_calendar=cal), RUN_TS)
    days = sorted((r.cal_date.day, r.day_number) for r in out.collect())
    assert (3, 1) in days and (3, 3) not in days
