"""Randomised checks of the range joins against brute force, and plan shape checks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.operators.bands import band_join, band_lookup
from ftegrid.operators.expand import date_range_join, weekly_expand
from ftegrid.plans.reports import weekly_hours_per_child
from ftegrid.plans.sql_chain import daily_fte_sql
from ftegrid.sources.tables import read_tables

BASE = dt.date(2024, 1, 1)


def random_calendar(rng: random.Random):
    """Made-up calendar with gaps and a few wrong labels."""
    rows = []
    for i in range(120):
        day = BASE + dt.timedelta(days=i)
        if rng.random() < 0.1:
            continue
        label = DAY_LABELS[day.isoweekday() - 1]
        if rng.random() < 0.05:
            label = rng.choice(DAY_LABELS + ("lundi", "LUNDI "))
        rows.append((day, day.isoweekday(), label))
    return rows


def random_slots(rng: random.Random, n: int = 60):
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(days=rng.randint(-20, 130))
        end = start + dt.timedelta(days=rng.randint(-10, 200))
        if rng.random() < 0.1:
            start = None
        if rng.random() < 0.1:
            end = None
        rows.append((i, start, end, rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, None]), rng.uniform(-3, 13)))
    return rows


def brute_weekly(slots, calendar):
    out = []
    for sid, s, e, day, _ in slots:
        for c, _, label in calendar:
            if s is None or e is None or day is None or not 1 <= day <= 7:
                continue
            if s <= c <= e and label == DAY_LABELS[day - 1]:
                out.append((sid, c))
    return sorted(out)


def brute_range(slots, calendar):
    return sorted(
        (sid, c) for sid, s, e, _, _ in slots for c, _, _ in calendar if s is not None and e is not None and s <= c <= e
    )


SLOT_SCHEMA = "id int, start_applies_to date, end_applies_to date, day_number int, hours double"
CAL_SCHEMA = "cal_date date, day_of_week int, day_name string"


def test_weekly_expand_and_date_range_join_equal_brute_force(spark):
    for seed in range(3):
        rng = random.Random(seed)
        cal, slots = random_calendar(rng), random_slots(rng)
        cal_df, slot_df = spark.createDataFrame(cal, CAL_SCHEMA), spark.createDataFrame(slots, SLOT_SCHEMA)
        got = sorted((r.id, r.cal_date) for r in weekly_expand(slot_df, cal_df).collect())
        assert got == brute_weekly(slots, cal)
        got = sorted((r.id, r.cal_date) for r in date_range_join(slot_df, cal_df).collect())
        assert got == brute_range(slots, cal)


def test_band_join_and_lookup_equal_brute_force(spark):
    rng = random.Random(7)
    slots = random_slots(rng, 200) + [(900, None, None, 1, None), (901, None, None, 1, 3.0), (902, None, None, 1, 5.0)]
    bands = [(0.0, 3.0, 0.25), (3.0, 5.0, 0.5), (5.25, 7.5, 0.75), (7.5, 10.0, 0.9), (10.0, 12.0, 1.0), (None, 2.0, 9.0)]
    slot_df = spark.createDataFrame(slots, SLOT_SCHEMA)
    band_df = spark.createDataFrame(bands, "min_hours double, max_hours double, fte double")
    want_join = sorted(
        (sid, f) for sid, _, _, _, h in slots for lo, hi, f in bands
        if h is not None and lo is not None and hi is not None and lo <= h <= hi
    )
    assert sorted((r.id, r.fte) for r in band_join(slot_df, band_df).collect()) == want_join

    def first(h):
        hits = sorted(b for b in bands if h is not None and b[0] is not None and b[1] is not None and b[0] <= h <= b[1])
        return hits[0][2] if hits else None

    got = sorted((r.id, r.fte) for r in band_lookup(slot_df, band_df).collect())
    assert got == sorted((sid, first(h)) for sid, _, _, _, h in slots)


def test_large_band_tables_take_the_bucketed_plan(spark, monkeypatch):
    from ftegrid.operators import bands as bands_module

    monkeypatch.setattr(bands_module, "BAND_ARRAY_LIMIT", 2)
    rng = random.Random(3)
    slots = random_slots(rng, 150)
    bands = [(0.0, 3.0, 0.25), (3.0, 5.0, 0.5), (5.25, 7.5, 0.75), (7.5, 10.0, 0.9), (10.0, 12.0, 1.0)]
    slot_df = spark.createDataFrame(slots, SLOT_SCHEMA)
    band_df = spark.createDataFrame(bands, "min_hours double, max_hours double, fte double")
    want = sorted((sid, f) for sid, _, _, _, h in slots for lo, hi, f in bands if h is not None and lo <= h <= hi)
    assert sorted((r.id, r.fte) for r in bands_module.band_join(slot_df, band_df).collect()) == want
    looked = bands_module.band_lookup(slot_df, band_df)
    assert looked.count() == len(slots)


def test_weekly_expand_plan_has_no_nested_loop_or_python(spark):
    rng = random.Random(1)
    cal_df = spark.createDataFrame(random_calendar(rng), CAL_SCHEMA)
    slot_df = spark.createDataFrame(random_slots(rng), SLOT_SCHEMA)
    plan = weekly_expand(slot_df, cal_df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoop", "Cartesian", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_matched_days_equal_brute_force(spark):
    from ftegrid.operators.coverage import label_day_counts, matched_days, split_by_month

    rng = random.Random(5)
    cal = random_calendar(rng)
    cal_df = spark.createDataFrame(cal, CAL_SCHEMA)
    first, last = min(c for c, _, _ in cal), max(c for c, _, _ in cal)
    rows = []
    for i in range(80):
        a = first + dt.timedelta(days=rng.randint(0, (last - first).days))
        b = min(last, a + dt.timedelta(days=rng.randint(0, 90)))
        rows.append((i, rng.randint(1, 7), a, b))
    df = spark.createDataFrame(rows, "id int, day_number int, lo date, hi date")
    counts = label_day_counts(cal_df)
    got = {r.id: r.n for r in matched_days(df, counts, "day_number", "lo", "hi", "n").collect()}
    for i, day, a, b in rows:
        assert got[i] == sum(1 for c, _, lab in cal if a <= c <= b and lab == DAY_LABELS[day - 1])
    months = matched_days(split_by_month(df, "lo", "hi"), counts, "day_number", "_a", "_b", "n")
    per_id = {}
    for r in months.collect():
        per_id[r.id] = per_id.get(r.id, 0) + r.n
    assert per_id == got


def test_salted_top_k_equals_brute_force(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from ftegrid.plans.reports import top_k_per_group

    rng = random.Random(21)
    # Made-up totals: one tenant with many schools (a hot group), ties included.
    rows = [("HOT", i, Decimal(rng.randint(0, 40)) / 4) for i in range(2000)]
    rows += [("SMALL", i, Decimal(rng.randint(0, 40)) / 4) for i in range(3)]
    df = spark.createDataFrame(rows, "source_db string, school_id int, total_fte decimal(18,2)")
    got = sorted(
        tuple(r) for r in top_k_per_group(df, "source_db", [F.col("total_fte").desc(), F.col("school_id").asc()], 5).collect()
    )
    want = []
    for db in ("HOT", "SMALL"):
        ranked = sorted((r for r in rows if r[0] == db), key=lambda r: (-r[2], r[1]))[:5]
        want += [(db, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_weeks_are_summed_without_being_shuffled(spark, small_dir):
    plan = weekly_hours_per_child(read_tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    top = plan[: plan.index("Generate explode")]
    assert "HashAggregate(keys=[person_id" in top and "Exchange hashpartitioning" not in top


def test_sql_chain_looks_up_bands_before_it_makes_days(spark, small_dir):
    plan = daily_fte_sql(spark, read_tables(spark, small_dir), "2027-01-04 06:00:00")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence") < plan.index("Generate explode(filter")
