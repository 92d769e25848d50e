"""Plans that hold for a period are worked out per period: rows per day are made last and are not shuffled."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from ftegrid.plans.bridge import fte_year_bridge
from ftegrid.plans.reports import school_capacity_report
from ftegrid.plans.daily_fte import daily_fte, target_slots
from ftegrid.sinks.snapshot import verify_load
from tests.golden import RUN_TS, d, golden_tables


def exchanges_after(df, step: str) -> list[str]:
    """The shuffles of the plan that rows go through after the ``step``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if step in line)
    found, depth = [], 10**6
    for line in reversed(lines[: at + 1]):
        indent = len(re.match(r"[ :+|-]*", line)[0])
        if indent < depth:
            found, depth = [*found, line], indent
    return [line for line in found if " Exchange " in line or "- Exchange" in line]


def test_persons_are_dealt_before_their_months_are_made(spark):
    assert not [e for e in exchanges_after(fte_year_bridge(golden_tables(spark)), "explode(sequence(") if "person_id" in e]


def test_reported_places_are_never_broadcast(spark):
    capacity = spark.createDataFrame([(1, "A", d(1), 5, dt.datetime(2023, 12, 1))], "school_id bigint, source_db string, cal_date date, places int, loaded_at timestamp_ntz")
    report = school_capacity_report(golden_tables(spark), capacity)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"


def test_a_load_is_verified_before_the_days_are_made(spark):
    t = golden_tables(spark)
    rows = daily_fte(t, RUN_TS)
    # Made up: two rows are lost, one is stored twice and one lies on a date that the calendar lacks.
    stored = rows.where("person_id <> 102 OR fte <> 0.25").union(rows.where("cal_date = DATE '2024-01-13'"))
    stored = stored.union(rows.where("cal_date = DATE '2024-01-13'").withColumn("cal_date", F.lit(d(20))))
    found = verify_load(target_slots(t, RUN_TS), stored, t.day_calendar)
    assert not exchanges_after(found, "explode(sequence(")
    got = sorted((r["side"], r["cal_date"].day, r["person_id"], r["n"]) for r in found.collect())
    assert got == [("extra", 13, 100, 1), ("extra", 20, 100, 1), ("missing", 7, 102, 2)]
