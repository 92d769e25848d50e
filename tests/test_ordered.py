"""Ordered per-group scans stay exact when one group spans many partitions."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from ftegrid.operators.versions import schedule_change_feed, schedule_version_chain

SCHEDULE_SCHEMA = (
    "schedule_key_id bigint, schedule_id bigint, child_school_id bigint, source_db string, "
    "start_applies_to date, end_applies_to date, loaded_at timestamp_ntz"
)


def hot_schedule(seed: int = 3, n: int = 3000):
    """Made-up staging rows: most rows share one key, one schedule and one child (a hot group)."""
    rng = random.Random(seed)
    base = dt.date(2022, 1, 1)
    rows = []
    for i in range(n):
        hot = rng.random() < 0.8
        key = 1 if hot and rng.random() < 0.5 else (i if not hot else 2 + i % 400)
        start = base + dt.timedelta(days=rng.randint(0, 900))
        end = start + dt.timedelta(days=rng.randint(-5, 60))
        if rng.random() < 0.05:
            start = None
        if rng.random() < 0.05:
            end = None
        rows.append((
            key,
            7 if hot else i % 50,
            42 if hot else i % 97,
            "KC_A" if rng.random() < 0.9 else "KC_A ",
            start,
            end,
            dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randint(0, 20000)),
        ))
    rows += rows[:50]  # exact repeats
    return rows


def duck_with(rows) -> duckdb.DuckDBPyConnection:
    import pandas as pd

    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEDULE_SCHEMA.split(", ")])
    con.register("schedule_frame", frame)
    con.execute(
        "CREATE VIEW schedule AS SELECT CAST(schedule_key_id AS BIGINT) AS schedule_key_id, "
        "CAST(schedule_id AS BIGINT) AS schedule_id, CAST(child_school_id AS BIGINT) AS child_school_id, "
        "source_db, CAST(start_applies_to AS DATE) AS start_applies_to, "
        "CAST(end_applies_to AS DATE) AS end_applies_to, CAST(loaded_at AS TIMESTAMP) AS loaded_at "
        "FROM schedule_frame"
    )
    return con


def test_hot_group_really_spans_partitions(spark):
    from pyspark.sql import functions as F

    from ftegrid.operators.ordered import PART, range_ordered

    df = spark.createDataFrame(hot_schedule(), SCHEDULE_SCHEMA)
    ranged = range_ordered(df, ["schedule_key_id", "source_db"], [F.col("loaded_at").asc()], parts=8)
    spread = ranged.where(F.col("schedule_key_id") == 1).select(PART).distinct().count()
    assert spread > 1
