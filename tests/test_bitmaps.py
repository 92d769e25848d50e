"""Day bitmaps against day-by-day counting, on a calendar with gaps, repeats and wrong labels made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ftegrid.functions.schedule import DAY_LABELS
from ftegrid.operators.coverage import day_bits, month_bitmaps, months_with_bits

FIRST = dt.date(2024, 1, 20)


def test_bits_stand_for_the_days_of_the_calendar(spark):
    rng = random.Random(4)
    days = [FIRST + dt.timedelta(d) for d in range(90) if d % 11]
    calendar = [(d, rng.choice([DAY_LABELS[d.weekday()], DAY_LABELS[0], "?", None])) for d in days] + [(days[3], DAY_LABELS[0])] * 2
    slots = []
    for i in range(60):
        lo = rng.choice(days)
        slots.append((i, rng.randint(1, 7), lo, min(days[-1], lo + dt.timedelta(rng.randrange(60)))))
    df = spark.createDataFrame(slots, "id int, day_number int, lo date, hi date")
    labelled = spark.createDataFrame(calendar, "cal_date date, day_name string")
    got = months_with_bits(df, month_bitmaps(labelled), "lo", "hi").groupBy("id", "month").agg(
        F.bit_or("bits").alias("bits"), F.sum(F.bit_count("bits")).alias("rows")
    )
    expected = Counter((i, d) for i, n, lo, hi in slots for d, name in calendar if lo <= d <= hi and name == DAY_LABELS[n - 1])
    rows = got.collect()
    assert {(r.id, r.month + dt.timedelta(b)) for r in rows for b in range(31) if r.bits >> b & 1} == set(expected)
    assert sum(r["rows"] for r in rows) == sum(expected.values())


def test_bits_of_a_whole_month(spark):
    ends = spark.sql("SELECT DATE'2024-01-01' AS a, DATE'2024-01-31' AS b, DATE'2024-01-05' AS c")
    assert ends.select(day_bits("a", "b"), day_bits("c", "c"), day_bits("c", "a")).first()[:] == (2**31 - 1, 16, 0)
