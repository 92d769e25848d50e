"""Why a school's monthly FTE differs from a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.operators.coverage import month_bitmaps, months_with_bits
from ftegrid.operators.expand import parallelism
from ftegrid.operators.sizing import broadcast_if_small
from ftegrid.plans.presence import child_weekday_fte
from ftegrid.sources.tables import Tables

SCHOOL = ["source_db", "school_id"]


def fte_year_bridge(t: Tables) -> DataFrame:
    """The FTE of every school and month next to that of a year earlier, and what explains the difference.

    A person who is at the school in one of the two months only has joined or
    left, or moved if another school had or has them in the other month; the
    rest changed their hours.  Persons with an FTE of 0 count as being there.
    Only months with calendar dates in both years are compared, and

        previous + joined + moved_in + changed - moved_out - left = current
    """
    held = child_weekday_fte(t).where("fte IS NOT NULL").select(*SCHOOL, "person_id", "day_number", "first_day", "last_day", "fte")
    # Dealt by person while there is one row per weekday: the groups by person and month below stay where they are.
    dealt = held.repartition(parallelism(held), "person_id")
    dated = months_with_bits(dealt, month_bitmaps(t.day_calendar), "first_day", "last_day")
    cents = F.sum((F.col("fte") * 100).cast("bigint") * F.bit_count("bits"))
    parts = dated.groupBy(*SCHOOL, "person_id", F.col("month").alias("_of")).agg((cents.cast("decimal(16,0)") / 100).cast("decimal(18,2)").alias("_part"))
    # A part is the later figure of its own month and the earlier one of the same month next year.
    uses = F.array(
        F.struct(F.col("_of").alias("month"), F.col("_part").alias("now"), F.lit(None).cast("decimal(18,2)").alias("before")),
        F.struct(F.add_months("_of", 12).alias("month"), F.lit(None).cast("decimal(18,2)").alias("now"), F.col("_part").alias("before")),
    )
    months = t.day_calendar.select(F.trunc("cal_date", "month").alias("month")).distinct()
    compared = months.join(months.select(F.add_months("month", 12).alias("month")), "month")
    persons = (
        parts.select(*SCHOOL, "person_id", F.explode(uses).alias("u")).select(*SCHOOL, "person_id", "u.*")
        .join(broadcast_if_small(compared), "month")
        .groupBy(*SCHOOL, "person_id", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    # One row per school of the person, so these groups stay small.
    anywhere = Window.partitionBy("person_id", "month")
    seen = persons.withColumn("_was", F.count("before").over(anywhere) > 0).withColumn("_is", F.count("now").over(anywhere) > 0)
    came, went = F.col("before").isNull(), F.col("now").isNull()

    def total(value, condition=None):
        kept = value if condition is None else F.when(condition, value)
        return F.coalesce(F.sum(kept), F.lit(0)).cast("decimal(18,2)")

    now, before = F.col("now"), F.col("before")
    return seen.groupBy(*SCHOOL, "month").agg(
        total(before).alias("previous_fte"),
        total(now, came & ~F.col("_was")).alias("joined_fte"),
        total(now, came & F.col("_was")).alias("moved_in_fte"),
        total(now - before).alias("changed_fte"),
        total(before, went & F.col("_is")).alias("moved_out_fte"),
        total(before, went & ~F.col("_is")).alias("left_fte"),
        total(now).alias("current_fte"),
    )
