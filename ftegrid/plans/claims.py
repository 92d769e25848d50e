"""Corrections of monthly funding claims.

A month is claimed right after it ends, from the schedule and slot rows loaded
by then.  Rows that arrive or are corrected later change what should have been
claimed.  The time span in which each staged row was the latest known gives the
state at every claim in one pass, and only months of children that a later row
can have touched are worked out, once as claimed and once as known today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.functions.schedule import day_number_of_label
from ftegrid.operators.sizing import broadcast_if_small
from ftegrid.operators.versions import DETAIL_COLUMNS, SCHEDULE_COLUMNS, detail_order, known_at, known_versions, schedule_order
from ftegrid.plans.presence import SLOT, WITHIN_A_DAY, attending_children, merged_minutes, same_tenant, valued_hours
from ftegrid.sources.tables import Tables

CHILD = ["child_school_id", "source_db"]
VERSION = ["schedule_key_id", "source_db"]
CLAIMED, ACTUAL = "claimed", "actual"


def claim_time(month: str | Column) -> Column:
    """When a month, given by its first day, is claimed: the first moment of the next one."""
    return F.add_months(month, 1).cast("timestamp_ntz")


def _states() -> Column:
    """The states of ``month`` that a known version is part of."""
    claimed = F.when(known_at(claim_time("month")), F.lit(CLAIMED))
    return F.array_compact(F.array(claimed, F.when(F.col("known_until").isNull(), F.lit(ACTUAL))))


def touched_months(schedule: DataFrame, detail: DataFrame, first_day: Column) -> DataFrame:
    """The months of each child that a row loaded after their claim can have changed.

    A late row of a version touches all months of any state of that version
    that were claimed before it came.  A slot also touches the versions that it
    belonged to earlier.
    """
    slots = detail.groupBy("detail_id").agg(F.max("loaded_at").alias("loaded_at"), F.collect_set(F.struct(*VERSION)).alias("of"))
    loads = schedule.select(*VERSION, "loaded_at").union(slots.select(F.explode("of").alias("v"), "loaded_at").select("v.*", "loaded_at"))
    last = loads.groupBy(*VERSION).agg(F.max("loaded_at").alias("last"))
    start = F.trunc(F.greatest("start_applies_to", first_day), "month")
    end = F.least(F.trunc("end_applies_to", "month"), F.add_months(F.trunc("last", "month"), -1))
    return (
        schedule.select(*VERSION, *CHILD[:1], "start_applies_to", "end_applies_to").distinct().join(last, VERSION)
        .select(*CHILD, start.alias("from"), end.alias("to")).where(F.col("from") <= F.col("to"))
        .select(*CHILD, F.explode(F.sequence("from", "to", F.expr("interval 1 month"))).alias("month")).distinct()
    )


def funding_claim_adjustments(t: Tables) -> DataFrame:
    """Per child and month whose claim was wrong: FTE claimed, FTE as known today, and the difference.

    FTE is that of one row per child and day, every planned minute counted once.
    Days without a plan or a band count as 0.
    """
    schedule = known_versions(same_tenant(t.schedule), VERSION, schedule_order(), SCHEDULE_COLUMNS)
    detail = known_versions(same_tenant(t.schedule_detail), ["detail_id"], detail_order(), DETAIL_COLUMNS)
    calendar = t.day_calendar.select("cal_date", F.trunc("cal_date", "month").alias("month"), day_number_of_label("day_name").alias("day_number"))
    first_day = F.lit(t.day_calendar.agg(F.min("cal_date")).first()[0]).cast("date")

    months = touched_months(schedule, detail, first_day).join(attending_children(t).select(*CHILD), CHILD, "left_semi")
    applies = (F.col("start_applies_to") <= F.last_day("month")) & (F.col("end_applies_to") >= F.col("month"))
    versions = schedule.where("start_applies_to <= end_applies_to").join(months, CHILD).where(applies).withColumn("state", F.explode(_states()))
    dated = versions.join(broadcast_if_small(calendar), "month").where(F.col("cal_date").between(F.col("start_applies_to"), F.col("end_applies_to")))
    latest = F.max(F.struct("start_applies_to", "schedule_key_id"))["schedule_key_id"].alias("schedule_key_id")
    days = dated.groupBy(*CHILD, "month", "state", "cal_date", "day_number").agg(latest)

    used = versions.select(*VERSION, "month", "state").distinct()
    slots = detail.where(WITHIN_A_DAY).join(used, VERSION).where(F.array_contains(_states(), F.col("state")))
    of_state = [*SLOT, "month", "state"]
    valued = valued_hours(merged_minutes(slots, of_state), of_state, t.fte_bands)

    def total(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("fte"))), F.lit(0)).cast("decimal(18,2)").alias(f"{state}_fte")

    sums = days.join(valued, of_state).groupBy("source_db", "child_school_id", "month").agg(total(CLAIMED), total(ACTUAL))
    adjustment = (F.col("actual_fte") - F.col("claimed_fte")).cast("decimal(18,2)")
    return sums.withColumn("adjustment", adjustment).where("adjustment <> 0")
