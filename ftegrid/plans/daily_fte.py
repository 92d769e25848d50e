"""The daily FTE job: extract, band, expand over the calendar, shape to the target.

``daily_fte`` is one lazy plan.  The band join runs on weekly slots, before
the calendar expansion multiplies them by the number of weeks, and the band
and calendar sides are small checked broadcasts, so after the single shuffle
of the extract the rest of the job runs in the same stage.  Row repeats are
carried as a ``copies`` count and expanded into rows at the very end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.functions.schedule import as_target_fte, run_timestamp
from ftegrid.operators.bands import band_join
from ftegrid.operators.expand import clipped_bounds, weekly_expand
from ftegrid.operators.extract import SLOT_COLUMNS, extract_slots
from ftegrid.operators.sizing import COPIES, expand_copies
from ftegrid.sources.tables import Tables

DEFAULT_RUN_TS = "2027-01-04 06:00:00"

TARGET_COLUMNS = ("cal_date", "day_number", "source_db", "person_id", "school_id", "fte", "extract_date")
TARGET_DDL = (
    "cal_date DATE, day_number INT, source_db VARCHAR(40), person_id INT, "
    "school_id INT, fte DECIMAL(3,2), extract_date DATE"
)


def slots_of(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS, **extra) -> DataFrame:
    """Weekly slots of the staging tables, with a ``copies`` count."""
    return extract_slots(
        t.schedule, t.schedule_detail, t.type_codes, t.enrollment, t.child_school, t.schools, run_ts, **extra
    )


def dated_banded(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS, **extra) -> DataFrame:
    """Banded slots expanded onto their calendar dates, with ``copies`` (not expanded)."""
    banded = band_join(slots_of(t, run_ts, **extra), t.fte_bands, "hours", "fte")
    return weekly_expand(banded, t.day_calendar)


def shape_target(dated: DataFrame, run_ts: str | dt.datetime, *extra: str) -> DataFrame:
    """The target's seven typed columns, then ``extra`` ones; ``copies`` is kept when present."""
    cols = [
        F.col("cal_date"),
        F.col("day_number"),
        F.col("source_db"),
        F.col("person_id"),
        F.col("school_id"),
        as_target_fte("fte").alias("fte"),
        F.to_date(run_timestamp(run_ts)).alias("extract_date"),
        *extra,
    ]
    if COPIES in dated.columns:
        cols.append(F.col(COPIES))
    return dated.select(*cols)


def daily_fte_weighted(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily FTE rows before repeats are expanded: the seven columns plus ``copies``.

    Aggregating reports weight by ``copies`` instead of materialising repeats.
    """
    return shape_target(dated_banded(t, run_ts), run_ts)


def daily_fte(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily FTE rows per child slot and calendar date, stamped with the run date.

    Repeats are expanded, and values checked and converted, on the banded weekly
    slots: before the calendar expansion there are about twenty times fewer rows.
    """
    return daily_rows(slots_of(t, run_ts), t, run_ts)


def daily_rows(slots: DataFrame, t: Tables, run_ts: str | dt.datetime, *extra: str) -> DataFrame:
    """The target's daily rows of weekly slots that have ``copies``, with ``extra`` columns of the slots."""
    banded = expand_copies(band_join(slots, t.fte_bands, "hours", "fte")).withColumn("fte", as_target_fte("fte"))
    dated = weekly_expand(banded, t.day_calendar, calendar_cols=("cal_date",))
    return dated.withColumn("extract_date", F.to_date(run_timestamp(run_ts))).select(*TARGET_COLUMNS, *extra)


def target_slots(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The weekly slots behind the daily rows: the target's columns for ``cal_date`` from ``first_day`` to ``last_day``, and ``copies``."""
    banded = band_join(slots_of(t, run_ts), t.fte_bands, "hours", "fte")
    first, last = clipped_bounds(t.day_calendar, "start_applies_to", "end_applies_to")
    placed = banded.where("start_applies_to <= end_applies_to AND day_number BETWEEN 1 AND 7")
    dated = placed.withColumns({"first_day": first, "last_day": last}).where("first_day <= last_day")
    return shape_target(dated.withColumn("cal_date", F.col("first_day")), run_ts, "first_day", "last_day").drop("cal_date")


def weekly_expand_slots(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The 12 slot columns plus cal_date, day_of_week and day_name, one row per match."""
    dated = weekly_expand(expand_copies(slots_of(t, run_ts)), t.day_calendar)
    return dated.select(*SLOT_COLUMNS, "cal_date", "day_of_week", "day_name")


def banded_slots(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The 12 slot columns plus the FTE of every band holding the slot's hours."""
    return expand_copies(band_join(slots_of(t, run_ts), t.fte_bands)).select(*SLOT_COLUMNS, "fte")
