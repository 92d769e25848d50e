"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  ``folder``
holds one Parquet dataset per table (see ``ftegrid.sources.tables``); every
job reads the whole tables it needs, lazily, so Spark prunes columns and
pushes filters into the scans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.operators import intervals, joins, quality, rows, versions
from ftegrid.operators.bands import band_lookup as _band_lookup
from ftegrid.operators.expand import date_range_join as _date_range_join
from ftegrid.operators.expand import parallelism
from ftegrid.operators.expand import weekly_expand as _weekly_expand
from ftegrid.operators.extract import SLOT_COLUMNS
from ftegrid.operators.extract import schedule_extract as _schedule_extract
from ftegrid.operators.sizing import expand_copies
from ftegrid.plans import daily_fte as plan
from ftegrid.plans import bridge, claims, forecast, nightly, places, presence, reports, sql_chain
from ftegrid.session import run_dir
from ftegrid.sinks import current, snapshot
from ftegrid.sinks.tables import read_quarantine, write_split
from ftegrid.sources import delimited
from ftegrid.sources.tables import CAPACITY, STAGING, read_table, read_tables

RUN_TS = plan.DEFAULT_RUN_TS


def _t(spark: SparkSession, folder: str):
    return read_tables(spark, folder)


# --- the job and its steps ------------------------------------------------


def daily_fte(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Daily FTE rows of the run (default run_ts), the nightly job's result."""
    return plan.daily_fte(_t(spark, folder), run_ts)


def schedule_extract(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Weekly slots: the six staging tables joined, one row per match, with hours per slot."""
    t = _t(spark, folder)
    return _schedule_extract(
        t.schedule, t.schedule_detail, t.type_codes, t.enrollment, t.child_school, t.schools, run_ts
    )


def weekly_expand(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Weekly slots placed on every calendar date of their interval whose label is their weekday."""
    return plan.weekly_expand_slots(_t(spark, folder), run_ts)


def band_join(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Weekly slots with the FTE of every band holding their hours; slots in no band drop out."""
    return plan.banded_slots(_t(spark, folder), run_ts)


def band_lookup(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Weekly slots with the FTE of the first band holding their hours (NULL if none)."""
    t = _t(spark, folder)
    slots = plan.slots_of(t, run_ts)
    return expand_copies(_band_lookup(slots, t.fte_bands)).select(*SLOT_COLUMNS, "fte")


def date_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every schedule version paired with every calendar date inside its interval."""
    t = _t(spark, folder)
    s = t.schedule.select("schedule_key_id", "source_db", "start_applies_to", "end_applies_to")
    return _date_range_join(s, t.day_calendar, spread=parallelism(s))


def weekday_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Version-slot pairs on the calendar dates whose label matches the slot's weekday."""
    t = _t(spark, folder)
    pairs = joins.schedule_slot_join(t.schedule, t.schedule_detail)
    dated = _weekly_expand(pairs, t.day_calendar, calendar_cols=("cal_date", "day_name"))
    return dated.select("detail_id", "schedule_key_id", "source_db", "day_number", "cal_date", "day_name")


def minutes_to_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of presence of every weekday slot, from arrival and departure minutes."""
    return rows.slot_hours(read_table(spark, folder, "schedule_detail"))


def school_child_join(spark: SparkSession, folder: str) -> DataFrame:
    """Children with their schools, joined on the school number alone."""
    return joins.school_child_join(read_table(spark, folder, "schools"), read_table(spark, folder, "child_school"))


def schedule_slot_join(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule versions with their weekday slots, on version key and tenant."""
    return joins.schedule_slot_join(read_table(spark, folder, "schedule"), read_table(spark, folder, "schedule_detail"))


def type_filter_join(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule rows kept once per type row carrying their child id in their tenant."""
    return joins.type_filter_join(read_table(spark, folder, "schedule"), read_table(spark, folder, "type_codes"))


# --- reports ----------------------------------------------------------------


def fte_by_school_day(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Total FTE, rows and distinct persons per tenant, school and day."""
    return reports.fte_by_school_day(_t(spark, folder), run_ts)


def fte_by_tenant_month(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Monthly FTE per tenant, with distinct days, persons and the daily average."""
    return reports.fte_by_tenant_month(_t(spark, folder), run_ts)


def monthly_fte_per_child(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """FTE, attended days and rows per child, school and month (billing)."""
    return reports.monthly_fte_per_child(_t(spark, folder), run_ts)


def weekly_hours_per_child(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Scheduled hours, slots and days per child and week, before banding."""
    return reports.weekly_hours_per_child(_t(spark, folder), run_ts)


def top_schools_by_fte(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """The five schools with the most FTE in each tenant."""
    return reports.top_schools_by_fte(_t(spark, folder), 5, run_ts)


def fte_rolling_7d(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Seven-day rolling FTE per school (staffing plans)."""
    return reports.fte_rolling_7d(_t(spark, folder), run_ts)


def school_peak_day(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Each school's busiest day by FTE and its mean daily FTE."""
    return reports.school_peak_day(_t(spark, folder), run_ts)


def approx_children_per_school_month(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Estimated distinct children per school and month (HLL sketches)."""
    return reports.approx_children_per_school_month(_t(spark, folder), run_ts)


def approx_slot_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of slot hours per tenant."""
    detail = rows.slot_hours(read_table(spark, folder, "schedule_detail")).where(F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], 10_000)
    return detail.groupBy("source_db").agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "source_db", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n"
    )


def weekday_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of slots per weekday in each tenant."""
    return quality.weekday_mix(read_table(spark, folder, "schedule_detail"))


def tenant_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per tenant spelling across the staging tables, and its share of slots."""
    names = {
        "schools": "schools",
        "schedules": "schedule",
        "slots": "schedule_detail",
        "types": "type_codes",
        "enrollments": "enrollment",
    }
    return quality.tenant_profile({k: read_table(spark, folder, v) for k, v in names.items()})


# --- versions ---------------------------------------------------------------


def schedule_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged version of each schedule key per tenant."""
    return versions.schedule_current(read_table(spark, folder, "schedule"))


def detail_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged version of each weekday slot."""
    return versions.detail_current(read_table(spark, folder, "schedule_detail"))


def schedule_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and changing updates of schedule versions in arrival order."""
    return versions.schedule_change_feed(read_table(spark, folder, "schedule"))


def schedule_version_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of each schedule numbered by start and linked to the previous one."""
    return versions.schedule_version_chain(read_table(spark, folder, "schedule"))


# --- intervals --------------------------------------------------------------


def overlapping_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current versions of one child that apply on a common day."""
    return intervals.overlapping_versions(read_table(spark, folder, "schedule"))


def effective_schedule_day(spark: SparkSession, folder: str) -> DataFrame:
    """The version in force for every child and covered calendar date."""
    return intervals.effective_schedule_day(read_table(spark, folder, "schedule"),
                                            read_table(spark, folder, "day_calendar"))


def interval_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Each child's validity intervals merged into continuous periods."""
    return intervals.interval_coalesce(read_table(spark, folder, "schedule"))


def enrollment_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled days of each child outside all of its contract periods."""
    return intervals.enrollment_coverage_gaps(
        read_table(spark, folder, "schedule"),
        read_table(spark, folder, "enrollment"),
        read_table(spark, folder, "day_calendar"),
    )


def slot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current slots of one version and weekday whose times overlap."""
    return intervals.slot_conflicts(versions.detail_current(read_table(spark, folder, "schedule_detail")))


# --- data quality -------------------------------------------------------------

CHECKED_TABLES = STAGING + ("day_calendar", "fte_bands", "fte_snapshots")


def _checked(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in CHECKED_TABLES}


DETAIL_SCHEMA = (
    "detail_id bigint, schedule_key_id bigint, source_db string, day_number int, in_minute int, "
    "out_minute int, loaded_at timestamp_ntz"
)
SCHEDULE_SCHEMA = (
    "schedule_key_id bigint, schedule_id bigint, child_school_id bigint, source_db string, "
    "start_applies_to date, end_applies_to date, loaded_at timestamp_ntz"
)


def detail_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the weekday slots into a clean and a quarantine table; return the quarantined rows."""
    root = f"{run_dir(spark, 'detail-checks')}/checked"
    write_split(quality.validate_details(read_table(spark, folder, "schedule_detail")), root)
    return read_quarantine(spark, root, DETAIL_SCHEMA)


def schedule_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the versions' intervals into a clean and a quarantine table; return the quarantined rows."""
    root = f"{run_dir(spark, 'schedule-checks')}/checked"
    write_split(quality.validate_schedules(read_table(spark, folder, "schedule")), root)
    return read_quarantine(spark, root, SCHEDULE_SCHEMA)


def orphan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Slots whose version is not staged in their tenant, and why."""
    return quality.orphan_details(read_table(spark, folder, "schedule"), read_table(spark, folder, "schedule_detail"))


def children_without_type(spark: SparkSession, folder: str) -> DataFrame:
    """Children whose schedules drop out of the extract for lack of a type row."""
    return quality.children_without_type(read_table(spark, folder, "schedule"), read_table(spark, folder, "type_codes"))


def fan_out_report(spark: SparkSession, folder: str) -> DataFrame:
    """Children whose extract rows are multiplied by repeated side rows."""
    t = _t(spark, folder)
    return quality.fan_out_report(t.schedule, t.type_codes, t.enrollment, t.child_school, t.schools)


def tenant_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant names written in more than one way across the staging tables."""
    names = ("schools", "schedule", "schedule_detail", "type_codes", "enrollment")
    return quality.tenant_spelling_variants({n: read_table(spark, folder, n) for n in names})


def school_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """School numbers used by more than one tenant."""
    return quality.school_id_collisions(read_table(spark, folder, "schools"))


def staging_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in every table."""
    return quality.staging_duplicates(_checked(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Versions staged after they started to apply, with days of delay."""
    return quality.late_rows_report(read_table(spark, folder, "schedule"))


def unbanded_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Slot lengths held by no band or by several."""
    return quality.unbanded_hours(read_table(spark, folder, "schedule_detail"), read_table(spark, folder, "fte_bands"))


def calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, repeated or mislabelled days of the day calendar."""
    return quality.calendar_check(spark, read_table(spark, folder, "day_calendar"))


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, shared bounds, overlaps and reversed bands in the band file."""
    return quality.band_coverage(read_table(spark, folder, "fte_bands"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of every table."""
    return quality.column_profile(_checked(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values per column of every table."""
    return quality.column_profile(_checked(spark, folder), approximate=True)


def is_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each table holds no rows."""
    return quality.is_empty(_checked(spark, folder))


def person_school_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Persons known at more than one school."""
    return quality.person_school_moves(read_table(spark, folder, "child_school"))


# --- row access ---------------------------------------------------------------


def cast_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The slot table's numeric columns as doubles; non-numeric text fails the job."""
    detail = read_table(spark, folder, "schedule_detail")
    return rows.cast_all_columns(detail, ["detail_id", "schedule_key_id", "day_number", "in_minute", "out_minute"])


def value_at(spark: SparkSession, folder: str) -> DataFrame:
    """The departure minute of the 101st slot row in a fixed total order."""
    detail = read_table(spark, folder, "schedule_detail")
    return rows.value_at(detail, 100, "out_minute", list(versions.DETAIL_COLUMNS))


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty rows of the daily FTE result, in no particular order."""
    return rows.limit_preview(daily_fte(spark, folder), 20)


# --- the stored target ------------------------------------------------------------


def _target_date(run_ts: str = RUN_TS) -> str:
    return str(run_ts)[:10]


def verify_load(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Differences between the rows computed for the run date and those stored for it."""
    t = _t(spark, folder)
    stored = t.fte_snapshots.where(F.col("extract_date") == F.lit(_target_date(run_ts)).cast("date"))
    return snapshot.verify_load(plan.target_slots(t, run_ts), stored, t.day_calendar)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level changes of the stored target between two extract dates."""
    return snapshot.snapshot_diff(read_table(spark, folder, "fte_snapshots"), "2027-01-03", "2027-01-04")


def snapshot_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Size and total FTE of every stored snapshot."""
    return snapshot.snapshot_trend(read_table(spark, folder, "fte_snapshots"))


def daily_fte_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows from the staging data as it stood at 2026-06-30 23:59:59 (stamped then)."""
    as_of = "2026-06-30 23:59:59"
    return nightly.daily_fte_as_of(_t(spark, folder), as_of, as_of)


def fte_late_arrivals(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """FTE per day and tenant split into rows known on time and rows that arrived late."""
    return nightly.fte_late_arrivals(_t(spark, folder), run_ts)


def stage_audit(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Audit one run of the job into a new audit table and return what was appended."""
    run = run_dir(spark, "audit")
    audit = nightly.stage_audit(spark, _t(spark, folder), run_ts, sink=f"{run}/daily_fte")
    nightly.append_audit(audit, f"{run}/audit")
    return spark.read.parquet(f"{run}/audit")


def _new_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_typed_table(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Declare a new typed target, load the run's rows into it by column name, read it back."""
    run = run_dir(spark, "typed")
    table = _new_table("daily_fte_target")
    snapshot.create_target(spark, table, f"{run}/table")
    snapshot.append_rows(plan.daily_fte(_t(spark, folder), run_ts), table)
    return snapshot.read_target(spark, table)


def create_from_frame(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Create a new table from the run's rows (fails if the name exists) and read it back."""
    run = run_dir(spark, "frame")
    table = _new_table("daily_fte_copy")
    snapshot.create_from_frame(plan.daily_fte(_t(spark, folder), run_ts), table, f"{run}/table")
    return spark.table(table)


# --- SQL and delimited text -------------------------------------------------------


def sql_over_frames(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """The daily FTE rows produced by a chain of SQL statements over named results."""
    return sql_chain.daily_fte_sql(spark, _t(spark, folder), run_ts)


def slot_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly slots as ';'-separated files with headers and read them back typed."""
    run = run_dir(spark, "slots-csv")
    slots = schedule_extract(spark, folder)
    delimited.write_delimited(slots, f"{run}/slots")
    return delimited.read_delimited(spark, f"{run}/slots", schema=slots.schema)


# --- current table and forecast -----------------------------------------------------


def staging_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the staged schedule history into a new current table, batch by batch, and read it.

    The nightly job applies one load day per run; replaying years of history
    applies one load month per batch, which gives the same table because the
    merge is a per-key maximum.
    """
    run = run_dir(spark, "current")
    table = _new_table("schedule_current")
    current.create_current(spark, table, f"{run}/versions")
    current.catch_up(spark, table, f"{run}/versions", read_table(spark, folder, "schedule"), unit="month")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def fte_forecast(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Four weeks of FTE forecast per school from all days before the run date."""
    return forecast.fte_forecast(_t(spark, folder), _target_date(run_ts), run_ts)


def fte_by_type_month(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Monthly FTE per tenant and type label, the split funding reports use."""
    return reports.fte_by_type_month(_t(spark, folder), run_ts)


# --- presence and places --------------------------------------------------


def child_day_fte(spark: SparkSession, folder: str) -> DataFrame:
    """One FTE per child and day, every planned minute counted once, for funding claims."""
    return presence.child_day_fte(_t(spark, folder))


def funding_claim_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """What to claim or pay back per child and month, as schedules arrived or were corrected after the claim."""
    return claims.funding_claim_adjustments(_t(spark, folder))


def school_peak_presence(spark: SparkSession, folder: str) -> DataFrame:
    """The most children present at the same time per school and day, to staff to the required ratio."""
    return presence.school_peak_presence(_t(spark, folder))


def school_capacity_report(spark: SparkSession, folder: str, run_ts: str = RUN_TS) -> DataFrame:
    """Daily FTE per school against its places, for over-booking alerts."""
    return reports.school_capacity_report(_t(spark, folder), read_table(spark, folder, CAPACITY), run_ts)


def free_place_periods(spark: SparkSession, folder: str, wanted: float = 1) -> DataFrame:
    """The periods in which a school has ``wanted`` places free, to offer contracts without over-booking."""
    return places.free_place_periods(_t(spark, folder), read_table(spark, folder, CAPACITY), wanted)


def fte_year_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Why a school's monthly FTE differs from a year earlier: who joined, left, moved or changed their hours."""
    return bridge.fte_year_bridge(_t(spark, folder))
