"""Weekly slots: the six-table staging extract with hours per slot.

One slot row per combination of a schedule version, one of its weekday slots
(same key and tenant), a type row whose id equals the version's child id in
the same tenant, an enrollment row of the child in the same tenant, and a
child row joined to a school row on the school number alone (any tenant).
Every match multiplies rows.

Plan.  The four child-level sides only multiply rows (apart from the columns
they contribute), so each is first collapsed to one row per distinct value
with a ``copies`` count -- a map-side aggregation that shrinks what is
shuffled.  They are joined to the schedule versions, which are far fewer than
slots, and only then is the result joined to the slot table, the largest
input, in a single shuffle on (schedule_key_id, source_db).  ``copies`` is the
product of the multiplicities and is expanded back into repeated rows only
where a caller needs row-level output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.functions.schedule import minutes_to_hours, run_timestamp
from ftegrid.operators.sizing import COPIES, counted, expand_copies

SLOT_COLUMNS = (
    "schedule_key_id",
    "person_id",
    "school_id",
    "source_db",
    "hours",
    "start_applies_to",
    "end_applies_to",
    "day_number",
    "start_date",
    "end_date",
    "schedule_id",
    "extract_ts",
)


def child_facts(
    type_codes: DataFrame, enrollment: DataFrame, child_school: DataFrame, schools: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three child-level sides of the extract, each with a ``copies`` count.

    Returns (types keyed by child and tenant, enrollments keyed by child and
    tenant, child-with-school keyed by child).
    """
    types = counted(
        type_codes.select(F.col("type_id").alias("child_school_id"), "source_db"),
        "child_school_id",
        "source_db",
        name="n_types",
    )
    enrolled = counted(
        enrollment.select("child_school_id", "source_db", "start_date", "end_date"),
        "child_school_id",
        "source_db",
        "start_date",
        "end_date",
        name="n_enrollments",
    )
    kids = counted(child_school.select("child_school_id", "person_id", "school_id"),
                   "child_school_id", "person_id", "school_id", name="n_children")
    school_rows = counted(schools.select("school_id"), "school_id", name="n_schools")
    kid_school = kids.join(school_rows, "school_id")
    return types, enrolled, kid_school


def extract_slots(
    schedule: DataFrame,
    detail: DataFrame,
    type_codes: DataFrame,
    enrollment: DataFrame,
    child_school: DataFrame,
    schools: DataFrame,
    run_ts: str | dt.datetime,
    extra_schedule_cols: tuple[str, ...] = (),
    extra_detail_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Slots with a ``copies`` column (the number of identical rows each stands for).

    ``extra_*_cols`` carry further columns of the schedule or slot row along,
    e.g. load times for lateness reports.
    """
    types, enrolled, kid_school = child_facts(type_codes, enrollment, child_school, schools)
    versions = schedule.select(
        "schedule_key_id",
        "schedule_id",
        "child_school_id",
        "source_db",
        "start_applies_to",
        "end_applies_to",
        *[F.col(c).alias(f"schedule_{c}") for c in extra_schedule_cols],
    )
    version_facts = (
        versions.join(types, ["child_school_id", "source_db"])
        .join(enrolled, ["child_school_id", "source_db"])
        .join(kid_school, "child_school_id")
        .withColumn(
            COPIES,
            F.col("n_types") * F.col("n_enrollments") * F.col("n_children") * F.col("n_schools"),
        )
        .drop("n_types", "n_enrollments", "n_children", "n_schools")
    )
    slots = detail.select(
        "schedule_key_id",
        "source_db",
        "day_number",
        minutes_to_hours("in_minute", "out_minute").alias("hours"),
        *[F.col(c).alias(f"detail_{c}") for c in extra_detail_cols],
    )
    extras = [f"schedule_{c}" for c in extra_schedule_cols] + [f"detail_{c}" for c in extra_detail_cols]
    # The slot table is the fact table: it is shuffled and merge-joined, never
    # broadcast or hashed in memory, so the join's output -- and the calendar
    # expansion that follows it -- is spread over all shuffle partitions however
    # the input files are split, and adaptive execution can split a hot key.
    return version_facts.join(slots.hint("merge"), ["schedule_key_id", "source_db"]).select(
        *SLOT_COLUMNS[:-1], run_timestamp(run_ts).alias("extract_ts"), *extras, COPIES
    )


def schedule_extract(
    schedule: DataFrame,
    detail: DataFrame,
    type_codes: DataFrame,
    enrollment: DataFrame,
    child_school: DataFrame,
    schools: DataFrame,
    run_ts: str | dt.datetime,
) -> DataFrame:
    """The weekly slots, one row per match (the 12 slot columns)."""
    return expand_copies(
        extract_slots(schedule, detail, type_codes, enrollment, child_school, schools, run_ts)
    ).select(*SLOT_COLUMNS)
