"""The daily FTE target: a versioned table with one snapshot per ``extract_date``.

Every nightly run owns one extract date.  All changes go through
``ftegrid.sinks.versions``: new rows are written first and take effect with one
catalog statement, over as many dates as the change concerns.  So:

* a failure or stop at any point leaves the target as it was or as it should be;
* a rerun with the same run date replaces the same snapshot again, so it ends
  as one clean run would;
* earlier states can be restored until ``versions.clean_up`` frees them.

Values are checked against the target's declared types before anything is
written: ``fte`` must fit ``DECIMAL(3,2)`` and ``source_db`` ``VARCHAR(40)``,
else the job raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.functions.schedule import as_target_fte, as_target_tenant, day_number_of_label
from ftegrid.operators.expand import partitions_for, weekly_expand
from ftegrid.operators.intervals import cut_at_bounds
from ftegrid.operators.joins import split_by_keys
from ftegrid.operators.sizing import COPIES, broadcast_if_small, counted, expand_copies
from ftegrid.sinks import versions

TARGET_COLUMNS = ("cal_date", "day_number", "source_db", "person_id", "school_id", "fte", "extract_date")
TARGET_TYPES = {
    "cal_date": "date",
    "day_number": "int",
    "source_db": "string",
    "person_id": "int",
    "school_id": "int",
    "fte": "decimal(3,2)",
    "extract_date": "date",
}
TARGET_DDL = (
    "cal_date DATE, day_number INT, source_db VARCHAR(40), person_id INT, school_id INT, "
    "fte DECIMAL(3,2), extract_date DATE"
)
# What all days of a weekly slot have in common.
SLOT_COLUMNS = ("source_db", "person_id", "school_id", "day_number", "fte")


def _date_text(d: str | dt.date | dt.datetime) -> str:
    if isinstance(d, dt.datetime):
        return d.date().isoformat()
    if isinstance(d, dt.date):
        return d.isoformat()
    return str(d)[:10]


def create_target(spark: SparkSession, table: str, location: str) -> None:
    """Declare the target once (kept as it is when it already exists), with all its rows under ``location``."""
    versions.create(spark, table, TARGET_DDL, location)


def conform(rows: DataFrame) -> DataFrame:
    """The seven target columns, matched by name without regard to case, in target order and types.

    Values that do not fit the declared types raise instead of being rounded
    or cut.
    """
    by_lower = {c.lower(): c for c in rows.columns}
    missing = [c for c in TARGET_COLUMNS if c not in by_lower]
    if missing:
        raise ValueError(f"rows lack target columns: {missing}")
    cols = []
    for name in TARGET_COLUMNS:
        value = F.col(by_lower[name])
        if name == "fte":
            # A column of the target's type was checked when it was made.
            value = value if rows.schema[by_lower[name]].dataType.simpleString() == TARGET_TYPES[name] else as_target_fte(value)
        elif name == "source_db":
            value = as_target_tenant(value.cast("string"))
        else:
            value = value.cast(TARGET_TYPES[name])
        cols.append(value.alias(name))
    return rows.select(*cols)


def append_rows(rows: DataFrame, table: str) -> None:
    """Append rows by column name; nothing stored is removed or deduplicated."""
    spark = rows.sparkSession
    versions.change(spark, table, set(), versions.write(spark, table, conform(rows)))


def insert_select(spark: SparkSession, table: str, query: str, **frames: DataFrame) -> None:
    """Append the result of a query, whose columns are taken in the order of the target's.

    ``query`` may name DataFrames passed as keyword arguments in braces, e.g.
    ``SELECT ... FROM {banded}``.
    """
    append_rows(spark.sql(query, **frames).toDF(*TARGET_COLUMNS), table)


def read_target(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*TARGET_COLUMNS)


def _stored(spark: SparkSession, table: str) -> set[versions.Piece]:
    return versions.pieces(spark, table, versions.current(spark, table))


def replace_snapshot(spark: SparkSession, table: str, rows: DataFrame, run_date: str | dt.date) -> None:
    """Replace every row of ``run_date`` with ``rows`` (all stamped with that date), atomically.

    An empty ``rows`` still clears the date.  Rows stamped with another date
    make the job fail before anything changes.
    """
    day = _date_text(run_date)
    stamped = F.col("extract_date") == F.lit(day).cast("date")
    wrong = F.raise_error(F.lit(f"row not stamped with extract date {day}")).cast("date")
    fresh = versions.write(spark, table, conform(rows.withColumn("extract_date", F.when(stamped, F.col("extract_date")).otherwise(wrong))))
    versions.change(spark, table, {p for p in _stored(spark, table) if p[0] == day}, fresh)


def replace_snapshots(spark: SparkSession, table: str, additions: dict[str, DataFrame]) -> None:
    """Replace the snapshots of several dates, each of which holds the rows of the date before and more, as one change.

    ``additions`` has for every date the rows, stamped with it, that the next
    earlier one in it lacks.  All rows are stored once; the later snapshots share them.
    """
    held, fresh = set(), set()
    for day, rows in sorted(additions.items()):
        held |= versions.write(spark, table, conform(rows))
        fresh |= {versions.shown_on(piece, day) for piece in held}
    versions.change(spark, table, {p for p in _stored(spark, table) if p[0] in additions}, fresh)


def apply_changes(spark: SparkSession, table: str, changes: DataFrame, run_date: str | dt.date) -> None:
    """Add rows to the snapshot of ``run_date`` and take others back, as one change.

    ``changes`` has each row once, with ``copies``: how many to add, or to take
    back if negative.  Rows that are only added leave the stored ones alone;
    otherwise the snapshot is written anew, but only rows of slots that lose
    some are shuffled.  Fails, changing nothing, if a row to take back is not
    stored that often.
    """
    day = _date_text(run_date)
    added, gone = changes.where(F.col(COPIES) > 0), changes.where(F.col(COPIES) < 0)
    rows, replaced = expand_copies(added), set()
    if not gone.isEmpty():
        held = read_target(spark, table).where(F.col("extract_date") == F.lit(day).cast("date"))
        kept, compared = split_by_keys(held, gone, SLOT_COLUMNS)
        both = compared.withColumn(COPIES, F.lit(1).cast("bigint")).unionByName(gone.select(*TARGET_COLUMNS, COPIES))
        dealt = both.repartition(partitions_for(gone, 1_000_000), *SLOT_COLUMNS)
        left = dealt.groupBy(*TARGET_COLUMNS).agg(F.sum(COPIES).alias(COPIES))
        missing = F.raise_error(F.lit("a row to take back is not in the target")).cast("bigint")
        left = left.withColumn(COPIES, F.when(F.col(COPIES) >= 0, F.col(COPIES)).otherwise(missing)).where(F.col(COPIES) != 0)
        rows = rows.unionByName(kept).unionByName(expand_copies(left))
        replaced = {p for p in _stored(spark, table) if p[0] == day}
    elif added.isEmpty():
        return
    versions.change(spark, table, replaced, versions.write(spark, table, conform(rows)))


def delete_where(spark: SparkSession, table: str, predicate: str) -> None:
    """Remove the rows for which ``predicate`` (SQL over the target's columns) is true, as one change.

    Rows where it is false or NULL stay.  Only dates that hold a matching row
    are rewritten.
    """
    target = read_target(spark, table)
    hit = F.coalesce(F.expr(predicate), F.lit(False))
    touched = {_date_text(r[0]) for r in target.where(hit).select("extract_date").distinct().collect()}
    if touched:
        kept = target.where(F.col("extract_date").isin([dt.date.fromisoformat(d) for d in touched]) & ~hit)
        fresh = versions.write(spark, table, kept)
        versions.change(spark, table, {p for p in _stored(spark, table) if p[0] in touched}, fresh)


def keep_latest(spark: SparkSession, table: str, k: int) -> None:
    """Keep the k latest extract dates that hold rows and remove the older ones, as one change."""
    stored = _stored(spark, table)
    kept = sorted({day for day, _ in stored})[-k:] if k else []
    old = {p for p in stored if p[0] not in kept}
    if old:
        versions.change(spark, table, old, set())


def create_from_frame(rows: DataFrame, table: str, location: str) -> None:
    """Create a new table holding ``rows``; raise, changing nothing, if the name exists."""
    rows.write.mode("errorifexists").option("path", location).saveAsTable(table)


def snapshot_diff(target: DataFrame, d1: str, d2: str) -> DataFrame:
    """Row values whose count differs between extract dates d1 and d2 ('added' at d2 or 'removed')."""
    value_cols = [c for c in TARGET_COLUMNS if c != "extract_date"]
    counts = (
        target.where(F.col("extract_date").isin(F.lit(d1).cast("date"), F.lit(d2).cast("date")))
        .groupBy(*value_cols)
        .agg(
            F.sum(F.when(F.col("extract_date") == F.lit(d2).cast("date"), 1).otherwise(-1)).alias("_delta")
        )
        .where(F.col("_delta") != 0)
    )
    return counts.select(
        F.when(F.col("_delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *value_cols,
        F.abs("_delta").cast("bigint").alias("n"),
    )


def snapshot_trend(target: DataFrame) -> DataFrame:
    """Rows, total FTE, persons, days and first/last day of each stored snapshot."""
    return target.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("fte").cast("decimal(18,2)").alias("total_fte"),
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("cal_date").alias("days"),
        F.min("cal_date").alias("first_day"),
        F.max("cal_date").alias("last_day"),
    )


def snapshot_alerts(target: DataFrame, run_date: str) -> DataFrame:
    """Schools whose part of a snapshot is much smaller or larger than it usually is.

    ``usual_rows`` is the median row count over all earlier extract dates, 0
    where the school has none; NULL without earlier dates.  ``alert`` is
    ``lost`` for half of that or less, ``multiplied`` for twice or more.
    Later extract dates make no difference.
    """
    school, day = ["source_db", "school_id"], F.lit(run_date).cast("date")
    sizes = target.where(F.col("extract_date") <= day).groupBy(*school, "extract_date").agg(F.count(F.lit(1)).alias("n"))
    dates = target.where(F.col("extract_date") < day).select(F.count_distinct("extract_date").cast("int")).scalar()
    is_run = F.col("extract_date") == day
    seen = sizes.groupBy(*school).agg(
        F.coalesce(F.sum(F.when(is_run, F.col("n"))), F.lit(0)).alias("rows"), F.collect_list(F.when(~is_run, F.col("n"))).alias("_seen")
    ).withColumn("_dates", dates)
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.col("_dates") - F.size("_seen"))
    counts = seen.withColumn("_counts", F.array_sort(F.concat(missing, "_seen")))
    low, high = (F.get("_counts", F.floor(middle / 2).cast("int")) for middle in (F.col("_dates") - 1, F.col("_dates")))
    usual = counts.withColumn("usual_rows", F.when(F.col("_dates") > 0, ((low + high) / 2).cast("double")))
    alert = F.when(F.col("rows") <= F.col("usual_rows") / 2, "lost").when(F.col("rows") >= F.col("usual_rows") * 2, "multiplied")
    return usual.select(*school, "rows", "usual_rows", F.when(F.col("usual_rows") > 0, alert).alias("alert"))


def verify_load(slots: DataFrame, stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily rows expected more often than stored ('missing') or stored more often ('extra').

    ``slots`` are the weekly slots from which the expected rows follow: the
    target's columns without ``cal_date``, with ``first_day``, ``last_day`` and
    ``copies``.  A stored row counts as a slot of one day.  So both sides are
    compared per period, and the rows per day are made last and never shuffled.
    """
    value = [c for c in TARGET_COLUMNS if c != "cal_date"]
    held = counted(stored.select(*TARGET_COLUMNS), *TARGET_COLUMNS, name="_stored")
    both = slots.select(*value, "first_day", "last_day", F.col(COPIES).cast("bigint").alias("_expected"), F.lit(0).cast("bigint").alias("_stored")).unionByName(
        held.select(*value, F.col("cal_date").alias("first_day"), F.col("cal_date").alias("last_day"), F.lit(0).cast("bigint").alias("_expected"), "_stored")
    )
    periods = cut_at_bounds(both, value, "first_day", "last_day").groupBy(*value, "first_day", "last_day").agg(
        F.sum("_expected").alias("_expected"), F.sum("_stored").alias("_stored")
    )
    dates = calendar.groupBy("cal_date", "day_name").agg(F.count(F.lit(1)).alias("_times"))
    planned = weekly_expand(periods.where("_stored = 0"), dates, "first_day", "last_day", calendar_cols=("cal_date", "_times"))
    # A day with stored rows is a period of its own, and may be one that the calendar doesn't have.
    labelled = dates.select(F.col("cal_date").alias("_date"), day_number_of_label("day_name").alias("_day"), "_times").where("_day IS NOT NULL")
    on_day = (F.col("first_day") == F.col("_date")) & (F.col("day_number") == F.col("_day"))
    kept = periods.where("_stored > 0").join(broadcast_if_small(labelled), on_day, "left").withColumn("cal_date", F.col("first_day"))
    columns = [*TARGET_COLUMNS, "_expected", "_stored", "_times"]
    delta = F.col("_expected") * F.coalesce("_times", F.lit(0)) - F.col("_stored")
    rows = planned.select(*columns).unionByName(kept.select(*columns)).withColumn("_delta", delta).where("_delta <> 0")
    return rows.select(
        F.when(F.col("_delta") > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        *TARGET_COLUMNS,
        F.abs("_delta").cast("bigint").alias("n"),
    )
