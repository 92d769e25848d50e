"""Versions of staged rows: latest version per key, change feed, version chains.

Staging receives re-sent corrections and repeated loads.  The latest version
of a key is chosen with a grouped ``max`` over a struct whose leading fields
are the ordering keys.  That is a partial (map-side) aggregation, so a key
holding a large share of the rows is reduced on every executor before the
shuffle instead of being sorted in a single task as a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.operators.ordered import PART, carry_over, range_ordered, with_carry

SCHEDULE_COLUMNS = (
    "schedule_key_id",
    "source_db",
    "schedule_id",
    "child_school_id",
    "start_applies_to",
    "end_applies_to",
    "loaded_at",
)
DETAIL_COLUMNS = ("detail_id", "schedule_key_id", "source_db", "day_number", "in_minute", "out_minute", "loaded_at")


def schedule_order() -> list[Column]:
    """Ascending order of schedule versions of one key: later is greater.

    loaded_at, then end_applies_to (NULL greatest), then start_applies_to
    (NULL least), then schedule_id, then child_school_id.
    """
    return [
        F.col("loaded_at"),
        F.col("end_applies_to").isNull(),
        F.col("end_applies_to"),
        F.col("start_applies_to").isNotNull(),
        F.col("start_applies_to"),
        F.col("schedule_id"),
        F.col("child_school_id"),
    ]


def detail_order() -> list[Column]:
    """Ascending order of slot versions of one detail_id: later is greater.

    loaded_at, then out_minute (NULL least), in_minute (NULL least),
    day_number, schedule_key_id, source_db.
    """
    return [
        F.col("loaded_at"),
        F.col("out_minute").isNotNull(),
        F.col("out_minute"),
        F.col("in_minute").isNotNull(),
        F.col("in_minute"),
        F.col("day_number"),
        F.col("schedule_key_id"),
        F.col("source_db"),
    ]


def latest_by(df: DataFrame, keys: list[str], order: list[Column], columns: tuple[str, ...]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (ties must be identical rows)."""
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col("_best")[c].alias(c) for c in columns])


def known_versions(df: DataFrame, keys: list[str], order: list[Column], columns: tuple[str, ...]) -> DataFrame:
    """Every version of each key that was the latest known for a while, with that time span.

    A version is the latest known from ``loaded_at`` until ``known_until``, the
    load time of the version that replaced it; NULL if none did.  So one pass
    over the staged rows answers what was known at any moment (``known_at``).
    """
    at_load = latest_by(df, [*keys, "loaded_at"], order, columns)
    by_load = Window.partitionBy(*keys).orderBy("loaded_at")
    return at_load.withColumn("known_until", F.lead("loaded_at").over(by_load))


def known_at(moment: Column) -> Column:
    """Whether a row of ``known_versions`` was the latest known from rows loaded before ``moment``."""
    return (F.col("loaded_at") < moment) & (F.col("known_until").isNull() | (F.col("known_until") >= moment))


def schedule_current(schedule: DataFrame) -> DataFrame:
    """Latest staged version of each (schedule_key_id, source_db)."""
    return latest_by(schedule, ["schedule_key_id", "source_db"], schedule_order(), SCHEDULE_COLUMNS)


def detail_current(detail: DataFrame) -> DataFrame:
    """Latest staged version of each weekday slot (detail_id)."""
    return latest_by(detail, ["detail_id"], detail_order(), DETAIL_COLUMNS)


def schedule_change_feed(schedule: DataFrame) -> DataFrame:
    """First arrival of each key ('insert') and every later arrival that changes it ('update').

    Arrivals of one key are ordered by ``schedule_order``; an arrival equal to
    the one before it in schedule_id, child_school_id and both dates (NULL
    equal to NULL) gives nothing, so exact repeats vanish.  The previous
    arrival is found with a range-partitioned ordered scan, so a key with a
    very large number of arrivals is spread over several tasks.
    """
    keys = ["schedule_key_id", "source_db"]
    tracked = ("schedule_id", "child_school_id", "start_applies_to", "end_applies_to")
    order = schedule_order()
    stamp = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in tracked])
    ranged = range_ordered(schedule.select(*SCHEDULE_COLUMNS).withColumn("_ord", stamp), keys, order)
    w = Window.partitionBy(*keys, PART).orderBy(*order)
    local = ranged.withColumn("_prev", F.lag("_ord").over(w))
    carry = carry_over(ranged, keys, {"_prev_c": (F.max("_ord"), "max")})
    rows = with_carry(local, carry, keys)
    prev = F.coalesce(F.col("_prev"), F.col("_prev_c"))
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(prev[c])
    feed = rows.select(*SCHEDULE_COLUMNS, prev.isNull().alias("_first"), changed.alias("_changed"),
                       prev["end_applies_to"].alias("_prev_end"))
    return feed.where(F.col("_first") | F.col("_changed")).select(
        F.when(F.col("_first"), F.lit("insert")).otherwise(F.lit("update")).alias("op"),
        *SCHEDULE_COLUMNS,
        F.col("_prev_end").alias("prev_end_applies_to"),
    )


def schedule_version_chain(schedule: DataFrame) -> DataFrame:
    """Number the current versions of each (schedule_id, tenant) by start and link each to the previous.

    gap_days = start - previous end - 1 (negative when they overlap, NULL if
    either date is NULL).  Positions and previous versions come from a
    range-partitioned ordered scan (see ``ftegrid.operators.ordered``).
    """
    keys = ["schedule_id", "source_db"]
    current = schedule_current(schedule)
    order = [F.col("start_applies_to").asc_nulls_first(), F.col("schedule_key_id").asc()]
    stamp = F.struct(
        F.col("start_applies_to").isNotNull().alias("_s0"),
        F.col("start_applies_to").alias("_s1"),
        F.col("schedule_key_id"),
        F.col("end_applies_to"),
    )
    ranged = range_ordered(current.withColumn("_ord", stamp), keys, order)
    w = Window.partitionBy(*keys, PART).orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag("_ord").over(w))
    carry = carry_over(
        ranged, keys, {"_prev_c": (F.max("_ord"), "max"), "_count_c": (F.count(F.lit(1)), "sum")}
    )
    rows = with_carry(local, carry, keys)
    prev = F.coalesce(F.col("_prev"), F.col("_prev_c"))
    return rows.select(
        "schedule_id",
        "source_db",
        "schedule_key_id",
        (F.col("_rn") + F.coalesce(F.col("_count_c"), F.lit(0))).cast("int").alias("version"),
        prev["schedule_key_id"].alias("prev_key"),
        (F.datediff(F.col("start_applies_to"), prev["end_applies_to"]) - 1).cast("int").alias("gap_days"),
    )
