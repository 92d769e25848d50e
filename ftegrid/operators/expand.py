"""Point-in-interval joins of intervals with the day calendar.

Spark has no range join: a plain ``BETWEEN`` join becomes a nested loop.
Both operators here add an equality key so the calendar join is a hash join:

* ``date_range_join`` generates the dates of each interval, clipped to the
  calendar's span, and joins them to the calendar on the date.
* ``weekly_expand`` generates the *weeks* of each interval and joins on
  (week, weekday label) with the interval test as a residual.  The calendar
  side is keyed by the day number its *label* names, not by the date's true
  weekday, so the result is exact for any calendar: gaps, repeated labels or
  labels that disagree with the date.

Bounds are inclusive; a NULL bound or a reversed interval gives no row, and
only calendar dates appear (an end in 2099 stops at the calendar's last day).
The calendar is broadcast when its row count is checked small; otherwise the
join shuffles on the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.functions.schedule import DAY_LABELS, day_number_of_label, week_index
from ftegrid.operators.sizing import broadcast_if_small


def parallelism(df: DataFrame) -> int:
    """The session's shuffle partition count: a partition count for spreading work."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame, each: int = 100_000) -> int:
    """A partition count that grows with ``rows``, so that what one task makes of its share stays bounded."""
    return max(parallelism(rows), -(-rows.count() // each))


def clipped_bounds(calendar: DataFrame, start: str, end: str) -> tuple[Column, Column]:
    """Interval bounds cut to the calendar's first and last date (scalar subqueries)."""
    cal_lo = calendar.select(F.min("cal_date")).scalar()
    cal_hi = calendar.select(F.max("cal_date")).scalar()
    lo = F.greatest(F.col(start), cal_lo)
    hi = F.least(F.col(end), cal_hi)
    return lo, hi


def date_range_join(
    intervals: DataFrame,
    calendar: DataFrame,
    start: str = "start_applies_to",
    end: str = "end_applies_to",
    calendar_cols: tuple[str, ...] = ("cal_date",),
    spread: int | None = None,
) -> DataFrame:
    """One row per interval row and calendar date inside it (both ends inclusive).

    ``spread``: deal the intervals round-robin into that many partitions
    before generating dates.  Use it when the intervals come from few
    partitions (a small aggregate or file): each interval becomes hundreds of
    rows, which should not all be made by one or two tasks.
    """
    lo, hi = clipped_bounds(calendar, start, end)
    if spread:
        intervals = intervals.repartition(spread)
    valid = intervals.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)) & (lo <= hi)
    )
    days = valid.withColumn("_day", F.explode(F.sequence(lo, hi)))
    cal = broadcast_if_small(calendar.select(*calendar_cols))
    return days.join(cal, F.col("_day") == cal["cal_date"]).drop("_day")


def weekly_expand(
    slots: DataFrame,
    calendar: DataFrame,
    start: str = "start_applies_to",
    end: str = "end_applies_to",
    day_col: str = "day_number",
    labels: tuple[str, ...] = DAY_LABELS,
    calendar_cols: tuple[str, ...] = ("cal_date", "day_of_week", "day_name"),
    spread: int | None = None,
) -> DataFrame:
    """One row per slot and calendar date in its interval whose label is the slot's weekday.

    ``day_col`` 1..7 names the labels in ``labels`` (1 = Monday); other day
    numbers match nothing.  The slot's columns are kept and ``calendar_cols``
    are added.  ``spread`` as in ``date_range_join``.
    """
    lo, hi = clipped_bounds(calendar, start, end)
    if spread:
        slots = slots.repartition(spread)
    valid = slots.where(
        F.col(start).isNotNull()
        & F.col(end).isNotNull()
        & (F.col(start) <= F.col(end))
        & F.col(day_col).between(1, len(labels))
        & (lo <= hi)
    )
    weeks = valid.withColumn("_week", F.explode(F.sequence(week_index(lo), week_index(hi))))
    cal = broadcast_if_small(
        calendar.select(
            *dict.fromkeys(("cal_date", *calendar_cols)),
            week_index("cal_date").alias("_cal_week"),
            day_number_of_label("day_name", labels).alias("_cal_day"),
        ).where(F.col("_cal_day").isNotNull())
    )
    cond = (
        (F.col("_week") == F.col("_cal_week"))
        & (F.col(day_col) == F.col("_cal_day"))
        & F.col("cal_date").between(F.col(start), F.col(end))
    )
    return weeks.join(cal, cond).drop("_week", "_cal_week", "_cal_day")
