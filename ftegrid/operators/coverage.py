"""Counting calendar days covered by weekly slots without generating the days.

A slot with weekday ``day_number`` and interval [lo, hi] lands on the
calendar dates whose label names that weekday and that lie in the interval.
``label_day_counts`` tabulates, for every weekday and every date of the
calendar's span, how many such calendar dates lie on or before it; the
number of dates a slot covers in any range [a, b] is then the difference of
two lookups.  A report over whole intervals weights each slot by its
covered-day count; one grouped by month splits each slot at month boundaries
(about four times fewer pieces than days) and weights each piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.functions.schedule import DAY_LABELS, day_number_of_label
from ftegrid.operators.sizing import broadcast_if_small


def label_day_counts(calendar: DataFrame, labels: tuple[str, ...] = DAY_LABELS) -> DataFrame:
    """(day_number, at, n): calendar dates labelled ``day_number`` on or before ``at``.

    One row per weekday and per date from the day before the calendar's first
    date to its last: seven times the calendar's span, a bounded table.  The
    running count is a window per weekday, seven partitions of bounded size.
    """
    spark = calendar.sparkSession
    lo, hi = calendar.agg(F.min(F.unix_date("cal_date")), F.max(F.unix_date("cal_date"))).first()
    if lo is None:
        return spark.createDataFrame([], "day_number int, at date, n bigint")
    days = spark.range(lo - 1, hi + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("at"),
        F.explode(F.sequence(F.lit(1), F.lit(len(labels)))).alias("day_number"),
    )
    marks = calendar.select(
        F.col("cal_date").alias("at"), day_number_of_label("day_name", labels).alias("day_number")
    ).where(F.col("day_number").isNotNull()).groupBy("at", "day_number").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("day_number").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(marks, ["at", "day_number"], "left").select(
        "day_number", "at", F.sum(F.coalesce("_k", F.lit(0))).over(w).cast("bigint").alias("n")
    )


def matched_days(df: DataFrame, counts: DataFrame, day_col: str, a: str, b: str, name: str = "days") -> DataFrame:
    """Add ``name``: calendar dates labelled ``day_col`` in [a, b] (0 when b < a).

    Both ends must lie within [first calendar date - 1, last calendar date].
    """
    table = broadcast_if_small(counts, 1_000_000)
    upto_b = table.select(F.col("day_number").alias("_d1"), F.col("at").alias("_t1"), F.col("n").alias("_nb"))
    before_a = table.select(F.col("day_number").alias("_d2"), F.col("at").alias("_t2"), F.col("n").alias("_na"))
    joined = (
        df.join(upto_b, (F.col(day_col) == F.col("_d1")) & (F.col(b) == F.col("_t1")))
        .join(before_a, (F.col(day_col) == F.col("_d2")) & (F.date_sub(F.col(a), 1) == F.col("_t2")))
    )
    return joined.withColumn(name, F.greatest(F.col("_nb") - F.col("_na"), F.lit(0))).drop(
        "_d1", "_t1", "_nb", "_d2", "_t2", "_na"
    )


def split_by_month(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per calendar month touched by [lo, hi]: ``month`` and the piece [``_a``, ``_b``]."""
    months = df.withColumn(
        "month", F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")))
    )
    return months.withColumn("_a", F.greatest(F.col(lo), F.col("month"))).withColumn(
        "_b", F.least(F.col(hi), F.last_day("month"))
    )


def month_bitmaps(calendar: DataFrame, labels: tuple[str, ...] | None = DAY_LABELS) -> DataFrame:
    """(day_number, month, bits): the calendar dates of a month as an integer, bit 0 for its first day.

    A row holds the dates whose label names the weekday.  Without ``labels`` it
    holds all dates and there is no ``day_number``.  A date that the calendar
    repeats has its bit in one more row for each time.
    """
    keys = ["month", *(["day_number"] if labels else [])]
    dates = calendar.select(
        "cal_date", F.trunc("cal_date", "month").alias("month"), *([day_number_of_label("day_name", labels).alias("day_number")] if labels else [])
    ).dropna()
    times = dates.groupBy("cal_date", *keys).agg(F.count(F.lit(1)).alias("_n"))
    layers = times.withColumn("_layer", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")))
    return layers.groupBy(*keys, "_layer").agg(F.bit_or(F.expr("1L << (day(cal_date) - 1)")).alias("bits")).drop("_layer")


def day_bits(first: str | Column, last: str | Column) -> Column:
    """The days from ``first`` to ``last``, two dates of one month, as a bitmap."""
    one = F.lit(1).cast("bigint")
    upto = F.call_function("shiftleft", one, F.dayofmonth(last)) - 1
    return upto.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", one, F.dayofmonth(first) - 1) - 1))


def months_with_bits(df: DataFrame, bitmaps: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per month of [lo, hi] with ``bits``: the days that ``bitmaps`` has in the interval; none without any."""
    keys = [c for c in bitmaps.columns if c != "bits"]
    pieces = split_by_month(df, lo, hi).join(broadcast_if_small(bitmaps), keys)
    return pieces.withColumn("bits", F.col("bits").bitwiseAND(day_bits("_a", "_b"))).where("bits <> 0").drop("_a", "_b")
