"""FTE reports over the daily rows: per school and day, tenant and month, child and month.

Reports read the daily rows *before* repeats are expanded and weight sums and
counts by ``copies``; distinct counts ignore repeats anyway.  Every
aggregation is partial (map-side) first, so a hot school or tenant is reduced
on each executor before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.functions.schedule import as_target_fte
from ftegrid.operators.bands import band_join
from ftegrid.operators.coverage import label_day_counts, matched_days, month_bitmaps, months_with_bits, split_by_month
from ftegrid.operators.expand import parallelism, partitions_for, weekly_expand
from ftegrid.plans.daily_fte import DEFAULT_RUN_TS, slots_of
from ftegrid.operators.sizing import COPIES
from ftegrid.sources.tables import Tables

TOTAL = "decimal(18,2)"


def weighted_fte_sum(fte: str = "fte", copies: str = COPIES) -> F.Column:
    """Exact sum of ``fte`` (a ``decimal(3,2)``) weighted by ``copies``, as ``decimal(18,2)``.

    Summed as whole hundredths in a 64-bit integer: exact, and it keeps the
    aggregation buffer a primitive instead of a wide decimal.
    """
    cents = F.sum((F.col(fte) * 100).cast("bigint") * F.col(copies))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(TOTAL)


def _clipped_valid(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Slots that can match a calendar date, with their interval cut to the calendar's span."""
    lo = F.greatest("start_applies_to", calendar.select(F.min("cal_date")).scalar())
    hi = F.least("end_applies_to", calendar.select(F.max("cal_date")).scalar())
    return (
        slots.where(
            F.col("start_applies_to").isNotNull()
            & F.col("end_applies_to").isNotNull()
            & F.col("day_number").between(1, 7)
        )
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
    )


def school_day_totals(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Total FTE, rows and distinct persons per (tenant, school, day), without expanding slots.

    Equal to grouping the daily rows, but the work follows the number of
    slots and of output rows rather than the number of daily rows:

    1. every banded slot adds its FTE and rows on its first day and takes them
       back the day after its last; these events are summed per (tenant, school,
       weekday, person, day);
    2. a running count per person tells when the person comes (from no row to
       some) and goes; then the events of all persons are summed;
    3. a running sum over the event days gives levels that hold between
       consecutive events; each segment with rows is expanded onto the
       calendar dates of its weekday label.

    Skew: the slots are dealt by person, the sums per school start before their
    shuffle, and neither running count sees more than one row per calendar day
    and key, however many slots a person or school has.  Sums are exact (whole hundredths in integers).
    """
    banded = band_join(slots_of(t, run_ts), t.fte_bands)
    key = ["source_db", "school_id", "day_number"]
    person = [*key, "person_id"]
    valid = _clipped_valid(banded, t.day_calendar).select(*person, "_lo", "_hi", F.col(COPIES).alias("_rows"), _cents().alias("_cents"))
    bounds = F.array(
        F.struct(F.col("_lo").alias("at"), F.col("_cents").alias("d_cents"), F.col("_rows").alias("d_rows")),
        F.struct(F.date_add("_hi", 1).alias("at"), (-F.col("_cents")).alias("d_cents"), (-F.col("_rows")).alias("d_rows")),
    )
    # Dealt by person into partitions of a bounded number of slots, so that a task's memory doesn't grow with the tables.
    dealt = valid.repartition(partitions_for(t.schedule_detail), *person)
    moves = (
        dealt.select(*person, F.explode(bounds).alias("e")).groupBy(*person, "e.at")
        .agg(F.sum("e.d_cents").alias("d_cents"), F.sum("e.d_rows").alias("d_rows"))
    )
    held = F.sum("d_rows").over(Window.partitionBy(*person).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    comes_or_goes = (F.col("_held") > 0).cast("int") - (F.col("_held") > F.col("d_rows")).cast("int")
    events = (
        moves.withColumn("_held", held)
        .withColumn("d_persons", F.when(F.col("person_id").isNotNull(), comes_or_goes).otherwise(0))
        .groupBy(*key, "at")
        .agg(F.sum("d_cents").alias("d_cents"), F.sum("d_rows").alias("d_rows"), F.sum("d_persons").alias("d_persons"))
    )
    w = Window.partitionBy(*key).orderBy("at")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    segments = events.select(
        *key,
        F.col("at").alias("seg_start"),
        F.date_sub(F.lead("at").over(w), 1).alias("seg_end"),
        F.sum("d_cents").over(running).alias("cents"),
        F.sum("d_rows").over(running).alias("rows"),
        F.sum("d_persons").over(running).alias("persons"),
    ).where(F.col("rows") > 0)
    # Segments are few; dealt round-robin into an explicit number of partitions
    # (which adaptive execution keeps), so the expansion runs on every core.
    days = weekly_expand(
        segments, t.day_calendar, start="seg_start", end="seg_end", calendar_cols=("cal_date",),
        spread=parallelism(segments),
    )
    return days.select(
        "source_db",
        "school_id",
        "cal_date",
        (F.col("cents").cast("decimal(20,0)") / F.lit(100)).cast(TOTAL).alias("total_fte"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("persons").cast("bigint").alias("persons"),
    )


def fte_by_school_day(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Total FTE, row count and distinct persons per (tenant, school, day)."""
    return school_day_totals(t, run_ts)


def school_capacity_report(t: Tables, capacity: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Total FTE per school and day against the places last reported for that day.

    A last report without a value leaves the places unknown; an older one never
    stands in.  Days without known places have NULL in all three columns.
    """
    key = ["source_db", "school_id", "cal_date"]
    last = capacity.groupBy(*key).agg(F.max(F.struct("loaded_at", "places"))["places"].cast("int").alias("places"))
    # The file of a plan for years packs so well that its size would pass for one to broadcast.
    return fte_by_school_day(t, run_ts).join(last.hint("merge"), key, "left").select(
        *key, "total_fte", "places", (F.col("places") - F.col("total_fte")).cast(TOTAL).alias("free_places"),
        (F.col("total_fte") > F.col("places")).alias("overbooked"),
    )


def _covered(t: Tables, run_ts: str | dt.datetime, banded: bool = True) -> DataFrame:
    """Slots (banded or not) that can land on the calendar, with clipped bounds ``_lo``/``_hi``."""
    slots = slots_of(t, run_ts)
    if banded:
        slots = band_join(slots, t.fte_bands)
    return _clipped_valid(slots, t.day_calendar)


def _slot_months(valid: DataFrame, counts: DataFrame) -> DataFrame:
    """Slot pieces per month with ``_n`` covered calendar days (pieces covering none are dropped)."""
    return matched_days(split_by_month(valid, "_lo", "_hi"), counts, "day_number", "_a", "_b", "_n").where(
        F.col("_n") > 0
    )


def _cents(fte: str = "fte") -> F.Column:
    return (as_target_fte(fte) * 100).cast("bigint") * F.col(COPIES)


def _from_cents(c: str) -> F.Column:
    return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast(TOTAL)


def _slot_month_bits(t: Tables, run_ts: str | dt.datetime) -> DataFrame:
    """Banded slots once per month, with their days of the month as a bitmap ``bits`` and the sum ``_c`` of their FTE in cents."""
    slots = _covered(t, run_ts).select("source_db", "school_id", "person_id", "day_number", "fte", COPIES, "_lo", "_hi")
    # A few small partitions of slots would make all their months in a few tasks.
    spread = slots.repartition(parallelism(slots))
    pieces = months_with_bits(spread, month_bitmaps(t.day_calendar), "_lo", "_hi")
    return pieces.withColumn("_c", _cents() * F.bit_count("bits"))


def _bitmap_days(bits: str = "bits") -> F.Column:
    return F.bit_count(F.bit_or(bits)).cast("bigint")


def fte_by_tenant_month(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Monthly FTE per tenant with distinct days, persons and the average per day.

    Persons are merged first, so the distinct count reads one row per person
    and month.
    """
    persons = _slot_month_bits(t, run_ts).groupBy("source_db", "month", "person_id").agg(F.sum("_c").alias("_c"), F.bit_or("bits").alias("bits"))
    agg = persons.groupBy("source_db", "month").agg(
        F.sum("_c").alias("_c"), _bitmap_days().alias("days"), F.count("person_id").alias("persons")
    )
    total = _from_cents("_c")
    return agg.select("source_db", "month", total.alias("total_fte"), "days", "persons", (total.cast("double") / F.col("days")).alias("avg_daily_fte"))


def monthly_fte_per_child(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """FTE, attended days and rows per child (person), school and month, without a row per day."""
    return _slot_month_bits(t, run_ts).groupBy("person_id", "school_id", "month").agg(
        F.sum("_c").alias("_c"), _bitmap_days().alias("days"), F.sum(F.bit_count("bits") * F.col(COPIES)).cast("bigint").alias("rows")
    ).select("person_id", "school_id", "month", _from_cents("_c").alias("total_fte"), "days", "rows")


def weekly_hours_per_child(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Scheduled hours, slots and days per person and Monday-started week, before banding.

    Slots are merged and dealt by person before the expansion, so the weeks are
    summed where they are made: no row per week is shuffled, and a task holds
    the weeks of a bounded number of slots.
    """
    slots = _clipped_valid(slots_of(t, run_ts), t.day_calendar).groupBy("person_id", "day_number", "_lo", "_hi").agg(
        F.sum(F.col("hours") * F.col(COPIES)).alias("hours"), F.sum(COPIES).alias(COPIES)
    )
    dealt = slots.repartition(partitions_for(t.schedule_detail), "person_id")
    dated = weekly_expand(dealt, t.day_calendar, "_lo", "_hi", calendar_cols=("cal_date",))
    weeks = dated.withColumn("week_start", F.date_sub(F.col("cal_date"), F.weekday("cal_date")))
    return weeks.groupBy("person_id", "week_start").agg(
        F.sum("hours").cast("double").alias("hours"),
        F.sum(COPIES).cast("bigint").alias("slots"),
        F.bit_count(F.bit_or(F.expr("1 << weekday(cal_date)"))).cast("bigint").alias("days"),
    )


def top_schools_by_fte(t: Tables, k: int = 5, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The k schools with the largest total FTE in each tenant, ranked 1..k.

    A school's total is the sum over its slots of FTE x copies x the number
    of calendar days the slot covers, so no per-day rows are made.
    """
    valid = _covered(t, run_ts).where(F.col("school_id").isNotNull()).withColumn("_c", _cents())
    counts = label_day_counts(t.day_calendar)
    covered = matched_days(valid, counts, "day_number", "_lo", "_hi", "_n").where(F.col("_n") > 0)
    totals = covered.groupBy("source_db", "school_id").agg(F.sum(F.col("_c") * F.col("_n")).alias("_cents")).select(
        "source_db", "school_id", _from_cents("_cents").alias("total_fte")
    )
    return top_k_per_group(totals, "source_db", [F.col("total_fte").desc(), F.col("school_id").asc()], k)


# Salt buckets of the first top-k pass: a tenant's schools are ranked in this many tasks.
TOP_K_SALTS = 64


def top_k_per_group(df: DataFrame, group: str, order: list[F.Column], k: int, salt_col: str = "school_id") -> DataFrame:
    """The first k rows of each group by ``order``, with ``rank`` 1..k.

    Two passes, so a group with very many rows is never ranked in one task:
    first the top k within (group, salt bucket), then the top k of those at
    most ``TOP_K_SALTS * k`` candidates per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(F.col(salt_col)), F.lit(TOP_K_SALTS)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", *[c for c in df.columns if c != group])


def fte_rolling_7d(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seven-day rolling FTE per school: the day and the six before it, missing days as 0."""
    daily = fte_by_school_day(t, run_ts).withColumn("_d", F.unix_date("cal_date"))
    w = Window.partitionBy("source_db", "school_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "source_db",
        "school_id",
        "cal_date",
        F.sum("total_fte").over(w).cast(TOTAL).alias("rolling_fte"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"),
    )


def school_peak_day(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per school, the day with the highest total FTE (earliest on ties) and the mean daily FTE."""
    daily = fte_by_school_day(t, run_ts).where(F.col("school_id").isNotNull())
    # max over (total, -date) picks the greatest total and, on ties, the earliest date.
    best = F.max(F.struct(F.col("total_fte"), (-F.unix_date("cal_date")).alias("neg_day"), F.col("cal_date")))
    return daily.groupBy("source_db", "school_id").agg(
        best["cal_date"].alias("peak_date"),
        best["total_fte"].alias("peak_fte"),
        F.avg(F.col("total_fte").cast("double")).alias("mean_fte"),
    )


def approx_children_per_school_month(
    t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct children per (tenant, school, month) from mergeable HLL sketches.

    A child counts in a month when one of its slot-month pieces covers at
    least one calendar day, so the sketches read slot pieces, not days.
    With ``lg_config_k = 14`` the relative standard error is about 0.8%, so
    5% is more than six standard errors; small groups are held as exact
    coupon lists inside the sketch, so counts under a few hundred come out
    exact.
    """
    valid = _covered(t, run_ts)
    pieces = _slot_months(valid, label_day_counts(t.day_calendar))
    return pieces.groupBy("source_db", "school_id", "month").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k))).cast("double").alias("persons_est")
    )


def fte_by_type_month(t: Tables, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Monthly FTE, rows and distinct persons per tenant and type label (regular, occasional, ...).

    Every daily row comes from one type row of its child (type_id = child id
    in the tenant), so splitting by that row's label partitions the rows:
    the totals over all labels equal the tenant's monthly totals.
    """
    labels = t.type_codes.groupBy(F.col("type_id").alias("child_school_id"), "source_db", "type_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    typed = slots_of(t, run_ts, extra_schedule_cols=("child_school_id",)).withColumnRenamed(
        "schedule_child_school_id", "child_school_id"
    )
    # A child with k type rows contributes its slots once per row; ``copies``
    # already holds the product over all rows, so each label takes its share.
    from_types = typed.join(
        t.type_codes.groupBy(F.col("type_id").alias("child_school_id"), "source_db").agg(F.count(F.lit(1)).alias("_all")),
        ["child_school_id", "source_db"],
    ).join(labels, ["child_school_id", "source_db"])
    shared = from_types.withColumn(COPIES, F.expr(f"{COPIES} div _all * _n"))
    slots = _clipped_valid(band_join(shared, t.fte_bands), t.day_calendar)
    pieces = months_with_bits(slots, month_bitmaps(t.day_calendar), "_lo", "_hi").withColumn("_days", F.bit_count("bits"))
    label = ["source_db", "type_name", "month"]
    persons = pieces.groupBy(*label, "person_id").agg(
        F.sum(_cents() * F.col("_days")).alias("_c"), F.sum(F.col(COPIES) * F.col("_days")).alias("rows")
    )
    totals = persons.groupBy(*label).agg(F.sum("_c").alias("_c"), F.sum("rows").cast("bigint").alias("rows"), F.count("person_id").alias("persons"))
    return totals.select(*label, _from_cents("_c").alias("total_fte"), "rows", "persons")
