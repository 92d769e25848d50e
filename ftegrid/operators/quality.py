"""Data-quality checks on the staging tables, the calendar and the band file.

Each check returns the offending rows or a per-key summary; an empty result
means the check passed.  Validators return every row with a ``reason``
column (NULL when the row passes), so one pass can feed both a clean table and
a quarantine table (``ftegrid.sinks.tables.write_split``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ftegrid.functions.schedule import DAY_LABELS, day_label, iso_weekday, minutes_to_hours
from ftegrid.operators.bands import clean_bands
from ftegrid.operators.sizing import fits_broadcast


def _first_failing(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition is true, else NULL."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_details(detail: DataFrame) -> DataFrame:
    """Every slot row with ``reason``: bad_day, missing_time, time_out_of_range, not_after_arrival or NULL."""
    d, i, o = F.col("day_number"), F.col("in_minute"), F.col("out_minute")
    reason = _first_failing(
        [
            (d.isNull() | ~d.between(1, 7), "bad_day"),
            (i.isNull() | o.isNull(), "missing_time"),
            (~i.between(0, 1440) | ~o.between(0, 1440), "time_out_of_range"),
            (o <= i, "not_after_arrival"),
        ]
    )
    return detail.withColumn("reason", reason)


def validate_schedules(schedule: DataFrame) -> DataFrame:
    """Every version row with ``reason``: missing_start, missing_end, reversed or NULL."""
    s, e = F.col("start_applies_to"), F.col("end_applies_to")
    reason = _first_failing([(s.isNull(), "missing_start"), (e.isNull(), "missing_end"), (e < s, "reversed")])
    return schedule.withColumn("reason", reason)


def orphan_details(schedule: DataFrame, detail: DataFrame) -> DataFrame:
    """Slots whose (schedule_key_id, source_db) names no staged version, with why."""
    versions = schedule.select("schedule_key_id", "source_db").distinct()
    orphans = detail.join(versions, ["schedule_key_id", "source_db"], "left_anti")
    known_keys = schedule.select("schedule_key_id").distinct().withColumn("_known", F.lit(True))
    return orphans.join(known_keys, "schedule_key_id", "left").select(
        "detail_id",
        "schedule_key_id",
        "source_db",
        "day_number",
        "loaded_at",
        F.when(F.col("_known"), F.lit("tenant_mismatch")).otherwise(F.lit("unknown_key")).alias("reason"),
    )


def children_without_type(schedule: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Children of the schedule with no type row carrying their id in their tenant."""
    per_child = schedule.groupBy("child_school_id", "source_db").agg(
        F.count(F.lit(1)).alias("schedules"), F.min("start_applies_to").alias("first_start")
    )
    types = type_codes.select(F.col("type_id").alias("child_school_id"), "source_db")
    return per_child.join(types, ["child_school_id", "source_db"], "left_anti")


def fan_out_report(
    schedule: DataFrame, type_codes: DataFrame, enrollment: DataFrame, child_school: DataFrame, schools: DataFrame
) -> DataFrame:
    """Children whose extract rows are multiplied (factor > 1) by repeated side rows."""
    children = schedule.select("child_school_id", "source_db").distinct()
    types = type_codes.groupBy(F.col("type_id").alias("child_school_id"), "source_db").agg(
        F.count(F.lit(1)).alias("type_rows")
    )
    enrolled = enrollment.groupBy("child_school_id", "source_db").agg(F.count(F.lit(1)).alias("enrollment_rows"))
    school_rows = schools.groupBy("school_id").agg(F.count(F.lit(1)).alias("_n"))
    per_child = (
        child_school.select("child_school_id", "school_id")
        .join(school_rows, "school_id")
        .groupBy("child_school_id")
        .agg(F.sum("_n").alias("school_rows"))
    )
    joined = (
        children.join(types, ["child_school_id", "source_db"], "left")
        .join(enrolled, ["child_school_id", "source_db"], "left")
        .join(per_child, "child_school_id", "left")
        .na.fill(0, ["type_rows", "enrollment_rows", "school_rows"])
    )
    factor = F.col("type_rows") * F.col("enrollment_rows") * F.col("school_rows")
    return joined.select(
        "child_school_id",
        "source_db",
        F.col("type_rows").cast("bigint").alias("type_rows"),
        F.col("enrollment_rows").cast("bigint").alias("enrollment_rows"),
        F.col("school_rows").cast("bigint").alias("school_rows"),
        factor.cast("bigint").alias("factor"),
    ).where(F.col("factor") > 1)


def tenant_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, source_db, rows) for every non-NULL tenant spelling, pre-aggregated per table."""
    parts = [
        df.where(F.col("source_db").isNotNull())
        .groupBy("source_db")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def tenant_spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Tenant names written in two or more exact spellings, per spelling with rows and tables."""
    counts = tenant_counts(tables)
    spellings = counts.groupBy(F.col("source_db").alias("spelling")).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.array_sort(F.collect_set("table_name")).alias("tables")
    ).withColumn("canonical", F.upper(F.trim(F.col("spelling"))))
    multi = spellings.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return spellings.join(multi, "canonical", "left_semi").select("canonical", "spelling", "rows", "tables")


def school_id_collisions(schools: DataFrame) -> DataFrame:
    """School numbers used by two or more tenants, with the tenants and the names."""
    per_id = schools.where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        F.array_sort(F.collect_set("source_db")).alias("source_dbs"),
        F.array_sort(F.collect_set("school_name")).alias("names"),
    )
    return per_id.select(
        "school_id", F.size("source_dbs").cast("bigint").alias("tenants"), "source_dbs", "names"
    ).where(F.col("tenants") >= 2)


def duplicate_summary(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct_rows, repeated_rows and max_copies of one table (NULL equals NULL)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_copies"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "max_copies",
    )


def staging_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows in every table."""
    return reduce(DataFrame.unionByName, [duplicate_summary(n.lower(), df) for n, df in tables.items()])


def late_rows_report(schedule: DataFrame) -> DataFrame:
    """Versions staged after their start date, with the days of delay."""
    loaded = F.to_date("loaded_at")
    return schedule.where(F.col("start_applies_to").isNotNull() & (F.col("start_applies_to") < loaded)).select(
        "schedule_key_id",
        "source_db",
        "start_applies_to",
        "loaded_at",
        F.datediff(loaded, F.col("start_applies_to")).cast("int").alias("days_late"),
    )


def unbanded_hours(detail: DataFrame, bands: DataFrame) -> DataFrame:
    """Slot lengths held by no band or by several, with how many slots have them."""
    per_value = detail.groupBy(minutes_to_hours("in_minute", "out_minute").alias("hours")).agg(
        F.count(F.lit(1)).alias("slots")
    )
    b = clean_bands(bands)
    hits = (
        per_value.join(F.broadcast(b) if fits_broadcast(b) else b,
                       F.col("hours").between(F.col("min_hours"), F.col("max_hours")), "left")
        .groupBy("hours", "slots")
        .agg(F.count("min_hours").alias("bands"))
    )
    return hits.select("hours", F.col("bands").cast("bigint").alias("bands"), "slots").where(F.col("bands") != 1)


def calendar_check(spark: SparkSession, calendar: DataFrame, labels: tuple[str, ...] = DAY_LABELS) -> DataFrame:
    """Missing days between the first and last date, wrong day numbers or labels, repeated dates."""
    bounds = calendar.agg(F.min(F.unix_date("cal_date")).alias("lo"), F.max(F.unix_date("cal_date")).alias("hi"))
    lo, hi = bounds.first()
    if lo is None:
        return spark.createDataFrame([], "cal_date date, issue string")
    every_day = spark.range(lo, hi + 1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("cal_date"))
    missing = every_day.join(calendar.select("cal_date"), "cal_date", "left_anti").withColumn(
        "issue", F.lit("missing")
    )
    wrong_number = calendar.where(~F.col("day_of_week").eqNullSafe(iso_weekday("cal_date"))).select(
        "cal_date", F.lit("day_of_week").alias("issue")
    )
    wrong_label = calendar.where(~F.col("day_name").eqNullSafe(day_label(iso_weekday("cal_date"), labels))).select(
        "cal_date", F.lit("day_name").alias("issue")
    )
    repeated = (
        calendar.groupBy("cal_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("cal_date", F.lit("repeated").alias("issue"))
    )
    return missing.unionByName(wrong_number).unionByName(wrong_label).unionByName(repeated).distinct()


def band_coverage(bands: DataFrame) -> DataFrame:
    """Gaps, shared bounds and overlaps between consecutive bands, and reversed bands.

    Each band is paired with the next one by one sort of the whole band table,
    which is a handful of rows; a very large one is sorted on disk.
    """
    b = clean_bands(bands)
    band = F.struct("min_hours", "max_hours", "fte")
    following = F.lead(band).over(Window.orderBy("min_hours", "max_hours", "fte"))
    pairs = b.select(band.alias("x"), following.alias("y")).where("y is not null")
    consecutive = pairs.select(
        F.when(F.col("y.min_hours") > F.col("x.max_hours"), "gap")
        .when(F.col("y.min_hours") == F.col("x.max_hours"), "shared_bound")
        .otherwise("overlap")
        .alias("kind"),
        F.col("x.max_hours").alias("from_hours"),
        F.col("y.min_hours").alias("to_hours"),
        F.col("x.fte").alias("fte_a"),
        F.col("y.fte").alias("fte_b"),
    )
    reversed_ = b.where(F.col("min_hours") > F.col("max_hours")).select(
        F.lit("reversed").alias("kind"),
        F.col("min_hours").alias("from_hours"),
        F.col("max_hours").alias("to_hours"),
        F.col("fte").alias("fte_a"),
        F.col("fte").alias("fte_b"),
    )
    return consecutive.unionByName(reversed_)


def _sketchable(df: DataFrame, c: str) -> Column:
    """The column in a type the HLL sketch accepts (int, bigint, string, binary)."""
    kind = df.schema[c].dataType.typeName()
    return F.col(c) if kind in ("integer", "long", "string", "binary") else F.col(c).cast("string")


def column_profile(tables: dict[str, DataFrame], approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Per (table, column): rows, NULLs and distinct non-NULL values (exact or estimated).

    One aggregation per table; with ``approximate`` the distinct count comes
    from mergeable HLL sketches (about 0.8% standard error at lgK 14, exact
    coupon lists for small counts).
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
            if approximate:
                est = F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k))
                aggs.append(F.coalesce(F.round(est), F.lit(0)).cast("double").alias(f"_d{i}"))
            else:
                aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        stats = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(c.lower()).alias("column_name"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                F.col(f"_d{i}").alias("distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(
            stats.select(F.lit(name.lower()).alias("table_name"), F.col("_rows").alias("rows"),
                         F.explode(F.array(*rows)).alias("c"))
            .select("table_name", "c.column_name", "rows", "c.nulls", "c.distinct")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumnRenamed("distinct", "distinct_est" if approximate else "distinct_values")


def is_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, is_empty) for every table; each reads at most one row."""
    parts = [
        df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty")).select(
            F.lit(name.lower()).alias("table_name"), "is_empty"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def tenant_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per tenant spelling in each staging table and the tenant's share of slot rows.

    ``tables`` maps output column names (schools, schedules, slots, types,
    enrollments) to DataFrames with a ``source_db`` column; ``slots`` is the
    slot table.
    """
    names = list(tables)
    counts = tenant_counts(tables)
    wide = counts.groupBy("source_db").pivot("table_name", names).agg(F.sum("rows")).na.fill(0, names)
    total_slots = counts.where(F.col("table_name") == "slots").agg(F.sum("rows")).scalar()
    return wide.select(
        "source_db",
        *[F.col(n).cast("bigint").alias(n) for n in names],
        F.try_divide(F.col("slots").cast("double"), total_slots.cast("double")).alias("detail_share"),
    )


def weekday_mix(detail: DataFrame) -> DataFrame:
    """Slots per tenant and weekday (1..7) and their share of the tenant's slots."""
    per_day = detail.where(F.col("day_number").between(1, 7)).groupBy("source_db", "day_number").agg(
        F.count(F.lit(1)).alias("slots")
    )
    per_tenant = per_day.groupBy("source_db").agg(F.sum("slots").alias("_total"))
    return per_day.join(per_tenant, "source_db").select(
        "source_db", "day_number", "slots", (F.col("slots") / F.col("_total")).cast("double").alias("share")
    )


def person_school_moves(child_school: DataFrame) -> DataFrame:
    """Persons with two or more child-at-school ids, their schools and first/last creation."""
    per_person = child_school.groupBy("person_id").agg(
        F.count_distinct("child_school_id").alias("child_ids"),
        F.array_sort(F.collect_set("school_id")).alias("school_ids"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return per_person.where(F.col("child_ids") >= 2)
