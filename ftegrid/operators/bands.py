"""Hours-to-FTE bands: a value looked up by the closed range that holds a measure.

A band holds hours h with ``min_hours <= h <= max_hours``; a band with a NULL
bound holds nothing.  Two operators:

* ``band_join`` keeps one row per (row, band) containing its hours, so a
  value on a shared bound gives two rows and a value in no band drops out.
* ``band_lookup`` gives every row exactly one value, that of the first band
  by (min_hours, max_hours, fte), or NULL.

A band file is small.  When its row count is checked small, the bands are
gathered once into a sorted array (a scalar subquery evaluated once per
query) and every row filters that array in generated code: no join, no
shuffle.  Above the limit, ``band_join`` becomes an equi-join on buckets
of the bands' sizes with the range as a residual, and ``band_lookup`` resolves each
distinct measure value once and joins the answers back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.operators.sizing import fits_broadcast

# Above this many bands the array plan gives way to the bucketed join.
BAND_ARRAY_LIMIT = 1_000


def clean_bands(bands: DataFrame, lo: str = "min_hours", hi: str = "max_hours", value: str = "fte") -> DataFrame:
    """Bands that can hold a value: both bounds non-NULL."""
    return bands.select(
        F.col(lo).cast("double").alias("min_hours"),
        F.col(hi).cast("double").alias("max_hours"),
        F.col(value).cast("double").alias("fte"),
    ).where(F.col("min_hours").isNotNull() & F.col("max_hours").isNotNull())


def _band_array(bands: DataFrame) -> Column:
    return bands.select(F.array_sort(F.collect_list(F.struct("min_hours", "max_hours", "fte")))).scalar()


def _matching(arr: Column, measure: Column) -> Column:
    return F.filter(arr, lambda b: (measure >= b["min_hours"]) & (measure <= b["max_hours"]))


def _bucketed(rows: DataFrame, bands: DataFrame, measure: str, how: str) -> DataFrame:
    """Equi-join on buckets plus the range test, for large band tables.

    A band's level is the smallest power of two that is at least its width, so
    it touches two buckets of that size at most.  Every row looks into one
    bucket per level in use.  ``rows`` may be a stream.
    """
    level = F.ceil(F.log2(F.greatest(F.col("max_hours") - F.col("min_hours"), F.lit(2.0**-10)))).cast("int")
    levelled = bands.where("min_hours <= max_hours").withColumn("_level", level)
    used = sorted(r[0] for r in levelled.select("_level").distinct().collect())
    size = F.pow(F.lit(2.0), F.col("_level"))
    buckets = F.array_distinct(F.array(F.floor(F.col("min_hours") / size), F.floor(F.col("max_hours") / size)))
    exploded = levelled.withColumn("_bucket", F.explode(buckets))
    keyed = rows.withColumn("_level", F.explode(F.array(*[F.lit(n) for n in used]).cast("array<int>")))
    keyed = keyed.withColumn("_bucket", F.floor(F.col(measure) / size))
    return keyed.join(exploded, ["_level", "_bucket"], how).where(
        F.col(measure).between(F.col("min_hours"), F.col("max_hours"))
    ).drop("_level", "_bucket")


def band_join(rows: DataFrame, bands: DataFrame, measure: str = "hours", value_name: str = "fte") -> DataFrame:
    """Rows joined to every band that contains ``measure``; unmatched rows drop out."""
    b = clean_bands(bands)
    if fits_broadcast(b, BAND_ARRAY_LIMIT):
        with_bands = rows.withColumn("_bands", _band_array(b))
        hit = F.explode(_matching(F.col("_bands"), F.col(measure)))
        return (
            with_bands.withColumn("_band", hit)
            .withColumn(value_name, F.col("_band")["fte"])
            .drop("_band", "_bands")
        )
    joined = _bucketed(rows, b, measure, "inner")
    return joined.drop("min_hours", "max_hours").withColumnRenamed("fte", value_name)


def band_lookup(rows: DataFrame, bands: DataFrame, measure: str = "hours", value_name: str = "fte") -> DataFrame:
    """Rows with the value of the first band containing ``measure`` (NULL if none); count unchanged."""
    b = clean_bands(bands)
    if fits_broadcast(b, BAND_ARRAY_LIMIT):
        with_bands = rows.withColumn("_bands", _band_array(b))
        first = F.get(_matching(F.col("_bands"), F.col(measure)), 0)["fte"]
        return with_bands.withColumn(value_name, first).drop("_bands")
    values = rows.select(F.col(measure).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    answers = (
        _bucketed(values, b, "_m", "inner")
        .groupBy("_m")
        .agg(F.min(F.struct("min_hours", "max_hours", "fte"))["fte"].alias(value_name))
    )
    return rows.join(answers, rows[measure] == answers["_m"], "left").drop("_m")


def band_values(rows: DataFrame, bands: DataFrame, measure: str = "hours", name: str = "_values") -> DataFrame:
    """Rows with the values of all bands containing ``measure`` as an array (empty or NULL if none); count unchanged."""
    b = clean_bands(bands)
    if fits_broadcast(b, BAND_ARRAY_LIMIT):
        matching = _matching(F.col("_bands"), F.col(measure))
        return rows.withColumn("_bands", _band_array(b)).withColumn(name, F.transform(matching, lambda m: m["fte"])).drop("_bands")
    values = rows.select(F.col(measure).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    found = _bucketed(values, b, "_m", "inner").groupBy("_m").agg(F.collect_list(F.struct("fte")).alias("_found"))
    answers = found.select("_m", F.transform("_found", lambda m: m["fte"]).alias(name))
    return rows.join(answers, rows[measure] == answers["_m"], "left").drop("_m")
