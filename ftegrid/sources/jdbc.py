"""Relational sources over JDBC, read in parallel ranges.

Spark splits a JDBC read into ``num_partitions`` range queries on a numeric
column: the first range also takes NULLs and values below the lower bound,
the last values above the upper bound, so every row is read exactly once
whatever the bounds.  The bounds are fetched from the database with one
pushed-down ``MIN``/``MAX`` query.  ``num_partitions`` also caps the number
of concurrent connections.

A query given to ``read_query`` is evaluated by the database (wrapped as a
derived table), so joins and filters written in it run there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.functions.schedule import run_timestamp

# Zone-less timestamps, as the staging tables carry them.
DEFAULT_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def _bounds(spark: SparkSession, url: str, relation: str, column: str, options: dict) -> tuple:
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) bounds"
    row = spark.read.format("jdbc").options(url=url, dbtable=probe, **options).load().first()
    return row[0], row[1]


def _read(spark: SparkSession, url: str, relation: str, column: str, num_partitions: int, options: dict) -> DataFrame:
    opts = {**DEFAULT_OPTIONS, **options}
    lo, hi = _bounds(spark, url, relation, column, opts)
    reader = spark.read.format("jdbc").options(url=url, dbtable=relation, **opts)
    if lo is None or num_partitions <= 1 or lo == hi:
        return reader.load()
    return reader.options(
        partitionColumn=column, lowerBound=str(lo), upperBound=str(hi), numPartitions=str(num_partitions)
    ).load()


def read_table(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int = 8, **options: str
) -> DataFrame:
    """Every row of ``table`` with its declared types, read in parallel ranges of ``column``."""
    return _read(spark, url, table, column, num_partitions, options)


def read_query(
    spark: SparkSession, url: str, query: str, column: str, num_partitions: int = 8, **options: str
) -> DataFrame:
    """The rows of ``query`` evaluated in the database, read in parallel ranges of ``column``."""
    return _read(spark, url, f"({query}) src", column, num_partitions, options)


# The six-table extract in plain SQL, for databases that evaluate it themselves.
# Hours come from the database's own division; the run time is added by Spark.
EXTRACT_QUERY = """
SELECT s.schedule_key_id, c.person_id, c.school_id, s.source_db,
       (CAST(d.out_minute AS DOUBLE PRECISION) - CAST(d.in_minute AS DOUBLE PRECISION)) / 60.0 AS hours,
       s.start_applies_to, s.end_applies_to, d.day_number, e.start_date, e.end_date, s.schedule_id
FROM schedule s
JOIN schedule_detail d ON s.schedule_key_id = d.schedule_key_id AND s.source_db = d.source_db
JOIN type_codes t ON t.type_id = s.child_school_id AND t.source_db = s.source_db
JOIN enrollment e ON e.child_school_id = s.child_school_id AND e.source_db = s.source_db
JOIN child_school c ON c.child_school_id = s.child_school_id
JOIN schools sc ON sc.school_id = c.school_id
"""


def extract_in_database(
    spark: SparkSession, url: str, run_ts: str, num_partitions: int = 8, **options: str
) -> DataFrame:
    """Weekly slots computed by the source database, read in parallel ranges of schedule_key_id.

    ``extract_ts`` is the run's timestamp, not the database clock.
    """
    slots = read_query(spark, url, EXTRACT_QUERY, "schedule_key_id", num_partitions, **options)
    return slots.select(
        F.col("schedule_key_id").cast("bigint").alias("schedule_key_id"),
        F.col("person_id").cast("int").alias("person_id"),
        F.col("school_id").cast("int").alias("school_id"),
        "source_db",
        F.col("hours").cast("double").alias("hours"),
        F.col("start_applies_to").cast("date").alias("start_applies_to"),
        F.col("end_applies_to").cast("date").alias("end_applies_to"),
        F.col("day_number").cast("int").alias("day_number"),
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("schedule_id").cast("bigint").alias("schedule_id"),
        run_timestamp(run_ts).alias("extract_ts"),
    )
