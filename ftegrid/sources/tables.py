"""The staging tables, the day calendar, the band file and the stored target.

Each table is one Parquet dataset named after the table inside a folder.
Reads are lazy: a job only scans the tables and columns it uses, and filters
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

STAGING = ("schools", "child_school", "schedule", "schedule_detail", "type_codes", "enrollment")
REFERENCE = ("day_calendar", "fte_bands")
TARGET = "fte_snapshots"
CAPACITY = "school_capacity"
ALL_TABLES = STAGING + REFERENCE + (TARGET,)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The inputs of the daily FTE job, as DataFrames."""

    schools: DataFrame
    child_school: DataFrame
    schedule: DataFrame
    schedule_detail: DataFrame
    type_codes: DataFrame
    enrollment: DataFrame
    day_calendar: DataFrame
    fte_bands: DataFrame
    fte_snapshots: DataFrame | None = None

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)

    def named(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def read_tables(spark: SparkSession, folder: str, with_target: bool = True) -> Tables:
    """Open every table of ``folder`` (lazily; nothing is scanned here)."""
    names = ALL_TABLES if with_target else STAGING + REFERENCE
    return Tables(**{name: read_table(spark, folder, name) for name in names})
