"""Clean and quarantine tables from one validation pass.

A validator adds a ``reason`` column (NULL for rows that pass).  The rows are
written once, partitioned by outcome, so the validation runs a single time
and both tables appear together: ``<root>/outcome=clean`` holds the passing
rows without the reason, ``<root>/outcome=quarantine`` the failing rows with
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN = "clean"
QUARANTINE = "quarantine"


def write_split(validated: DataFrame, root: str) -> None:
    """Write the rows under ``root``, partitioned into clean and quarantine by ``reason``."""
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    validated.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(root)


def _read(spark: SparkSession, root: str, schema: str, outcome: str) -> DataFrame:
    """The rows of one outcome; none when no row had it."""
    rows = spark.read.schema(f"{schema}, reason string, outcome string").parquet(root)
    return rows.where(F.col("outcome") == outcome).drop("outcome")


def read_clean(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The passing rows (``schema`` is the table's columns without ``reason``)."""
    return _read(spark, root, schema, CLEAN).drop("reason")


def read_quarantine(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The failing rows with their ``reason``."""
    return _read(spark, root, schema, QUARANTINE)
