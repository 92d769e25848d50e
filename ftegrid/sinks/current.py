"""A current table of schedule versions, kept up to date by applying staged batches in load order.

Each batch of staged rows is merged into the current table by key: a row
replaces the stored one when it is later by the version order, and a new key
is inserted.  Because "later by the version order" is a maximum, applying
batches one by one gives the same table as taking the latest row per key
over all of them, and applying a batch twice changes nothing.

Every applied batch writes a new version of the table into its own folder
and points the catalog table at it with one ``ALTER TABLE ... SET
LOCATION``.  The folder name carries the label of the last batch it
contains, so the table's location is also its progress marker: a stopped
catch-up resumes with the first batch after that label, and a batch is
never half applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ftegrid.operators.joins import split_by_keys
from ftegrid.operators.versions import SCHEDULE_COLUMNS, schedule_current

CURRENT_DDL = (
    "schedule_key_id BIGINT, source_db STRING, schedule_id BIGINT, child_school_id BIGINT, "
    "start_applies_to DATE, end_applies_to DATE, loaded_at TIMESTAMP_NTZ"
)
_START = "0000-00-00"


def batch_label(unit: str = "day") -> Column:
    """The batch a staged row belongs to: the day (or month) of its load time, as text."""
    fmt = "yyyy-MM-dd" if unit == "day" else "yyyy-MM"
    return F.date_format(F.col("loaded_at"), fmt)


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def applied_through(spark: SparkSession, table: str) -> str:
    """Label of the last batch applied to ``table``."""
    name = _location(spark, table).rstrip("/").rsplit("/", 1)[-1]
    return name.split("=", 1)[1].rsplit("-", 1)[0] if name.startswith("batch=") else _START


def create_current(spark: SparkSession, table: str, root: str) -> None:
    """Declare an empty current table whose versions live under ``root``."""
    first = f"{root.rstrip('/')}/batch={_START}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([], CURRENT_DDL).write.mode("errorifexists").parquet(first)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CURRENT_DDL}) USING parquet LOCATION '{first}'")


def apply_batch(spark: SparkSession, table: str, root: str, batch: DataFrame, label: str) -> bool:
    """Merge one batch into the current table; False (no change) if it was applied already."""
    if label <= applied_through(spark, table):
        return False
    spark.catalog.refreshTable(table)
    # Rows of keys that the batch lacks stay as they are, so only the others are shuffled.
    kept, met = split_by_keys(spark.table(table).select(*SCHEDULE_COLUMNS), batch, ["schedule_key_id", "source_db"])
    merged = kept.unionByName(schedule_current(met.unionByName(batch.select(*SCHEDULE_COLUMNS))))
    folder = f"{root.rstrip('/')}/batch={label}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return True


def catch_up(spark: SparkSession, table: str, root: str, staged: DataFrame, unit: str = "day") -> int:
    """Apply, in load order, every batch of ``staged`` after the table's progress marker.

    Returns the number of batches applied.  Only the batch labels (one short
    string per batch) are brought to the driver.
    """
    labelled = staged.withColumn("_batch", batch_label(unit))
    done = applied_through(spark, table)
    pending = [
        r[0] for r in labelled.where(F.col("_batch") > done).select("_batch").distinct().orderBy("_batch").collect()
    ]
    for label in pending:
        apply_batch(spark, table, root, labelled.where(F.col("_batch") == label).drop("_batch"), label)
    return len(pending)
