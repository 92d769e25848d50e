"""The daily FTE target in a relational database, written over JDBC.

Spark's JDBC writer commits per partition, so a direct write is not one
transaction.  The nightly replacement therefore writes the new rows to a
fresh staging table first (in parallel, at most ``max_connections``
connections, ``batchsize`` rows per insert batch), then deletes the day and
copies the staged rows in with ``INSERT ... SELECT`` inside one database
transaction.  The rows move inside the database; Spark's driver only sends
the three statements.  Other sessions see the day either old or new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ftegrid.sinks.snapshot import TARGET_COLUMNS, conform

# The target's column types in the database (used when Spark creates a table).
TARGET_COLUMN_TYPES = (
    "cal_date DATE, day_number INTEGER, source_db VARCHAR(40), person_id INTEGER, "
    "school_id INTEGER, fte DECIMAL(3,2), extract_date DATE"
)


def append(
    rows: DataFrame, url: str, table: str, batchsize: int = 1000, max_connections: int = 8, **options: str
) -> None:
    """Append rows to ``table`` by column name, ``batchsize`` rows per insert batch."""
    (
        conform(rows)
        .write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batchsize), numPartitions=str(max_connections),
                 createTableColumnTypes=TARGET_COLUMN_TYPES, **options)
        .mode("append")
        .save()
    )


def _run_in_transaction(spark: SparkSession, url: str, statements: list[str], options: dict) -> None:
    """Run statements in one transaction on a driver-side JDBC connection (rolled back on error)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if key in options:
            props.setProperty(key, options[key])
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_day(
    spark: SparkSession, rows: DataFrame, url: str, table: str, run_date: str, batchsize: int = 1000,
    max_connections: int = 8, **options: str
) -> None:
    """Replace the rows of ``run_date`` in the database table in one transaction, via a staging table."""
    staging = f"{table}_stage_{uuid.uuid4().hex[:8]}"
    (
        conform(rows)
        .write.format("jdbc")
        .options(url=url, dbtable=staging, batchsize=str(batchsize), numPartitions=str(max_connections),
                 createTableColumnTypes=TARGET_COLUMN_TYPES, **options)
        .mode("errorifexists")
        .save()
    )
    cols = ", ".join(TARGET_COLUMNS)
    try:
        _run_in_transaction(
            spark,
            url,
            [
                f"DELETE FROM {table} WHERE extract_date = DATE '{run_date}'",
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
            ],
            options,
        )
    finally:
        _run_in_transaction(spark, url, [f"DROP TABLE {staging}"], options)
