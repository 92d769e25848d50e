"""Per-group ordered scans (previous row, position, running maximum) that survive hot groups.

A window partitioned by a group key sorts each group in one task, so a group
holding a large share of the rows becomes one long task.  Here the rows are
instead range-partitioned on (group key, order): a large group is spread
over several consecutive partitions, windows run per (group, partition),
and only what crosses a partition boundary is patched up.

Because keys are contiguous in the range order, only the *first* group of a
partition can have rows in earlier partitions, and those rows all belong to
the *last* group of the earlier partitions.  A summary of one row per
partition is therefore enough to carry a previous row, a count or a running
maximum across boundaries; it is bounded by the partition count, not by the
data, and is broadcast back to the rows.

The range-partitioned rows are checkpointed to the shared checkpoint folder
so that every pass sees the same partition numbers, even if an executor is
lost and partitions are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.session import shared_dir

PART = "_part"


def range_ordered(df: DataFrame, keys: list[str], order: list[Column], parts: int | None = None) -> DataFrame:
    """``df`` range-partitioned by (keys, order), checkpointed, with its partition number in ``_part``."""
    spark = df.sparkSession
    shared_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + order
    return df.repartitionByRange(n, *sort).withColumn(PART, F.spark_partition_id()).checkpoint()


def _key(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def carry_over(ranged: DataFrame, keys: list[str], aggs: dict[str, tuple[Column, str]]) -> DataFrame:
    """Per partition: aggregates over the rows of its first group that lie in earlier partitions.

    ``aggs`` maps an output name to (aggregate expression over a group's rows
    within one partition, how partial results combine: "max" or "sum").
    Returns ``_part``, ``_first`` (the partition's first group key) and one
    column per aggregate (NULL when the group starts in this partition).
    At most one row per partition.
    """
    bounds = ranged.groupBy(PART).agg(F.min(_key(keys)).alias("_first"), F.max(_key(keys)).alias("_last"))
    ends = (
        ranged.join(F.broadcast(bounds.select(PART, "_last")), PART)
        .where(_key(keys) == F.col("_last"))
        .groupBy(PART, "_last")
        .agg(*[expr.alias(name) for name, (expr, _) in aggs.items()])
    )
    firsts = bounds.select(F.col(PART).alias("_p"), "_first")
    pairs = firsts.join(ends, (F.col("_last") == F.col("_first")) & (F.col(PART) < F.col("_p")))
    combine = {"max": F.max, "sum": F.sum}
    carried = pairs.groupBy("_p").agg(*[combine[how](name).alias(name) for name, (_, how) in aggs.items()])
    return firsts.join(carried, "_p", "left").withColumnRenamed("_p", PART)


def with_carry(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the carried aggregates to the rows of each partition's first group (NULL elsewhere)."""
    joined = rows.join(F.broadcast(carry), PART, "left")
    continues = _key(keys).eqNullSafe(F.col("_first"))
    cols = [c for c in carry.columns if c not in (PART, "_first")]
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.when(continues, F.col(c)).alias(c) for c in cols],
    )
