"""Running totals over groups of any size, without gathering a group in one task.

Rows of a group are ordered by a 64-bit hash.  The leading bits of the hash
cut the group into parts of similar size.  A window runs inside each part
only, and the totals of the earlier parts, a table of one row per group and
part, are added to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.session import stored

PART_BITS = 8


def leading_bits(hashed: Column, bits: int = PART_BITS) -> Column:
    """The part (0 to 2**bits - 1) of a row whose order is the unsigned value of ``hashed``."""
    return F.shiftrightunsigned(hashed, 64 - bits).cast("int")


def running_total(df: DataFrame, groups: list[str], part: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    The order is (``part``, ``order``); ``part`` must not decrease along it.
    NULL is a group of its own.  With ``value`` 1 the result is a 0-based
    row number.  ``df`` is read twice, so callers pass a stored table.
    """
    parted = df.withColumns({"_part": part, "_value": value})
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = parted.groupBy(*groups, "_part").agg(F.sum("_value").alias("_total"))
    so_far = before.partitionBy(*groups) if groups else before.partitionBy(F.lit(0))
    earlier = totals.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.col("_part").alias("_of_part"),
        F.coalesce(F.sum("_total").over(so_far.orderBy("_part")), F.lit(0)).alias("_earlier"),
    )
    same = F.col("_part") == F.col("_of_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    inside = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.join(earlier, same)
        .withColumn(name, F.col("_earlier") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .select(*df.columns, name)
    )


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based place (BIGINT) of every row in the given order of all rows.

    The rows are sorted in ranges, one task each, and stored with their place
    inside the range.  Only the number of rows of each range is summed up.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    # One row per range, so the table to broadcast is as small as the number of partitions.
    joined = placed.join(F.broadcast(earlier), F.shiftright("_at", 33) == F.col("_range"))
    return joined.select(*df.columns, (F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1)).alias(name))
