"""Size checks before broadcasting, and row multiplicities.

A side is broadcast only after its row count has been checked against a
limit; above the limit the caller takes a shuffle-based plan instead.  The
count runs on dimension tables only (calendar, bands), so it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a dimension (a calendar of 30 years is ~11,000
# rows; a band file has a handful).
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is checked small, else ``df`` for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


COPIES = "copies"


def counted(df: DataFrame, *keys: str, name: str = COPIES) -> DataFrame:
    """Collapse exact repeats of ``keys`` into one row with their count.

    Aggregates map-side before the shuffle, so a side that only multiplies
    rows ships one row per distinct key instead of every repeat.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, copies: str = COPIES) -> DataFrame:
    """Turn a row with ``copies = n`` back into n identical rows and drop the count."""
    rep = "_copy"
    return (
        df.withColumn(rep, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies).cast("bigint"))))
        .drop(rep, copies)
    )
