"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash.  A row's fractional
rank, its place in the source divided by the source's size, spreads every
source evenly from 0 to 1.  All rows in the order of that fraction are cut
into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.llm.numbering import PART_BITS, leading_bits, running_total
from ftegrid.session import stored

SHARDS = 40


def interleaved_shards(rows: DataFrame, key: str, source: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0.

    Row counts of two shards differ by one at most, and every source is spread
    over them in proportion.  NULL is a source of its own.  Rows that repeat a
    key keep separate slots, and columns with the names of the results are
    replaced.  ``rows`` should hold narrow columns only; they
    are stored twice.
    """
    order = [F.col("_rank"), *[F.col(c) for c in rows.columns]]
    ranked = stored(rows.withColumn("_rank", F.xxhash64(key, F.lit(seed))), "rows")
    placed = running_total(ranked, [source], leading_bits(F.col("_rank")), order, F.lit(1), "_place")
    sizes = ranked.groupBy(F.col(source).alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    fraction = (F.col("_place") + 0.5) / F.col("_size")
    spread = stored(placed.join(sizes, F.col(source).eqNullSafe(F.col("_of"))).withColumn("_fraction", fraction), "fractions")
    part = F.floor(F.col("_fraction") * (1 << PART_BITS))
    numbered = running_total(spread, [], part, [F.col("_fraction"), *order], F.lit(1), "_number")
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    return numbered.select(*columns, *_cut(F.col("_number"), ranked.count(), shards))


def _cut(number: Column, count: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a row number; the first ``count % shards`` shards hold one row more."""
    small, more = divmod(count, shards)
    edge = more * (small + 1)
    early = number < edge
    rest = number - edge
    shard = F.when(early, F.floor(number / (small + 1))).otherwise(more + F.floor(rest / max(small, 1)))
    slot = F.when(early, number % (small + 1)).otherwise(rest % max(small, 1))
    return shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot")
