"""Mixing sources to target weights, as spans of words in output shards.

The words of every source are packed into fixed-length blocks.  Each slot of
an output shard draws its source at random by the target weights, so a shard
holds a multinomial number of blocks of each source; draws beyond a source's
share go to sources that drew too few.  The n-th slot of a source reads the
block that a pseudorandom permutation of the source's blocks puts there, and
slots and documents are joined by block number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.llm.numbering import leading_bits, running_total
from ftegrid.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
ROUNDS = 8


@dataclass
class Mixture:
    """``sources``: one row per source with its size and target in words.

    ``documents``: ``doc_id``, ``source``, ``size`` and ``start``, the
    document's first word in its source's stream.  ``spans``: the mixture
    itself, one row per document part in a slot: ``shard``, ``slot``,
    ``number`` (of the source), ``doc_id``, ``start``, ``first_word`` (from 0)
    and ``words``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0, block_words: int = BLOCK_WORDS) -> Mixture:
    """Mix documents so that every source comes near its target share of all words.

    ``sizes`` holds ``doc_id``, ``source`` and ``size``, the number of words.

    Sources in code point order, NULL last, take the ``weights`` in turn.  The
    targets add up to the size of the input, but no target exceeds
    ``MOST_REPEATS`` times its source, and no document is read more often.

    Texts without words are in no span.  Rows that repeat a key are separate
    texts with the same key.  An empty table gives an empty mixture.
    """
    sized = stored(sizes.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("rank")), "sizes")
    sources = stored(_blocks(_targets(sized, weights), block_words), "sources")
    order = [F.col("rank"), F.col("doc_id"), F.col("size")]
    placed = stored(running_total(sized, ["source"], leading_bits(F.col("rank")), order, F.col("size"), "start"), "placed")
    slots = _drawn_blocks(sources, seed)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    numbers = sources.select(F.col("source").alias("of"), "number")
    parts = placed.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("of")))
    parts = parts.select("doc_id", "start", "size", "number", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    spans = slots.join(parts, ["number", "block"]).select(
        "shard", "slot", "number", "doc_id", "start", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words")
    )
    return Mixture(sources, placed.drop("rank"), spans)


def _targets(sized: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """One row per source: ``number``, ``source_size`` and ``target``.

    The share above a source's limit goes to the others by weight.  Sources
    reach their limits in the order of limit over weight, so the final level
    (words per unit of weight) follows from running sums in that order.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").cast("binary").asc_nulls_last())
    ratio = F.array(*[F.lit(float(w)) for w in weights])
    named = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name) - 1)
    named = named.withColumn("weight", F.element_at(ratio, (F.col("number") % len(weights) + 1).cast("int")))
    named = named.withColumn("limit", F.col("source_size") * float(MOST_REPEATS)).withColumn("total", F.sum("source_size").over(everything))
    by_level = everything.orderBy(F.col("limit") / F.col("weight"), "number")
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = named.withColumn("level", (F.col("total") - full) / open_weight)
    # The first source that stays within its limit sets the level for all.
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return level.select("source", "number", "source_size", F.least("limit", F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def _blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the number of ``blocks`` of each source, the ``slots`` it shall fill and where its slots start in ``offset``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("bigint")
    before = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counted = targets.withColumns({"blocks": blocks, "slots": slots})
    return counted.withColumn("offset", F.coalesce(F.sum("slots").over(before), F.lit(0)))


def _drawn_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """The block that every slot reads: ``shard``, ``slot``, ``number`` (the source) and ``block``."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    bounds = sources.where("slots > 0").select("number", "blocks", "slots", "offset")
    chance = F.pmod(F.xxhash64("id", F.lit(seed), F.lit("draw")), F.lit(max(total, 1)))
    slots = spark.range(total).withColumn("at", chance)
    drawn = stored(_owners(slots, "at", bounds, "offset", "slots").drop("at", "offset"), "draws")
    part = F.floor(F.col("id") / SHARD_SLOTS)
    ranked = stored(running_total(drawn, ["number"], part, [F.col("id")], F.lit(1), "turn"), "turns")
    good = ranked.where("turn < slots").select("id", "number", "blocks", "turn")
    spare = running_total(ranked.where("turn >= slots").select("id"), [], part, [F.col("id")], F.lit(1), "spare")
    drew = ranked.groupBy("number").agg(F.count(F.lit(1)).alias("drew"))
    short = bounds.join(drew, "number", "left").withColumn("drew", F.coalesce("drew", F.lit(0))).where("drew < slots")
    missing = F.col("slots") - F.col("drew")
    before = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    short = short.withColumns({"missing": missing, "from": F.coalesce(F.sum(missing).over(before), F.lit(0))})
    moved = _owners(spare, "spare", short, "from", "missing")
    moved = moved.select("id", "number", "blocks", (F.col("drew") + F.col("spare") - F.col("from")).alias("turn"))
    lap = F.floor(F.col("turn") / F.col("blocks"))
    return good.union(moved).select(
        F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), (F.col("id") % SHARD_SLOTS).alias("slot"), "number",
        shuffled_index(F.col("turn") % F.col("blocks"), F.col("blocks"), F.xxhash64("number", lap, F.lit(seed))).alias("block"),
    )


def _owners(points: DataFrame, at: str, ranges: DataFrame, start: str, length: str, step: int = 4096) -> DataFrame:
    """Join each point with the range that holds it; both sides meet on steps of the number line."""
    first, last = F.floor(F.col(start) / step), F.floor((F.col(start) + F.col(length) - 1) / step)
    cut = ranges.withColumn("_step", F.explode(F.sequence(first, last)))
    inside = (F.col(at) >= F.col(start)) & (F.col(at) < F.col(start) + F.col(length))
    return points.withColumn("_step", F.floor(F.col(at) / step)).join(cut, "_step").where(inside).drop("_step")


def shuffled_index(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1 that depends on ``key``, at ``index``.

    Each round pairs every index with its mirror about a random point, and a
    hash of the pair decides whether the two change places.
    """

    def swap(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, mirror)).bitwiseAND(1) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("bigint"), swap)
