"""Importance resampling: draw the documents that look most like a target collection.

Runs of one to three words are counted in hashed buckets.  Each bucket has a
gain: how much more usual it is in the target than in the documents, as an
integer.  The weight of a document is the sum of the gains of its features.

Weights are summed bit by bit.  The bucket counts of a document become bit
planes: plane j holds bit j of every count.  The gains become planes in the
same way, one set for positive and one for negative gains.  The bits that a
count plane and a gain plane share, times the power of two that both stand for,
add up to the exact weight, without a multiplication per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.llm.numbering import numbered
from ftegrid.llm.words import words
from ftegrid.session import stored

BUCKETS = 10_000


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, all BIGINT.

    ``percent`` of the documents with ``least_words`` words or more are drawn
    without replacement, likelier the higher their weight: those with the
    highest ``score``, which is the weight plus Gumbel noise that depends on
    ``seed`` and the key alone.  ``rank`` counts the drawn ones from 1, ties go
    to the smaller key, and it is NULL for all others.

    NULL and empty texts have no features and weight 0.  Rows that repeat a key
    share its noise and are ranked each for itself.  A row without a key is
    treated as if its key were empty text, and comes last among equal scores.
    """
    gains = _gains(_bucket_counts(docs, text), _bucket_counts(target, text))
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    weighed = source.mapInPandas(_weigher(gains), "id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(seed)), "importance")
    usable = F.col("n_words") >= least_words
    drawn = scored.where(usable).count() * percent // 100
    ranked = numbered(scored.where(usable), [F.col("score").desc(), F.col("id").asc_nulls_last()], "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    every = ranked.withColumn("rank", rank).drop("place").unionByName(
        scored.where(~usable).withColumn("rank", F.lit(None).cast("bigint"))
    )
    return every.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of one to three of its words."""
    found = words(text)
    # The checksum of a run goes on from that of the run without its last word.
    spaced = [b" " + w for w in found[1:]]
    one = list(map(crc32, found))
    two = list(map(crc32, spaced, one))
    three = list(map(crc32, spaced[1:], two))
    return len(found), np.array(one + two + three, np.int64) % BUCKETS


def bit_planes(counts: np.ndarray) -> np.ndarray:
    """Plane j holds bit j of every count, packed into 64-bit words; no planes if all counts are 0."""
    bits = np.arange(int(counts.max(initial=0)).bit_length())[:, None]
    packed = np.packbits(((counts >> bits) & 1).astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def weight(counts: np.ndarray, rises: np.ndarray, falls: np.ndarray) -> int:
    """The sum of count times gain over all planes of the counts and of the positive and negative gains."""
    total = 0
    for sign, gains in ((1, rises), (-1, falls)):
        shared = np.bitwise_count(counts[:, None] & gains).sum(axis=2, dtype=np.int64)
        powers = np.arange(len(counts))[:, None] + np.arange(len(gains))
        total += sign * int((shared << powers).sum())
    return total


def _bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                counts += np.bincount(features(value)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "features": counts})

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, features bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row["bucket"]] = row["features"]
    return counts


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more usual each bucket is in the target, rounded down."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in pairs], np.int64)


def _weigher(gains: np.ndarray):
    rises, falls = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                n_words, found = features(value)
                planes = bit_planes(np.bincount(found, minlength=BUCKETS))
                rows.append((n_words, len(found), weight(planes, rises, falls)))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            out.insert(0, "id", batch["id"].astype("Int64").to_numpy())
            yield out

    return weigh


def _noise(seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, from a hash of seed and key."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
