"""Batches of documents of similar length, with the least padding.

Every document is padded to the upper bound of its length bucket.  Dynamic
programming over the histogram of all lengths chooses the bounds with the
smallest total padding.  Within a bucket, documents form batches that fit a
budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.llm.numbering import leading_bits, running_total
from ftegrid.session import stored

BUCKETS = 12
BATCH_TOKENS = 16_384


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding; ``lengths`` ascend.

    With i lengths in use and the last range after the first j, the cost is
    ``best[j] + (total[i] - total[j]) * lengths[i - 1]``.  For each j that is a
    line over the length, so the lower hull of the lines gives every minimum.
    """
    size, total = len(lengths), [0, *np.cumsum(counts, dtype=np.int64).tolist()]
    best, choices = [0] + [None] * size, []
    for _ in range(min(buckets, size)):
        fresh, choice, hull, at = [0], [-1], [], 0
        for i, length in enumerate(lengths.tolist(), 1):
            if best[i - 1] is not None:
                line = (total[i - 1], best[i - 1], i - 1)
                while len(hull) > 1 and _above(hull[-2], hull[-1], line):
                    hull.pop()
                hull.append(line)
            at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and hull[at + 1][1] - hull[at + 1][0] * length <= hull[at][1] - hull[at][0] * length:
                at += 1
            cost = hull[at][1] + (total[i] - hull[at][0]) * length
            better = best[i] is None or cost < best[i]
            fresh.append(cost if better else best[i])
            choice.append(hull[at][2] if better else -1)
        best = fresh
        choices.append(choice)
    bounds, i = [], size
    for choice in reversed(choices):
        if i and choice[i] >= 0:
            bounds.append(int(lengths[i - 1]))
            i = choice[i]
    return bounds[::-1]


def _above(one: tuple, middle: tuple, last: tuple) -> bool:
    """Whether the middle line is nowhere lower than both others.  Lines fall ever more steeply."""
    return (last[1] - one[1]) * (middle[0] - one[0]) <= (middle[1] - one[1]) * (last[0] - one[0])


def pack_by_length(rows: DataFrame, key: str, length: str, buckets: int = BUCKETS, budget: int = BATCH_TOKENS, seed: int = 0) -> DataFrame:
    """``rows`` with ``padded_length``, ``batch`` and ``place``.

    ``padded_length`` names the bucket.  A batch (numbered from 0 within its
    bucket) has as many documents as fit ``budget`` at the padded length, and
    at least one; ``place`` is the document's place in it.  Only the last
    batch of a bucket is smaller.  Documents are shuffled by a seeded hash.

    Lengths of NULL count as 0, and documents of length 0 share batches of
    padded length 1 at least.  Columns of ``rows`` with the names of the results
    are replaced.  ``rows`` should hold narrow columns only.  The histogram of
    lengths, a row for each distinct one, is brought to the driver.
    """
    columns = [c for c in rows.columns if c not in ("padded_length", "batch", "place")]
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(1))
    ranked = stored(rows.withColumns({"_up": size.cast("bigint"), "_rank": F.xxhash64(key, F.lit(seed))}), "lengths")
    histogram = ranked.groupBy("_up").count().orderBy("_up").toPandas()
    bounds = bucket_bounds(histogram["_up"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.element_at(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds or [1]]), lambda b: b >= F.col("_up")), 1)
    placed = ranked.withColumn("padded_length", bucket)
    order = [F.col("_rank"), *[F.col(c) for c in rows.columns]]
    numbered = running_total(placed, ["padded_length"], leading_bits(F.col("_rank")), order, F.lit(1), "_number")
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length")))
    return numbered.select(
        *columns, "padded_length", F.floor(F.col("_number") / fits).alias("batch"), (F.col("_number") % fits).alias("place")
    )
