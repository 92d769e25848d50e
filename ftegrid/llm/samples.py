"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text", each: int = 0) -> DataFrame:
    """About ``most`` labelled documents at most: columns ``id``, ``text`` (binary), ``label`` and ``weight``.

    Rows without a key, or labelled neither 0 nor 1, are left out.  The choice
    depends on the key alone, so reruns agree, and all labels are taken while
    there are fewer than ``most``.

    Of each label about ``each`` documents are taken, or all if there are
    fewer.  Those of a label taken more often than the rest weigh less than 1.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("label")
    )
    parts = 1_000_000
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    usual = min(parts, int(parts * most / max(1, sum(counts.values()))) + 1)
    shares = {mark: max(usual, min(parts, int(parts * each / n) + 1 if each else 0)) for mark, n in counts.items()}
    share = F.when(F.col("label") == 1, shares.get(1.0, usual)).otherwise(shares.get(0.0, usual))
    marks = marks.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(parts)) < share).withColumn("weight", F.lit(usual) / share)
    return docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).join(marks, "id")
