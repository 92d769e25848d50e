"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ftegrid.session import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns ``id`` and ``component``.

    ``links`` holds ids in columns ``a`` and ``b`` (BIGINT, not NULL); repeated,
    reversed and self links are harmless.  Ids without a link have no row.

    Each round hooks every id to the smallest id among its neighbours and
    itself: first over larger neighbours, then over smaller ones.  Both steps
    keep the components and only aggregate with ``min`` and a join on the id,
    so an id with very many links is reduced before the shuffle.  The table of
    links never grows, and the number of rounds follows the logarithm of the
    longest path.  Every round is stored, which keeps the plans short, and so
    is the result; what it replaces is deleted.
    """
    edges = stored(_downward(links), "links")
    while not _are_stars(edges):
        before, edges = edges, stored(_small_star(_large_star(edges)), "links")
        discard(before)
    found = stored(_ids_with_component(edges), "components")
    discard(edges)
    return found


def _ids_with_component(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id is linked to one smaller id that has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id ``a`` to the smaller id ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest neighbour of that id."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    # An id that is nobody's larger end is the lowest of its own neighbourhood.
    hooked = edges.join(lowest.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
    return hooked.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of an id, and the id itself, to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()
