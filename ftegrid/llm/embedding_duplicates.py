"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in halves, and each half has a codebook of its own.  The
pairs of codewords form a grid of cells.  Every vector lies in one cell and
visits the nearest cells in the order of their summed distance, as many as it
takes to meet the target share of vectors at the similarity threshold.  All
vectors met are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.llm.components import connected_components
from ftegrid.session import stored

LEAST_COSINE = 0.98
TARGET_RECALL = 0.995
# Codebooks and the number of visited cells are fitted on about this many vectors.
FITTED_VECTORS = 20_000
MOST_CODEWORDS = 256
VECTORS_PER_CODEWORD = 500
BLOCK = 2048


@dataclass
class MultiIndex:
    """A codebook for each half of the vectors, and how many cells a vector visits."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def cells(self, units: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each unit vector, nearest first."""
        size = units.shape[1] // 2
        ordered = []
        for half, book in zip((units[:, :size], units[:, size:]), self.codebooks, strict=True):
            distance = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            rank = np.argsort(distance, axis=1, kind="stable")[:, :visits]
            ordered.append((rank, np.take_along_axis(distance, rank, axis=1)))
        (first, near), (second, far) = ordered
        # The n nearest cells are among those whose two ranks (from 1) multiply to n at most.
        pairs = [(a, b) for a in range(first.shape[1]) for b in range(second.shape[1]) if (a + 1) * (b + 1) <= visits]
        a, b = np.array(pairs).T
        nearest = np.argsort(near[:, a] + far[:, b], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(first[:, a] * len(self.codebooks[1]) + second[:, b], nearest, axis=1)


def fit_index(units: np.ndarray, codewords: int, cosine: float, recall: float = TARGET_RECALL, rounds: int = 8) -> MultiIndex:
    """Codebooks by k-means, and the visits that find ``recall`` of made neighbours exactly at ``cosine``."""
    draw = np.random.RandomState(23)
    size = units.shape[1] // 2
    index = MultiIndex(tuple(_codebook(h, codewords, rounds, draw) for h in (units[:, :size], units[:, size:])))
    noise = draw.normal(size=units.shape)
    noise -= (noise * units).sum(1, keepdims=True) * units
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    neighbours = cosine * units + np.sqrt(1 - cosine**2) * noise
    home = index.cells(neighbours, 1)
    rank = np.zeros(len(units), np.int64)
    tried, every = 0, len(index.codebooks[0]) * len(index.codebooks[1])
    while tried < every and (rank == 0).mean() > 1 - recall:
        tried = min(max(32, 4 * tried), every)
        for rows in np.array_split(np.flatnonzero(rank == 0), 1 + len(units) * tried // 1_000_000):
            if len(rows):
                seen = index.cells(units[rows], tried) == home[rows]
                rank[rows] = np.where(seen.any(axis=1), seen.argmax(axis=1) + 1, 0)
    rank[rank == 0] = every
    index.visits = int(np.quantile(rank, recall, method="higher"))
    return index


def _codebook(points: np.ndarray, codewords: int, rounds: int, draw: np.random.RandomState) -> np.ndarray:
    book = points[draw.choice(len(points), min(codewords, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((book**2).sum(1) - 2 * points @ book.T).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, nearest, points)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def _units(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision from the stored bytes."""
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = LEAST_COSINE
) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked when their cosine is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key reachable over links, and ``kept`` marks that vector.

    A vector without links keeps its own key: one that is NULL, empty, zero or
    holds NULL or non-finite parts, or one without a label.  A NULL key is a
    vector without links and is kept.
    """
    prepared = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    schema = prepared.select("id", "label", F.lit(b"").alias("vector")).schema
    for field in schema:
        field.nullable = True
    coded = stored(prepared.mapInPandas(_coded, schema), "vectors")
    usable = coded.where("id is not null and label is not null and vector is not null")
    groups = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = groups.groupBy(F.length("vector").alias("length")).count().where("count > 1").orderBy("length").collect()
    placed = coded.join(groups, ["label", "vector"], "left")
    if lengths:
        alike = [(groups.where(F.length("vector") == r["length"]), r["count"]) for r in lengths]
        found = stored(reduce(DataFrame.union, [_links(_visits(g, _fitted(g, n, cosine)), cosine) for g, n in alike]), "links")
        links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("others"))
        parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first")
        placed = placed.join(links, "first", "left").join(parts, "first", "left")
    else:
        placed = placed.withColumns({"others": F.lit(0), "component": F.lit(None).cast("bigint")})
    component = F.coalesce("component", "first", "id")
    return placed.select(
        F.col("id").alias(key), (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes; unusable ones become NULL."""

    def code(vector: np.ndarray | None) -> bytes | None:
        values = np.array([] if vector is None else vector, np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            norm = np.linalg.norm(values)
        return values.tobytes() if len(values) and np.isfinite(norm) and norm > 0 else None

    for batch in batches:
        yield batch.assign(vector=[code(v) for v in batch["vector"]])


def _fitted(groups: DataFrame, count: int, cosine: float) -> MultiIndex:
    parts = 1_000_000
    share = min(parts, parts * FITTED_VECTORS // count + 1)
    sample = groups.where(F.pmod(F.xxhash64("first", F.lit(3)), F.lit(parts)) < share).select("first", "vector").toPandas()
    if sample.empty:
        sample = groups.orderBy("first").limit(FITTED_VECTORS).select("first", "vector").toPandas()
    codewords = int(np.clip(np.sqrt(count / VECTORS_PER_CODEWORD), 2, MOST_CODEWORDS))
    return fit_index(_units(sample.sort_values("first")["vector"]), codewords, cosine)


def _visits(groups: DataFrame, index: MultiIndex) -> DataFrame:
    """A row for each cell that a vector visits; ``visited`` lists them all, its own cell first."""

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.cells(_units(vectors), index.visits).astype(np.int32)))

    return groups.withColumn("visited", visited("vector")).select("*", F.posexplode("visited").alias("turn", "cell"))


def _links(visits: DataFrame, cosine: float) -> DataFrame:
    """Per vector and block of a cell: ``links`` to others, copies counted, and a linked ``root``.

    A cell's own vectors and its visitors are dealt into blocks, and every
    block of owners meets every block of visitors, so no cell is too large.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        owners, guests = block[block["owner"]], block[~block["owner"]]
        none = pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
        if owners.empty or guests.empty:
            return none
        near = _units(guests["vector"]) @ _units(owners["vector"]).T >= cosine
        own, guest = owners["first"].to_numpy(), guests["first"].to_numpy()
        near &= guest[:, None] != own
        abroad = np.flatnonzero(guests["turn"].to_numpy() > 0)
        # A pair of two cells can meet in both; the guest with the larger key then leaves it to the other.
        a, b = np.nonzero(near[abroad])
        a = abroad[a]
        home = guests["home"].to_numpy()[a]
        returned = (np.stack(owners["visited"].to_numpy())[b] == home[:, None]).any(axis=1)
        twice = returned & (guest[a] > own[b])
        near[a[twice], b[twice]] = False
        if not near.any():
            return none
        back = near[abroad].T @ guests["copies"].to_numpy()[abroad]
        root = _roots(near, guest, own)
        ids = np.concatenate([guest, own])
        links = np.concatenate([near @ owners["copies"].to_numpy(), back])
        joined = np.concatenate([near.any(axis=1), near.any(axis=0)])
        return pd.DataFrame({"id": ids, "links": links, "root": root})[joined]

    home = visits.withColumn("home", F.col("visited")[0])
    sizes = visits.groupBy("label", "cell").agg(
        F.ceil(F.sum((F.col("turn") == 0).cast("int")) / BLOCK).cast("int").alias("owner_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("guest_blocks"),
    ).where("owner_blocks > 0")
    dealt = home.join(sizes, ["label", "cell"])

    def blocks(number: str) -> Column:
        return F.sequence(F.lit(0), F.col(number) - 1)

    def part(number: str) -> Column:
        return F.pmod(F.xxhash64("first"), F.col(number)).cast("int")

    columns = ["label", "cell", "first", "copies", "vector", "visited", "home", "turn"]
    own = dealt.where("turn = 0").select(
        *columns, F.lit(True).alias("owner"), part("owner_blocks").alias("row"), F.explode(blocks("guest_blocks")).alias("column")
    )
    guests = dealt.select(
        *columns, F.lit(False).alias("owner"), F.explode(blocks("owner_blocks")).alias("row"), part("guest_blocks").alias("column")
    )
    met = own.unionByName(guests).groupBy("label", "cell", "row", "column")
    return met.applyInPandas(compare, "id bigint, links bigint, root bigint")


def _roots(near: np.ndarray, guest: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For guests, then owners: one key of the group that each is connected to within the block."""
    left, right = guest.copy(), own.copy()
    todo = near.any(axis=0)
    while todo.any():
        root = right[todo.argmax()]
        fresh = np.zeros_like(todo)
        fresh[todo.argmax()] = True
        reached = np.zeros(len(left), bool)
        while fresh.any():
            todo &= ~fresh
            right[fresh] = root
            rows = near[:, fresh].any(axis=1) & ~reached
            reached |= rows
            fresh = near[rows].any(axis=0) & todo
        left[reached] = root
    return np.concatenate([left, right])
