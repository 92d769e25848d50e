"""Near-duplicate documents by chosen-path set similarity search.

A document is the set of its word shingles.  A number of independent trees
branch the documents by minwise shingles: a node chooses which minima count,
and documents go on together while theirs are equal.  Small nodes are compared
exhaustively, large ones branch again.  Two similar documents meet in most
trees, unrelated ones part soon.  Every pair found is confirmed on the full
shingle sets, so no link is false.

Large groups of similar documents never part, and never need to.  What counts
is which documents are connected, so each node first offers the few pairs that
would connect it best.  Only documents that stay apart are compared with all
others.  These comparisons happen inside a node, on the full sets, and give
only the links that connect it: many documents just below the threshold make
no table of pairs.  Equal sets are merged before the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ftegrid.llm.components import connected_components
from ftegrid.llm.shingles import hash_functions, jaccard_at_least, minhash, shingle_hashes
from ftegrid.session import discard, stored

SIMILARITY_PERCENT = 75
TREES = 20
MINIMA = 64
# The whole collection is a large node, and so are most below it.  Every path
# starts with this many minima, one after the other, before nodes are looked at.
DEPTH = 3
# A node of up to this many documents is compared exhaustively.
SMALL_NODE = 2048
# Larger nodes are compared in blocks of about this many documents a side.
BLOCK = 512
# Children of a large node in which a pair at the threshold meets, on average.
WIDTH = 2.5
LEVELS = 3
# Documents that may have a duplicate get a longer sketch.  Its share of equal
# minima has a standard deviation of 0.027 at similarity 0.75; pairs this far
# below it are not worth a look at the full sets.
SKETCH = 256
SLACK = 0.1
# Full sets are compared in groups of up to twice this many shingles, or two documents.
PART = 2_000_000


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets; ``component_id`` is the smallest key reachable over
    links, and ``kept`` marks the document with that key.

    NULL and empty texts have no shingles and no links.  Rows that repeat a
    key are placed each by its own text.  A row without a key is never
    linked: its component is NULL and it is kept.
    """
    source = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
    sets = stored(source.mapInPandas(_signatures, "key bigint, n_shingles bigint, digest binary, minima binary"), "shingles")
    unique = (
        sets.where("key is not null and n_shingles > 0").groupBy("digest").agg(F.min("key").alias("key"), F.first("minima").alias("minima"))
    )
    # Keys can repeat, so the search goes by a number for each distinct set.
    unique = stored(unique.withColumn("id", F.monotonically_increasing_id()), "unique-sets")
    nodes = stored(_shared(unique.select("id", F.explode(_first_nodes()).alias("node"))), "nodes")
    near = unique.select("id", "key", "digest").join(nodes.select("id").distinct(), "id")
    full = stored(source.join(near, "key").mapInPandas(_full_sets, "id bigint, hashes binary, sketch binary, shingles bigint"), "full-sets")

    found = _search(nodes, full, unique, percent)
    placed = unique.join(found, "id", "left").select("digest", "key", F.coalesce("component", "id").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    owner = placed.join(lowest, "component").select("digest", "component_id")
    component = F.coalesce("component_id", "key")
    return sets.join(owner, "digest", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )


def missed_share(percent: int, branched: int = 0) -> float:
    """The share of pairs at the threshold that never meet in a node that is compared.

    With ``branched``, all nodes that they share are large and branch that
    often.  Given the number of shared minima, nodes part them independently.
    """
    missed = 0.0
    for same in range(MINIMA + 1):
        lost = 0.0
        for _ in range(branched):
            lost = (1 - _odds(percent) * (1 - lost)) ** same
        chance = comb(MINIMA, same) * (percent / 100) ** same * (1 - percent / 100) ** (MINIMA - same)
        missed += chance * (1 - (same / MINIMA) ** DEPTH * (1 - lost)) ** TREES
    return missed


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    functions = hash_functions(MINIMA)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            hashes = shingle_hashes(text)
            rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), minhash(hashes, functions).tobytes()))
        out = pd.DataFrame(rows, columns=["n_shingles", "digest", "minima"])
        yield out.assign(key=batch["key"].astype("Int64").to_numpy())[["key", "n_shingles", "digest", "minima"]]


def _minimum(i: Column) -> Column:
    return F.substring("minima", i * 4 + 1, F.lit(4))


def _first_nodes() -> Column:
    """The node of a document in each tree after ``DEPTH`` minima, each chosen by the node above."""
    nodes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(tree))
    for _ in range(DEPTH):
        nodes = F.transform(nodes, lambda node: F.xxhash64(node, _minimum(F.pmod(node, F.lit(MINIMA)).cast("int"))))
    return nodes


def _odds(percent: int) -> float:
    """The chance to pick a minimum with which a pair at the threshold shares ``WIDTH`` children on average."""
    return min(1.0, 100 * WIDTH / (percent * MINIMA))


def _children(percent: int) -> Column:
    """The next nodes below ``node``.  The choice depends on the node alone, so similar documents follow the same picks."""
    picks = F.filter(
        F.sequence(F.lit(0), F.lit(MINIMA - 1)),
        lambda i: F.pmod(F.xxhash64(F.col("node"), i), F.lit(1_000_000)) < round(1_000_000 * _odds(percent)),
    )
    return F.transform(picks, lambda i: F.xxhash64(F.col("node"), i, _minimum(i)))


def _shared(members: DataFrame) -> DataFrame:
    """The members of nodes that hold several documents."""
    sizes = members.groupBy("node").count().where("count > 1").select("node")
    return members.join(sizes, "node").select("id", "node")


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    functions = hash_functions(SKETCH, seed=13)
    for batch in batches:
        rows = []
        for number, text, digest in zip(batch["id"], batch["text"], batch["digest"], strict=True):
            hashes = shingle_hashes(text)
            if xxh3_128_digest(hashes.tobytes()) == digest:
                rows.append((number, hashes.tobytes(), minhash(hashes, functions).astype(np.uint16).tobytes(), len(hashes)))
        yield pd.DataFrame(rows, columns=["id", "hashes", "sketch", "shingles"])


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their full shingle sets."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = zip(batch["of_a"], batch["of_b"], strict=True)
            keep = [jaccard_at_least(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in sets]
            yield batch.loc[keep, ["a", "b"]]

    one = full.select(F.col("id").alias("a"), F.col("hashes").alias("of_a"))
    other = full.select(F.col("id").alias("b"), F.col("hashes").alias("of_b"))
    return pairs.join(one, "a").join(other, "b").mapInPandas(check, "a bigint, b bigint")


def _search(nodes: DataFrame, full: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """Columns ``id`` and ``component`` of all documents linked to another.

    A quarter of the nodes, then all of them, offer the pairs that would connect
    them best.  After that every alike pair that is still apart is examined in
    small nodes and in those with few strays.  The others branch, and pairs
    that meet again there are not examined twice.
    """
    visited = nodes.select("id", "node", F.lit(0).alias("level")).limit(0)
    found = connected_components(nodes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))
    for level in range(LEVELS + 1):
        for part in ([F.pmod("node", F.lit(4)) == 0, F.lit(True)]):
            members = _open_members(nodes.where(part), full, found)
            dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
            found = _joined(found, _confirmed(_best_pairs(dealt, percent), full, percent))
        members = stored(_open_members(nodes, full, found), "open-nodes")
        few = (F.col("size") <= SMALL_NODE) | (F.col("strays") <= BLOCK)
        ended = members if level == LEVELS else members.where(few)
        visited = stored(visited.union(ended.select("id", "node", F.lit(level))), "visited-nodes")
        own_nodes = visited.groupBy("id").agg(
            F.collect_set(F.when(F.col("level") == level, F.col("node"))).alias("nodes"),
            F.collect_set(F.when(F.col("level") < level, F.col("node"))).alias("earlier"),
        )
        found = _joined(found, _links(met_in_blocks(ended.join(own_nodes, "id")), full, percent))
        large = members.where(~few)
        if level == LEVELS or large.isEmpty():
            return found
        branched = large.join(unique.select("id", "minima"), "id").select("id", F.explode(_children(percent)).alias("node"))
        nodes = stored(_shared(branched), "nodes")
        discard(members)


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links.  The known ones enter as one link per document, not with all their links."""
    merged = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
    discard(found)
    return merged


def _open_members(members: DataFrame, full: DataFrame, found: DataFrame) -> DataFrame:
    """The members of nodes whose documents are not all connected yet.

    Adds the document's component and sketch, the node's size, its largest
    component ``main`` and the number of ``strays`` outside that.
    """
    placed = members.join(found, "id", "left").select("id", "node", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("node", "component").count()
    nodes = parts.groupBy("node").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    nodes = nodes.where("parts > 1").select(
        "node", "size", F.col("largest.component").alias("main"), (F.col("size") - F.col("largest.count")).alias("strays")
    )
    return placed.join(nodes, "node").join(full.select("id", "sketch", "shingles"), "id")


def met_in_blocks(members: DataFrame) -> DataFrame:
    """The members of each node with a ``block``, so that each document outside the main component meets all others in one.

    A small node is one block.  In a larger one, members are dealt into rows and
    strays into columns, and every row meets every column in a block of its own.
    """
    small = members.where(F.col("size") <= SMALL_NODE).withColumn("block", F.lit(0).cast("bigint"))
    large = members.where(F.col("size") > SMALL_NODE)
    rows, columns = F.ceil(F.col("size") / BLOCK), F.ceil(F.col("strays") / BLOCK)

    def numbers(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), count - 1)

    own = large.withColumn("block", F.explode(F.transform(numbers(columns), lambda c: F.pmod(F.xxhash64("id"), rows) * columns + c)))
    strays = large.where("component <> main")
    strays = strays.withColumn("block", F.explode(F.transform(numbers(rows), lambda r: r * columns + F.pmod(F.xxhash64("id"), columns))))
    return small.unionByName(own).unionByName(strays)


def _likeness(docs: list[dict]) -> np.ndarray:
    """The share of equal minima in the sketches of every two documents."""
    sketches = np.frombuffer(b"".join(d["sketch"] for d in docs), np.uint16).reshape(len(docs), -1)
    return np.array([(sketches == own).mean(axis=1) for own in sketches])


def _best_pairs(members: DataFrame, percent: int) -> DataFrame:
    """The most similar pairs that would connect each node's block, judged by sketches."""
    least = percent / 100 - SLACK

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [np.empty((0, 2), np.int64)]
            for docs in batch["docs"]:
                ids = np.array([d["id"] for d in docs], np.int64)
                a, b = connecting_pairs(_likeness(docs), np.array([d["component"] for d in docs], np.int64), least)
                out.append(np.stack([np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b])], axis=1))
            yield pd.DataFrame(np.unique(np.concatenate(out), axis=0), columns=["a", "b"])

    grouped = members.groupBy("node", "block").agg(F.collect_list(F.struct("id", "component", "sketch")).alias("docs"))
    return grouped.select("docs").mapInPandas(compare, "a bigint, b bigint").distinct()


def _alike(node: int, docs: list[dict], least: float) -> np.ndarray:
    """Which pairs of unconnected documents have alike sketches and meet in ``node`` first of all nodes that they share."""
    parts = np.array([d["component"] for d in docs], np.int64)
    alike = (_likeness(docs) >= least) & (parts[:, None] != parts)
    before = [{n for n in d["nodes"] if n < node}.union(d["earlier"]) for d in docs]
    for i, j in zip(*np.nonzero(np.triu(alike)), strict=True):
        alike[i, j] = alike[j, i] = before[i].isdisjoint(before[j])
    return alike


def _links(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each node's block as all links between them would.

    Sketches tell which documents have an alike one in their block.  Only these
    come together again with their full sets.  A block with very large sets is
    cut into parts, and every two parts are compared in a group of their own.
    """
    least = percent / 100 - SLACK
    columns = ["id", "component", "sketch", "nodes", "earlier"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, block, docs in zip(batch["node"], batch["block"], batch["docs"], strict=True):
                chosen = [docs[i] for i in np.flatnonzero(_alike(node, docs, least).any(axis=1))]
                parts = np.cumsum([d["shingles"] for d in chosen], dtype=np.int64) // PART
                for doc, part in zip(chosen, parts, strict=True):
                    values = [doc[c] for c in columns]
                    rows += [(node, block, min(part, other), max(part, other), part, *values) for other in np.unique(parts)]
            yield pd.DataFrame(rows, columns=["node", "block", "low", "high", "part", *columns])

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for node, docs in zip(batch["node"], batch["docs"], strict=True):
                part = np.array([d["part"] for d in docs])
                pairs = _alike(node, docs, least) & ((part[:, None] != part) | (part == part[0]).all())
                sets = [np.frombuffer(d["hashes"], np.uint64) for d in docs]
                found = connecting_links(sets, pairs, np.array([d["component"] for d in docs], np.int64), percent)
                links += [(docs[i]["id"], docs[j]["id"]) for i, j in found]
            yield pd.DataFrame(links, columns=["a", "b"])

    blocks = members.groupBy("node", "block").agg(F.collect_list(F.struct(*columns, "shingles")).alias("docs"))
    schema = (
        "node bigint, block bigint, low bigint, high bigint, part bigint, "
        "id bigint, component bigint, sketch binary, nodes array<bigint>, earlier array<bigint>"
    )
    chosen = blocks.mapInPandas(choose, schema).join(full.select("id", "hashes"), "id")
    groups = chosen.groupBy("node", "block", "low", "high").agg(F.collect_list(F.struct(*columns, "part", "hashes")).alias("docs"))
    return groups.select("node", "docs").mapInPandas(confirm, "a bigint, b bigint")


def connecting_links(sets: list[np.ndarray], pairs: np.ndarray, parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among the given ``pairs`` of sets, each between two components that no earlier link connects.

    Two sets are linked when 100 * intersection >= ``percent`` * union.
    ``parts`` are the components at the start.
    """
    sizes, parts = np.array([len(s) for s in sets]), parts.copy()
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    held = np.zeros(len(values), bool)
    links = []
    for i in range(len(sets)):
        others = i + np.flatnonzero(pairs[i, i:] & (parts[i:] != parts[i]))
        held[numbers[i]] = True
        common = np.array([np.count_nonzero(held[numbers[j]]) for j in others], np.int64)
        held[numbers[i]] = False
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if parts[j] != parts[i]:
                links.append((i, int(j)))
                parts[parts == parts[j]] = parts[i]
    return links


def connecting_pairs(alike: np.ndarray, parts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a maximum spanning forest over components, of likeness ``least`` or more.

    The tree grows by the document most alike to any in it.  Documents of one
    component count as connected.
    """
    weights = np.where(parts[:, None] == parts, 2.0, alike)
    highest, to = weights[0].copy(), np.zeros(len(parts), np.int64)
    outside = np.ones(len(parts), bool)
    outside[0] = False
    pairs = []
    for _ in range(len(parts) - 1):
        new = int(np.where(outside, highest, -1).argmax())
        if least <= highest[new] <= 1:
            pairs.append((to[new], new))
        outside[new] = False
        closer = weights[new] > highest
        highest[closer], to[closer] = weights[new][closer], new
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return a, b
