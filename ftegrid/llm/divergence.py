"""Audit of how the sources of each language differ in their use of words.

Every (language, source) group is a segment tree over the term ids of the
language: a leaf is the count of one term, an inner node the pair of its
halves.  Nodes are hash-consed, so equal subtrees of all groups are one node.
Two groups are compared by walking down both trees together; a pair of nodes
that comes up several times is followed once and its price counted as often.

Term ids follow the total count.  Rare terms, most of any vocabulary, then lie
side by side with the same few counts, and their subtrees coincide.  The trees
are cut at a fixed height, and each block of ids is a task of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ftegrid.llm.numbering import numbered
from ftegrid.llm.words import terms
from ftegrid.session import stored

LEVELS = 12
UNIT = 1_000_000_000
# The leaf of an id that no term has.  It costs nothing.
UNUSED = -1


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """How far apart the sources of each language are, and which terms set each source apart.

    Terms are runs of letters, A-Z lower-cased.  A language keeps those found in
    ``least_docs`` of its documents.  The share of a term in a group, in units
    of one billionth, is p = 1 + floor(UNIT * (count + 1) / (N + V)) for N
    occurrences of the V kept terms.  The distance of share p from share q is
    floor((p - q)^2 / q).  All arithmetic is exact.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    * ``pair``: ``item`` is another source of the language, ``value`` the sum of
      distances of the group's shares from that source's over all kept terms.
    * ``term``: ``item`` is a term more usual in the group than in the whole
      language, ``value`` its distance.  Only the ``top`` first ranks are given.

    Ranks count from 1, highest value first, ties in the order of the item's
    bytes.  NULL in any of the three columns is read as empty text, and empty
    languages and sources are groups as any other.  A group without terms is
    compared too; where a language keeps no term, all values are 0.  Every row
    counts, repeated or not.  The sources of one language must fit into a task,
    as the result has a row for each pair of them.
    """
    counts = stored(_term_counts(docs, text, lang, source), "term-counts")
    totals = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    kept = totals.where((F.col("docs") >= least_docs) & (F.col("term") != "")).drop("docs")
    ids = stored(numbered(kept, [F.col("lang"), F.col("total").desc(), F.col("term")], "id"), "terms")
    ids = ids.withColumn("block", F.shiftright("id", LEVELS))

    used = stored(counts.select("lang", "source", "term", "n").join(ids, ["lang", "term"]), "kept-counts")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    whole = ids.groupBy("lang").agg(F.sum("total").alias("whole"), F.count(F.lit(1)).alias("vocabulary"))
    groups = counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0)
    # Every block needs all groups, as a term that a group lacks has a share too.
    blocks = groups.join(ids.select("lang", "block").distinct(), "lang", "left").na.fill(-1, ["block"])
    blocks = blocks.toDF(*blocks.columns)  # columns of its own, apart from those of ``used``

    by = ["lang", "block"]
    priced = used.groupBy(*by).cogroup(blocks.groupBy(*by)).applyInPandas(
        lambda key, found, members: _price(key[0], found, members, top), "lang string, source string, part string, item string, value bigint"
    )
    summed = stored(priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "distances")
    first = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = summed.withColumn("rank", F.row_number().over(first))
    pairs = ranked.where("part = 'pair'")
    return pairs.unionByName(ranked.where((F.col("part") == "term") & (F.col("rank") <= top)))


def _term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Occurrences ``n`` of each term and the documents that hold it, per group.

    Every group also has a row for the empty term, which stands for the group itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict = defaultdict(lambda: (Counter({b"": 0}), Counter({b"": 0})))
            for of_lang, of_source, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                occurrences, holders = groups[of_lang, of_source]
                found = terms(value)
                occurrences.update(found)
                holders.update(set(found))
            for (of_lang, of_source), (occurrences, holders) in groups.items():
                found = pa.array(occurrences, pa.binary()).cast(pa.string())
                numbers = [pa.array(n, pa.int64()) for n in (occurrences.values(), map(holders.__getitem__, occurrences))]
                group = [pa.repeat(pa.scalar(name, pa.string()), len(found)) for name in (of_lang, of_source)]
                yield pa.RecordBatch.from_arrays([*group, found, *numbers], ["lang", "source", "term", "n", "docs"])

    named = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.col(text).cast("binary").alias("text"),
    )
    parts = named.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, size: int, vocabulary: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / (size + vocabulary)), exact for counts up to 9 * 10^13."""
    whole, step = size + vocabulary, 100_000
    high, rest = np.divmod((counts + 1) * step, whole)
    return 1 + high * (UNIT // step) + rest * (UNIT // step) // whole


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def consed_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """One tree per row of ``leaves``, whose length is a power of two, with equal subtrees shared.

    Returns the distinct leaf values, for each level upwards the left and right
    halves of its distinct nodes, and the root of every row.
    """
    values, nodes = np.unique(leaves, return_inverse=True)
    nodes, levels, below = nodes.reshape(leaves.shape), [], len(values)
    while nodes.shape[1] > 1:
        halves, merged = np.unique(nodes[:, 0::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append((halves // below, halves % below))
        nodes, below = merged.reshape(len(nodes), -1), len(halves)
    return values, levels, nodes[:, 0]


def leaf_pairs(levels: list[tuple[np.ndarray, np.ndarray]], root: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of leaves that meet in two trees, and how often each does."""
    a, b, times = np.array([root]), np.array([other]), np.array([1])
    for left, right in reversed(levels):
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        size = int(b.max()) + 1
        pairs, where = np.unique(a * size + b, return_inverse=True)
        a, b = pairs // size, pairs % size
        times = np.bincount(where, np.concatenate([times, times]), len(pairs)).astype(np.int64)
    return a, b, times


def _price(lang: str, found: pd.DataFrame, members: pd.DataFrame, top: int) -> pd.DataFrame:
    """What one block of term ids adds to the distance of every pair of sources, and its best terms of each source."""
    members = members.sort_values("source", ignore_index=True)
    names, sizes = members["source"].to_numpy(), members["size"].tolist()
    whole, vocabulary = int(members["whole"].iloc[0]), int(members["vocabulary"].iloc[0])
    place = found["id"].to_numpy(np.int64) % 2**LEVELS
    leaves = np.full((len(names), 2**LEVELS), UNUSED, np.int64)
    leaves[:, place] = 0
    leaves[np.searchsorted(names, found["source"].to_numpy()), place] = found["n"]
    values, levels, roots = consed_trees(leaves)

    rows = []
    for i in range(len(names)):
        for j in range(i):
            a, b, times = leaf_pairs(levels, roots[i], roots[j])
            used = values[a] != UNUSED
            a, b, times = values[a[used]], values[b[used]], times[used]
            p, q = shares(a, sizes[i], vocabulary), shares(b, sizes[j], vocabulary)
            rows.append((names[i], "pair", names[j], int((distances(p, q) * times).sum())))
            rows.append((names[j], "pair", names[i], int((distances(q, p) * times).sum())))
    for name, size in zip(names, sizes, strict=True):
        own = found[found["source"] == name]
        p, q = shares(own["n"].to_numpy(np.int64), size, vocabulary), shares(own["total"].to_numpy(np.int64), whole, vocabulary)
        best = own.assign(value=distances(p, q))[p > q].sort_values("term", key=lambda t: t.str.encode("utf-8"))
        best = best.sort_values("value", ascending=False, kind="stable").head(top)
        rows += [(name, "term", term, value) for term, value in zip(best["term"], best["value"], strict=True)]
    out = pd.DataFrame(rows, columns=["source", "part", "item", "value"])
    out.insert(0, "lang", lang)
    return out
