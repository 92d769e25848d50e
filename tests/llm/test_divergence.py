"""Source divergence against plain loops over all terms, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ftegrid.llm import divergence
from ftegrid.llm.divergence import UNIT, consed_trees, leaf_pairs, shares, source_divergence

SCHEMA = "text string, lang string, source string, term string, id string"


def expected(docs, top):
    holders, groups, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        holders[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
        totals[lang or ""].update(terms)
    rows = set()
    for lang, whole in totals.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def share(counts, kept=kept):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + UNIT * (counts[t] + 1) // size for t in kept}

        usual = share(whole)
        of = {source: share(counts) for (name, source), counts in groups.items() if name == lang}
        for source, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()) for item, q in of.items() if item != source]
            own = [t for t in kept if groups[lang, source][t] and p[t] > usual[t]]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in own]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


def test_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(divergence, "LEVELS", 5)  # many blocks for few terms
    rng = random.Random(5)
    usual = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 4))) for _ in range(250)]
    docs = [
        (" ".join(rng.choices(usual[:: rng.choice([1, 2])], k=40)), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", None])) for _ in range(90)
    ]
    docs += [("once only", "xx", "a"), ("", "xx", "b"), (None, "xx", None), ("12 34", "en", "empty"), ("AB ab " * 20_000, "en", "a")] + docs[:2]
    got = source_divergence(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA), top=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_subtrees_are_one_node():
    leaves = np.array([[1, 2, 1, 2, 0, 0, 0, 0], [0, 0, 0, 0, 1, 2, 1, 2]])
    values, levels, roots = consed_trees(leaves)
    assert [len(left) for left, _ in levels] == [2, 2, 2]
    a, b, times = leaf_pairs(levels, roots[0], roots[1])
    assert Counter(dict(zip(zip(values[a].tolist(), values[b].tolist(), strict=True), times.tolist(), strict=True))) == Counter(
        zip(leaves[0].tolist(), leaves[1].tolist(), strict=True)
    )


def test_shares_of_large_counts():
    count, size, vocabulary = 8 * 10**13, 9 * 10**13 - 7, 10**6 + 3
    assert shares(np.array([count]), size, vocabulary)[0] == 1 + UNIT * (count + 1) // (size + vocabulary)
