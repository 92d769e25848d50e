"""Importance resampling against plain arithmetic, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ftegrid.llm.importance import BUCKETS, bit_planes, resample, weight

SCHEMA = "doc_id bigint, text string, score string, rank string, place string"


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % BUCKETS for r in runs)


def expected(docs, target, percent):
    found = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus, wanted = (sum((f for *_, f in side), Counter()) for side in (found, [features(t) for t in target]))
    s, t = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(BUCKETS)]
    rows = []
    for doc_id, words, runs in found:
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        total = sum(gains[b] * n for b, n in runs.items())
        score = total + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((words, (doc_id, sum(runs.values()), total, score)))
    usable = sorted((r for n, r in rows if n >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    most = len(usable) * percent // 100
    ranked = [(*r, i + 1 if i < most else None) for i, r in enumerate(usable)]
    return ranked + [(*r, None) for n, r in rows if n < 20]


def test_equals_plain_sums(spark):
    rng = random.Random(3)
    usual = [f"w{i}" for i in range(300)] + ["Été", "naïve", "x9"]
    docs = [(i, " ".join(rng.choices(usual, k=rng.choice([3, 19, 20, 60, 900])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "!? --"), (203, "same " * 30_000), (None, docs[3][1]), (5, docs[5][1]), (5, docs[5][1])]
    target = ["w1 w2 w3 w4", "Été w5 w1 w2", "", None]
    got = resample(
        spark.createDataFrame([(*d, "", "", "") for d in docs], SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent=30
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected(docs, target, 30))


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resample(docs, target).count() == 0
    one = resample(spark.createDataFrame([(1, "a b", "", "", "")], SCHEMA), target).collect()
    assert [r["rank"] for r in one] == [None]


def test_weight_by_bit_planes():
    rng = np.random.RandomState(1)
    counts, gains = rng.randint(0, 70_000, BUCKETS), rng.randint(-9000, 9000, BUCKETS)
    rises, falls = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    assert weight(bit_planes(counts), rises, falls) == int(counts @ gains)
    assert weight(bit_planes(np.zeros(BUCKETS, int)), rises, falls) == 0
