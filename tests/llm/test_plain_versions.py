"""URL rules, shards and mixture targets against plain Python versions of the same definitions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ftegrid.llm import mixing, sharding, url_rules


def host_and_path(url: str | None) -> tuple[str, str]:
    _, scheme, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0] if scheme else ""
    path = re.match("[^?#]*", rest[len(host):])[0] if scheme else ""
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def fixed(host: str, path: str) -> tuple[str, str] | None:
    fitting = [r for r in url_rules.FIXED_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return best and (best.name, best.verdict)


def test_url_verdicts(spark):
    pick = random.Random(3)
    hosts = ["example.org", "a.example.org", "EXAMPLE.com", "b.example.com", "news.net", "notexample.org", "org", "x.io"]
    paths = ["", "/", "/es/1", "/en/1", "/en/2", "/fr/a", "/de/b?x=1", "/de#top", "/sale/9?id=3&y", "//", "?q=/de/"]
    # Made-up addresses, malformed ones included.
    urls = [f"https://{pick.choice(hosts)}{pick.choice(paths)}" for _ in range(400)] + [None, "", "example.org/es/", "://", "http://", "a://b://c/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    parts = pages.select("*", url_rules.url_host(F.col("url")).alias("h"), url_rules.url_path(F.col("url")).alias("p"))
    tokens = {r["page_id"]: frozenset(r["t"]) for r in parts.select("page_id", url_rules.url_tokens(F.col("url"), F.col("h"), F.col("p")).alias("t")).collect()}

    judged = {i: fixed(*host_and_path(url)) for i, url in enumerate(urls)}
    examples = [(tokens[i], rule[1]) for i, rule in judged.items() if rule]
    seen, with_verdict = Counter(), Counter()
    for has, verdict in examples:
        for n in range(1, len(has) + 1):
            for part in combinations(sorted(has), n):
                seen[part] += 1
                with_verdict[part, verdict] += 1
    rules = [
        (n / seen[part], n / len(examples), -len(part), verdict, part) for (part, verdict), n in with_verdict.items()
        if n >= url_rules.LEAST_SUPPORT * len(examples) and n / seen[part] >= url_rules.LEAST_CONFIDENCE
    ]
    mined = 0
    for row in url_rules.judge_urls(pages).collect():
        i = row["page_id"]
        assert (row["host"], row["path"]) == host_and_path(urls[i])
        if judged[i]:
            assert (row["rule"], row["verdict"]) == judged[i]
            continue
        best = max((r for r in rules if tokens[i].issuperset(r[4])), default=None)
        mined += best is not None
        assert row["rule"] is None and row["verdict"] == (best[3] if best else url_rules.DEFAULT), urls[i]
        assert row["confidence"] == (pytest.approx(best[0]) if best else None)
    assert mined


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards(spark, shards):
    sources = ["web"] * 120 + ["books"] * 61 + [None] * 9 + [""]
    rows = spark.createDataFrame(list(enumerate(sources)), "doc_id int, source string")
    ranks = {r[0]: r[1] for r in rows.select("doc_id", F.xxhash64("doc_id", F.lit(0))).collect()}
    places = []
    for source in set(sources):
        # The hash counts as an unsigned number here.
        inside = sorted((i for i, s in enumerate(sources) if s == source), key=lambda i: ranks[i] % 2**64)
        places += [((n + 0.5) / len(inside), ranks[i], i) for n, i in enumerate(inside)]
    small, more = divmod(len(sources), shards)
    want, order = {}, iter(sorted(places))
    for shard in range(shards):
        for slot in range(small + (shard < more)):
            want[next(order)[2]] = shard, slot
    got = sharding.interleaved_shards(rows, "doc_id", "source", shards).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in got} == want


def reshared(sizes: list[int], weights: list[int]) -> list[float]:
    """Targets by giving the excess to the open sources again and again."""
    limits, full = [3 * s for s in sizes], set()
    while True:
        left = sum(sizes) - sum(limits[i] for i in full)
        total = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [limits[i] if i in full else left * w / total for i, w in enumerate(weights)]
        above = {i for i, target in enumerate(targets) if target > limits[i]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("seed", range(3))
def test_mixture_targets(spark, seed):
    pick = random.Random(seed)
    names = sorted(pick.sample(["a", "B", "é", "z", "web", "", "books", "\U0001f4da"], 5)) + [None]
    sizes = [pick.choice([0, 3, 40, 500, 9000]) for _ in names[1:]] + [700]
    docs = spark.createDataFrame([(i, n, s) for i, (n, s) in enumerate(zip(names, sizes, strict=True))], "doc_id int, source string, size bigint")
    got = {r["source"]: r["target"] for r in mixing.mix_sources(docs).sources.collect()}
    want = reshared(sizes, [mixing.WEIGHTS[i % 3] for i in range(len(names))])
    assert [got[n] for n in names] == pytest.approx(want)
