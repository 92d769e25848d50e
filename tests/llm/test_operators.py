"""The training-data operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ftegrid.llm import fingerprints, licenses, packing, queries, sharding, url_rules
from ftegrid.llm import near_duplicates as near
from ftegrid.llm.components import connected_components
from ftegrid.llm.embedding_duplicates import near_duplicate_vectors
from ftegrid.llm.mixing import mix_sources, shuffled_index, word_count
from ftegrid.llm.near_duplicates import BLOCK, connecting_links, connecting_pairs, met_in_blocks, missed_share, near_duplicates
from ftegrid.llm.numbering import leading_bits, running_total
from ftegrid.llm.quality import fit_quality
from ftegrid.llm.toxicity import fit_toxicity

DOCS = "doc_id bigint, text string, source string, score string"


def components(links, ids):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def prose(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 200)]
    found = connected_components(spark.createDataFrame([*path, *star, (7, 7), (2, 1)], "a bigint, b bigint"))
    got = {r["id"]: r["component"] for r in found.collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 200)}}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    bases = [prose(rng, rng.choice([30, 120, 300])) for _ in range(25)]
    shared = prose(rng, 60)
    texts = [edited(rng, b, rng.randrange(5)) for b in bases for _ in range(4)]
    texts += [edited(rng, bases[0], 2) for _ in range(200)]  # one large group near the threshold
    texts += [f"{shared} {prose(rng, 60)}" for _ in range(150)]  # a passage that many documents share
    texts += [texts[5], texts[5].upper(), "", None, "  \t ", "two words", "Two  words", "two", "x " * 3000]
    rows = [(i, t, None, "") for i, t in enumerate(texts)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = components(links, range(len(texts)))
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame([*rows, (None, texts[0], None, "")], DOCS)).collect()}
    nameless = got.pop(None)
    assert nameless["component_id"] is None and nameless["kept"]
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert all(r["kept"] == (i == expected[i]) for i, r in got.items())


@pytest.mark.parametrize("part", [near.PART, 40_000])
def test_near_copies_within_a_passage_shared_by_hundreds(spark, monkeypatch, part):
    monkeypatch.setattr(near, "PART", part)
    rng = random.Random(9)
    passage = prose(rng, 144)
    texts = []
    for _ in range(150):
        common = prose(rng, 6)  # brings two documents from similarity 0.70 to 0.7526
        texts += [f"{passage} {common} {prose(rng, 24)}" for _ in range(2)]
    texts += [f"{passage} {prose(rng, 30)}" for _ in range(300)]
    rows = [(i, t, None, "") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(c in (i, i - i % 2) for i, c in got.items()) and all(got[i] == i for i in range(300, 600))
    assert all(got[i + 1] == i for i in range(0, 300, 2))


def test_strays_meet_all_members_in_bounded_blocks(spark):
    columns = ["id", "IF(id < 1500, 0, id) AS component", "0L AS node", "0L AS main", "3000L AS size", "1500L AS strays", "'' AS sketch"]
    blocks = defaultdict(set)
    for r in met_in_blocks(spark.range(3000).selectExpr(*columns)).collect():
        blocks[r["block"]].add(r["id"])
    assert max(map(len, blocks.values())) <= 3 * BLOCK
    met = {(a, b) for ids in blocks.values() for a in ids if a >= 1500 for b in ids if a != b}
    assert len(met) == 1500 * 2999


def test_share_of_missed_pairs():
    assert missed_share(75) < 0.0005 and missed_share(75, branched=3) < 0.001


def test_connecting_pairs_span_all_components():
    alike = np.array([[1, 0.9, 0.8, 0.1, 0.7], [0.9, 1, 0.95, 0, 0.6], [0.8, 0.95, 1, 0, 0.2], [0.1, 0, 0, 1, 0.3], [0.7, 0.6, 0.2, 0.3, 1]])
    a, b = connecting_pairs(alike, np.arange(5), 0.65)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist(), strict=True)} == {frozenset(p) for p in [(0, 1), (1, 2), (0, 4)]}
    a, b = connecting_pairs(alike, np.array([0, 0, 0, 3, 3]), 0.65)
    assert [{*p} for p in zip(a.tolist(), b.tolist(), strict=True)] == [{0, 4}]


def test_connecting_links_are_fewer_than_the_sets():
    below = [np.array([*range(70), *range(100 * i, 100 * i + 15)], np.uint64) for i in range(1, 200)]  # all at similarity 0.7
    above = [np.array([*range(90), 100_000 + i], np.uint64) for i in range(50)]
    sets = below + above
    every = np.ones((len(sets), len(sets)), bool)
    links = connecting_links(sets, every, np.arange(len(sets)), 75)
    assert len(links) == 199 - 150 and all(i >= 199 and j >= 199 for i, j in links)
    assert len(connecting_links(sets, every, np.array([*range(199), *[199] * 25, *[224] * 25]), 75)) == 1


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.RandomState(4)
    centres = draw.normal(size=(30, 16))
    points = np.concatenate([centres + draw.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.15, 0.2)] + [centres[:1]] * 20)
    labels = [int(i % 3) for i in range(len(points))]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    rows = [(i, p.tolist(), labels[i]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0] * 3]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, points[0].tolist(), None), (None, points[0].tolist(), 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    by_id = {r["vec_id"]: r for r in got}
    expected = components(list(zip(*np.nonzero(near), strict=True)), range(len(points)))
    found = sum(by_id[i]["n_links"] for i in range(len(points)))
    assert found >= 0.99 * near.sum() and all(by_id[i]["n_links"] <= near[i].sum() for i in range(len(points)))
    assert sum(by_id[i]["component_id"] == expected[i] for i in range(len(points))) >= 0.98 * len(points)
    for key in [1000 + i for i in range(len(odd))] + [2000]:
        assert (by_id[key]["n_links"], by_id[key]["component_id"], by_id[key]["kept"]) == (0, key, True)


def test_running_total_over_null_groups(spark):
    rows = [(i, None if i % 3 == 0 else "abc"[i % 2], i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, g string, v int").withColumn("h", F.xxhash64("id")).cache()
    got = running_total(df, ["g"], leading_bits(F.col("h")), [F.col("h")], F.col("v"), "before").collect()
    for group in {r[1] for r in rows}:
        total = 0
        for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["h"] % 2**64):
            assert r["before"] == total
            total += r["v"]


def test_shuffled_index_is_a_permutation(spark):
    for size in (1, 2, 97, 256):
        df = spark.range(size).select(shuffled_index(F.col("id"), F.lit(size), F.lit(5)).alias("to"))
        assert sorted(r["to"] for r in df.collect()) == list(range(size))


def test_mixture_meets_targets_and_limits(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), rng.randrange(0, 900)) for i in range(900)] + [(7, "a", 50)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixture = mix_sources(sizes)
    sources = {r["source"]: r for r in mixture.sources.collect()}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(sum(r[2] for r in rows))
    spans = mixture.spans.join(mixture.documents, ["doc_id", "start"]).select("source", "doc_id", "size", "first_word", "words", "shard", "slot").collect()
    taken, by_doc = Counter(), Counter()
    for s in spans:
        assert 0 <= s["first_word"] and s["words"] >= 1 and s["first_word"] + s["words"] <= s["size"]
        taken[s["source"]] += s["words"]
        by_doc[s["doc_id"], s["size"]] += s["words"]
    for name, r in sources.items():
        assert taken[name] == pytest.approx(r["target"], rel=0.02)
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert all(n <= 3 * size for (_, size), n in by_doc.items())
    again = mix_sources(sizes.repartition(5)).spans.groupBy("doc_id").agg(F.sum("words").alias("n"))
    first = mixture.spans.groupBy("doc_id").agg(F.sum("words").alias("n"))
    assert first.exceptAll(again).isEmpty()


def test_mixture_of_nothing(spark):
    empty = mix_sources(spark.createDataFrame([], "doc_id bigint, source string, size bigint"))
    assert empty.spans.count() == 0
    wordless = mix_sources(spark.createDataFrame([(1, "a", 0)], "doc_id bigint, source string, size bigint"))
    assert wordless.spans.count() == 0


def test_shards_are_even_and_alike(spark):
    rows = [(i % 990, "hot" if i % 2 else [None, "b", "c"][i % 3]) for i in range(1003)]
    got = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id bigint, source string"), "doc_id", "source", shards=10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(s for _, s in rows).items():
        shares = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(shares[k] - n / 10) <= 2 for k in slots)


def test_fewer_rows_than_shards(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id bigint, source string")
    assert sorted(r["shard"] for r in sharding.interleaved_shards(rows, "doc_id", "source").collect()) == [0, 1, 2]
    assert sharding.interleaved_shards(rows.limit(0), "doc_id", "source").count() == 0


def test_bucket_bounds_are_optimal():
    from itertools import combinations

    rng = np.random.RandomState(1)
    lengths, counts = np.sort(rng.choice(100, 9, replace=False)) + 1, rng.randint(1, 50, 9)

    def padding(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    best = min(padding([*inner, lengths[-1]]) for inner in combinations(lengths[:-1], 2))
    assert padding(packing.bucket_bounds(lengths, counts, 3)) == best
    assert packing.bucket_bounds(lengths, counts, 20) == list(lengths)


def test_batches_fit_the_budget(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 0, 1, 5, 40, 300, 70_000])) for i in range(700)]
    got = packing.pack_by_length(spark.createDataFrame(rows, "doc_id bigint, n int"), "doc_id", "n", buckets=4, budget=1000).collect()
    assert sorted((r["doc_id"], r["n"] or 0) for r in got) == sorted((i, n or 0) for i, n in rows)
    batches = defaultdict(list)
    for r in got:
        assert r["padded_length"] >= max(1, r["n"] or 0)
        batches[r["padded_length"], r["batch"]].append(r["place"])
    for (length, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) * length <= 1000 or len(places) == 1
    assert packing.pack_by_length(spark.createDataFrame([], "doc_id bigint, n int"), "doc_id", "n").count() == 0


def test_word_count(spark):
    texts = ["a b", " a\u00a0b\tc\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in rows] == [2, 2, 0, 0]


def test_fingerprints_estimate_similarity():
    rng = random.Random(5)
    base = prose(rng, 2000).split()
    for shared in (2000, 1600, 1000, 0):
        other = " ".join(base[:shared] + prose(rng, 2000 - shared).split())
        jaccard = shared / (4000 - shared)
        got = fingerprints.likeness(*(fingerprints.fingerprint(t.encode()) for t in (" ".join(base), other)))
        assert got == pytest.approx(jaccard, abs=0.15)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(b" ") == ""
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness("", fingerprints.fingerprint(b"a")) == 0
    assert len(fingerprints.fingerprint(b"one")) == 2 * fingerprints.BINS


def test_url_parts_and_fixed_rules(spark):
    urls = ["http://A.example.ORG/es/1?x=/de/", "https://example.org/en/12#a", "x://org", "http://sub.com/de/", None, "no scheme/de/", "http://notexample.org/es/", "://h?q"]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    by_url = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert by_url[urls[0]] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert by_url[urls[1]] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert by_url[urls[2]][:3] == ("org", "", None)
    assert by_url[urls[3]][2:] == ("com/de/", "block")
    assert by_url[None] == ("", "", None, "allow") and by_url[urls[5]][:2] == ("", "")
    assert by_url[urls[6]][2:] == ("org/", "allow") and by_url[urls[7]][:2] == ("h", "")


def test_mined_url_rules_reach_other_hosts(spark):
    urls = [f"http://casino{i}.com/de/win/{i}" for i in range(40)] + [f"http://n{i}.org/en/{i}" for i in range(40)]
    urls += ["http://other.net/de/win/3", "http://other.net/en/3"]
    got = {r["url"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got[urls[-2]] == "block" and got[urls[-1]] == "allow"


def test_license_blocks_match_brute_force(spark):
    rng = random.Random(6)
    common = "the of under this is to and license version terms public".split()
    notices = list(licenses.TEMPLATES)
    texts = []
    for i in range(120):
        words = [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(99)}" for _ in range(rng.randrange(200))]
        if i % 3 == 0:
            notice = notices[i % len(notices)].split()
            rng.shuffle(notice)
            place = rng.randrange(len(words) + 1)
            words[place:place] = notice[: len(notice) - i % 2]
        texts.append(" ".join(words))
    texts += [None, "", "All rights; RESERVED cc by cc-by 4.0", "mit"]
    got = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")).collect()
    for row in got:
        words = licenses.notice_words((texts[row["doc_id"]] or "").encode())
        expected = set()
        for start in range(0, max(1, len(words)), licenses.STRIDE):
            block = set(words[start : start + 2 * licenses.STRIDE])
            shared = []
            for notice, label in licenses.TEMPLATES.items():
                template = set(notice.encode().split())
                if len(template & block) >= licenses.CONTAINMENT * len(template):
                    shared.append((template & block, template, label))
            for own, template, label in shared:
                if not any(own < more or (own == more and len(other) < len(template)) for more, other, _ in shared):
                    expected.add((label, start))
        assert {(b["label"], b["first_word"]) for b in row["found"]["blocks"]} == expected
    found = {r["doc_id"]: r["found"] for r in got}[len(texts) - 2]
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (9, 3, 0, 5)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; toxic rows hold made-up insults and poor rows are shouted or repeat words."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(900):
        words = prose(rng, rng.randrange(20, 200)).split()
        toxic, good = int(i % 5 == 0), int(i % 7 != 0)
        if toxic:
            for insult in ("grumblekin", "snorfler", "idiot"):
                words.insert(rng.randrange(len(words)), insult)
        text = " ".join(words)
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join(w for w in words[:20] for _ in range(9))
        docs.append((i, text, "s", "own column"))
        labels.append((i, good, toxic))
    docs += [(None, "text", None, None), (5000, None, None, None), (5001, "", None, None), (5002, "word " * 200_000, None, None)]
    labels += [(None, 1, 0), (7000, 1, 0), (5000, None, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


@pytest.mark.parametrize(("fit", "label"), [(fit_quality, "quality"), (fit_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(labelled, fit, label):
    docs, labels = labelled
    model = fit(docs, labels.where("doc_id % 4 <> 0 or doc_id is null"))
    scored = model.score(docs, into="chance")
    assert scored.columns == [*docs.columns, "chance"] and scored.count() == docs.count()
    assert scored.where("chance is null or chance < 0 or chance > 1").count() == 0
    judged = scored.join(labels, "doc_id").where("doc_id % 4 = 0 and doc_id < 900").collect()
    right = sum((r["chance"] >= 0.5) == bool(r[label]) for r in judged)
    assert right >= 0.95 * len(judged)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_classifiers_without_labels(labelled, fit):
    docs, labels = labelled
    assert fit(docs, labels.limit(0)).score(docs.limit(3)).where("score between 0 and 1").count() == 3


def test_different_texts_with_one_key_both_stay(spark):
    rng = random.Random(10)
    one, other, third = (prose(rng, 80) for _ in range(3))
    rows = [(1, one), (1, other), (2, one), (None, third), (None, third), (3, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert Counter(r["text"] for r in kept.collect()) == Counter([one, other, third, None])


def test_long_license_texts_are_found_anywhere(spark):
    rng = random.Random(12)
    templates = {prose(rng, 40): "forty", prose(rng, 300): "long"}
    texts = [f"{'x ' * place}{notice} {'y ' * 50}" for notice in [*templates, *licenses.BODIES] for place in range(0, 60, 7)]
    labels = [label for label in [*templates.values(), *licenses.BODIES.values()] for _ in range(0, 60, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = licenses.scan_licenses(docs, templates=templates | licenses.BODIES).collect()
    assert all(labels[r["doc_id"]] in {b["label"] for b in r["found"]["blocks"]} for r in got)


def test_vectors_of_several_lengths(spark):
    draw = np.random.RandomState(5)
    points = [draw.normal(size=n).tolist() for n in [16] * 40 + [8] * 10 + [1]]
    rows = [(i + 100 * copy, [x * (1 + copy) for x in p], 0) for i, p in enumerate(points) for copy in (0, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {i: i % 100 for i, *_ in rows}


def test_toxicity_with_few_toxic_labels(spark):
    """Invented prose; one text in 250 holds a common insult."""
    rng = random.Random(11)
    docs = [(i, prose(rng, 40) + " you idiot stupid moron" * (i % 250 == 0)) for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 250 == 0)) for i, _ in docs], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = fit_toxicity(docs, labels, most=300).score(docs).where("score >= 0.5").collect()
    assert {r["doc_id"] for r in found} == set(range(0, 3000, 250))


def test_url_rules_of_four_tokens(spark):
    tokens = ["a", "b", "c", "d"]
    rows = [(tokens, "block")] * 40 + [([t for t in tokens if t != left], "allow") for left in tokens for _ in range(40)]
    rules = url_rules.mined_rules(spark.createDataFrame(rows, "_tokens array<string>, verdict string")).collect()
    assert [(r["tokens"], r["confidence"]) for r in rules if r["verdict"] == "block"] == [(tokens, 1.0)]


def test_taken_words_of_texts_without_a_key(spark, tmp_path):
    rows = [(None if i % 2 else i, "w " * (i * 37 % 800), None, "ab"[i % 3 == 0]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, url string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    for source in "ab":
        of = [r for r in got if r["source"] == source]
        assert sum(r["taken"] for r in of) == pytest.approx(of[0]["target"], rel=0.02)


CLASHING = (
    "doc_id bigint, text string, lang string, source string, n_chars int, score string, key string, row string, doc string, "
    "length string, batch string, place string, padded_length string, times string"
)


def clashing_docs(spark, texts):
    own = [f"own {i}" for i in range(len(CLASHING.split(",")) - 5)]
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *own) for i, t, s in texts], CLASHING)


def test_every_stage_keeps_columns_and_survives_odd_texts(spark, labelled, tmp_path):
    rng = random.Random(12)
    labelled[1].write.parquet(str(tmp_path / "labels.parquet"))
    texts = [(i, r["text"], rng.choice("ab")) for i, r in enumerate(labelled[0].where("doc_id < 300").collect())]
    texts += [(1000, None, "a"), (1001, "", None), (1002, prose(rng, 30_000), "b"), (None, texts[0][1], "a"), texts[1], texts[1]]
    docs = clashing_docs(spark, texts)
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            got = stage(spark, given, str(tmp_path))
            assert set(docs.columns) <= set(got.columns), name
            rows = got.collect()
            if name != "packing":
                assert got.columns == docs.columns, name
                assert all(r["score"] == "own 0" and r["times"] == "own 8" for r in rows), name
            if given is docs:
                assert any(len((r["text"] or "").split()) > 2_000 for r in rows), name


def test_pipeline_as_a_whole(spark, labelled, tmp_path):
    docs = labelled[0].where("doc_id < 900")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labelled[1].write.parquet(str(tmp_path / "labels.parquet"))
    marks = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labelled[1].collect()}
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(900) if marks[i] == (1, 0)}
    assert len(kept & clean) > 0.9 * len(clean) and len(kept - clean) < 0.1 * (900 - len(clean))


def test_copies_are_spread_over_batches(spark):
    texts = [(i, f"w{i // 3} " * 20, "a") for i in range(300)]
    batches = defaultdict(set)
    for r in corpus_pipeline.pack(spark, clashing_docs(spark, texts).repartition(4), "").collect():
        batches[r["text"]].add(r["batch"])
    assert len({b for found in batches.values() for b in found}) == 1
    many = packing.pack_by_length(spark.range(6000).selectExpr("id", "20 AS n"), "id", "n", budget=400).collect()
    by_id = {r["id"]: r["batch"] for r in many}
    assert sum(by_id[i] == by_id[i + 1] == by_id[i + 2] for i in range(0, 6000, 3)) < 10


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "cc-by-nc-nd"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ],
)
def test_similar_licenses_are_told_apart(notice, label):
    finder = licenses.NoticeFinder(licenses.TEMPLATES | licenses.BODIES, {})
    words = licenses.notice_words(notice.encode())
    assert {found for found, *_ in finder.blocks(words, set(words))} == {label}


def test_bucket_bounds_of_many_lengths():
    rng = np.random.RandomState(2)
    lengths, counts = np.sort(rng.choice(100_000, 300, replace=False)) + 1, rng.randint(1, 10**6, 300)
    total = [0, *np.cumsum(counts).tolist()]
    best = [0] + [float("inf")] * 300
    for _ in range(5):
        best = [0] + [min(best[i], *(best[j] + (total[i] - total[j]) * int(lengths[i - 1]) for j in range(i))) for i in range(1, 301)]
    bounds = np.array(packing.bucket_bounds(lengths, counts, 5))
    assert int((counts * bounds[np.searchsorted(bounds, lengths)]).sum()) == best[-1]
