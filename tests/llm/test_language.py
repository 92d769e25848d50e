"""Language identification on invented words, and the sum over segmentations against brute force."""

from __future__ import annotations

import random
from base64 import b64encode

import numpy as np
import pytest

from ftegrid.llm.language import LONGEST, Pieces, fit_languages, letter_runs

SCHEMA = "doc_id bigint, text string, lang string, score string"
PIECES = [b" ", b"a", b"b", b"ab", b" ab", b"aba", b"ba", b" a", b"\xc3\xa9"]


def summed(word, chance):
    """The probability of ``word`` over all ways to cut it, one by one."""
    return 1.0 if not word else sum(p * summed(word[len(k) :], chance) for k, p in chance.items() if word.startswith(k))


def test_forward_sum_and_expected_pieces():
    pieces = Pieces(PIECES)
    names = sorted(set(PIECES) | {bytes([i]) for i in range(256)})
    chances = np.random.RandomState(2).rand(pieces.size, 2) / 20
    words = [b" abab", b" a", b" babaab", "é".encode(), b" abba", b" abab"]
    found = pieces.log_likelihood(words, chances)
    for lang in (0, 1):
        chance = dict(zip(names, chances[:, lang], strict=True))
        assert np.allclose(np.exp(found[:, lang]), [summed(w, chance) for w in words])
    # Raising the chance of a piece slightly shows how often it is expected.
    lang = np.array([0, 1, 0, 1, 0, 0])
    expected = pieces.expected(words, lang, np.arange(1, 7), chances)
    at, step = names.index(b"ab"), 1e-6
    more = chances.copy()
    more[at] *= 1 + step
    slope = (pieces.log_likelihood(words, more) - found)[np.arange(6), lang] * np.arange(1, 7) / step
    assert expected[at].sum() == pytest.approx(slope.sum(), rel=1e-3)


def test_long_runs_are_scored_whole():
    runs = letter_runs("x" * 100_000)
    assert b"".join(runs) == b" " + b"x" * 100_000 and max(map(len, runs)) == LONGEST
    chances = np.full((Pieces([]).size, 1), 1e-9)
    assert np.isfinite(Pieces([]).log_likelihood(runs[:3], chances)).all()


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "small.ranks"
    lines = [b64encode(p) + b" " + str(i).encode() for i, p in enumerate([b" ka", b"ka", b"lo", b" lo", b"mi", b" mi", b"tu", b" tu"])]
    path.write_bytes(b"\n".join(lines) + b"\n")
    return str(path)


def text(rng, parts, words=30):
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(words))


def test_held_out_documents_and_odd_rows(spark, vocabulary):
    rng = random.Random(9)
    kinds = {"x": ["ka", "lo"], "y": ["mi", "tu"], "z": ["ka", "tu"]}
    rows = [(i, text(rng, kinds[lang]), lang, "") for i, lang in enumerate(list(kinds) * 40)]
    rows += [(900, text(rng, ["ka", "mi"]), None, ""), (901, None, "x", ""), (902, "12 ?", "y", ""), (None, rows[0][1], "x", "")]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA), vocabulary, most=25)
    assert model.names == ["x", "y", "z"]
    fresh = [(i, text(rng, kinds[lang], 12), lang, "") for i, lang in enumerate(list(kinds) * 20)]
    odd = [(100, None, "und", ""), (101, "", "und", ""), (102, "7 * 6", "und", ""), (103, "KALO " * 20_000, "x", ""), (None, "tumi tumi", "y", "")]
    got = model.predict(spark.createDataFrame(fresh + odd + fresh[:1], SCHEMA)).collect()
    assert [r["lang_pred"] for r in got] == [r["lang"] for r in got]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_without_labels(spark, vocabulary):
    docs = spark.createDataFrame([(1, "kalo", None, ""), (2, None, None, "")], SCHEMA)
    got = fit_languages(docs, vocabulary).predict(docs).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0), ("und", 1.0)]
    assert fit_languages(docs.limit(0), vocabulary).predict(docs.limit(0)).count() == 0
