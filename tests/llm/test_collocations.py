"""Collocations against brute force. All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillsight.llm import collocations
from tillsight.llm.collocations import tile_counts

ROWS = "lang string, text string, phrase string, n string, size string, key string"


def documents(spark, rows):
    """Rows whose further columns clash with names the operator uses."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], ROWS)


def by_brute_force(rows, least, top):
    count = {}
    for lang, text in rows:
        own = count.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, own in count.items():
        n = sum(f for phrase, f in own.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            longer = [f for other, f in candidates.items() if len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * f >= 50 * a for f in longer):
                continue
            score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = ["the", "OF", "new", "york", "city", "é", "É", "漢字", "a b", "c\x00d", "😀", " ", *[f"w{i}" for i in range(40)]]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [(None, None), ("en", ""), ("en", " .,;:\n"), ("xx", "alone"), (None, "new york " * 30), ("und", "new york. new\tyork\x0bcity " * 20)]
    for i in range(300):
        text = ""
        for word in rng.choices(words, weights, k=rng.randrange(120)):
            text += word + rng.choice([" ", " ", " ", " ", "\t ", ", ", "\n", "."])
        texts.append((rng.choice(["en", "en", "de", None]), text))
    return texts


@pytest.mark.parametrize("ids, buffer, distinct", [(1 << 18, 1 << 22, 200_000), (1 << 9, 500, 100), (1 << 9, 1 << 22, 10)])
def test_equals_brute_force(spark, corpus, monkeypatch, ids, buffer, distinct):
    # Few ids make most phrases count under their text; small buffers are emptied often.
    monkeypatch.setattr(collocations, "most_frequent", lambda phrases, limit: phrases.where("n > 150") if ids < 1000 else phrases)
    monkeypatch.setattr(collocations, "BUFFER", buffer)
    monkeypatch.setattr(collocations, "DISTINCT", distinct)
    found = collocations.collocations(documents(spark, corpus).repartition(3), least=10, top=50).collect()
    expected = by_brute_force(corpus, 10, 50)
    assert len(expected) > 80
    assert sorted(tuple(r) for r in found) == expected


def test_most_frequent_keeps_to_its_limit(spark):
    rows = spark.range(1000).selectExpr("id + 1 as n")
    kept = [r.n for r in collocations.most_frequent(rows, 100).collect()]
    assert 50 < len(kept) <= 100 and min(kept) == 1001 - len(kept)
    assert collocations.most_frequent(rows.where("n < 0"), 100).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(0, 100, 60_000), rng.integers(0, 1 << 18, 5000)])
    right = np.concatenate([rng.integers(256, 356, 60_000), rng.integers(0, 1 << 18, 5000)])
    found = dict(zip(zip(*(x.tolist() for x in tile_counts(left, right)[:2])), tile_counts(left, right)[2].tolist()))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_no_documents(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    assert collocations.collocations(documents(spark, [("en", None), (None, "")])).count() == 0
