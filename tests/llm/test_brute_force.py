"""Corpus operators against plain Python on whole small tables, and the classifier against labels it never saw."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from tillsight.llm import licenses, secrets, sharding, toxicity, url_rules
from tillsight.llm.spot_signatures import fingerprint, likeness, spots
from tillsight.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_table(spark, sf001, "documents")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def base_secrets(text: str) -> list[tuple[int, int, str]]:
    flags = re.ASCII | re.IGNORECASE
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, flags)
    found = [(m.start(), 0, m.end(), "assign") for m in assign if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_secrets(docs, texts):
    rows = secrets.secret_report(docs).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 0
    for r in rows:
        found = base_secrets(texts[r.doc_id])
        kinds = Counter(kind for _, _, kind in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, b, kind in found).encode()).hexdigest()


def test_base_license_phrases(docs, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for r in licenses.scan_licenses(docs).collect():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert {label for _, label in found} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_site_rules(spark, sf0001):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = read_table(spark, sf0001, "pages")
    urls = {r.page_id: r.url or "" for r in pages.select("page_id", "url").collect()}
    for r in url_rules.judge_urls(pages).collect():
        _, found, rest = urls[r.page_id].partition("://")
        host = re.match("[^/?#]*", rest)[0] if found else ""
        path = re.match("[^?#]*", rest[len(host) :])[0] if found else ""
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        assert (r.host, r.path) == (host, path)
        split = [(rule, *rule.split("/", 1)) for rule in rules]
        fitting = [rule for rule, site, start in split if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}")]
        best = max(fitting, key=len, default=None)
        assert r.rule == best and (best is None or r.verdict == rules[best])


def test_shards(docs, texts):
    rows = sharding.assign_shards(docs, 10).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(text.encode()) + 16 for i, text in texts.items()}
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    largest = max(len(text.encode()) for text in texts.values())
    assert max(size.values()) - min(size.values()) <= 2 * largest


def test_likeness_is_that_of_the_spots(docs):
    rows = docs.select(spots(docs.text).alias("a")).limit(40).collect()
    sets = [set(r.a) for r in rows]
    pairs = docs.sparkSession.createDataFrame([(a.a, b.a, i, j) for i, a in enumerate(rows) for j, b in enumerate(rows)], "a array<int>, b array<int>, i int, j int")
    for r in pairs.select("i", "j", likeness(pairs.a, pairs.b).alias("likeness"), fingerprint(pairs.a).alias("f"), fingerprint(pairs.b).alias("g")).collect():
        a, b = sets[r.i], sets[r.j]
        exact = len(a & b) / len(a | b)
        assert r.likeness == pytest.approx(exact if min(len(a), len(b)) >= 0.1 * max(len(a), len(b)) else 0.0)
        assert (r.f == r.g) == (a == b)


def test_toxicity_of_unseen_labels(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    scored = toxicity.score_held_out(read_table(spark, sf001, "documents"), labels).where("held_out")
    rows = scored.join(labels.where("toxic is not null"), "doc_id").select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert better > 0.75


@pytest.mark.parametrize("labelled", [[], [(1, None), (None, 1)], [(1, 1), (2, 1)]])
def test_labels_of_one_kind_or_none_teach_nothing(spark, labelled):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    weights, _ = toxicity.train(docs, spark.createDataFrame(labelled, "doc_id long, toxic int"))
    assert weights == {}
