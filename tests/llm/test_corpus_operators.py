"""Corpus operators against brute force and on odd rows. All texts, secrets and labels are made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import decontamination, licenses, near_duplicates, packing, secrets, sharding, toxicity, url_rules, warc
from tillsight.llm.spot_signatures import fingerprint, likeness, spots
from tillsight.llm.tokens import encoder
from tillsight.llm.trigrams import trigram_query

DOCS = "doc_id long, text string, source string, lang string, n_chars long, spans string, kept string, window string"
TOKEN = "token = 24be64439e3e49cf46b2d7c90f3602a3d0b907ff"  # not a real one


def documents(spark, texts):
    """Rows whose further columns clash with names the operators use."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, "en", 1, "x", "x", "x") for i, t in texts], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(words(1, 30_000))
    texts = [(1, None), (2, ""), (3, " \n\x01 "), (4, "one"), (5, long), (6, long), (7, TOKEN), (7, TOKEN), (None, "no id"), (None, None), (8, "İ é 漢字 😀")]
    return documents(spark, texts)


OPERATORS = {
    "secrets": secrets.secret_report,
    "licenses": licenses.scan_licenses,
    "packing": packing.pack_documents,
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "near_duplicates": near_duplicates.near_duplicates,
    "toxicity": lambda docs: toxicity.score(docs, ({}, 0.0)),
    "leaks": lambda docs: decontamination.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).collect()
    if name == "packing":
        assert sum(r["start"] == 0 for r in rows) == odd.count()
    elif name == "leaks":
        assert {(r.doc_id, r.item_id) for r in rows} >= {(5, "6"), (6, "5")}
    else:
        assert len(rows) == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_secret_spans_and_redaction(spark):
    texts = [(1, f"é {TOKEN} AKIA{'A' * 12} x"), (2, "token=short token: 'abcdefgh'"), (3, "nothing")]
    found = secrets.find_secrets(documents(spark, texts))
    rows = {r.doc_id: r for r in found.select("doc_id", secrets.span_text(F.col("spans")).alias("s"), secrets.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert rows[1].s == "assign:2:50,hex:10:50,access:51:67" and rows[1].t == "é <assign> <access> x"
    assert rows[2].s == "assign:12:28" and rows[3].s == "" and rows[3].t == "nothing"


def test_redaction_leaves_no_part_of_a_private_key(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(400)] + ["Qk3x/w=="]  # random characters, not a real key
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    whole = [sep.join([begin, *lines, end]) for sep in ("\n", "\r\n", "\\n", " ", '\\n" +\n  "')] + ["\n".join([begin, *headers, *lines, end])]
    cut = [sep.join([begin, *lines]) for sep in ("\n", "\r\n", "\\n", " ", "\n\n")] + ["\n".join([begin, *headers, *lines])]
    texts = [f"Before\n{key}\n\nThen we go on - as before." for key in whole + cut] + [f"Only {begin} is here.\nNote: no key"]
    found = secrets.find_secrets(documents(spark, list(enumerate(texts))))
    clean = [r.t for r in found.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("spans")).alias("t")).collect()]
    assert clean == ["Before\n<private_key>\n\nThen we go on - as before."] * (len(texts) - 1) + ["Only <private_key> is here.\nNote: no key"]


def test_redaction_keeps_prose_about_private_keys(spark):
    text = 'It starts with "-----BEGIN PRIVATE KEY-----" and holds base64.\n\nMore follows later.\n\nIt ends with "-----END PRIVATE KEY-----" as well.'
    found = secrets.find_secrets(documents(spark, [(1, text)])).select(secrets.redact(F.col("text"), F.col("spans")).alias("t")).first()
    assert found.t == text.replace("-----BEGIN PRIVATE KEY-----", "<private_key>")


def test_long_lists_of_secrets(spark):
    rng = random.Random(8)
    hashes = [f"{rng.getrandbits(128):032x}" for _ in range(3000)]  # random digits, no secrets
    gaps = [rng.choice([" ", " é😀 ", "\n", " word " * rng.randrange(1, 60)]) for _ in hashes]
    text = "".join(h + gap for h, gap in zip(hashes, gaps))
    row = secrets.find_secrets(documents(spark, [(1, text)])).select("spans", secrets.redact(F.col("text"), F.col("spans")).alias("t")).first()
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)]
    assert row.t == re.sub("[0-9a-f]{32,}", "<hex>", text)


def test_overlapping_secrets_become_one(spark):
    spans = "array<struct<start:int,end:int,kind:string>>"
    rows = spark.createDataFrame([("0123456789", [(0, 2, "a"), (1, 6, "b"), (3, 4, "c"), (5, 8, "d"), (8, 9, "e")]), ("ab", [(0, 2, "f")]), ("ab", [])], f"text string, spans {spans}")
    assert [r[0] for r in rows.select(secrets.redact(F.col("text"), F.col("spans"))).collect()] == ["<a><e>9", "<f>", "ab"]


def test_trigram_queries_hold_for_every_match():
    matches = ["password: hunter2hunter2", "API_KEY='abcdefgh1'", f"AKIA{'B' * 12}", "sk_live_" + "a" * 20, "-----BEGIN RSA PRIVATE KEY-----"]
    for text in matches:
        rules = [r for r in secrets.RULES if re.search(r.regex, text)]
        assert rules and all(any(all(t in text.lower() for t in clause) for clause in trigram_query(r.regex)) for r in rules)


def test_license_places_and_suppression(spark):
    text = "MIT License, mit license. Licensed under CC BY-NC 4.0 and the Apache License, Version 2.0"
    row = licenses.scan_licenses(documents(spark, [(1, text)])).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (4, 0, 13, "apache,cc-by,mit")
    assert row.labels == "apache,apache-2.0,cc-by,cc-by-nc-4.0,mit"


def test_short_license_notices(spark):
    notices = {
        "https://opensource.org/licenses/MIT": "mit", "Licensed under MIT": "mit", "MIT licence": "mit", "GNU GPL v3": "gpl-3.0", "GNU GPL": "gpl",
        "See https://opensource.org/license/bsd-3-clause": "bsd-3-clause", "the Boost Software Licence": "bsl-1.0", "Submit it under it": "",
        "released under the terms of the GPL version 2": "gpl-2.0", "Licensed under Apache 2.0": "apache-2.0",
    }
    rows = licenses.scan_licenses(documents(spark, list(enumerate(notices)))).orderBy("doc_id").collect()
    assert {text: r.labels for text, r in zip(notices, rows)} == notices


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for i in range(300):
        own = words(i % 40, 80)
        for _ in range(rng.randrange(8)):
            own[rng.randrange(80)] = f"x{rng.random()}"
        texts.append((i, " ".join(own)))
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(78)} for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        new = {a: min(root[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])) for a in sets}
        if new == root:
            break
        root = new
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert found == root


def test_leaks_with_exchanged_values(spark):
    item = "A shop sells apples. Yesterday Anna bought 12 apples and paid 30 euros, then Anna gave 5 of them away."
    changed = item.replace("Anna", "Boris").replace("12", "40").replace("30", "90")
    mixed = item.replace("then Anna", "then Carla")
    texts = [(1, f"some words before {item}"), (2, changed), (3, mixed), (4, "A shop sells pears and other fruit every day of the week.")]
    benchmark = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    found = {r.doc_id: r.exact for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {1: True, 2: False}


def leaks(spark, item, *texts):
    """Which of ``texts`` hold ``item``, and whether unchanged."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id: r.exact for r in decontamination.find_leaks(documents(spark, list(enumerate(texts))), benchmark).collect()}


def test_leaks_of_items_full_of_numbers_and_names(spark):
    for item in ("Compute 12 + 34 - 56 + 78 + 90", "Who Wrote The Novel Pride And Prejudice?"):
        assert leaks(spark, item, f"Try this one: {item} Then go on.", "Compute 1 + 2 - 3 + 4 + 5", "Who Sang The Song Love And Hate?") == {0: True}


def test_leaks_with_longer_names_and_added_words(spark):
    item = "on the way home we saw that old Anna sold seven of her best hats today"
    assert leaks(spark, item, item, item.replace("Anna", "Mary Ann Smith"), f"{item[:30]} nothing at all") == {0: True, 1: False}
    longer = "before it rained we had seen that the old shop down there sold only seven of its best hats"
    assert leaks(spark, longer, longer.replace("old shop", "old red shop")) == {0: True}


def test_leaks_wherever_an_item_starts(spark):
    item = "What is the capital of France today?"
    for before in ("", "Geography quiz\n", "Geography Quiz\n", "He asked: ", "and then "):
        texts = [before + item, before + item.replace("France", "New Zealand"), before + item.replace(" capital", "\ncapital")]
        assert leaks(spark, item, *texts, before + "What is the price of France today?") == {0: True, 1: False, 2: True}
    item = "Did Anna buy twelve old apples and then give Anna back her money?"
    assert leaks(spark, item, f"So {item}", f"So {item.replace('Anna', 'Boris')}", f"So {item.replace('give Anna', 'give Boris')}") == {0: True, 1: False}


def test_packing_is_a_round_trip(spark):
    texts = [(i, " ".join(words(i, 40 * (i % 7))) + "  \n end") for i in range(60)]
    texts += [(60, "Models end a text with <|endoftext|> or with<|endoftext|><|endoftext|>  two"), (61, "<|endoftext|>")]
    pieces = packing.pack_documents(documents(spark, texts), sequence_tokens=64, window_tokens=512).orderBy("sequence_id", "offset").collect()
    filled, ids = collections.Counter(), collections.defaultdict(dict)
    for p in pieces:
        assert p.offset == filled[p.sequence_id] and p.length * 4 == len(p.ids)
        filled[p.sequence_id] += p.length
        ids[p.doc_id][p.start] = p.ids
    assert all(n == 64 for s, n in filled.items() if s < max(filled))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts:
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert b"".join(v for _, v in sorted(ids[i].items())) == b"".join(x.to_bytes(4, "little") for x in expected)
    assert len(encoder().encode("a  b")) % 2 == 0


def test_small_sources_are_packed_in_useful_pieces_and_shares_hold():
    totals = {"web": 600_000_000, "books": 399_000_000, "rare": 500, "small": 999_500}
    mixture = packing.Mixture(totals, None, 1 << 20, 1024)
    assert len(list(mixture.runs("rare", 0, 500))) == 1
    for windows in (10, 100, 900):
        share = np.array(list(totals.values())) / sum(totals.values()) * windows * (1 << 20)
        assert (abs(mixture.given(windows) - share) <= 1024).all()
    assert mixture.given(954).tolist() == list(totals.values())
    # All runs together fill every place once.
    mixture = packing.Mixture({"a": 5000, "b": 70, "c": 1}, {"a": 0.5, "b": 0.4, "c": 0.1}, 300, 64)
    places = [place + i for queue, n in (("a", 5000), ("b", 70), ("c", 1)) for _, start, end, place in mixture.runs(queue, 0, n) for i in range(end - start)]
    assert sorted(places) == list(range(5071))


def test_shards_are_even_and_gapless(spark):
    rows = sharding.assign_shards(documents(spark, [(i, "x" * (i % 90)) for i in range(2000)]), 7).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 7 and max(size.values()) - min(size.values()) < 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard(spark):
    texts = [(i, f"text {i // 4} " * 9) for i in range(4000)]
    rows = sharding.assign_shards(documents(spark, texts).withColumn("source", F.lit("s")), 8).collect()
    shards = collections.defaultdict(set)
    for r in rows:
        shards[r.doc_id // 4].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 7  # one group at most for each cut


def test_archives_are_a_round_trip(spark, tmp_path):
    tricky = "é\x01\r\n\r\nWARC/1.1\r\n" * 5000
    pages = [(1, "u", None), (2, None, ""), (3, "a\nb", tricky), (4, "x", tricky), (5, "x", "hi"), (None, "n", "hi")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), segment_bytes=1000)
    found = {r.page_id: r for r in warc.page_report(warc.read_payloads(spark, str(tmp_path / "a"))).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: 1, 4: 3}


def test_counterfactual_penalty_frees_neutral_mentions():
    insults = [({"muslims", "idiots"}, 1)] * 20 + [({"idiots"}, 1)] * 5 + [({"christians", "meet"}, 0)] * 20 + [({"meet"}, 0)] * 5
    rows = [[dict(toxicity.feature_counts(f(w))) for w, _ in insults] for f in (set, toxicity.counterfactual)]
    labels = np.array([y for _, y in insults], float)
    score = {}
    for penalty in (0.0, 10.0):
        weights, bias = toxicity.fit(*rows, labels, penalty, 1e-3)
        score[penalty] = sum(weights.get(f, 0) for f in toxicity.features_of("muslims")) - sum(weights.get(f, 0) for f in toxicity.features_of("christians"))
    assert abs(score[10.0]) < abs(score[0.0]) / 2


def test_url_rules(spark):
    urls = ["http://a.example.com/en/x", "https://WWW.example.com/en/", "x://net/es/1?q", "http://nets/es/", "http://com", None, "plain", "http://a.org/ads/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    none = (None, "allow")
    assert found == {0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: ("net/es/", "block"), 3: none, 4: none, 5: none, 6: none, 7: (None, "block")}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_fingerprints(spark):
    text = "The cat sat on the mat and the dog ran to the old barn in a storm"
    df = documents(spark, [(1, text), (2, text.upper()), (3, None), (4, "")]).select("doc_id", spots(F.col("text")).alias("s"))
    rows = {r.doc_id: r for r in df.select("doc_id", fingerprint(F.col("s")).alias("f"), likeness(F.col("s"), F.col("s")).alias("l")).collect()}
    assert rows[1].f == rows[2].f != rows[3].f == rows[4].f and rows[1].l == 1.0


def test_fingerprints_cover_texts_without_function_words(spark):
    menu = "Menu today: " + " ".join(words(4, 60))
    prose = "The cat sat on the mat and the dog ran to the old barn. "
    texts = [menu, menu + " soup", "Menu today: " + " ".join(words(5, 60)), prose + menu, prose + menu.replace(menu.split()[40], "soup"), "red hot soup bowl", "red hot soup plate"]
    df = documents(spark, list(enumerate(texts))).select("doc_id", spots(F.col("text")).alias("s"))
    found = {r.doc_id: set(r.s) for r in df.collect()}
    alike = lambda a, b: len(found[a] & found[b]) / len(found[a] | found[b])
    assert 0.9 < alike(0, 1) < 1 and alike(0, 2) < 0.1 and 0.8 < alike(3, 4) < 1 and alike(5, 6) < 1
