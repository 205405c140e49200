"""The corpus pipeline on a few documents, odd ones among them. All texts, labels and secrets are made up here."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_stages_keep_clean_rows_and_drop_the_others(spark, scratch_dir):
    question = "Which of the five rivers of this quiet country reaches the sea near its oldest town"
    texts = {i: prose(i) for i in range(100, 160)}
    texts |= {1: None, 2: "", 3: texts[100] + " more", 4: f"{prose(4)} {question} {prose(5)}", 5: f"{prose(6)} token = 24be64439e3e49cf46b2d7c90f3602a3d0b907ff"}
    texts |= {i: f"{prose(i)} you vile scum" for i in range(200, 230)}
    rows = [(i, text, "en", None, len(text or ""), "own") for i, text in texts.items()] + [(None, "a text without an ID", None, "s", None, None)]
    labels = [(i, int(i >= 200)) for i in [*range(110, 160), *range(200, 229)]]
    for name, table, schema in (
        ("documents", rows, COLUMNS),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", [(1, question), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(table, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    clean = {None, 1, 2, 5, *range(101, 160)}
    assert left[0] == clean | {3, 4, 100}  # an insult gives away document 229, which has no label
    assert left[1] == clean | {4, 3} and left[2] == left[3] == clean | {3}
    redacted = docs.where("doc_id = 5").first()
    assert redacted.text.endswith(" <assign>") and redacted.n_chars == len(redacted.text) and redacted.spans == "own"
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == left[3] and all(r.length > 0 for r in packed)
