"""License notices in documents, by ordered signature rules.

One pass over the texts, without a shuffle: each text is reduced to its words,
keywords choose the families of rules worth trying, their regular expressions
give detections, and detections that lie inside another or lose an overlap to a
more specific rule are dropped.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import match_spans
from tillsight.llm.license_rules import signature_rules

#: Phrases that are always reported, whatever the rules make of their place.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

NOT_WORD = "[\\x00-/:-`{-\\x7f]+"
RULE = "array<struct<rank:int,label:string,strength:double,regex:string,required:string>>"
DETECTION = "array<struct<start:int,end:int,rank:int,label:string,strength:double>>"


def as_words(text: Column) -> Column:
    """Words in lower case with one space before and after each; a single space where there are none.

    No phrase or rule holds a letter that a non-ASCII capital could turn into,
    so the faster full lower-casing finds the same places as one of A-Z only.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), NOT_WORD, " ")


def words_before(words: Column, position: Column) -> Column:
    """How many words of ``words`` start before a word's position."""
    before = F.substring(words, F.lit(1), position)
    return (F.length(before) - F.length(F.replace(before, F.lit(" "))) - 1).cast("long")


def whole_words(regex: str | Column) -> Column:
    regex = F.lit(regex) if isinstance(regex, str) else regex
    return F.concat(F.lit("(?<= )(?:"), regex, F.lit(")(?= )"))


def detect(words: Column) -> Column:
    """All detections in a text's words, ordered by start, the longest and most specific first."""
    rules = signature_rules()
    table = F.create_map(
        *[
            x
            for keyword, family in rules.items()
            for x in (F.lit(keyword), F.array(*[F.struct(*map(F.lit, rule)) for rule in family]).cast(RULE))
        ]
    )
    keywords = F.array_compact(F.array(*[F.when(F.contains(words, F.lit(keyword)), F.lit(keyword)) for keyword in rules]))
    tried = F.filter(F.flatten(F.transform(keywords, lambda keyword: table[keyword])), lambda rule: F.contains(words, rule["required"]))
    found = F.transform(
        tried,
        lambda rule: F.transform(
            match_spans(words, whole_words(rule["regex"])),
            lambda m: F.struct(m["start"], -m["end"], rule["rank"], rule["label"], rule["strength"]),
        ),
    )
    return F.transform(F.array_sort(F.flatten(found)), lambda d: F.struct(d["start"], -d["col2"], d["rank"], d["label"], d["strength"])).cast(DETECTION)


def resolve(detections: Column) -> Column:
    """Detections that remain: none lies inside another, and of two that overlap the lower rank stays."""

    def step(kept: Column, new: Column) -> Column:
        last = F.element_at(kept, -1)
        added = F.concat(kept, F.array(new))
        return (
            F.when((F.size(kept) == 0) | (new["start"] >= last["end"]), added)
            .when((new["end"] <= last["end"]) | (new["rank"] > last["rank"]), kept)
            .otherwise(F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new)))
        )

    return F.aggregate(detections, F.array().cast(DETECTION), step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document (doc_id, text).

    Returns doc_id, n_words, the places of the fixed phrases (n_base,
    first_word, last_word, base_labels), labels, which adds those of the rules,
    score, the strength of the best evidence from 0 to 1, and notices, the
    detections with their word positions. A null or empty text has no words and
    no labels. Each row is judged alone, so null or repeated IDs do no harm;
    other columns are ignored.
    """
    words = docs.select("doc_id", as_words(F.col("text")).alias("words"))
    phrase = "|".join(PHRASES)
    has_phrase = functools.reduce(Column.__or__, [F.contains(F.col("words"), F.lit(p)) for p in PHRASES])
    label_of = F.create_map(*[F.lit(x) for item in PHRASES.items() for x in item])
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    found = words.withColumn(
        "base", F.when(has_phrase, match_spans(F.col("words"), whole_words(phrase))).otherwise(none)
    ).withColumn("detections", detect(F.col("words")))
    found = found.withColumn("kept", F.when(F.size("detections") == 0, F.col("detections")).otherwise(resolve(F.col("detections"))))
    found = found.withColumn("base_found", F.array_sort(F.array_distinct(F.transform("base", lambda m: label_of[m["match"]]))))
    text = F.col("words")
    return found.select(
        "doc_id",
        words_before(text, F.length(text)).alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.when(F.size("base") > 0, words_before(text, F.get("base", F.lit(0))["start"])).alias("first_word"),
        F.when(F.size("base") > 0, words_before(text, F.element_at("base", -1)["start"])).alias("last_word"),
        F.array_join("base_found", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_found", F.transform("kept", lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("kept", lambda d: d["strength"])), F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"),
        F.transform(
            "kept",
            lambda d: F.struct(words_before(text, d["start"]).alias("first_word"), words_before(text, d["end"] + 1).alias("end_word"), d["label"].alias("label")),
        ).alias("notices"),
    )
