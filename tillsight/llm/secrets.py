"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression gives a Boolean trigram query. The index lists,
for every trigram that some query names, the documents holding it; intersecting
its postings leaves the candidates of each rule, and only those run the
expression. Rules without mandatory trigrams run on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import MARK, let, match_spans, running
from tillsight.llm.trigrams import trigram_query


class SecretRule(NamedTuple):
    """A kind of secret; ``group`` of a match needs at least ``least`` characters, else the match is dropped."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

#: The next line of a key, also where line breaks are written as escapes in a string, with what may stand before the line and after it.
NEXT_LINE = r"""[\x20\t"'+,>|#*]*+(?:\\r\\n|\\n|\r?\n)[\x20\t"'>|#*]*+"""
LINE_END = r"""(?=[\x20\t"'+,;]*+(?:[\r\n\\]|$))"""

KEY_END = r"-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"

#: A private key lasts to its END line if only key material lies before that: headers, then long runs of base64 close to each other.
#: Without an END line it lasts as long as its base64: headers, then long runs or whole lines, then a short rest.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:(?:{NEXT_LINE}[A-Za-z-]++:[^\r\n\\]*+)*+(?:[^-]{{0,16}}?[A-Za-z0-9+/]{{24,}}+=*+)++[^-]{{0,80}}?{KEY_END}"
    rf"|(?:(?:(?:{NEXT_LINE}[A-Za-z-]++:[^\r\n\\]*+)++(?:{NEXT_LINE})?+)?+"
    rf"(?:(?:{NEXT_LINE}|\s)*+[A-Za-z0-9+/]{{24,}}+=*+|{NEXT_LINE}[A-Za-z0-9+/]++=*+{LINE_END})++"
    rf"(?:(?:\x20++|\s++(?=\S++{LINE_END}))(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/]++=*+)?+)?+)"
)

RULES = (
    *BASE_RULES,
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("bearer", r"(?i)bearer\x20+[A-Za-z0-9._~+/-]{20,}"),
)

#: Code points of a text that are looked through for a place in it.
CHUNK = 8192

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, doc_id) of ``trigrams`` over texts in lower case."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", text.alias("lower")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """doc_id and the kinds whose trigram query its text satisfies, for rules that have one."""
    clauses = [(r.kind, i, len(c), t) for r in rules for i, c in enumerate(sorted(map(sorted, trigram_query(r.regex)))) for t in c]
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("kind", "clause", "size", "trigram"), row)]) for row in clauses])
    wanted = docs.sparkSession.range(1).select(F.inline(rows))
    postings = trigram_index(docs, sorted({c[-1] for c in clauses}))
    # The clauses are as many as the rules make them, whatever the number of documents.
    met = postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "clause").agg(
        F.count_distinct("trigram").alias("held"), F.first("size").alias("size")
    )
    return met.where("held = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    value = lambda m: m["match"] if not rule.group else F.regexp_extract(m["match"], rule.regex, rule.group)
    kept = F.filter(match_spans(text, rule.regex), lambda m: F.length(value(m)) >= rule.least)
    return F.transform(kept, lambda m: F.struct(m["start"], F.lit(rank), m["end"], F.lit(rule.kind))).cast(SPAN)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``spans``, the secrets of each text by start, then order of rules.

    All columns and rows are kept; one named spans is replaced. Positions count code points from 0, ends are exclusive, and
    matches of one rule do not overlap. A null or empty text has no spans.
    Documents with the same ID, or none, share their candidate rules, which
    changes nothing in the result, since every span is matched in its own text.
    """
    always = {r.kind for r in rules if frozenset() in trigram_query(r.regex)}
    indexed = [r for r in rules if r.kind not in always]
    found = candidates(docs.select("doc_id", "text"), indexed).select(F.col("doc_id").alias("__doc_id"), F.col("kinds").alias("__kinds"))
    joined = docs.drop("spans").join(found, F.col("doc_id").eqNullSafe(F.col("__doc_id")), "left")
    text = F.when(F.contains(F.col("text"), F.lit(MARK)), F.translate("text", MARK, "\x02")).otherwise(F.coalesce("text", F.lit("")))
    joined = joined.withColumn("__text", text)
    none = F.array().cast(SPAN)
    spans = [
        rule_spans(F.col("__text"), rule, rank)
        if rule.kind in always
        else F.when(F.array_contains("__kinds", rule.kind), rule_spans(F.col("__text"), rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    return joined.withColumn("spans", F.array_sort(F.concat(*spans))).drop("__doc_id", "__kinds", "__text")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of the base spans and all spans as text."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every secret replaced by its kind in angle brackets; overlapping spans become one.

    ``spans`` are in order of their starts. The text is held in chunks, as a
    place in a long text is found by counting from its beginning.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def between(chunks: Column, start: Column, end: Column | None) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        count = F.floor(end / CHUNK).cast("int") - first + 1 if end is not None else F.size(chunks) + 1
        near = F.array_join(F.slice(chunks, first + 1, count), "")
        return F.substring(near, start % CHUNK + 1, end - start if end is not None else F.length(near))

    def pieces(chunks: Column) -> Column:
        ends = F.transform(spans, lambda span: span["end"])
        placed = F.zip_with(spans, running(ends, F.greatest), lambda span, done: F.struct(span["start"], span["kind"], done.alias("done")))
        apart = F.filter(placed, lambda p, i: (i == 0) | (p["start"] >= p["done"]))
        kept = F.transform(apart, lambda p: F.concat(between(chunks, p["done"], p["start"]), F.lit("<"), p["kind"], F.lit(">")))
        return F.concat(F.array_join(kept, ""), between(chunks, F.array_max(ends), None))

    return F.when(F.size(spans) == 0, text).otherwise(let(chunks, pieces))
