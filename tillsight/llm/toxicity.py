"""A toxicity classifier that does not take the mention of a group for an insult.

A logistic regression over words and their beginnings learns from labelled
documents. For every training text that mentions a group, a counterfactual text
names another one; the loss penalises any change of score between the two, so
weight moves from identity terms to what is said about them.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import CACHE_ENTRIES, materialize

#: Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = tuple(
    line.split()
    for line in (
        "muslim christian jewish hindu buddhist atheist",
        "muslims christians jews hindus buddhists atheists",
        "black white asian latino arab african european",
        "gay lesbian straight bisexual transgender queer",
        "women men girls boys",
        "woman man girl boy",
        "immigrants refugees foreigners natives",
        "turks germans poles french spaniards russians",
        "muslime christen juden atheisten",
        "frauen männer",
        "musulmans chrétiens juifs athées",
        "femmes hommes",
        "musulmanes cristianos judíos ateos",
        "mujeres hombres",
    )
)
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
WORD = re.compile(r"[^\W\d_]+")


@functools.lru_cache(CACHE_ENTRIES)
def features_of(word: str) -> list[int]:
    """Hashes of the word and its beginnings, each with how much follows."""
    names = [word, *(f"{word[:n]}+{min(len(word) - n, 9) // 3}" for n in range(3, min(9, len(word))))]
    return [xxhash.xxh3_64_intdigest(name) >> 1 for name in names]


def counterfactual(words: set[str]) -> set[str]:
    """``words`` with every identity term exchanged for another of its kind."""
    return {SWAPS.get(word, word) for word in words}


def feature_counts(words: set[str]) -> Counter[int]:
    return Counter(f for word in words for f in features_of(word))


def fit(x: list[dict[int, float]], swapped: list[dict[int, float]], y: np.ndarray, penalty: float, ridge: float, steps: int = 400) -> tuple[dict[int, float], float]:
    """Weights by feature and the intercept. ``swapped`` has the counterfactual of each row of ``x``."""
    index = {f: i for i, f in enumerate(sorted({f for row in [*x, *swapped] for f in row}))}

    def sparse(rows: list[dict[int, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = [(r, index[f], v) for r, row in enumerate(rows) for f, v in row.items() if v]
        r, c, v = zip(*flat) if flat else ((), (), ())
        return np.array(r, int), np.array(c, int), np.array(v, float)

    n, k = len(y), len(index)
    moved = [{f: a.get(f, 0) - b.get(f, 0) for f in a.keys() | b.keys()} for a, b in zip(x, swapped)]
    (r, c, v), (mr, mc, mv) = sparse(x), sparse(moved)
    w, bias, m1, m2 = np.zeros(k), 0.0, np.zeros(k + 1), np.zeros(k + 1)
    pairs = max(1, len(np.unique(mr)))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c] * v, n) + bias, -30, 30))) - y
        change = np.bincount(mr, w[mc] * mv, n)
        grad = np.bincount(c, error[r] * v, k) / n + 2 * penalty * np.bincount(mc, change[mr] * mv, k) / pairs + ridge * w
        full = np.append(grad, error.mean())
        m1, m2 = 0.9 * m1 + 0.1 * full, 0.99 * m2 + 0.01 * full**2
        move = 0.1 * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return {f: float(w[i]) for f, i in index.items()}, float(bias)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 5_000, penalty: float = 1.0, ridge: float = 1e-4) -> tuple[dict[int, float], float]:
    """Fit on at most ``max_rows`` labelled rows (doc_id, toxic), chosen by a hash of their ID.

    Features are chosen by how much more often toxic documents have them; their
    counts are taken by Spark. The driver holds ``max_features`` weights and
    the few features that each training row has of them.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    chosen = materialize(chosen, "training-labels")
    texts = materialize(docs.select("doc_id", "text").join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic"), "training-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = {f for word in set(WORD.findall(text.lower())) for f in features_of(word)}
                seen.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame({"feature": list(seen), "seen": list(seen.values()), "toxic": [toxic[f] for f in seen]})

    n, positive = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positive < n:
        return {}, float(np.log((positive + 0.5) / (n - positive + 0.5)))
    rate = positive / n
    counts = texts.mapInPandas(count, "feature long, seen long, toxic long").groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") - rate * F.col("seen")) / F.sqrt(F.col("seen") * rate * (1 - rate) + 1)
    best = counts.where("seen > 1").select("feature", excess.alias("excess")).where("excess > 3").orderBy(F.desc("excess"), "feature").limit(max_features)
    kept = {r["feature"] for r in best.collect()}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row(words: set[str]) -> dict[int, float]:
            return {f: float(v) for f, v in feature_counts(words).items() if f in kept}

        for batch in batches:
            words = [set(WORD.findall(text.lower())) for text in batch["text"]]
            x = [row(w) for w in words]
            swapped = [row(counterfactual(w)) if w & SWAPS.keys() else found for w, found in zip(words, x)]
            yield pd.DataFrame({"x": x, "swapped": swapped, "toxic": batch["toxic"]})

    data = texts.mapInPandas(rows, "x map<long,double>, swapped map<long,double>, toxic int").collect()
    return fit([r["x"] for r in data], [r["swapped"] for r in data], np.array([r["toxic"] for r in data], float), penalty, ridge)


class WordWeights(dict):
    """The weight of a stretch between spaces: the sum over its words' features."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    def __missing__(self, chunk: str) -> float:
        total = sum(self.weights.get(f, 0.0) for word in WORD.findall(chunk) for f in features_of(word))
        if len(chunk) <= 64:
            if len(self) >= 4 * CACHE_ENTRIES:  # gone with its task
                self.clear()
            self[chunk] = total
        return total


def score(docs: DataFrame, model: tuple[dict[int, float], float]) -> DataFrame:
    """``doc_id`` and the score from 0 to 1 of every row's whole text; a null text is empty."""
    weights, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = WordWeights(shared.value)
        for batch in batches:
            totals = np.array([sum(map(weight.__getitem__, set(text.lower().split()))) for text in batch["text"]], float) + bias
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": 1 / (1 + np.exp(-np.clip(totals, -30, 30)))})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, score double")


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``docs`` with a model that never saw the labels of a fifth of them.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    Repeated rows are scored each; without usable labels all texts get one
    score; other columns are ignored.
    """
    fold = lambda column: F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = score(docs, train(docs, labels.where(~fold(F.col("doc_id")))))
    return scored.select("doc_id", fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
