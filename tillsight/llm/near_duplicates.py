"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of sub-keys, each hashing a few minhashes, are computed
per document. A table key is a pair of one sub-key from either, so ``m + m``
sub-keys serve ``m * m`` tables. Rows are shuffled by the left sub-key alone and
the right ones compared within the task, which spares a row per table.
Candidates are verified on their whole shingle sets; links then give groups.
Texts with equal shingle sets count as one throughout, and crowded keys are
dealt out in pairs of blocks, so no group must fit into a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import CACHE_ENTRIES, materialize

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Minhashes in a sub-key, and the chance that a pair right at the threshold shares no table.
HASHES_PER_KEY = 3
MISS = 1e-4
BLOCK = 512


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


HASHES = WordHashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; fewer words than ``width`` are one shingle.

    Words are what lies between ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * FACTOR + hashes[i : len(words) - width + 1 + i]
    return np.unique(total)


def sub_keys(threshold: float) -> int:
    """How many sub-keys a collection needs: a pair must share one in both."""
    return math.ceil(math.log(MISS / 2) / math.log(1 - threshold**HASHES_PER_KEY))


def sketches(docs: DataFrame, width: int, m: int) -> DataFrame:
    """Per document: its number of shingles, a digest of the set, and ``m`` left and right sub-keys."""
    seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * m * HASHES_PER_KEY), np.uint64)
    factors, offsets = seeds[0] | np.uint64(1), seeds[1]
    weights = np.cumprod(np.full(HASHES_PER_KEY, FACTOR), dtype=np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, width)
                keys = np.zeros(2 * m, np.int32)
                if len(found):
                    least = np.array([(found * a + b).min() for a, b in zip(factors, offsets)], np.uint64).reshape(2 * m, -1)
                    mixed = (least * weights).sum(axis=1, dtype=np.uint64)
                    keys = (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys[:m], keys[m:]))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "left", "right"]).assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(run, "doc_id long, n_shingles long, digest binary, left array<int>, right array<int>")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in frames that never part a group."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1])) if len(batch) else 0
        rest = batch.iloc[last:]
        if last:
            yield batch.iloc[:last]
    if rest is not None and len(rest):
        yield rest


def candidate_cells(classes: DataFrame, threshold: float) -> DataFrame:
    """(cell, doc_id): documents that share a table key, and a possible size, with another of their cell."""
    keys = classes.select("doc_id", "n_shingles", "left", "right", F.posexplode("left").alias("table", "sub_key"))
    keys = keys.withColumn("key", F.xxhash64("table", "sub_key"))
    crowded = materialize(keys.groupBy("key").count().where(f"count > {BLOCK}"), "crowded-keys")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    keys = keys.join(crowded, "key", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    keys = keys.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = keys.withColumn("cell", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            cell, n, table = rows["cell"].to_numpy(), rows["n_shingles"].to_numpy(), rows["table"].to_numpy()
            left, right = np.stack(rows["left"]), np.stack(rows["right"])
            linked, at, step = np.zeros(len(rows), bool), np.arange(len(rows)), 1
            while len(at := at[at + step < len(rows)]) and len(at := at[cell[at] == cell[at + step]]):
                a, b = at, at + step
                near = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b])
                a, b = a[near], b[near]
                shared = (right[a] == right[b]).any(axis=1)
                a, b = a[shared], b[shared]
                first = (left[a] == left[b]).argmax(axis=1) == table[a]  # a pair is compared under its first shared left key only
                linked[a[first]] = linked[b[first]] = True
                step += 1
            yield rows.loc[linked, ["cell", "doc_id"]]

    rows = keys.select("cell", "doc_id", "n_shingles", "table", "left", "right").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(compare, "cell long, doc_id long").distinct()


def links_within(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one of its group, linked by pairs with a Jaccard similarity of ``percent`` or more."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(columns, kind="stable")]
    ends = np.cumsum(np.bincount(columns, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    for i, own in enumerate(np.split(columns, np.cumsum(sizes)[:-1])):
        n = ends[own] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        for j in np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common)).tolist():
            if j > i and (a := find(i)) != (b := find(j)):
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(sets))]


def verified_links(cells: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) with b < a: within each cell, every document of a group linked to the group's smallest."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            links = []
            for _, group in rows.groupby("cell", sort=False):
                ids = group["doc_id"].tolist()
                roots = links_within([shingles(text, width) for text in group["text"]], percent)
                links += [(ids[i], ids[r]) for i, r in enumerate(roots) if ids[i] != ids[r]]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    rows = texts.join(cells.hint("merge"), "doc_id")  # they grow with the corpus: never broadcast
    rows = rows.select("cell", "doc_id", "text").repartition("cell").sortWithinPartitions("cell", "doc_id")
    return rows.mapInPandas(verify, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for every node but those smallest ones.

    Links are turned towards smaller nodes until only stars are left: first a
    node's larger neighbours are linked to its smallest one, then the smaller.
    """
    links = materialize(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = materialize(small.distinct(), "small-stars")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) whose sets of ``width``-word shingles are ``percent`` % alike or more.

    Returns doc_id, n_shingles, component_id, the smallest doc_id that links
    lead to, and kept, true for that one document of each group. Texts without
    words are linked with nothing. A row without doc_id is kept and in no
    group; rows of one doc_id count as one document. Other columns are ignored.
    """
    threshold = percent / 100
    sketched = materialize(sketches(docs, width, sub_keys(threshold)), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    row = F.min(F.struct("doc_id", "n_shingles", "left", "right"))
    classes = materialize(usable.groupBy("digest").agg(row.alias("first"), F.count("*").alias("copies")).select("digest", "copies", "first.*"), "classes")
    cells = materialize(candidate_cells(classes, threshold), "cells")
    groups = components(verified_links(cells, docs, width, percent))
    found = classes.join(groups, classes["doc_id"] == groups["node"], "left").where("copies > 1 or component is not null")
    moved = materialize(found.select("digest", F.coalesce("component", "doc_id").alias("component")), "moved")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    joined = sketched.select("doc_id", "n_shingles", "digest").join(moved, "digest", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")))
    return joined.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
