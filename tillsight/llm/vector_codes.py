"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined over the distinct parts of all vectors, each weighted by
how often it occurs. Sorted parts are the leaves of a trie in depth-first
order: parts with equal first components share the nodes above them. A node
keeps the squared distances of its components so far to every entry, so they
are added up once for all parts below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import materialize
from tillsight.llm.vectors import is_finite, usual_length

#: Whole components stay within this bound, so that squared distances of any vector fit a long.
BOUND = 2**27

#: Leaves that are walked together; one distance per leaf and entry is held.
LEAVES = 1024


def whole_components(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(BOUND)), F.lit(-BOUND)).cast("int"))


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance to it; ties go to the lower entry.

    ``parts`` (n, width) must be sorted; ``codebook`` is (entries, width).
    """
    entry, distance = np.empty(len(parts), int), np.empty(len(parts), "int64")
    for at in range(0, len(parts), LEAVES):
        rows = parts[at : at + LEAVES]
        begins = np.zeros(len(rows), bool)
        begins[0] = True
        node, sums = np.zeros(len(rows), int), np.zeros((1, len(codebook)), "int64")
        for level in range(parts.shape[1]):
            begins[1:] |= rows[1:, level] != rows[:-1, level]
            first = np.flatnonzero(begins)
            sums = sums[node[first]] + (rows[first, level, None] - codebook[:, level]) ** 2
            node = np.cumsum(begins) - 1
        best = sums.argmin(axis=1)
        entry[at : at + LEAVES] = best[node]
        distance[at : at + LEAVES] = sums[np.arange(len(sums)), best][node]
    return entry, distance


def stacked(column: pa.ListArray, parts: int) -> np.ndarray:
    """A column of equally long lists as (row, part, component)."""
    return column.flatten().to_numpy().astype("int64").reshape(len(column), parts, -1)


def distinct_parts(vectors: DataFrame, parts: int) -> DataFrame:
    """(position, part, n): each distinct part of all vectors and how often it occurs, sorted within its files.

    A part is stored as its components, big-endian and moved above zero, so
    that bytes sort as numbers do. Repeats are added up within each batch
    before the shuffle. Parts are dealt by their first component: what lies
    under one node of the trie stays together.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = stacked(batch.column("whole"), parts)
            for position in range(parts):
                rows = np.ascontiguousarray((values[:, position] + 2**31).astype(">u4"))
                found, n = np.unique(rows.view(f"V{4 * rows.shape[1]}").ravel(), return_counts=True)
                ends = np.arange(len(found) + 1, dtype="int32") * found.itemsize
                part = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(found.tobytes())])
                yield pa.record_batch({"position": pa.array(np.full(len(found), position, "int32")), "part": part, "n": pa.array(n)})

    found = vectors.select("whole").mapInArrow(split, "position int, part binary, n long")
    found = found.withColumn("branch", F.substring("part", 1, 4)).repartition("position", "branch")
    found = found.groupBy("position", "branch", "part").agg(F.sum("n").alias("n")).drop("branch")
    return materialize(found.sortWithinPartitions("position", "part"), "distinct-parts")


def refined(codebooks: np.ndarray, found: DataFrame) -> np.ndarray:
    """``codebooks`` (part, entry, component) with each entry moved to the floored mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = np.zeros((parts, entries), "int64"), np.zeros((parts, entries, width), "int64")
        for rows in batches:
            position, weight = rows["position"].to_numpy(), rows["n"].to_numpy()
            values = np.frombuffer(b"".join(rows["part"]), ">u4").reshape(-1, width).astype("int64") - 2**31
            for at in np.unique(position):
                own = position == at
                entry, _ = nearest(values[own], codebooks[at])
                np.add.at(n[at], entry, weight[own])
                np.add.at(sums[at], entry, values[own] * weight[own, None])
        position, entry = np.nonzero(n)
        yield pd.DataFrame({"position": position, "entry": entry, "n": n[position, entry], "sums": list(sums[position, entry])})

    totals = found.mapInPandas(add_up, "position int, entry int, n long, sums array<long>").groupBy("position", "entry")
    moved = codebooks.copy()
    # At most one row per entry of a codebook.
    for row in totals.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect():
        moved[row["position"], row["entry"]] = [total // row["n"] for total in row["sums"]]
    return moved


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the entry of each part as two hex digits, and the squared distances added up."""
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = stacked(batch.column("whole"), parts)
            codes, errors = np.empty((len(batch), parts), "uint8"), np.zeros(len(batch), "int64")
            for position in range(parts):
                order = np.lexsort(values[:, position].T[::-1])
                entry, distance = nearest(values[order, position], codebooks[position])
                codes[order, position] = entry
                errors[order] += distance
            code = codes.tobytes().hex()
            texts = [code[i : i + 2 * parts] for i in range(0, len(code), 2 * parts)]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": pa.array(texts), "error": pa.array(errors)})

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of the ``embeddings`` (vec_id, embedding, label), with codebooks fitted to all of them.

    Components are counted in whole steps of 1/``scale``, rounded down. The
    codebook of a part starts as that part of the ``entries`` (256 at most)
    smallest vec_ids and is refined ``rounds`` times. Returns vec_id, code, error (squared
    distance to the entries, in steps), label_error (error added up over rows
    of one label, those without label together) and codebooks_sha256.

    Rows are left out if their vector is null, holds null or non-finite
    components, or differs in length from most others. Components beyond
    2**27 steps count as that bound. Fewer rows than ``entries`` give smaller codebooks,
    an empty table gives no rows, and repeated rows are coded each. A row
    without vec_id comes after the others. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = embeddings.where(is_finite(F.col("embedding")))
    length = usual_length(usable, "embedding")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == (length or 1))
    vectors = usable.select("vec_id", "label", whole_components(F.col("embedding"), scale).alias("whole"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(entries).collect()
    codebooks = np.array([row["whole"] for row in first], "int64").reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if first:
        found = distinct_parts(vectors, parts)
        for _ in range(rounds):
            codebooks = refined(codebooks, found)
    coded = materialize(encoded(vectors, codebooks), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
