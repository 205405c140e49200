"""Groups of near-equal embedding vectors, found by sorting them along random hashes.

Each pass hashes every vector several times and sorts the vectors by the
hashes, one after the other. Near-equal vectors mostly share their first hashes
and so come to lie close together, where each vector is compared with its
neighbours. Pairs missed in one pass are found in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import materialize
from tillsight.llm.near_duplicates import components, whole_groups
from tillsight.llm.vectors import is_finite, usual_length

#: Every vector is compared with this many before it at least, and up to twice as many.
WINDOW = 256

#: Hashes in a sort key; six tell 2**42 places apart.
HASHES = 6

#: Vectors of each side of a cell, in which all pairs are compared.
BLOCK = 1024


def units(vectors: pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.stack(vectors).astype("float64")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def with_keys(vectors: DataFrame, length: int, passes: int) -> DataFrame:
    """``vectors`` (vec_id, vector) with keys, one sort key for each pass.

    A hash is the largest of 64 random directions, or its opposite. Below the
    hashes, bits mixed from vec_id put equal vectors into another order in each pass.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(0)
        directions = random.standard_normal((passes, HASHES, length, 64)) / np.sqrt(length)
        mixers = random.integers(1, 2**63, passes) | 1
        for rows in batches:
            if rows.empty:
                continue
            unit, keys = units(rows["vector"]), np.zeros((len(rows), passes), "int64")
            for i in range(passes):
                for matrix in directions[i]:
                    along = unit @ matrix
                    best = np.abs(along).argmax(axis=1)
                    keys[:, i] = keys[:, i] << 7 | best << 1 | (along[np.arange(len(rows)), best] < 0)
            keys = keys << 20 | rows["vec_id"].to_numpy()[:, None] * mixers >> 40 & 2**20 - 1
            yield rows.assign(keys=list(keys))

    return vectors.mapInPandas(run, f"vec_id long, vector {dict(vectors.dtypes)['vector']}, keys array<long>")


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one reachable over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def neighbour_links(keyed: DataFrame, at: int, cosine: float) -> DataFrame:
    """(a, b): each vector linked to another one near it in the order of pass ``at``, with one link per group and window.

    Windows end at the borders of partitions, which lie elsewhere in every pass.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_ids, last = np.empty(0, "int64"), None
        for rows in batches:
            if rows.empty:
                continue
            all_ids, all_units, links = rows["vec_id"].to_numpy(), units(rows["vector"]), []
            for start in range(0, len(rows), WINDOW):
                ids, unit = all_ids[start : start + WINDOW], all_units[start : start + WINDOW]
                near_ids = np.concatenate([last_ids, ids])
                near = np.concatenate([last, unit]) if len(last_ids) else unit
                a, b = np.nonzero(unit @ near.T >= cosine)
                a += len(last_ids)
                root = roots(len(near), a[b < a], b[b < a])
                linked = np.flatnonzero(near_ids != near_ids[root])
                links.append(np.stack([near_ids[linked], near_ids[root[linked]]], axis=1))
                # A short rest of a batch must not narrow the next window.
                last_ids, last = near_ids[-WINDOW:], near[-WINDOW:]
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    ordered = keyed.select("vec_id", "vector", F.col("keys")[at].alias("key")).repartitionByRange("key").sortWithinPartitions("key")
    return ordered.select("vec_id", "vector").mapInPandas(run, "a long, b long")


def dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, n_links): how many others of its group each of the ``members`` (vec_id, vector, component) is linked with.

    Two vectors that are both within half the allowed angle of their group's
    mean are linked for certain: such pairs are counted, not compared. Only
    vectors farther out are compared with all of their group, in cells of
    bounded size over many tasks.
    """
    mean = Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))
    # Stored, so that a join with a large group is dealt out over several tasks.
    centres = materialize(members.groupBy("component").agg(vector_to_array(mean).alias("centre")), "group-centres")
    half = float(np.sqrt((1 + cosine) / 2)) + 1e-9
    inner = F.coalesce(dot("vector", "centre") >= half * F.sqrt(dot("vector", "vector")) * F.sqrt(dot("centre", "centre")), F.lit(False))
    placed = materialize(members.join(centres, "component").select("component", "vec_id", "vector", inner.alias("inner")), "placed-vectors")
    groups = materialize(placed.groupBy("component").agg(F.count("*").alias("n"), F.count_if("inner").alias("n_inner")), "group-sizes")
    placed = placed.join(groups, "component")
    counted = placed.where("inner").select("vec_id", (F.col("n_inner") - 1).alias("n_links"))

    def side(n: str) -> tuple[Column, Column]:
        """How many blocks ``n`` vectors take, and the block of a vector."""
        blocks = F.ceil(F.col(n) / BLOCK).cast("int")
        return blocks, F.pmod(F.xxhash64("vec_id"), blocks).cast("int")

    loose = placed.where("n_inner < n").withColumn("n_outer", F.col("n") - F.col("n_inner"))
    (all_blocks, block), (outer_blocks, outer_block) = side("n"), side("n_outer")
    every = loose.select("*", block.alias("row"), F.explode(F.sequence(F.lit(0), outer_blocks - 1)).alias("column"), F.lit(False).alias("outer"))
    outer = loose.where("not inner").select("*", F.explode(F.sequence(F.lit(0), all_blocks - 1)).alias("row"), outer_block.alias("column"), F.lit(True).alias("outer"))
    cells = every.unionByName(outer).withColumn("cell", F.xxhash64("component", "row", "column"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            for _, cell in rows.groupby(["component", "row", "column"], sort=False):
                unit, is_outer, inner = units(cell["vector"]), cell["outer"].to_numpy(), cell["inner"].to_numpy()
                ids = cell["vec_id"].to_numpy()
                linked = unit[is_outer] @ unit[~is_outer].T >= cosine
                linked &= ids[is_outer][:, None] != ids[~is_outer]
                # Each outer vector counts all its links here; an inner one counts those with outer ones.
                n = np.concatenate([linked.sum(axis=1), (linked.sum(axis=0) * inner[~is_outer])])
                yield pd.DataFrame({"vec_id": np.concatenate([ids[is_outer], ids[~is_outer]]), "n_links": n})[n > 0]

    rows = cells.select("cell", "component", "row", "column", "vec_id", "vector", "inner", "outer").repartition("cell").sortWithinPartitions("cell")
    counted = counted.unionByName(rows.mapInPandas(compare, "vec_id long, n_links long"))
    return counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_equal_vectors(embeddings: DataFrame, cosine: float = 0.95, passes: int = 10) -> DataFrame:
    """Group the ``embeddings`` (vec_id, embedding) that are linked by a cosine of ``cosine`` or more.

    Returns vec_id, n_links (others it is linked with), component_id (the
    smallest vec_id that links lead to, or its own) and kept, true for that
    one vector of each group. Each link found holds in double precision, and
    within a group no link is missed; more ``passes`` find more of the groups.

    Vectors that are null, zero, hold null or non-finite components or differ
    in length from most others link with nothing, nor do rows without vec_id.
    vec_id should be unique: rows that share one are in the same group and
    each get its count. Other columns are ignored.
    """
    column = F.col("embedding")
    usable = embeddings.where(is_finite(column) & F.exists(column, lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = usual_length(usable, "embedding")
    usable = usable.where(F.size(column) == (length or 1)).select(F.col("vec_id").cast("long"), column.alias("vector"))
    keyed = materialize(with_keys(usable, length, passes), "vector-keys")
    links = None
    for at in range(passes):  # one pass at a time: its shuffle is over before the next begins
        found = materialize(neighbour_links(keyed, at, cosine), "neighbour-links")
        links = found if links is None else links.unionByName(found)
    groups = components(links.distinct())
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()).distinct()
    groups = materialize(groups.select(F.col("node").alias("vec_id"), F.col("component").alias("component")), "vector-groups")
    members = materialize(keyed.select("vec_id", "vector").join(groups.hint("merge"), "vec_id"), "group-members")
    counts = groups.join(link_counts(members, cosine), "vec_id", "left")
    return embeddings.select("vec_id").join(counts, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
