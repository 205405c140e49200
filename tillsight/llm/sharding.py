"""Shards of nearly equal size from a k-d tree over document metadata.

The tree splits a node at a weighted median of its widest dimension until every
leaf holds the target bytes, so that a shard's documents are alike in length,
source and language. Medians are found for all nodes of a level at once, from
histograms that Spark fills and that are refined around the median; the driver
sees a bounded number of bins, never documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import materialize

DIMENSIONS = ("by_length", "by_source", "by_lang")
BINS = 256
#: A key is a position in its dimension (upper bits) and then a hash of the text and one of doc_id, half of the rest each:
#: equal texts follow each other, and even so a cut can fall among them.
POSITION_BITS, TIE_BITS = 20, 40
KEYS = 1 << (POSITION_BITS + TIE_BITS)
#: A cut may miss its median by this part of a shard.
TOLERANCE = 0.002
ROWS_PER_SLOT_BUCKET = 1_000_000


@dataclass
class Node:
    """A node over ``leaves`` shards from ``first`` on; once split it has a dimension, a cut and two children."""

    first: int
    leaves: int
    dimension: int | None = None
    cut: int = 0
    children: list[Node] = field(default_factory=list)

    def shard(self) -> Column:
        """The first shard of the node below this one that a row falls into."""
        if not self.children:
            return F.lit(self.first)
        left, right = self.children
        return F.when(F.col(DIMENSIONS[self.dimension]) < self.cut, left.shard()).otherwise(right.shard())


def describe(docs: DataFrame) -> DataFrame:
    """What is needed of each document: its size, a checksum and a key in every dimension."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long")
    half = 1 << TIE_BITS // 2
    by_text, by_id = (F.pmod(F.xxhash64(*columns), F.lit(half)) for columns in (["size", "text_crc32"], ["doc_id", "text_crc32"]))
    tie = by_text * half + by_id
    levels = 1 << POSITION_BITS
    place = {
        "by_length": F.least(F.lit(levels - 1), F.floor(F.log2(F.col("size")) / 31 * levels)),
        "by_source": F.pmod(F.xxhash64("source"), F.lit(levels)),
        "by_lang": F.pmod(F.xxhash64("lang"), F.lit(levels)),
    }
    rows = docs.select("doc_id", "source", "lang", (size + 16).alias("size"), F.crc32(text).alias("text_crc32"))
    return rows.select("doc_id", "size", "text_crc32", *[(p.cast("long") * (1 << TIE_BITS) + tie).alias(d) for d, p in place.items()])


def histograms(rows: DataFrame, tree: Node, ranges: dict[int, list[tuple[int, int, int]]]) -> dict[tuple[int, int], list]:
    """Bytes and rows by bin: ``ranges`` lists (dimension, low, high) by a node's first shard."""
    wanted = F.create_map(*[
        x
        for first, each in ranges.items()
        for x in (F.lit(first), F.array(*[F.struct(*[F.lit(int(v)).cast("long").alias(k) for k, v in zip(("dimension", "low", "width"), (d, lo, max(1, -(-(hi - lo) // BINS))))]) for d, lo, hi in each]))
    ])
    at = rows.select("size", F.array(*DIMENSIONS).alias("keys"), tree.shard().alias("node")).select("size", "keys", "node", F.explode(wanted[F.col("node")]).alias("r"))
    key = F.get("keys", F.col("r.dimension").cast("int"))
    bins = at.select("node", "r.dimension", "size", key.alias("key"), F.floor((key - F.col("r.low")) / F.col("r.width")).alias("bin"))
    filled = bins.where(F.col("bin").between(0, BINS - 1)).groupBy("node", "dimension", "bin").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    found: dict[tuple[int, int], list] = {}
    for r in filled.orderBy("node", "dimension", "bin").collect():
        found.setdefault((r["node"], r["dimension"]), []).append(r)
    return found


def split_level(rows: DataFrame, tree: Node, nodes: list[Node], slack: float) -> None:
    """Split every node at the weighted median (or the quantile its leaves ask for) of its widest dimension."""
    seen = histograms(rows, tree, {n.first: [(d, 0, KEYS) for d in range(len(DIMENSIONS))] for n in nodes})
    left: dict[int, float] = {}
    searched = {}
    for node in nodes:
        width = lambda d: (bins[-1]["high"] >> TIE_BITS) - (bins[0]["low"] >> TIE_BITS) if (bins := seen.get((node.first, d))) else 0
        node.dimension = max(range(len(DIMENSIONS)), key=width)
        bins = seen.get((node.first, node.dimension), [])
        left[node.first] = sum(b["bytes"] for b in bins) * (node.leaves // 2) / node.leaves
        searched[node.first] = (node, bins)
    while searched:
        ranges = {}
        for first, (node, bins) in searched.items():
            for b in bins:
                node.cut = b["low"]
                if left[first] < b["bytes"]:
                    if b["low"] < b["high"] and b["bytes"] > slack:
                        ranges[first] = [(node.dimension, b["low"], b["high"] + 1)]
                    elif left[first] > b["bytes"] / 2:
                        node.cut = b["high"] + 1
                    break
                left[first] -= b["bytes"]
                node.cut = b["high"] + 1
        seen = histograms(rows, tree, ranges) if ranges else {}
        searched = {first: (searched[first][0], seen[first, r[0][0]]) for first, r in ranges.items()}
    for node in nodes:
        half = node.leaves // 2
        node.children = [Node(node.first, half), Node(node.first + half, node.leaves - half)]


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, source, lang) into a shard.

    Returns doc_id, size (UTF-8 bytes and 16 more), text_crc32, shard and slot,
    its place in the shard without gaps. Without ``shards``, their number is
    such that each holds about ``target_bytes``. Shards differ by little more
    than a document. A null text is empty; null sources and languages have a
    place like any other value. Equal texts of one source lie together unless a
    cut falls among them; rows alike in all columns are never parted. An empty
    table gives no rows; other columns are ignored.
    """
    rows = materialize(describe(docs), "shard-rows")
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    shards = shards or max(1, round((total["bytes"] or 0) / target_bytes))
    tree = Node(0, shards)
    level = [tree] if total["n"] else []
    while level := [n for n in level if n.leaves > 1]:
        split_level(rows, tree, level, TOLERANCE * total["bytes"] / shards)
        level = [child for node in level for child in node.children]
    return with_slots(rows.select("doc_id", "size", "text_crc32", tree.shard().alias("shard")), total["n"])


def with_slots(rows: DataFrame, n: int) -> DataFrame:
    """Number the rows of each shard from 0, in buckets that one task can sort."""
    buckets = max(1, n // ROWS_PER_SLOT_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    counts = rows.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("place", place).join(counts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("before")).cast("long").alias("slot")
    )
