"""Collocations: phrases of two or three words that occur together far more often than their parts alone would.

Words get ids by falling frequency. A pair of ids is a place in a large table
that is cut into square tiles: pairs of frequent words crowd into few tiles,
which are counted in dense arrays, and the rest is counted by sorting. Frequent
pairs then get ids of their own, and a phrase of three words is again a pair.

Ids are given to a bounded number of words, however large the vocabulary is.
Phrases with rarer words are counted under their text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import materialize

#: At most so many words, and so many pairs of them, get ids. Ids of words fit 21 bits, three of them a long.
IDS, ID_BITS = 1 << 18, 21

#: Side of a tile, and how full a tile must be to be counted in a dense array.
TILE, CROWDED = 256, 0.25

#: Words that a task holds before it counts their phrases; distinct words or texts counted at once.
BUFFER, DISTINCT = 1 << 21, 200_000

#: Places in a filter of wanted phrases, a prime number. A phrase that passes by chance is counted in vain.
PLACES = 134_217_689

#: Ends a piece of text. No word is a full stop.
END = b"."
PIECE_ENDS = bytes.maketrans(b",;:!?\n\v\f\r", END * 9)
RARE, LISTED = -1, -2


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with an ``END`` after each piece."""
    return (text.lower().translate(PIECE_ENDS) + END).replace(END, b" . ").split()


def texts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            yield lang.as_py(), text.as_py()  # one text at a time, as a batch of them is large


def counted(found: dict[str, Counter]) -> pa.RecordBatch:
    """(lang, phrase, n) for the phrases counted per language, which are then forgotten."""
    rows = [(lang, phrase, n) for lang, phrases in found.items() for phrase, n in phrases.items()]
    found.clear()
    lang, phrase, n = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.binary()), "n": pa.array(n, pa.int64())})


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): every word and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for lang, text in texts_by_language(batches):
            found[lang].update(tokens(text))
            if sum(map(len, found.values())) > DISTINCT:
                yield counted(found)
        yield counted(found)

    words = docs.mapInArrow(run, "lang string, phrase binary, n long").where(F.col("phrase") != F.lit(END))
    return words.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def most_frequent(phrases: DataFrame, limit: int) -> DataFrame:
    """The rows of ``phrases`` with the largest n, whole steps of n at a time and ``limit`` rows at most."""
    step = F.floor(F.log2("n") * 16)
    least, total = math.inf, 0
    for row in phrases.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # under a thousand steps
        if (total := total + row["count"]) > limit:
            break
        least = row["step"]
    return phrases.where(step >= least)


def places(wanted: DataFrame, place: Column) -> np.ndarray:
    """A filter as bits: true at the ``place`` of each row. Its size is fixed, however many rows there are."""
    bits = wanted.select((F.pmod(place, F.lit(PLACES)) + 1).alias("place"))  # buckets start at 1
    bits = bits.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    packed = np.zeros(PLACES // 8 + 1, "uint8")
    for row in bits.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        packed[at : at + 4096] = np.frombuffer(row["bits"], "uint8")[: len(packed) - at]
    return packed


def passes(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is in the filter."""
    at = keys % PLACES
    return packed[at >> 3] >> (at & 7) & 1 == 1


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, n) of the distinct pairs of ids and how often each occurs."""
    if not len(left):
        return left, right, left
    side = IDS // TILE
    tile = left // TILE * side + right // TILE
    crowded = np.flatnonzero(np.bincount(tile, minlength=side * side) >= TILE * TILE * CROWDED)
    slots = np.full(side * side, -1)
    slots[crowded] = np.arange(len(crowded))
    slot = slots[tile]
    dense = slot >= 0
    n = np.bincount((slot[dense] * TILE + left[dense] % TILE) * TILE + right[dense] % TILE)
    cell = np.flatnonzero(n)
    of = crowded[cell // (TILE * TILE)]
    pairs, others = np.unique(left[~dense] << ID_BITS | right[~dense], return_counts=True)
    return (
        np.concatenate([of // side * TILE + cell // TILE % TILE, pairs >> ID_BITS]),
        np.concatenate([of % side * TILE + cell % TILE, pairs & (1 << ID_BITS) - 1]),
        np.concatenate([n[cell], others]),
    )


def packed_words(words: list[tuple[str, bytes]]) -> dict[str, tuple[bytes, np.ndarray]]:
    """For each language its words, which hold no line break, as lines and their ids: small while no task needs them."""
    by_lang = defaultdict(list)
    for i, (lang, word) in enumerate(words):
        by_lang[lang].append((word, i))
    return {lang: (b"\n".join(word for word, _ in own), np.array([i for _, i in own])) for lang, own in by_lang.items()}


class Ids(dict):
    """Ids of the words of one language; other words are ``LISTED`` if they pass a filter of wanted ones and else ``RARE``."""

    def __init__(self, lines: bytes, ids: np.ndarray, packed: np.ndarray):
        super().__init__(zip(lines.split(b"\n"), ids.tolist()) if len(ids) else ())
        self[END] = RARE
        self.packed = packed

    def __missing__(self, word: bytes) -> int:
        at = zlib.crc32(word) % PLACES
        return LISTED if self.packed[at >> 3] >> (at & 7) & 1 else RARE


def count_phrases(docs: DataFrame, size: int, shared: Broadcast) -> DataFrame:
    """(lang, phrase, key, n): phrases of ``size`` words, two or three, and how often each occurs.

    ``shared`` has the words with ids, a filter of others that may matter, the
    pairs with ids, as word ids in one number, and a filter of all frequent
    pairs: longer phrases count only if their pairs are in it.
    """

    def keyed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of words that have ids: the ids in one number each, and how often they occur."""
        _, _, pairs, wanted = shared.value
        at = np.flatnonzero(np.logical_and.reduce([ids[i : len(ids) - size + 1 + i] >= 0 for i in range(size)]))
        if size == 2:
            left, right, n = tile_counts(ids[at], ids[at + 1])
            return left << ID_BITS | right, n
        first = ids[at] << ID_BITS | ids[at + 1]
        likely = passes(wanted, first)
        at, first = at[likely], first[likely]
        likely = passes(wanted, ids[at + 1] << ID_BITS | ids[at + 2])
        first, last = first[likely], ids[at[likely] + 2]
        order = np.argsort(pairs)
        near = np.searchsorted(pairs, first, sorter=order).clip(max=max(len(pairs) - 1, 0))
        known = pairs[order[near]] == first if len(pairs) else np.zeros(len(first), bool)
        left, right, n = tile_counts(order[near[known]], last[known])
        rest, others = np.unique(first[~known] << ID_BITS | last[~known], return_counts=True)
        return np.concatenate([pairs[left] << ID_BITS | right, rest]), np.concatenate([n, others])

    def spelled(texts: list[bytes], ids: np.ndarray) -> Iterator[bytes]:
        """Phrases with a word that has no id, in full."""
        wanted = shared.value[3]
        listed = np.flatnonzero(ids == LISTED)
        for at in np.unique(np.concatenate([listed - i for i in range(size)])) if len(listed) else ():
            if 0 <= at <= len(ids) - size and (ids[at : at + size] != RARE).all():
                if size == 2 or all(pair_passes(wanted, texts[i : i + 2], ids[i : i + 2]) for i in (at, at + 1)):
                    yield b" ".join(texts[at : at + size])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, wanted_words = shared.value[:2]
        by_lang = {lang: Ids(*own, wanted_words) for lang, own in words.items()}
        found, held, n = defaultdict(Counter), [], 0

        def by_key() -> pa.RecordBatch:
            keys, counts = keyed(np.concatenate([np.empty(0, "int64"), *held]))
            return pa.record_batch({"lang": pa.nulls(len(keys), pa.string()), "phrase": pa.nulls(len(keys), pa.binary()), "key": pa.array(keys), "n": pa.array(counts)})

        def by_text() -> pa.RecordBatch:
            rows = counted(found)
            return rows.add_column(2, "key", pa.nulls(len(rows), pa.int64()))

        for lang, text in texts_by_language(batches):
            own = (by_lang.get(lang) or by_lang.setdefault(lang, Ids(b"", np.empty(0, int), wanted_words))).__getitem__
            texts = tokens(text)
            ids = np.fromiter(map(own, texts), "int64", len(texts))
            found[lang].update(spelled(texts, ids))
            held.append(ids)
            n += len(ids)
            if n > BUFFER:
                yield by_key()
                held, n = [], 0
            if sum(map(len, found.values())) > DISTINCT:
                yield by_text()
        yield by_key()
        yield by_text()

    found = docs.mapInArrow(run, "lang string, phrase binary, key long, n long")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def pair_passes(wanted: np.ndarray, texts: list[bytes], ids: np.ndarray) -> bool:
    """Whether a pair of words is in the filter, by its ids or, if a word has none, by its text."""
    key = int(ids[0]) << ID_BITS | int(ids[1]) if min(ids) >= 0 else zlib.crc32(b" ".join(texts))
    return bool(passes(wanted, np.array([key]))[0])


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, size, phrase, n): all phrases of one to three words that occur ``least`` times or more, and how many words a language has.

    ``size`` is the number of words; it is 0 for the row that has a language's number of words as n.
    """
    words = materialize(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit(0).alias("size"), F.lit(b"").alias("phrase"), "n")
    frequent = words.where(F.col("n") >= least)
    head = most_frequent(frequent, IDS)
    listed = [(r["lang"], bytes(r["phrase"])) for r in head.orderBy(F.desc("n"), "lang", "phrase").select("lang", "phrase").collect()]
    wanted_words = places(frequent.join(head.select("lang", "phrase"), ["lang", "phrase"], "left_anti"), F.crc32("phrase"))
    found = totals.unionByName(frequent.select("lang", F.lit(1).alias("size"), "phrase", "n"))
    pairs, wanted_pairs, packed = np.empty(0, "int64"), None, packed_words(listed)
    for size in (2, 3):
        shared = docs.sparkSession.sparkContext.broadcast((packed, wanted_words, pairs, wanted_pairs))
        phrases = materialize(count_phrases(docs, size, shared).where(F.col("n") >= least), f"phrases-of-{size}")
        shared.destroy()  # Python workers live on and would keep it
        if size == 2:
            keyed = phrases.where("key is not null").select("key", "n")
            ranked = most_frequent(keyed, IDS).orderBy(F.desc("n"), "key").select("key").toPandas()
            pairs = ranked["key"].to_numpy("int64")
            wanted_pairs = places(phrases, F.coalesce("key", F.crc32("phrase")))
        found = found.unionByName(with_texts(phrases, size, packed))
    return found


def with_texts(phrases: DataFrame, size: int, packed: dict[str, tuple[bytes, np.ndarray]]) -> DataFrame:
    """``phrases`` with the language and text of those that are known by the ids of their words."""
    shared = phrases.sparkSession.sparkContext.broadcast(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {i: (lang, word) for lang, (lines, ids) in shared.value.items() for word, i in zip(lines.split(b"\n"), ids.tolist())}
        for batch in batches:
            langs, texts, n = batch.column("lang").to_pylist(), batch.column("phrase").to_pylist(), batch.column("n")
            for row, key in enumerate(batch.column("key").to_pylist()):
                if key is not None:
                    ids = [key >> ID_BITS * i & (1 << ID_BITS) - 1 for i in reversed(range(size))]
                    langs[row], texts[row] = words[ids[0]][0], b" ".join(words[i][1] for i in ids)
            yield pa.record_batch({"lang": pa.array(langs, pa.string()), "size": pa.array([size] * len(batch), pa.int32()), "phrase": pa.array(texts, pa.binary()), "n": n})

    return phrases.mapInArrow(run, "lang string, size int, phrase binary, n long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The phrases of ``docs`` (lang, text) whose words belong together most, ``top`` for each language.

    Words lie between spaces and tabs, in lower case (A-Z only), and phrases do not reach
    over punctuation or line ends. A phrase of two or three words that occurs a
    >= ``least`` times is cut in two, parts that occur l and r times; its score
    is 1,000,000 * a * a / (l * r), rounded down, at the cut where that is
    lowest. Left out is a pair if a longer phrase around it occurs at least
    ``covered_percent`` % as often. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.

    Rows without lang count as ``und``, null and empty texts have no words,
    repeated rows count each, and an empty table gives no rows. Other columns
    are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = materialize(frequent_phrases(texts, least).withColumn("phrase", F.col("phrase").cast("string")), "phrases")
    parts = F.split("phrase", " ")
    cut = F.posexplode(F.when(F.col("size") == 2, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("i", "k")
    cuts = found.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), parts.alias("words"), cut)
    cuts = cuts.withColumns({
        "first": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " "),
    })
    part = found.where("size in (1, 2)")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "size", "phrase", "a").agg(lowest).select("lang", "size", "phrase", "a", "cut.*")
    longer = found.where("size = 3").select("lang", "n", F.explode(F.array(F.array_join(F.slice(parts, 1, 2), " "), F.array_join(F.slice(parts, 2, 2), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * covered_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
