"""Benchmark questions in documents, also when their numbers, names and units were exchanged.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined with those of the
benchmark; where a document follows an item long enough, the values behind the
placeholders must match one to one, or it is another text of the same form.
Windows of the words themselves are joined as well, so that copies are found
whatever their words are.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import materialize

NUMBER = re.compile(r"[+-]?\d[\d.,:/]*")
QUANTITY = re.compile(r"([+-]?\d[\d.,]*)([^\W\d]{1,3}|%)")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces ml l litre litres liter liters "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees "
    "metre metres meter meters kilometre kilometres kilometer kilometers kilogram kilograms volt volts watt watts".split()
)
LITERAL, NUMBERS, UNIT, NAME = range(4)
#: Beside its kind, whether a chunk ends a sentence and whether a name may go on after it; EMPTY is mere punctuation.
ENDS, OPEN, EMPTY = 4, 8, -1
#: Memory for the chunks that a Python worker knows, about 300,000 of them.
CHUNK_BYTES = 60_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
WINDOWS = "hash long, position int, slots array<string>"
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("share", pa.float64()), ("exact", pa.bool_())])


class Chunks(dict):
    """Numbers the stretches between spaces in the order they are met, and keeps what each stands for."""

    def __init__(self):
        self.hashes, self.flags, self.values, self.size = array("Q"), array("b"), [], 0

    def __missing__(self, chunk: str) -> int:
        # Most chunks are plain words and need no pattern.
        core = chunk if chunk.isalnum() else re.sub(r"^[\W_]+|[\W_]+$", "", chunk)
        lower, kind, ends = core.lower(), LITERAL, core is not chunk and chunk.rstrip("\"')*#$%&")[-1:] in ".!?:;"
        if core[:1].isdecimal() and (NUMBER.fullmatch(core) or QUANTITY.fullmatch(core)):
            kind = NUMBERS
        elif lower in UNITS:
            kind = UNIT
        elif lower != core and len(core) > 1 and core[0].isupper() and core[1:].islower():
            kind = NAME
        self.hashes.append(xxhash.xxh3_64_intdigest(lower))
        self.flags.append(kind | ends * ENDS | chunk[-1:].isalnum() * OPEN if core else EMPTY)
        self.values.append(core)
        self.size += 200 + len(chunk)
        self[chunk] = len(self.values) - 1
        return self[chunk]


def chunks(known: list[Chunks] = [Chunks()]) -> Chunks:
    """The chunks met so far in this process, or none once they have filled their share of memory."""
    if known[0].size > CHUNK_BYTES:
        known[0] = Chunks()
    return known[0]


class Template:
    """The words of a text and its template. A capital after a sentence's end makes no name; names in a row are one.

    Line breaks mean nothing, so a text reads the same however it is wrapped.
    ``inside`` reads it as if it went on in a sentence: a capital at its start
    makes a name, too.
    """

    def __init__(self, text: str, inside: bool = False):
        known, parts = chunks(), text.split()
        numbers = np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))
        flags = np.frombuffer(known.flags, np.int8)[numbers] if parts else np.empty(0, np.int8)
        self.numbers, flags = numbers[flags != EMPTY], flags[flags != EMPTY]
        self.words = np.frombuffer(known.hashes, np.uint64)[self.numbers] if len(flags) else np.empty(0, np.uint64)
        self.values, kinds = known.values, flags & (ENDS - 1)
        # What follows the end of a sentence is capitalised anyway.
        opens = np.concatenate([[not inside], flags[:-1] & ENDS != 0])[: len(flags)]
        kinds[(kinds == NAME) & opens] = LITERAL
        name = kinds == NAME
        goes_on = np.zeros(len(flags), bool)
        goes_on[1:] = name[1:] & name[:-1] & (flags[:-1] & OPEN != 0)
        self.starts = np.flatnonzero(~goes_on)
        self.kinds = kinds[self.starts]
        self.hashes = np.where(self.kinds == LITERAL, self.words[self.starts], self.kinds.astype(np.uint64))

    def windows(self, verbatim: bool, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of all windows of ``length`` words, or of the template's windows at least half of which is literal."""
        hashes = self.words if verbatim else self.hashes
        n = len(hashes) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        total = np.full(n, length + (verbatim << 32), np.uint64)
        for i in range(length):
            total = total * FACTOR + hashes[i : i + n]
        total = (total ^ (total >> np.uint64(31))).view(np.int64)
        if verbatim:
            return total, np.arange(n)
        literal = np.concatenate([[0], np.cumsum(self.kinds == LITERAL)])
        at = np.flatnonzero(2 * (literal[length:] - literal[:n]) >= length)
        return total[at], at

    def slots(self, at: int, length: int) -> list[str]:
        """The values behind the placeholders of a template's window."""
        bounds = [*self.starts[at : at + length + 1].tolist(), len(self.numbers)]
        named = [self.numbers[bounds[i] : bounds[i + 1]].tolist() for i in range(length) if self.kinds[at + i] != LITERAL]
        return [" ".join(self.values[number] for number in numbers).lower() for numbers in named]


def item_windows(text: str, window: int, least_words: int) -> Iterator[tuple[bool, int, int, int, int, int, list[str]]]:
    """Windows of a benchmark item: (verbatim, length, how many there are, how many word by word, hash, position, slots).

    What stands before an item in a document decides whether its first word
    reads as a name there, so its first template window comes in both readings.
    Names that the words around the item may lengthen are marked: ``^`` where
    words may come before them, ``$`` after them.
    """
    item, inside = Template(text), Template(text, inside=True)
    of_words = max(len(item.words) - window, 0) + 1
    if len(item.words) >= least_words:
        length = min(window, len(item.words))
        hashes, at = item.windows(True, length)
        yield from ((True, length, of_words, of_words, h, i, []) for h, i in zip(hashes.tolist(), at.tolist()))
    of = 0
    for reading in (item, inside):
        if (n := len(reading.hashes)) < least_words or reading is inside and (not of or inside.kinds[0] != NAME):
            continue
        length = min(window, n)
        hashes, at = reading.windows(False, length)
        of = of or len(at)
        # The first name ends where that of the other reading does, if the first word may belong to it.
        first = 1 if reading is item and len(inside.hashes) < n else 0
        for h, i in zip(hashes.tolist(), at.tolist()):
            if reading is item or i == 0:
                named = [k for k in range(i, i + length) if reading.kinds[k] != LITERAL]
                marks = ["" if reading.kinds[k] != NAME else "^" if k <= first else "$" if k == n - 1 else "" for k in named]
                yield False, length, of, of_words, h, int(reading.starts[i]), [m + v for m, v in zip(marks, reading.slots(i, length))]


def same(item: str, doc: str) -> bool:
    """Whether a document has an item's value, to which the words around the item may have been added."""
    if item[0] == "^":
        return f" {doc}".endswith(f" {item[1:]}")
    return f"{doc} ".startswith(f"{item[1:]} ") if item[0] == "$" else item == doc


def consistent(pairs: set[tuple[str, str]]) -> bool:
    """Whether the values of an item and of a document, as pairs, match one to one."""
    inner = {a: b for a, b in pairs if a[0] not in "^$"}
    outer = [(a, b) for a, b in pairs if a[0] in "^$"]
    one_to_one = len(inner) == len(pairs) - len(outer) == len(set(inner.values()))
    return one_to_one and all(same(a[0] + v, b) for a, b in outer for k, v in inner.items() if same(a[0] + k, a[1:]))


def best_match(rows: list[dict], of: dict[bool, int], least_share: float, reach: int) -> tuple[float, bool] | None:
    """The largest share of an item's windows that a passage of a document holds, and whether one holds them unchanged.

    Where words were put in or left out, or a name exchanged for a longer one,
    the item goes on in another stretch. Each stretch is therefore taken
    together with those up to ``reach`` words off whose values agree with it,
    the nearest first.
    """
    stretches = {}
    for row in rows:
        seen, pairs = stretches.setdefault(row["stretch"], (set(), set()))
        seen.add((row["verbatim"], row["item_position"]))
        pairs.update(zip(row["item_slots"], row["slots"]))
    stretches = {at: found for at, found in sorted(stretches.items()) if consistent(found[1])}
    places, best = list(stretches), None
    for at in places:
        near = places[bisect_left(places, at - reach) : bisect_right(places, at + reach)]
        seen, pairs = set(), set()
        for other in sorted(near, key=lambda x: abs(x - at)):
            if consistent(together := pairs | stretches[other][1]):
                seen, pairs = seen | stretches[other][0], together
        words = sum(verbatim for verbatim, _ in seen)
        share = max(n / of[k] for k, n in ((True, words), (False, len(seen) - words)) if of[k])
        if share >= least_share:
            exact = all(same(a, b) for a, b in pairs)
            best = (max(share, best[0]), exact or best[1]) if best else (share, exact)
            if best == (1.0, True):
                break
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.3, least_words: int = 5
) -> DataFrame:
    """Documents (doc_id, text) that hold an item of ``benchmark`` (item_id, text): one row per pair.

    A pair counts where, in one passage of the document, at least
    ``least_share`` of the item's windows match and its placeholders have
    consistent values. Windows match word by word, or, if half of their words
    are literal, as templates. Returns doc_id, item_id, share and exact, which
    is false for questions with exchanged values. Items shorter than a window
    match as a whole; under ``least_words`` words they cannot be told from
    ordinary text and match nothing, as do null texts. Repeated rows change
    nothing, documents without an ID are one document, and other columns are
    ignored.
    """

    def of_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *row) for i, text in zip(batch["item_id"], batch["text"]) for row in item_windows(text, window, least_words)]
            yield pd.DataFrame(rows, columns=["item_id", "verbatim", "length", "of", "of_words", "hash", "position", "slots"])

    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    items = materialize(items.mapInPandas(of_items, f"item_id string, verbatim boolean, length int, of int, of_words int, {WINDOWS}"), "item-windows")
    lengths = [tuple(r) for r in items.select("verbatim", "length").distinct().orderBy("verbatim", "length").collect()]
    # A filter of fixed size, however large the benchmark: windows that miss it match no item.
    filled = items.select(F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("bit")).distinct().toPandas()["bit"]
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[filled.to_numpy(np.int64)] = True
    packed = np.packbits(bits)

    def of_docs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(packed).view(bool)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc = Template(text)
                for verbatim, length in lengths:
                    hashes, at = doc.windows(verbatim, length)
                    for i in np.flatnonzero(wanted[hashes & ((1 << FILTER_BITS) - 1)]).tolist():
                        place = int(at[i] if verbatim else doc.starts[at[i]])
                        rows.append((doc_id, int(hashes[i]), place, [] if verbatim else doc.slots(at[i], length)))
            yield pd.DataFrame(rows, columns=["doc_id", "hash", "position", "slots"]).astype({"doc_id": "Int64"})

    def of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # One pair at a time: as Python objects, the rows of a whole batch would fill the memory.
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                of = {True: pair["of_words"], False: pair["of_template"]}
                if best := best_match(pair["rows"], of, least_share, max(window, pair["of_words"] // 2)):
                    rows.append({"doc_id": pair["doc_id"], "item_id": pair["item_id"], "share": best[0], "exact": best[1]})
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    found = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(of_docs, f"doc_id long, {WINDOWS}")
    items = items.select("item_id", "verbatim", "of", "of_words", "hash", F.col("position").alias("item_position"), F.col("slots").alias("item_slots"))
    matches = found.join(items, "hash").withColumn("stretch", F.col("position") - F.col("item_position"))
    pairs = matches.groupBy("doc_id", "item_id").agg(
        F.max("of_words").alias("of_words"),
        F.max(F.when(~F.col("verbatim"), F.col("of"))).alias("of_template"),
        F.collect_set(F.struct("verbatim", "stretch", "item_position", "item_slots", "slots")).alias("rows"),
    )
    return pairs.mapInArrow(of_pairs, "doc_id long, item_id string, share double, exact boolean")
