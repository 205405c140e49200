"""Packing documents into fixed-length training sequences with a controlled mixture of sources.

Each source is a queue of tokens. Windows are filled by deficit round-robin:
every window adds a queue's share of its tokens to the queue's deficit, and once
that pays for a turn of a whole sequence, the queue takes it. A small source so
stays in useful pieces, and none is ever further than a turn from its share.
What a queue has given after ``w`` windows depends on ``w`` alone, wherever its documents lie. Every token's place follows from its position in its queue,
so tasks pack their documents independently and deficits carry across
partitions as well as windows. Sequences are cut from the windows end to end:
only the very last one needs padding.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import materialize
from tillsight.llm.tokens import encoder

TOKENS = "doc_id long, queue string, part int, start_in_part long, n long, ids binary"
PIECES = "doc_id long, source string, start long, length long, doc_tokens long, window long, sequence_id long, offset long, ids binary"


def tokenize(docs: DataFrame, tokenizer: str | None, end_id: int) -> DataFrame:
    """Token ids of every document, with its position among its task's documents of the same source."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part, given = encoder(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], bpe.dtype).tobytes()
        for batch in batches:
            ids = [bpe.encode(text) + end for text in batch["text"]]
            n = [len(x) // bpe.dtype.itemsize for x in ids]
            starts = []
            for queue, count in zip(batch["queue"], n):
                starts.append(given.get(queue, 0))
                given[queue] = starts[-1] + count
            yield batch[["doc_id", "queue"]].assign(part=part, start_in_part=starts, n=n, ids=ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("queue"))
    return rows.mapInPandas(run, TOKENS)


class Mixture:
    """Where the tokens of each queue go, given how many it has and its share of a window."""

    def __init__(self, totals: dict[str, int], shares: dict[str, float] | None, window_tokens: int, turn: int):
        weights = {queue: (shares or {}).get(queue, n / sum(totals.values())) for queue, n in totals.items()}
        if min(weights.values(), default=1) <= 0:
            raise ValueError("every source needs a share above 0, or its documents would never be packed")
        self.index = {queue: i for i, queue in enumerate(totals)}
        self.totals = np.array(list(totals.values()), np.int64)
        self.quota = np.array([window_tokens * w / sum(weights.values()) for w in weights.values()])
        # Deficits start anywhere within a turn, so that small sources don't all take theirs at the same time.
        self.turn, self.deficit = turn, np.array([zlib.crc32(queue.encode()) % turn for queue in totals], np.int64)
        self.window = functools.lru_cache(4096)(self._window)

    def given(self, windows: int) -> np.ndarray:
        """Tokens that each queue has given after so many windows: whole turns, and all once its share covers them."""
        share = np.floor(self.quota * windows).astype(np.int64)
        return np.where(share >= self.totals, self.totals, np.minimum(self.totals, (share + self.deficit) // self.turn * self.turn))

    def _window(self, w: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each queue: tokens given before window ``w`` and after it, and where its part starts overall."""
        before, after = self.given(w), self.given(w + 1)
        taken = after - before
        return before, after, before.sum() + np.cumsum(taken) - taken

    def runs(self, queue: str, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut a queue's tokens from ``start`` to ``end`` at windows: (window, start, end, place overall)."""
        i = self.index[queue]
        while start < end:
            # The deficit pays for the turn of ``start`` in this window, or in the next one if rounding hides that.
            needed = min((start // self.turn + 1) * self.turn - int(self.deficit[i]), int(self.totals[i]))
            w = max(0, int(needed / self.quota[i]) - 1)
            while self.window(w)[1][i] <= start:
                w += 1
            before, after, place = self.window(w)
            stop = min(end, int(after[i]))
            yield w, start, stop, int(place[i]) + start - int(before[i])
            start = stop


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 1024,
    window_tokens: int = 1 << 20,
    shares: dict[str, float] | None = None,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source) into sequences; one row per piece of a document.

    ``shares`` gives target token proportions by source; one that is not named
    has its natural proportion, which keeps the mixture even to the end. Once a
    source runs out, the others share the windows. Each document ends with
    ``end_id``. ``start`` counts the document's tokens before the piece,
    ``offset`` those of the sequence; ``ids`` are little-endian 32-bit values.

    A null text is empty and still has its end token, a null source is a queue
    of its own, repeated rows are packed as often as they occur and an empty
    table has no pieces. Other columns are ignored. The driver holds one number
    per source.
    """
    tokens = materialize(tokenize(docs, tokenizer, end_id), "tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "queue-parts")
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixture, dtype = Mixture(totals, shares, window_tokens, sequence_tokens), encoder(tokenizer).dtype
        for batch in batches:
            pieces = []
            for doc_id, queue, n, ids, at in zip(*(batch[c] for c in ("doc_id", "queue", "n", "ids", "at"))):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                for window, start, end, place in mixture.runs(queue, at, at + n):
                    while start < end:
                        length = min(end - start, sequence_tokens - place % sequence_tokens)
                        first = start - at
                        piece = ids[first : first + length].tobytes()
                        pieces.append((doc_id, queue, first, length, n, window, place // sequence_tokens, place % sequence_tokens, piece))
                        start, place = start + length, place + length
            found = pd.DataFrame(pieces, columns=["doc_id", "source", "start", "length", "doc_tokens", "window", "sequence_id", "offset", "ids"])
            yield found.astype({"doc_id": "Int64"})

    placed = tokens.join(parts.select("queue", "part", "before"), ["queue", "part"])
    return placed.select("doc_id", "queue", "n", "ids", (F.col("before") + F.col("start_in_part")).alias("at")).mapInPandas(cut, PIECES)


def piece_report(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source", "window"
    )
