"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.workspace import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Marks the ends of a match inside a marked text, which must be free of it before.
MARK = "\x01"

#: Elements of an array that are gathered one by one.
BLOCK = 256

#: Words that each of a Python worker's caches holds. Workers live on from stage to stage, and so do their caches.
CACHE_ENTRIES = 100_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and read it back.

    This cuts lineage: a lost executor costs the tasks it ran, not the jobs
    before the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, an array of ints from 0, all those before it merged by ``merge``; 0 for the first.

    An array can only grow by being copied, so results are gathered in blocks,
    and each block is then merged with what lies before it.
    """
    start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))

    def scan(block: Column) -> Column:
        return F.aggregate(block, start, lambda s, x: F.struct(merge(s["all"], x).alias("all"), F.concat(s["before"], F.array(s["all"])).alias("before")))

    blocks = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
    scanned = F.transform(blocks, lambda first: scan(F.slice(values, first + 1, F.lit(BLOCK))))
    shift = lambda done: F.zip_with(done, scan(F.transform(done, lambda b: b["all"]))["before"], lambda b, o: F.transform(b["before"], lambda x: merge(o, x)))
    return F.flatten(let(scanned, shift))


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as array<struct<start, end, match>>.

    Positions count code points from 0 and ends are exclusive. Matches must
    not be empty and ``text`` must not hold ``MARK``. Each match is enclosed in
    marks and the text split at them, so that odd parts are matches and the
    lengths before a part give its start.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    marked = F.regexp_replace(text, pattern, F.lit(f"{MARK}$0{MARK}"))

    def spans(parts: Column) -> Column:
        starts = running(F.transform(parts, F.length), lambda a, b: a + b)
        found = F.zip_with(parts, starts, lambda part, at: F.struct(at.alias("start"), (at + F.length(part)).alias("end"), part.alias("match")))
        return F.filter(found, lambda _, i: i % 2 == 1)

    return let(F.split(marked, MARK), spans)
