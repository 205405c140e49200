"""Exact quantiles without gathering or sorting the values.

Spark's ``percentile`` merges one value-to-count map per group in a single
task, so a global quantile holds every distinct value in one place. Here the
values are only counted, piece by piece: a first pass counts them in pieces
that widen with the size of the values, so that a few extreme ones don't crowd
the rest into one piece. The pieces that hold the wanted ranks are then cut
finer, until each holds one value only. Two or three passes do for amounts of
money. Quantiles are linearly interpolated at ``q * (n - 1)`` among the sorted
values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


Piece = tuple[float, float, int]  # lowest and highest value, number of values


def _counted(values: DataFrame, of: Column, piece: Column) -> dict[int, list[Piece]]:
    """The values counted in pieces, lowest first, for each range that ``of`` numbers."""
    pieces = values.groupBy(of.alias("of"), piece.alias("piece")).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n"))
    found = {}
    for row in sorted(pieces.collect(), key=lambda r: r["low"]):
        found.setdefault(row["of"], []).append((row["low"], row["high"], row["n"]))
    return found


def exact_quantiles(df: DataFrame, column: str | Column, probabilities: list[float], slices: int = 4096) -> DataFrame:
    """One row: ``q0``, ``q1``, ... for ``probabilities``, plus ``n`` (values present).

    Nulls are skipped; every quantile is null when there are no values.
    ``slices`` is the number of pieces, two at least, that a piece is cut into.
    ``df`` is read once per pass and should be stored.
    """
    v = F.col("v")
    value = (F.col(column) if isinstance(column, str) else column).cast("double")
    values = df.select(value.alias("v")).where(v.isNotNull() & ~F.isnan(v))
    size = F.least(F.log1p(F.abs(v)), F.lit(1000.0))
    counted = _counted(values, F.lit(0), F.floor(F.when(v < 0, -size).otherwise(size) * 64))
    n = sum(piece[2] for piece in counted.get(0, []))
    places = [q * (n - 1) for q in probabilities] if n else []
    # Per range, where the wanted ranks lie in it: {place in the range: rank}.
    wanted = [{rank: rank for place in places for rank in (math.floor(place), math.ceil(place))}]
    at = {}
    while counted:
        ranges = {}
        for of, pieces in counted.items():
            begin = 0
            for low, high, count in pieces:
                inside = {place - begin: rank for place, rank in wanted[of].items() if begin <= place < begin + count}
                if low == high:
                    at |= dict.fromkeys(inside.values(), low)
                elif inside:
                    ranges[low, high] = inside
                begin += count
        if not ranges:
            break
        wanted = list(ranges.values())
        of = F.coalesce(*[F.when(v.between(low, high), i) for i, (low, high) in enumerate(ranges)])
        piece = F.coalesce(*[F.when(v.between(low, high), F.floor((v - low) / (high - low) * (max(slices, 2) - 1))) for low, high in ranges])
        counted = _counted(values.where(of.isNotNull()), of, piece)
    quantiles = [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * (p - math.floor(p)) for p in places] or [None] * len(probabilities)
    return df.sparkSession.range(1).select(*[F.lit(q).cast("double").alias(f"q{i}") for i, q in enumerate(quantiles)], F.lit(n).cast("long").alias("n"))
