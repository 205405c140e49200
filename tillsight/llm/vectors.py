"""What the operators on embedding vectors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` is there and each of its components is a finite number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors in ``column`` have, the longest such; 0 for a table without components."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    return most["n"] if most else 0
