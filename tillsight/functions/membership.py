"""Membership of event keys in the reference lists, as a plain join that Spark plans from actual sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_known(df: DataFrame, key: Column, reference: DataFrame, ref_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``key`` equals some ``reference[ref_key]``.

    The reference side is reduced to distinct keys, so a key listed twice
    never duplicates event rows. Null keys are never known.
    """
    marker = f"__{flag}_key"
    keys = reference.select(F.col(ref_key).alias(marker)).where(F.col(marker).isNotNull()).distinct().withColumn(flag, F.lit(True))
    kept = [F.col(f"`{c}`") for c in df.columns]
    return df.join(keys, key == F.col(marker), "left").select(*kept, F.coalesce(F.col(flag), F.lit(False)).alias(flag))
