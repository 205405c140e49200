"""Distribution statistics of transaction values, as distributed aggregates.

Quartiles are exact, interpolated linearly at position ``q * (n - 1)``, and
computed by ``exact_quantiles`` with bounded state per task rather than by
gathering all distinct values in one place. ``approx_value_quantiles`` is the
one-pass alternative with a stated rank error. Fences and histogram edges are single-row
aggregates broadcast back to the rows; that broadcast has a proven size.

Statistics that read their values several times (bounds, counts, ranks,
fences) store them first, as every pass would otherwise compute the extract
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tillsight.functions.numeric import is_finite_number
from tillsight.functions.text import unicode_trim
from tillsight.operators.quantiles import exact_quantiles
from tillsight.schemas import EXTRACT_COLUMNS
from tillsight.sources.workspace import store_once

MEASURES = ["transaction_value", "total_quantity", "distinct_products"]
QUARTILES = [0.25, 0.5, 0.75]


def transaction_extract(txn: DataFrame) -> DataFrame:
    """The eight-column hand-off of every transaction row; value as a double."""
    return txn.select(
        *[F.col(c).cast("double").alias(c) if c == "transaction_value" else F.col(c) for c in EXTRACT_COLUMNS]
    )


def _coerced_value(extract: DataFrame, column: str) -> Column:
    """A column as finite doubles, else null; numbers are taken as they are, as writing and reading them as text is slow."""
    if isinstance(extract.schema[column].dataType, (DoubleType, LongType, IntegerType)):
        value = F.col(column).cast("double")
        return F.when(F.abs(value) < F.lit(float("inf")), value)
    text = unicode_trim(F.col(column).cast("string"))
    return F.when(is_finite_number(text), text.try_cast("double"))


def coerce_measures(extract: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Each measure as a double; empty, non-numeric and NaN text become null."""
    out = []
    for name in EXTRACT_COLUMNS:
        out.append((_coerced_value(extract, name) if name in columns else F.col(name)).alias(name))
    return extract.select(*out)


def coerce_numeric(extract: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Per measure: rows with a number and rows without (one aggregate pass)."""
    coerced = coerce_measures(extract, columns)
    agg = coerced.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in columns])
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_nn_{c}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn_{c}")).alias("missing"),
        )
        for c in columns
    ]
    return agg.select(F.inline(F.array(*entries)))


def _moments(col: Column, prefix: str) -> list[Column]:
    return [
        F.count(col).alias(f"{prefix}count"),
        F.avg(col).alias(f"{prefix}mean"),
        F.stddev_samp(col).alias(f"{prefix}std"),
        F.min(col).cast("double").alias(f"{prefix}min"),
        F.max(col).cast("double").alias(f"{prefix}max"),
    ]


def _quartiles(df: DataFrame, column: str, prefix: str) -> DataFrame:
    q = exact_quantiles(df, column, QUARTILES)
    return q.select(F.col("q0").alias(f"{prefix}p25"), F.col("q1").alias(f"{prefix}p50"), F.col("q2").alias(f"{prefix}p75"))


def describe_numeric(extract: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Per measure: count, mean, sample std, min, exact quartiles, max."""
    coerced = store_once(coerce_measures(extract, columns).select(*columns), "measures")
    moments = []
    for i, c in enumerate(columns):
        moments += _moments(F.col(c), f"_{i}_")
    row = coerced.agg(*moments)
    # Every side is a single row.
    for i, c in enumerate(columns):
        row = row.crossJoin(_quartiles(coerced, c, f"_{i}_"))
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_{i}_count").alias("count"),
            F.col(f"_{i}_mean").alias("mean"),
            F.col(f"_{i}_std").alias("std"),
            F.col(f"_{i}_min").alias("min"),
            F.col(f"_{i}_p25").alias("p25"),
            F.col(f"_{i}_p50").alias("p50"),
            F.col(f"_{i}_p75").alias("p75"),
            F.col(f"_{i}_max").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def value_summary(extract: DataFrame, column: str = "transaction_value") -> DataFrame:
    """One row: count, mean, median, sample std, range, quartiles and IQR."""
    v = store_once(coerce_measures(extract, [column]).select(F.col(column).alias("v")), "measures")
    # Both sides are single rows.
    row = v.agg(*_moments(F.col("v"), "_")).crossJoin(_quartiles(v, "v", "_"))
    return row.select(
        F.col("_count").alias("count"),
        F.col("_mean").alias("mean"),
        F.col("_p50").alias("median"),
        F.col("_std").alias("standard_deviation"),
        F.col("_min").alias("minimum"),
        F.col("_max").alias("maximum"),
        F.col("_p25").alias("q1"),
        F.col("_p75").alias("q3"),
        (F.col("_p75") - F.col("_p25")).alias("iqr"),
    )


def _fences(values: DataFrame, k: float) -> DataFrame:
    q = exact_quantiles(values, "v", [0.25, 0.75])
    q1, q3 = F.col("q0"), F.col("q1")
    return q.select(
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_bound"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_bound"),
    )


def iqr_outliers(extract: DataFrame, k: float = 1.5, column: str = "transaction_value") -> DataFrame:
    """Rows strictly outside the IQR fences, all extract columns unchanged."""
    rows = store_once(extract.select("*", _coerced_value(extract, column).alias("_v")), "measures")
    fences = F.broadcast(_fences(rows.select(F.col("_v").alias("v")), k).select("lower_bound", "upper_bound"))
    flagged = rows.crossJoin(fences)
    out = flagged.where((F.col("_v") < F.col("lower_bound")) | (F.col("_v") > F.col("upper_bound")))
    return out.select(*extract.columns)


def iqr_summary(extract: DataFrame, k: float = 1.5, column: str = "transaction_value") -> DataFrame:
    """Fences, outlier count and share; the share's denominator counts every row."""
    with_v = store_once(extract.select(_coerced_value(extract, column).alias("v")), "measures")
    fences = F.broadcast(_fences(with_v, k))
    counted = with_v.crossJoin(fences).agg(
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.first("lower_bound").alias("lower_bound"),
        F.first("upper_bound").alias("upper_bound"),
        F.count_if((F.col("v") < F.col("lower_bound")) | (F.col("v") > F.col("upper_bound"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return counted.select(
        "q1",
        "q3",
        "iqr",
        "lower_bound",
        "upper_bound",
        "outlier_count",
        F.when(F.col("_rows") > 0, F.col("outlier_count") * 100.0 / F.col("_rows")).alias("outlier_percentage"),
    )


def top_outliers(extract: DataFrame, k: int = 10, fence: float = 1.5) -> DataFrame:
    rows = iqr_outliers(extract, fence)
    order = [F.col("transaction_value").desc_nulls_last()] + [
        F.col(c).asc() for c in ("transaction_id", "store_id", "payment_type", "loyalty_flag")
    ]
    out = rows.orderBy(*order).limit(k)
    return out.select("transaction_id", "store_id", "store_region", "total_quantity", "distinct_products", "transaction_value")


def approx_value_quantiles(extract: DataFrame, rank_error: float = 0.01, column: str = "transaction_value") -> DataFrame:
    """Greenwald-Khanna quartiles and median; every result is an input value."""
    accuracy = max(100, int(round(10.0 / rank_error)))
    v = extract.select(_coerced_value(extract, column).alias("v"))
    q = v.agg(F.percentile_approx("v", QUARTILES, accuracy).alias("q"))
    return q.select(
        F.col("q").getItem(0).alias("approx_q1"),
        F.col("q").getItem(1).alias("approx_median"),
        F.col("q").getItem(2).alias("approx_q3"),
    )


def _edge_label(edge: Column) -> Column:
    # Rounded to three decimals, trailing zeros removed but one digit kept after the point.
    rounded = F.round(edge, 3)
    text = rounded.cast("decimal(38,3)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"0+\z", ""), r"\.\z", ".0")
    # A small negative edge keeps its sign, as the printed float would: "-0.0".
    return F.when((edge < 0) & (rounded == 0), F.concat(F.lit("-"), text)).otherwise(text)


def value_histogram(extract: DataFrame, bins: int = 15, column: str = "transaction_value") -> DataFrame:
    """Counts in ``bins`` equal-width right-closed ranges from min to max; empty bins kept."""
    spark: SparkSession = extract.sparkSession
    v = store_once(extract.select(_coerced_value(extract, column).alias("v")).where(F.col("v").isNotNull()), "measures")
    lo, hi = F.col("lo"), F.col("hi")
    pad = F.when(lo == 0, F.lit(0.001)).otherwise(F.abs(lo) * 0.001)
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo").isNotNull())
    bounds = bounds.select(
        "lo",
        "hi",
        F.when(hi == lo, lo - pad).otherwise(lo).alias("base"),
        F.when(hi == lo, lo + pad).otherwise(hi).alias("top"),
    ).select(
        "*",
        ((F.col("top") - F.col("base")) / F.lit(float(bins))).alias("w"),
        F.when(hi == lo, F.col("base")).otherwise(lo - (hi - lo) * 0.001).alias("first_edge"),
    )
    b = F.broadcast(bounds)

    def edge(i: Column) -> Column:
        interior = F.col("base") + i.cast("double") * F.col("w")
        return F.when(i <= 0, F.col("first_edge")).when(i >= bins, F.col("top")).otherwise(interior)

    guess = F.least(F.greatest(F.ceil((F.col("v") - F.col("base")) / F.col("w")), F.lit(1)), F.lit(bins)).cast("int")
    fixed = (
        F.when((guess > 1) & (F.col("v") <= edge(guess - 1)), guess - 1)
        .when((guess < bins) & (F.col("v") > edge(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = v.crossJoin(b).select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))
    slots = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(b)
    labelled = slots.select(
        "bin",
        F.concat(F.lit("("), _edge_label(edge(F.col("bin") - 1)), F.lit(", "), _edge_label(edge(F.col("bin"))), F.lit("]")).alias(
            "transaction_value_range"
        ),
    )
    out = labelled.join(counts, "bin", "left").select(
        "bin", "transaction_value_range", F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency")
    )
    return out.orderBy("bin").drop("bin")
