"""Baskets and products of any period from small summaries stored per sale day.

A distinct count cannot be added up over days, so each day keeps sketches of
its transaction and product IDs. Sketches of several days merge into that of
the period, and the events are not read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from tillsight.operators.keyed_store import store_schema
from tillsight.sources.parted import read_parts, refresh_parts

DIMENSIONS = ["payment_type", "loyalty_flag", "promotion_flag"]

#: 2**14 counters a sketch: a standard error under 1 %, in at most 16 KB.
PRECISION = 14

SUMMARY_SCHEMA = StructType(
    [StructField("dimension", StringType()), StructField("value", StringType()), StructField("sales_events", LongType())]
    + [StructField("transactions", BinaryType()), StructField("products", BinaryType()), StructField("sale_day", DateType())]
)


def day_summaries(rows: DataFrame) -> DataFrame:
    """Lines and ID sketches per sale day: of all lines, and by payment type, loyalty and promotion flag."""
    all_lines = F.struct(F.lit("all").alias("dimension"), F.lit("").alias("value"))
    values = F.array(all_lines, *[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in DIMENSIONS])
    lines = rows.select("sale_day", "transaction_id", "product_id", F.inline(values))
    return lines.groupBy("sale_day", "dimension", "value").agg(
        F.count(F.lit(1)).alias("sales_events"),
        F.hll_sketch_agg("transaction_id", PRECISION).alias("transactions"),
        F.hll_sketch_agg("product_id", PRECISION).alias("products"),
    ).select(SUMMARY_SCHEMA.names)


def refresh_summaries(spark: SparkSession, store: str, path: str) -> list[str]:
    """Summarise the days of the keyed store that changed since the last time; return them."""

    def compute(days: list[str]) -> DataFrame:
        return day_summaries(read_parts(spark, store, store_schema(), "sale_day", days).where("not deleted"))

    return refresh_parts(store, path, "sale_day", ["dimension", "value"], compute, spark)


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("sales_events").alias("sales_events"),
        F.hll_union_agg("transactions").alias("transactions"),
        F.hll_union_agg("products").alias("products"),
    )


def _estimated(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.select(
        *keys,
        "sales_events",
        F.hll_sketch_estimate("transactions").alias("approx_transactions"),
        F.hll_sketch_estimate("products").alias("approx_products"),
    )


def counts_between(spark: SparkSession, path: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Lines, baskets and products sold from ``first`` to ``last``, per dimension and value."""
    summaries = read_parts(spark, path, SUMMARY_SCHEMA, "sale_day").where(F.col("sale_day").between(first, last))
    keys = ["dimension", "value"]
    return _estimated(_merged(summaries, keys), keys)


def counts_by_period(spark: SparkSession, path: str) -> DataFrame:
    """The same for every period that starts and ends with a calendar month that has lines."""
    summaries = read_parts(spark, path, SUMMARY_SCHEMA, "sale_day")
    month = F.trunc("sale_day", "month").alias("month")
    monthly = _merged(summaries.select("*", month), ["dimension", "value", "month"])
    months = monthly.where("dimension = 'all'").select("month")
    # Months are few: at most twelve a year.
    periods = months.select(F.col("month").alias("first_month")).crossJoin(months.select(F.col("month").alias("last_month")))
    periods = periods.where("first_month <= last_month")
    within = monthly.join(F.broadcast(periods), F.col("month").between(F.col("first_month"), F.col("last_month")))
    keys = ["dimension", "value", "first_month", "last_month"]
    return _estimated(_merged(within, keys), keys)
