"""Pipeline aggregates over transformed event lines, on net sales, unrounded.

Each is one ``groupBy().agg()``; Spark aggregates partially before the
shuffle, so a hot store or category costs one partial row per task, not a
skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import WIDE_MONEY


def total(name: str) -> Column:
    """The sum of a double column, added up as decimals: equal totals are equal whatever the order of the lines."""
    exact = F.col(name).try_cast(WIDE_MONEY)
    large = F.sum(F.when(exact.isNull(), F.col(name)))
    fits = F.sum(exact).cast("double")
    return F.when(large.isNull(), fits).otherwise(F.coalesce(fits, F.lit(0.0)) + large)


def mean(name: str) -> Column:
    return F.try_divide(total(name), F.count(name))


def store_sales(transformed: DataFrame) -> DataFrame:
    """Per (store_id, store_city): net sales totals, basket count and quantity."""
    return transformed.groupBy("store_id", "store_city").agg(
        total("net_sales").alias("total_sales"),
        mean("net_sales").alias("average_sales"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.sum("quantity").cast("long").alias("quantity_sold"),
        F.max("net_sales").alias("max_event_sales"),
        F.min("net_sales").alias("min_event_sales"),
    )


def product_sales(transformed: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): quantity, net revenue and price spread."""
    return transformed.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        total("net_sales").alias("total_revenue"),
        mean("unit_price").alias("average_selling_price"),
        F.count("event_id").alias("event_count"),
        F.max("unit_price").alias("max_selling_price"),
        F.min("unit_price").alias("min_selling_price"),
    )


def category_sales(transformed: DataFrame) -> DataFrame:
    """Per category: net sales, quantity and discount levels."""
    return transformed.groupBy("category").agg(
        total("net_sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("quantity_sold"),
        mean("discount_amount").alias("average_discount"),
        F.avg("discount_percentage").alias("average_discount_percentage"),
        F.max("discount_amount").alias("max_discount"),
        F.min("discount_amount").alias("min_discount"),
    )


def promotion_analysis(transformed: DataFrame) -> DataFrame:
    """Per promotion_status: net sales, quantity, price, discount and line count."""
    return transformed.groupBy("promotion_status").agg(
        total("net_sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("quantity_sold"),
        mean("unit_price").alias("average_selling_price"),
        mean("discount_amount").alias("average_discount"),
        F.count("event_id").alias("event_count"),
    )
