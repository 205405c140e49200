"""Top-k reports. ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge, so
no full sort or single-partition shuffle of the input happens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def _keys_asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def top_stores(store_totals: DataFrame, k: int = 10) -> DataFrame:
    """Stores with the highest net sales; ties by store_id, store_city."""
    return top_k(store_totals, [F.col("total_sales").desc(), *_keys_asc("store_id", "store_city")], k)


def top_products(product_totals: DataFrame, k: int = 10) -> DataFrame:
    """Products with the highest net revenue; ties by product_id, name, category."""
    order = [F.col("total_revenue").desc(), *_keys_asc("product_id", "product_name", "category")]
    return top_k(product_totals, order, k)


def bottom_products(product_totals: DataFrame, k: int = 10) -> DataFrame:
    """Sold products with the lowest net revenue."""
    order = [F.col("total_revenue").asc(), *_keys_asc("product_id", "product_name", "category")]
    return top_k(product_totals, order, k)


def top_categories(category_totals: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the highest net sales."""
    return top_k(category_totals, [F.col("total_sales").desc(), *_keys_asc("category")], k)


def highest_discounts(transformed: DataFrame, k: int = 10) -> DataFrame:
    """Event lines with the largest positive discounts."""
    cols = [
        "event_id",
        "product_id",
        "product_name",
        "category",
        "discount_amount",
        "discount_percentage",
        "net_sales",
        "promotion_status",
    ]
    order = [
        F.col("discount_amount").desc(),
        F.col("discount_percentage").desc(),
        *_keys_asc("event_id", "product_id", "net_sales", "promotion_status"),
    ]
    return top_k(transformed.where(F.col("discount_amount") > 0).select(*cols), order, k)
