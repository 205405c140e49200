"""Enrichment of transformed events with the reference lists, and promotion coverage.

Each reference list is joined on its key alone; the event's own columns are
never overwritten. Spark broadcasts a list when it is small enough. A key listed
twice multiplies the matching lines, as a relational left join does. Null keys
match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.schemas import ENRICHMENT_COLUMNS, TRANSFORMED_COLUMNS


def _left_join(df: DataFrame, key: str, reference: DataFrame) -> DataFrame:
    """Left join on ``key``; null keys never match."""
    ref_key = f"__ref_{key}"
    return df.join(reference.withColumnRenamed(key, ref_key), F.col(key) == F.col(ref_key), "left").drop(ref_key)


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    ref = stores.select(
        "store_id",
        F.col("store_city").alias("reference_store_city"),
        F.col("province").alias("reference_province"),
        F.col("store_region").alias("reference_store_region"),
    )
    return _left_join(df, "store_id", ref)


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    ref = products.select(
        "product_id",
        F.col("product_name").alias("catalog_product_name"),
        F.col("category").alias("catalog_category"),
        F.col("base_unit_price").cast("double").alias("base_unit_price"),
    )
    return _left_join(df, "product_id", ref)


def join_promotions(df: DataFrame, promotions: DataFrame) -> DataFrame:
    ref = promotions.select(
        "promotion_id",
        "promotion_name",
        F.col("start_date").alias("promotion_start_date"),
        F.col("end_date").alias("promotion_end_date"),
        F.col("discount_rate").cast("double").alias("promotion_discount_rate"),
    )
    return _left_join(df, "promotion_id", ref)


def enrich_events(transformed: DataFrame, stores: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """The 25 transformed columns followed by ten reference attributes."""
    out = join_promotions(join_products(join_stores(transformed, stores), products), promotions)
    return out.select(*TRANSFORMED_COLUMNS, *ENRICHMENT_COLUMNS)


def promotion_coverage(transformed: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion ID on either side: event lines using it and list rows defining it."""
    used = (
        transformed.where(F.col("promotion_id").isNotNull() & (F.col("promotion_id") != F.lit("")))
        .groupBy("promotion_id")
        .agg(F.count("event_id").alias("retail_event_count"))
    )
    defined = promotions.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("promotion_reference_count"))
    joined = used.join(defined, used["promotion_id"].eqNullSafe(defined["promotion_id"]), "full")
    return joined.select(
        F.coalesce(used["promotion_id"], defined["promotion_id"]).alias("promotion_id"),
        F.coalesce(F.col("retail_event_count"), F.lit(0)).cast("long").alias("retail_event_count"),
        F.coalesce(F.col("promotion_reference_count"), F.lit(0)).cast("long").alias("promotion_reference_count"),
    )
