"""Where unusually large baskets come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.rounding import half_up, half_up_ratio
from tillsight.operators.stats import iqr_summary
from tillsight.schemas import TRANSACTION_KEYS
from tillsight.sources.workspace import store_once

BASKET_DIMENSIONS = ["store_id", "store_region", "loyalty_flag", "payment_type"]


def high_value_breakdown(typed: DataFrame, k: float = 1.5) -> DataFrame:
    """Per store, region, category, loyalty flag and payment type: baskets, and those above the upper fence.

    A basket is a row of the transaction roll-up and counts once for each
    category on its lines; its revenue there is that of the category's lines.
    Values are told apart as stored.
    """
    parts = typed.groupBy(*TRANSACTION_KEYS, "category").agg(F.sum("final_price").alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy(*TRANSACTION_KEYS))
    parts = store_once(parts.withColumn("transaction_value", whole.cast("decimal(20,2)")), "basket-categories")
    baskets = parts.groupBy(*TRANSACTION_KEYS).agg(F.max("transaction_value").alias("transaction_value"))
    fence = F.broadcast(iqr_summary(baskets, k).select("upper_bound"))  # one row

    of_basket = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in BASKET_DIMENSIONS]))
    rows = baskets.select(of_basket.alias("d"), "transaction_value", F.col("transaction_value").alias("revenue"))
    rows = rows.select("d.dimension", "d.value", "transaction_value", "revenue").unionByName(
        parts.select(F.lit("category").alias("dimension"), F.col("category").alias("value"), "transaction_value", "revenue")
    )
    high = F.col("transaction_value").cast("double") > F.col("upper_bound")
    found = rows.crossJoin(fence).groupBy("dimension", "value").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(high).alias("high_value_transactions"),
        F.coalesce(F.sum(F.when(high, F.col("revenue"))), F.lit(0)).alias("revenue"),
    )
    return found.select(
        "dimension",
        "value",
        "total_transactions",
        "high_value_transactions",
        half_up_ratio(F.col("high_value_transactions") * 100, F.col("total_transactions")).alias("high_value_percent"),
        half_up(F.col("revenue")).alias("high_value_revenue"),
    )
