"""Reports over the transaction roll-up (``transaction_summary``).

Money is the exact decimal transaction value; totals and means are rounded
half up at the end. Ranks use the rounded revenue and leave gaps after ties.
The ranking windows have no partition (or one per region), which is safe
because they run over rows already aggregated per store or region, a number
bounded by the store list, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.rounding import half_up, half_up_mean, half_up_ratio_decimal
from tillsight.functions.timestamps import english_day_name, monday_first_day_number
from tillsight.operators.rankings import top_k

_STORE = ["store_id", "store_city", "store_region"]
_STORE4 = ["store_id", "store_city", "province", "store_region"]


def _basket_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("transaction_value").alias("_revenue"),
        F.count("transaction_value").alias("_valued"),
        F.sum("distinct_products").cast("long").alias("_products"),
        F.count("distinct_products").alias("_product_rows"),
        F.count("total_quantity").alias("_quantity_rows"),
    ]


def _avg_value() -> Column:
    return half_up_mean(F.col("_revenue"), F.col("_valued")).alias("average_transaction_value")


def transaction_overview(txn: DataFrame) -> DataFrame:
    """One row: count, revenue, value range and average basket size."""
    agg = txn.agg(
        *_basket_measures(),
        F.min("transaction_value").alias("_min"),
        F.max("transaction_value").alias("_max"),
    )
    return agg.select(
        "total_transactions",
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
        half_up(F.col("_min")).alias("minimum_transaction_value"),
        half_up(F.col("_max")).alias("maximum_transaction_value"),
        half_up_mean(F.col("total_quantity"), F.col("_quantity_rows")).alias("average_quantity_per_transaction"),
        half_up_mean(F.col("_products"), F.col("_product_rows")).alias("average_products_per_transaction"),
    )


def transactions_by_store(txn: DataFrame) -> DataFrame:
    agg = txn.groupBy(*_STORE).agg(*_basket_measures())
    out = agg.select(
        *_STORE,
        "total_transactions",
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
        half_up_mean(F.col("total_quantity"), F.col("_quantity_rows")).alias("average_quantity_per_transaction"),
        half_up_mean(F.col("_products"), F.col("_product_rows")).alias("average_products_per_transaction"),
    )
    return out.orderBy(F.col("average_transaction_value").desc(), *_STORE)


def regional_performance(txn: DataFrame) -> DataFrame:
    agg = txn.groupBy("store_region").agg(F.count_distinct("store_id").alias("total_stores"), *_basket_measures())
    out = agg.select(
        "store_region",
        "total_stores",
        "total_transactions",
        "total_quantity",
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
        half_up_mean(F.col("_revenue"), F.col("total_stores")).alias("average_revenue_per_store"),
    )
    return out.orderBy(F.col("total_revenue").desc(), "store_region")


def _timed(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("transaction_timestamp").isNotNull())


def hourly_activity(txn: DataFrame) -> DataFrame:
    hour = F.hour("transaction_timestamp").alias("transaction_hour")
    agg = _timed(txn).groupBy(hour).agg(*_basket_measures())
    out = agg.select(
        "transaction_hour",
        "total_transactions",
        "total_quantity",
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
    )
    return out.orderBy("transaction_hour")


def weekday_activity(txn: DataFrame) -> DataFrame:
    ts = F.col("transaction_timestamp")
    agg = _timed(txn).groupBy(
        english_day_name(ts).alias("day_name"), monday_first_day_number(ts).alias("day_order")
    ).agg(*_basket_measures())
    out = agg.select(
        "day_name",
        "day_order",
        "total_transactions",
        "total_quantity",
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
    )
    return out.orderBy("day_order")


def busiest_weekdays(txn: DataFrame) -> DataFrame:
    days = weekday_activity(txn)
    return days.orderBy(F.col("total_transactions").desc(), "day_order").drop("day_order")


def busiest_hours(txn: DataFrame, k: int = 5) -> DataFrame:
    hours = hourly_activity(txn).drop("total_quantity")
    return top_k(hours, [F.col("total_transactions").desc(), F.col("transaction_hour").asc()], k)


def top_transactions(txn: DataFrame, k: int = 10) -> DataFrame:
    rows = txn.select(
        "transaction_id",
        "store_id",
        "product_lines",
        "distinct_products",
        "total_quantity",
        F.col("transaction_value").cast("double").alias("transaction_value"),
        "payment_type",
        "loyalty_flag",
    )
    order = [F.col("transaction_value").desc_nulls_last()] + [
        F.col(c).asc() for c in ("transaction_id", "store_id", "payment_type", "loyalty_flag")
    ]
    return top_k(rows, order, k).drop("payment_type", "loyalty_flag")


def transaction_calendar(txn: DataFrame) -> DataFrame:
    ts = F.col("transaction_timestamp")
    return txn.select(
        "transaction_id",
        "transaction_timestamp",
        F.hour(ts).alias("transaction_hour"),
        english_day_name(ts).alias("day_name"),
        monday_first_day_number(ts).alias("day_number"),
    )


def sales_per_store_by_region(txn: DataFrame) -> DataFrame:
    """Per region from rounded per-store figures; the basket average is a mean of store means."""
    stores = txn.groupBy("store_region", "store_id").agg(
        F.count(F.lit(1)).alias("store_transactions"),
        F.round(F.sum("transaction_value"), 2).alias("store_revenue"),
        F.sum("transaction_value").alias("_revenue"),
        F.count("transaction_value").alias("_valued"),
    )
    stores = stores.withColumn("store_average", half_up_ratio_decimal(F.col("_revenue"), F.col("_valued")))
    agg = stores.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("total_stores"),
        F.sum("store_transactions").cast("long").alias("total_transactions"),
        F.sum("store_revenue").alias("_total"),
        F.sum("store_average").alias("_avg_total"),
        F.count("store_average").alias("_avg_count"),
    )
    out = agg.select(
        "store_region",
        "total_stores",
        "total_transactions",
        half_up(F.col("_total")).alias("total_revenue"),
        half_up_mean(F.col("_total"), F.col("total_stores")).alias("average_revenue_per_store"),
        half_up_mean(F.col("_avg_total"), F.col("_avg_count")).alias("average_transaction_value"),
    )
    return out.orderBy(F.col("average_revenue_per_store").desc(), "store_region")


def _store_totals(txn: DataFrame) -> DataFrame:
    agg = txn.groupBy(*_STORE4).agg(*_basket_measures())
    return agg.select(
        *_STORE4,
        "total_transactions",
        "total_quantity",
        F.round(F.col("_revenue"), 2).alias("_rounded_revenue"),
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
    )


def store_revenue_rank(txn: DataFrame) -> DataFrame:
    totals = _store_totals(txn)
    rank = F.rank().over(Window.orderBy(F.col("_rounded_revenue").desc_nulls_last()))
    out = totals.withColumn("revenue_rank", rank)
    out = out.select(*_STORE4, "total_transactions", "total_quantity", "total_revenue",
                     "average_transaction_value", "revenue_rank")
    return out.orderBy("revenue_rank", *_STORE4)


def store_rank_in_region(txn: DataFrame) -> DataFrame:
    totals = _store_totals(txn)
    window = Window.partitionBy("store_region").orderBy(F.col("_rounded_revenue").desc_nulls_last())
    out = totals.withColumn("regional_revenue_rank", F.rank().over(window))
    out = out.select("store_region", "store_id", "store_city", "total_transactions", "total_revenue",
                     "average_transaction_value", "regional_revenue_rank")
    return out.orderBy("store_region", "regional_revenue_rank", "store_id", "store_city")


def store_revenue_deviation(txn: DataFrame) -> DataFrame:
    """Each store against the mean of the rounded store revenues."""
    totals = _store_totals(txn)
    overall = totals.agg(
        F.sum("_rounded_revenue").alias("_sum"), F.count("_rounded_revenue").alias("_n")
    ).select(half_up_ratio_decimal(F.col("_sum"), F.col("_n")).alias("_avg"))
    # One row, so the broadcast has a proven size.
    joined = totals.crossJoin(F.broadcast(overall))
    deviation = F.col("_rounded_revenue") - F.col("_avg")
    # deviation * 100 / average, from whole cents so that the rounding is exact.
    percent = half_up_ratio_decimal(deviation * 10000, F.col("_avg") * 100)
    status = (
        F.when(F.col("_rounded_revenue") > F.col("_avg"), F.lit("Above Average"))
        .when(F.col("_rounded_revenue") < F.col("_avg"), F.lit("Below Average"))
        .otherwise(F.lit("Average"))
    )
    out = joined.select(
        *_STORE4,
        "total_transactions",
        "total_revenue",
        F.col("_avg").cast("double").alias("overall_average_store_revenue"),
        deviation.cast("double").alias("revenue_deviation"),
        percent.cast("double").alias("deviation_percent"),
        status.alias("performance_status"),
    )
    return out.orderBy(F.col("revenue_deviation").desc_nulls_last(), *_STORE4)


def regional_revenue_rank(txn: DataFrame) -> DataFrame:
    agg = txn.groupBy("store_region").agg(F.count_distinct("store_id").alias("total_stores"), *_basket_measures())
    totals = agg.select(
        "store_region",
        "total_stores",
        "total_transactions",
        F.round(F.col("_revenue"), 2).alias("_rounded_revenue"),
        half_up(F.col("_revenue")).alias("total_revenue"),
        _avg_value(),
    )
    rank = F.rank().over(Window.orderBy(F.col("_rounded_revenue").desc_nulls_last()))
    out = totals.withColumn("revenue_rank", rank).drop("_rounded_revenue")
    return out.orderBy("revenue_rank", "store_region")


def view_consistency(typed: DataFrame, txn: DataFrame) -> DataFrame:
    """Events and categories from the typed view, transactions and stores from the roll-up."""
    events = typed.agg(
        F.count(F.lit(1)).alias("total_events"), F.count_distinct("category").alias("total_categories")
    )
    baskets = txn.agg(
        F.count(F.lit(1)).alias("total_transactions"), F.count_distinct("store_id").alias("total_stores")
    )
    # Both sides are single rows.
    return events.crossJoin(baskets).select("total_events", "total_transactions", "total_stores", "total_categories")
