"""Category and promotion reports over the typed event lines (two-decimal money).

Shares are computed from the rounded revenues. The share denominators are
totals over at most a few hundred category rows, joined back as one-row (or
per-category) aggregates rather than windows over event lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.rounding import half_up, half_up_mean, half_up_ratio_decimal


def _line_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sales_events"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("discount_amount").alias("_discount"),
        F.sum("final_price").alias("_revenue"),
        F.count("final_price").alias("_priced"),
    ]


def promotion_by_category(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("category", "promotion_flag").agg(*_line_measures())
    out = agg.select(
        "category",
        "promotion_flag",
        "sales_events",
        "total_quantity",
        half_up(F.col("_discount")).alias("total_discount"),
        half_up(F.col("_revenue")).alias("total_revenue"),
        half_up_mean(F.col("_revenue"), F.col("_priced")).alias("average_event_value"),
    )
    return out.orderBy(F.col("category").asc_nulls_first(), F.col("promotion_flag").asc_nulls_first())


def promotion_share_in_category(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("category", "promotion_flag").agg(*_line_measures())
    agg = agg.withColumn("_rounded", F.round(F.col("_revenue"), 2))
    within = Window.partitionBy("category")
    category_total = F.sum("_rounded").over(within)
    share = half_up_ratio_decimal(F.col("_rounded") * 10000, category_total * 100)
    out = agg.select(
        "category",
        "promotion_flag",
        "sales_events",
        "total_quantity",
        half_up(F.col("_discount")).alias("total_discount"),
        F.col("_rounded").cast("double").alias("total_revenue"),
        share.cast("double").alias("category_revenue_percent"),
    )
    return out.orderBy(F.col("category").asc_nulls_first(), F.col("promotion_flag").asc_nulls_first())


def promotion_value_comparison(typed: DataFrame) -> DataFrame:
    flag = F.col("promotion_flag")
    price = F.col("final_price")
    agg = typed.groupBy("category").agg(
        F.sum(F.when(flag == "Y", price)).alias("_p_sum"),
        F.count(F.when(flag == "Y", price)).alias("_p_n"),
        F.sum(F.when(flag == "N", price)).alias("_n_sum"),
        F.count(F.when(flag == "N", price)).alias("_n_n"),
        F.coalesce(F.sum(F.when(flag == "Y", F.col("quantity"))), F.lit(0)).cast("long").alias("promotional_quantity"),
        F.coalesce(F.sum(F.when(flag == "N", F.col("quantity"))), F.lit(0)).cast("long").alias("non_promotional_quantity"),
    )
    promo = half_up_mean(F.col("_p_sum"), F.col("_p_n"))
    regular = half_up_mean(F.col("_n_sum"), F.col("_n_n"))
    out = agg.select(
        "category",
        promo.alias("promotional_average_value"),
        regular.alias("non_promotional_average_value"),
        "promotional_quantity",
        "non_promotional_quantity",
    )
    diff = (
        F.col("promotional_average_value").cast("decimal(22,2)")
        - F.col("non_promotional_average_value").cast("decimal(22,2)")
    ).cast("double")
    out = out.withColumn("average_value_difference", diff)
    return out.orderBy(F.col("average_value_difference").desc_nulls_last(), F.col("category").asc_nulls_first())


def _category_totals(typed: DataFrame) -> DataFrame:
    agg = typed.groupBy("category").agg(*_line_measures())
    return agg.withColumn("_rounded", F.round(F.col("_revenue"), 2))


def _with_share(totals: DataFrame) -> DataFrame:
    # The grand total is one row, so its broadcast has a proven size.
    grand = totals.agg(F.sum("_rounded").alias("_grand"))
    joined = totals.crossJoin(F.broadcast(grand))
    return joined.withColumn(
        "_share", F.try_divide(F.col("_rounded") * 100, F.when(F.col("_grand") != 0, F.col("_grand")))
    ).withColumn("_rounded_share", half_up_ratio_decimal(F.col("_rounded") * 10000, F.col("_grand") * 100))


def _contribution_rows(typed: DataFrame) -> DataFrame:
    shared = _with_share(_category_totals(typed))
    out = shared.select(
        "category",
        "sales_events",
        "total_quantity",
        F.col("_rounded").cast("double").alias("total_revenue"),
        half_up_mean(F.col("_revenue"), F.col("_priced")).alias("average_event_value"),
        F.col("_rounded_share").cast("double").alias("revenue_contribution_percent"),
        "_rounded",
    )
    return out


def category_revenue_rank(typed: DataFrame) -> DataFrame:
    contribution = _contribution_rows(typed)
    rank = F.rank().over(Window.orderBy(F.col("_rounded").desc_nulls_last()))
    out = contribution.withColumn("revenue_rank", rank).drop("_rounded")
    return out.orderBy("revenue_rank", F.col("category").asc_nulls_first())


def category_contribution(typed: DataFrame) -> DataFrame:
    """Per category: lines, units, revenue, average line value and share of all revenue."""
    out = _contribution_rows(typed)
    return out.orderBy(F.col("_rounded").desc_nulls_last(), F.col("category").asc_nulls_first()).drop("_rounded")


def contribution_check(typed: DataFrame) -> DataFrame:
    """Sum of the unrounded category shares, rounded: 100.00 unless revenue is zero."""
    shared = _with_share(_category_totals(typed))
    return shared.agg(F.round(F.sum("_share"), 2).cast("double").alias("total_contribution_percent"))


def promoted_category_rank(typed: DataFrame) -> DataFrame:
    promoted = typed.where(F.col("promotion_flag") == "Y")
    agg = promoted.groupBy("category").agg(*_line_measures())
    agg = agg.withColumn("_rounded", F.round(F.col("_revenue"), 2))
    rank = F.rank().over(Window.orderBy(F.col("_rounded").desc_nulls_last()))
    out = agg.select(
        "category",
        F.col("sales_events").alias("promotional_sales_events"),
        F.col("total_quantity").alias("promotional_quantity"),
        half_up(F.col("_discount")).alias("total_discount"),
        F.col("_rounded").cast("double").alias("promotional_revenue"),
        half_up_mean(F.col("_revenue"), F.col("_priced")).alias("average_promotional_event_value"),
        rank.alias("promotional_revenue_rank"),
    )
    return out.orderBy("promotional_revenue_rank", F.col("category").asc_nulls_first())
