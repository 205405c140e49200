"""The key findings of the final report, taken from the reports over current data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.category_reports import promotion_share_in_category
from tillsight.operators.stats import iqr_summary, transaction_extract
from tillsight.operators.transaction_reports import hourly_activity, regional_performance, store_revenue_deviation, weekday_activity


def _first_row(report: DataFrame, order: list[Column], subject: str | None, figures: dict[str, str]) -> DataFrame:
    """One row per finding: its ``subject`` and figure in the first row of ``report`` by ``order``."""
    about = F.coalesce(F.col(subject).cast("string"), F.lit("")) if subject else F.lit("")
    found = [F.struct(F.lit(name).alias("finding"), about.alias("subject"), F.col(column).cast("double").alias("value")) for name, column in figures.items()]
    return report.orderBy(*order).limit(1).select(F.inline(F.array(*found)))


def key_findings(typed: DataFrame, transactions: DataFrame) -> DataFrame:
    """finding, subject and value: the best and weakest stores, regions, peak times, promotions and outliers.

    ``transactions`` are the baskets of the ``typed`` lines; both are read
    several times and should be stored. Of equal candidates the smallest
    counts, for times the earliest.
    """
    # Without their place, different spellings of it don't split a store.
    places = {name: F.lit(None).cast("string") for name in ("store_city", "province", "store_region")}
    stores = store_revenue_deviation(transactions.withColumns(places))
    regions, hours, days = regional_performance(transactions), hourly_activity(transactions), weekday_activity(transactions)
    promoted = promotion_share_in_category(typed).where("promotion_flag = 'Y'")

    def most(column: str, tie: str) -> list[Column]:
        return [F.desc_nulls_last(column), F.asc(tie)]

    top_store = {"top_store_revenue": "total_revenue", "top_store_transactions": "total_transactions", "top_store_deviation_percent": "deviation_percent"}
    outliers = {"outlier_count": "outlier_count", "outlier_percentage": "outlier_percentage", "upper_bound": "upper_bound"}
    findings = [
        _first_row(stores, most("total_revenue", "store_id"), "store_id", top_store),
        _first_row(stores, [F.asc_nulls_last("total_revenue"), F.asc("store_id")], "store_id", {"weakest_store_deviation_percent": "deviation_percent"}),
        _first_row(stores, [F.asc("store_id")], None, {"average_store_revenue": "overall_average_store_revenue"}),
        _first_row(regions, most("total_revenue", "store_region"), "store_region", {"top_region_revenue": "total_revenue"}),
        _first_row(regions, most("average_revenue_per_store", "store_region"), "store_region", {"top_region_revenue_per_store": "average_revenue_per_store"}),
        _first_row(hours, most("total_transactions", "transaction_hour"), "transaction_hour", {"peak_hour_transactions": "total_transactions", "peak_hour_revenue": "total_revenue"}),
        _first_row(days, most("total_transactions", "day_order"), "day_name", {"peak_day_transactions": "total_transactions"}),
        _first_row(days, most("total_revenue", "day_order"), "day_name", {"top_day_revenue": "total_revenue"}),
        _first_row(promoted, most("total_revenue", "category"), "category", {"top_promoted_revenue": "total_revenue", "top_promoted_share": "category_revenue_percent"}),
        # The share is null only where there are no baskets.
        _first_row(iqr_summary(transaction_extract(transactions)).where("outlier_percentage is not null"), [F.asc("upper_bound")], None, outliers),
    ]
    return reduce(DataFrame.unionByName, findings)
