"""The reporting side: load the keyed table, register the SQL views, run every report.

The keyed table is written once (sorted by row key) and read back; the
transaction roll-up, which feeds most reports, is materialised once in the
shared folder. Every report is then a small plan over those two tables. SQL
users get the views ``retail_events_flat`` (flat strings),
``retail_events_analytics`` (typed) and ``transaction_summary``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from tillsight.operators import category_reports as cat
from tillsight.operators import keyed, keyed_reports as kr
from tillsight.operators import stats
from tillsight.operators import transaction_reports as tr
from tillsight.operators import views

KEYED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "keyed_count": keyed.keyed_count,
    "dataset_counts": kr.dataset_counts,
    "approx_dataset_counts": kr.approx_dataset_counts,
    "revenue_by_store": kr.revenue_by_store,
    "revenue_by_category": kr.revenue_by_category,
    "revenue_by_payment_type": kr.revenue_by_payment_type,
    "revenue_by_loyalty": kr.revenue_by_loyalty,
    "promotion_impact": kr.promotion_impact,
    "top_products_by_revenue": kr.top_products_by_revenue,
    "top_products_by_quantity": kr.top_products_by_quantity,
}

TYPED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "promotion_by_category": cat.promotion_by_category,
    "promotion_value_comparison": cat.promotion_value_comparison,
    "category_contribution": cat.category_contribution,
    "category_revenue_rank": cat.category_revenue_rank,
    "contribution_check": cat.contribution_check,
    "promotion_share_in_category": cat.promotion_share_in_category,
    "promoted_category_rank": cat.promoted_category_rank,
}

TRANSACTION_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "transaction_overview": tr.transaction_overview,
    "transactions_by_store": tr.transactions_by_store,
    "regional_performance": tr.regional_performance,
    "hourly_activity": tr.hourly_activity,
    "weekday_activity": tr.weekday_activity,
    "busiest_weekdays": tr.busiest_weekdays,
    "busiest_hours": tr.busiest_hours,
    "top_transactions": tr.top_transactions,
    "transaction_calendar": tr.transaction_calendar,
    "sales_per_store_by_region": tr.sales_per_store_by_region,
    "regional_revenue_rank": tr.regional_revenue_rank,
    "store_revenue_rank": tr.store_revenue_rank,
    "store_revenue_deviation": tr.store_revenue_deviation,
    "store_rank_in_region": tr.store_rank_in_region,
    "transaction_extract": stats.transaction_extract,
}

EXTRACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "describe_numeric": stats.describe_numeric,
    "value_summary": stats.value_summary,
    "value_histogram": stats.value_histogram,
    "iqr_outliers": stats.iqr_outliers,
    "iqr_summary": stats.iqr_summary,
    "top_outliers": stats.top_outliers,
    "approx_value_quantiles": stats.approx_value_quantiles,
}


def report_tables(keyed_table: DataFrame, transactions: DataFrame) -> dict[str, DataFrame]:
    """Every report over a keyed table and its (materialised) transaction roll-up."""
    typed = views.typed_events(keyed_table)
    out = {name: fn(keyed_table) for name, fn in KEYED_REPORTS.items()}
    out.update({name: fn(typed) for name, fn in TYPED_REPORTS.items()})
    out.update({name: fn(transactions) for name, fn in TRANSACTION_REPORTS.items()})
    extract = stats.transaction_extract(transactions)
    out.update({name: fn(extract) for name, fn in EXTRACT_REPORTS.items()})
    out["view_consistency"] = tr.view_consistency(typed, transactions)
    return out


def run_reports(table: DataFrame, run_dir: str, concurrent_reports: int = 4) -> tuple[dict[str, DataFrame], list[tuple[str, int]]]:
    """Register the views over a keyed table and run every report; return the reports and their row counts.

    The reports are small independent jobs over the table and its transaction
    roll-up, which is stored once, so up to ``concurrent_reports`` of them are
    submitted at once and the scheduler overlaps their stages.
    """
    _, txn = views.register_views(table)
    txn.write.mode("errorifexists").parquet(f"{run_dir}/transactions")
    transactions = table.sparkSession.read.parquet(f"{run_dir}/transactions")
    transactions.createOrReplaceTempView(views.TRANSACTION_VIEW)
    reports = report_tables(table, transactions)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        return reports, list(pool.map(lambda item: (item[0], item[1].count()), reports.items()))


def report_refresh(
    events: DataFrame, stores: DataFrame, products: DataFrame, run_dir: str, concurrent_reports: int = 4
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the keyed table and run every report over it.

    Returns (reports by name, a (report, row_count) table of the run).
    """
    table, summary = keyed.load_keyed_events(events, stores, products, f"{run_dir}/keyed", f"{run_dir}/rejects")
    reports, counts = run_reports(table, run_dir, concurrent_reports)
    reports["load_summary"] = summary
    return reports, events.sparkSession.createDataFrame([*counts, ("load_summary", summary.count())], "report string, row_count bigint")
