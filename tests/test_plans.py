"""Physical plans: no Python evaluation, pruned scans, top-k without a full sort."""

from __future__ import annotations

import pytest

from tillsight.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def results_not_stored(monkeypatch):
    """Show how results are computed, not the scan of a stored one."""
    monkeypatch.setattr(catalog, "store_once", lambda df, name: df)


@pytest.mark.parametrize(
    "name",
    [
        "clean_events",
        "read_quoted_lines",
        "rejected_records",
        "quality_summary",
        "revenue_by_store",
        "transaction_overview",
        "store_revenue_deviation",
        "category_contribution",
        "value_histogram",
        "iqr_summary",
        "apply_event_changes",
    ],
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["top_stores", "top_products", "highest_discounts", "top_transactions", "busiest_hours"])
def test_top_k_is_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(catalog, name)(spark, sf0001))


def test_store_report_scans_only_needed_columns(spark, sf0001):
    df = catalog.revenue_by_store(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "retail_events" in line and "FileScan" in line]
    assert scan, text
    for unused in ("product_name", "category", "promotion_id", "payment_type", "loyalty_flag", "province"):
        assert unused not in scan[0]


def test_reference_lists_are_broadcast(spark, sf0001):
    plan = _plan(catalog.revenue_by_store(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2
