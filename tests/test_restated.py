"""Exact pipeline totals, restated revenue and conflicting list entries, against values worked out by hand."""

from __future__ import annotations

from tillsight.operators import pipeline_aggregates, quality, rankings


def test_equal_totals_are_ranked_by_id(spark):
    lines = [("P2", 0.1)] * 3 + [("P1", 0.3)]
    rows = [(p, "Tea", "Drinks", 1, 1.0, v, "E") for p, v in lines]
    columns = "product_id string, product_name string, category string, quantity int, unit_price double, net_sales double, event_id string"
    totals = pipeline_aggregates.product_sales(spark.createDataFrame(rows, columns))
    assert rankings.top_products(totals, 1).first().product_id == "P1"


def test_key_conflicts_name_the_attributes_that_differ(spark):
    rows = [("P1", "Tea", 1.0), ("P1", "Tea", None), ("P2", "a", 2.0), ("P2", "b", 2.0), ("P3", "c", 1.0), (None, "d", 1.0), (None, "e", 1.0)]
    found = quality.key_conflicts(spark.createDataFrame(rows, "product_id string, product_name string, price double"), "products", "product_id")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("products", "P1", "price", 2, 1, None, [1.0]),
        ("products", "P2", "product_name", 2, 0, ["a", "b"], None),
    ]
