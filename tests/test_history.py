"""Event versions, key findings and revenue drivers, against values worked out by hand and with exact fractions."""

from __future__ import annotations

import datetime
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows
from tests.rows import event, events_df, lists
from tillsight.operators import findings, history, keyed, views
from tillsight.operators.changes import apply_event_changes, judge_changes
from tillsight.operators.revenue_drivers import store_revenue_drivers
from tillsight.schemas import KEYED_COLUMNS
from tillsight.sources.tables import read_reference_lists, read_retail_events, read_table


def test_the_first_and_last_versions_are_the_loaded_and_corrected_tables(spark, odd_dir):
    stores, products, _ = read_reference_lists(spark, odd_dir)
    loaded, feed = keyed.build_keyed(read_retail_events(spark, odd_dir), stores, products), read_table(spark, odd_dir, "event_changes")
    found = history.event_history(loaded, judge_changes(feed, stores, products)).cache()
    assert_same_rows(found.where("valid_from is null").select(KEYED_COLUMNS).collect(), loaded.select(KEYED_COLUMNS).collect())
    corrected, _ = apply_event_changes(loaded, feed, stores, products)
    assert_same_rows(found.where("valid_to is null").select(KEYED_COLUMNS).collect(), corrected.collect())


@pytest.fixture(scope="module")
def typed(spark):
    """Three baskets of the Eastern store, spelt in two ways, and two of the Central one."""
    stores, products, _ = lists(spark)
    central = {"store_id": "ST-SOL-002", "store_region": "Central"}
    rows = [
        event(1, transaction_id="T1", final_price="10.00", event_timestamp="2026-07-20 09:00:00"),
        event(2, transaction_id="T2", final_price="20.00", event_timestamp="2026-07-21 18:00:00", store_city="BRABROOK"),
        event(3, transaction_id="T3", final_price="0.01", event_timestamp="2026-07-21 18:30:00", promotion_flag="Y"),
        event(4, transaction_id="T4", final_price="12.00", event_timestamp="2026-07-22 09:00:00", promotion_flag="Y", category="Bakery", quantity="5", **central),
        event(5, transaction_id="T5", final_price="6.00", event_timestamp="2026-07-22 10:00:00", category="Bakery", quantity="1", **central),
    ]
    return views.typed_events(keyed.build_keyed(events_df(spark, rows), stores, products)).cache()


def test_key_findings(typed):
    got = {r.finding: (r.subject, r.value) for r in findings.key_findings(typed, views.transaction_summary(typed)).collect()}
    assert got == {
        "top_store_revenue": ("ST-BRA-001", 30.01), "top_store_transactions": ("ST-BRA-001", 3.0), "top_store_deviation_percent": ("ST-BRA-001", 24.99),
        "weakest_store_deviation_percent": ("ST-SOL-002", -25.03), "average_store_revenue": ("", 24.01),
        "top_region_revenue": ("Eastern", 30.01), "top_region_revenue_per_store": ("Eastern", 30.01),
        "peak_hour_transactions": ("9", 2.0), "peak_hour_revenue": ("9", 22.0), "peak_day_transactions": ("Tuesday", 2.0), "top_day_revenue": ("Tuesday", 20.01),
        "top_promoted_revenue": ("Bakery", 12.0), "top_promoted_share": ("Bakery", 66.67),
        "outlier_count": ("", 0.0), "outlier_percentage": ("", 0.0), "upper_bound": ("", 21.0),
    }
    assert findings.key_findings(typed.limit(0), views.transaction_summary(typed.limit(0))).count() == 0


def cents(value: Fraction) -> float:
    """Rounded to cents, halves away from zero."""
    whole = (abs(value) * 200 + 1) // 2
    return float(whole if value >= 0 else -whole) / 100


def test_revenue_drivers_add_up_to_the_gap(typed):
    got = {r.store_id: tuple(r)[1:] for r in store_revenue_drivers(views.transaction_summary(typed)).collect()}
    stores = {"ST-BRA-001": (3, 6, Fraction("30.01")), "ST-SOL-002": (2, 6, Fraction(18))}
    n, q, r = (sum(s[i] for s in stores.values()) for i in range(3))
    for store, (baskets, units, revenue) in stores.items():
        effects = [(baskets - Fraction(n, 2)) * r / n, (units - baskets * Fraction(q, n)) * r / q, revenue - units * r / q]
        assert sum(effects) == revenue - r / 2
        assert got[store] == (baskets, units, float(revenue), cents(revenue - r / 2), *map(cents, effects))


def test_revenue_drivers_without_units(spark):
    rows = spark.createDataFrame([("A", None, None), ("B", None, None)], "store_id string, total_quantity long, transaction_value decimal(20,2)")
    assert sorted(tuple(r) for r in store_revenue_drivers(rows).collect()) == [(s, 1, 0, 0.0, 0.0, 0.0, None, None) for s in "AB"]
    assert store_revenue_drivers(rows.limit(0)).count() == 0
