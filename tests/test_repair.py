"""Rejected lines with values that can be told from elsewhere, and such that cannot."""

from __future__ import annotations

from tests.rows import event, events_df, lists
from tillsight.operators.repair import repair_rejected_lines
from tillsight.operators.validation import validate_for_ingest
from tillsight.sources.tables import read_reference_lists, read_retail_events


def test_only_clear_cases_are_repaired(spark):
    stores, products, _ = lists(spark)
    more = [("P00003", "Tea", "Drinks", 1.0), ("p00003", "tea ", "Drinks", 1.0), ("P00004", None, "Drinks", 1.0)]
    products = products.unionByName(spark.createDataFrame(more, products.schema))
    rows = [
        event(1), event(2, transaction_id="T2"), event(3, transaction_id="T3"), event(4, transaction_id="T3", store_id="ST-SOL-002"),
        event(11, store_id=" st-bra-001"), event(11, store_id=" st-bra-001"),
        event(12, event_timestamp="2026-07-23T20:32:41", product_id="p00001"),
        event(13, transaction_id="T2", store_id=None), event(14, transaction_id="T3", store_id="lost"), event(15, transaction_id=" ", store_id="lost"),
        event(16, product_id="?", product_name=" BREAD"), event(17, product_id="P00003x", product_name="TEA"), event(18, product_id="?", product_name=""),
        event(19, store_id="st-bra-001", quantity="0"), event(20, event_timestamp="yesterday"),
    ]
    repaired, beyond = repair_rejected_lines(events_df(spark, rows), stores, products)
    found = {r.line_number: (r.store_id, r.product_id, r.event_timestamp[10], r.repaired_fields) for r in repaired.collect()}
    assert found == {
        11: ("ST-BRA-001", "P00001", " ", ["store_id"]),
        12: ("ST-BRA-001", "P00001", " ", ["event_timestamp", "product_id"]),
        13: ("ST-BRA-001", "P00001", " ", ["store_id"]),
        16: ("ST-BRA-001", "P00002", " ", ["product_id"]),
    }
    assert repaired.where("line_number = 11").first().row_key.startswith("ST-BRA-001#")
    reasons = {r.line_number: r.reasons for r in beyond.collect()}
    assert reasons.keys() == {14, 15, 17, 18, 19, 20} and reasons[19] == "Quantity must be positive" and reasons[14] == "Unknown store"


def test_repaired_and_other_lines_are_the_rejected_ones(spark, odd_dir):
    events, (stores, products, _) = read_retail_events(spark, odd_dir), read_reference_lists(spark, odd_dir)
    repaired, beyond = repair_rejected_lines(events, stores, products)
    assert repaired.count() > 0 and repaired.where("size(repaired_fields) = 0").count() == 0
    rejected = validate_for_ingest(events, stores, products).where("not accepted").select("source_file", "line_number").distinct()
    assert repaired.count() + beyond.count() == rejected.count()
