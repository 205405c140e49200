"""Small hand-built inputs. All values are made up for the tests."""

from __future__ import annotations

from tillsight.schemas import EVENT_FIELDS, RAW_EVENTS_SCHEMA

VALID = {
    "event_id": "EVT-0000000000001",
    "transaction_id": "TXN-000000000001",
    "store_id": "ST-BRA-001",
    "store_city": "Brabrook",
    "province": "Kessary",
    "store_region": "Eastern",
    "event_timestamp": "2026-07-23 20:32:41",
    "product_id": "P00001",
    "product_name": "Milk 1 kg",
    "category": "Dairy",
    "quantity": "2",
    "unit_price": "4.50",
    "discount_amount": "0.00",
    "final_price": "9.00",
    "promotion_flag": "N",
    "promotion_id": None,
    "payment_type": "Cash",
    "loyalty_flag": "Y",
}


def event(line: int, source: str = "incoming/2026-07-23/a.csv", **changes) -> tuple:
    row = dict(VALID, event_id=f"EVT-{line:013d}")
    row.update(changes)
    return tuple(row[f] for f in EVENT_FIELDS) + (source, line)


def events_df(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)


def lists(spark):
    stores = spark.createDataFrame(
        [("ST-BRA-001", "Brabrook", "Kessary", "Eastern"), ("ST-SOL-002", "Solholm", "Ardenmoor", "Central")],
        "store_id string, store_city string, province string, store_region string",
    )
    products = spark.createDataFrame(
        [("P00001", "Milk 1 kg", "Dairy", 4.5), ("P00002", "Bread", "Bakery", 2.0)],
        "product_id string, product_name string, category string, base_unit_price double",
    )
    promotions = spark.createDataFrame(
        [("PR0001", "P00001", "Dairy days", "2026-07-01", "2026-07-31", 0.1)],
        "promotion_id string, product_id string, promotion_name string, start_date string, end_date string, "
        "discount_rate double",
    )
    return stores, products, promotions
