"""Promotion effects, large baskets and demand forecasts, against values worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tillsight.operators.demand import forecast, tested_forecast as past_forecast
from tillsight.operators.high_value import high_value_breakdown
from tillsight.operators.promotion_effect import promotion_uplift


def test_promotion_is_compared_with_as_many_days_before(spark):
    lines = [
        ("P1", "T1", "2026-03-03 09:00:00", 2, "4.00", "1.00"),
        ("P1", "T1", "2026-03-04 23:59:59", 3, "5.00", None),
        ("P1", "T2", "2026-03-02 10:00:00", 3, "9.00", "0.00"),
        ("P1", "T3", "2026-02-28 10:00:00", 7, "9.00", "0.00"),
        ("P1", "T4", "2026-03-05 00:00:00", 7, "9.00", "0.00"),
    ]
    columns = "product_id string, transaction_id string, event_timestamp string, quantity int, final_price string, discount_amount string"
    typed = spark.createDataFrame(lines, columns).selectExpr(
        "product_id", "transaction_id", "cast(event_timestamp as timestamp_ntz) event_timestamp", "quantity",
        "cast(final_price as decimal(10,2)) final_price", "cast(discount_amount as decimal(10,2)) discount_amount",
    )
    listed = [("A", "P1", "2026-03-03", "2026-03-04"), ("A", "P1", "2026-03-03", "2026-03-04"), ("B", None, "2026-03-03", "2026-03-04"),
              ("C", "P1", "2026-02-30", "2026-03-04"), ("D", "P1", "2026-03-04", "2026-03-03")]
    promotions = spark.createDataFrame(listed, "promotion_id string, product_id string, start_date string, end_date string")
    got = {r.promotion_id: tuple(r)[4:] for r in promotion_uplift(typed, promotions).collect()}
    none = (None,) * 8
    assert got == {"A": (1, 1, 5, 3, 9.0, 9.0, 1.0, 66.67), "B": (0, 0, 0, 0, 0.0, 0.0, 0.0, None), "C": none, "D": none}


def test_a_large_basket_counts_in_each_of_its_categories(spark):
    row = lambda i, category, price: (f"T{i}", "S", "C", "P", "R", "Cash", "Y" if i else "N", category, price)
    lines = [row(i, "Dairy", 10 + i % 3) for i in range(1, 12)] + [row(0, "Dairy", 100), row(0, "Toys", 50)]
    names = "transaction_id string, store_id string, store_city string, province string, store_region string, payment_type string, loyalty_flag string, category string, price int"
    typed = spark.createDataFrame(lines, names).selectExpr("* except (price)", "cast(price as decimal(10,2)) final_price")
    got = {(r.dimension, r.value): tuple(r)[2:] for r in high_value_breakdown(typed).collect()}
    whole = (12, 1, 8.33, 150.0)
    assert got == {
        ("store_id", "S"): whole, ("store_region", "R"): whole, ("payment_type", "Cash"): whole,
        ("loyalty_flag", "Y"): (11, 0, 0.0, 0.0), ("loyalty_flag", "N"): (1, 1, 100.0, 150.0),
        ("category", "Dairy"): (12, 1, 8.33, 100.0), ("category", "Toys"): (1, 1, 100.0, 50.0),
    }


def test_forecast_follows_the_weekday_and_ignores_the_test_days(spark):
    monday = date(2026, 3, 2)
    known = [("A", monday + timedelta(days=d), 30 if d % 7 == 5 else 6) for d in range(14)]
    known += [("B", monday + timedelta(days=d), 15 if d % 7 == 5 else 3) for d in range(14)]
    tested = [("A", monday + timedelta(days=14), 500), ("new", monday + timedelta(days=20), 1)]
    daily = spark.createDataFrame(known + tested, "store_id string, sale_date date, transactions long")
    got = {(r.store_id, (r.sale_date - monday).days): (r.actual_transactions, r.predicted_transactions)
           for r in past_forecast(daily, monday, monday + timedelta(days=20), 7).collect()}
    assert len(got) == 21
    assert got["A", 14] == (500, pytest.approx(6)) and got["B", 19] == (0, pytest.approx(15)) and got["new", 20] == (1, 0)
    assert forecast(daily, monday, monday, 2).where("predicted_transactions <> 0").count() == 0
