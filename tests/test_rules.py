"""Rule cells of the pipeline filter, the ingest gate and the audit, on hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import event, events_df, lists
from tillsight.operators import keyed
from tillsight.operators.cleaning import clean_events, transform_events
from tillsight.operators.validation import rejected_records, validate_for_ingest, with_ingest_reasons


def _reasons(spark, **changes):
    stores, products, _ = lists(spark)
    df = with_ingest_reasons(validate_for_ingest(events_df(spark, [event(2, **changes)]), stores, products))
    row = df.select("accepted", "reasons").first()
    return row["accepted"], row["reasons"]


@pytest.mark.parametrize(
    "changes, accepted, reasons",
    [
        ({}, True, ""),
        ({"event_id": "   "}, False, "Missing required field: event_id"),
        ({"event_timestamp": "2026-02-30 10:00:00"}, False, "Invalid timestamp"),
        ({"event_timestamp": "2026-7-3 9:05:07"}, True, ""),
        ({"event_timestamp": "2026-07-03T09:05:07"}, False, "Invalid timestamp"),
        ({"event_timestamp": " 2026-07-03 09:05:07\t"}, True, ""),
        ({"event_timestamp": ""}, False, "Missing required field: event_timestamp"),
        ({"quantity": ""}, False, "Invalid quantity"),
        ({"quantity": "1.5"}, True, ""),
        ({"quantity": "nan"}, False, "Invalid quantity"),
        ({"quantity": "0"}, False, "Quantity must be positive"),
        ({"quantity": "-0"}, False, "Quantity must be positive"),
        ({"quantity": "99999999999"}, True, ""),
        ({"unit_price": ".99"}, True, ""),
        ({"unit_price": "12."}, True, ""),
        ({"unit_price": "1e2"}, True, ""),
        ({"unit_price": "NaN"}, False, "Invalid unit price"),
        ({"discount_amount": "-1"}, False, "Discount amount cannot be negative"),
        ({"discount_amount": "x"}, False, "Invalid discount amount"),
        ({"final_price": "-0.01"}, False, "Final price cannot be negative"),
        ({"store_id": "ST-QQQ-999"}, False, "Unknown store"),
        ({"store_id": " ST-BRA-001\t"}, True, ""),
        ({"store_id": "st-bra-001"}, False, "Unknown store"),
        ({"store_id": ""}, False, "Missing required field: store_id"),
        ({"product_id": None}, False, "Missing required field: product_id"),
    ],
)
def test_ingest_rule_cells(spark, changes, accepted, reasons):
    assert _reasons(spark, **changes) == (accepted, reasons)


def test_known_rejections_of_the_audit(spark):
    stores, products, _ = lists(spark)
    rows = [
        event(2, transaction_id="", event_timestamp="not-a-date", quantity="two"),
        event(3, quantity="-1", unit_price="-5.0", final_price="-5.0", store_id="ST-ZZZ-999", product_id="P99999"),
        event(4),
    ]
    out = rejected_records(events_df(spark, rows), stores, products).orderBy("event_id").collect()
    assert [r["rejection_reason"] for r in out] == [
        "Missing required field: transaction_id; Invalid timestamp; Invalid quantity",
        "Quantity must be positive; Unit price cannot be negative; Final price cannot be negative; "
        "Unknown store; Unknown product",
    ]
    assert {r["validation_status"] for r in out} == {"REJECTED"}


def test_audit_passes_blank_amounts_and_reports_blank_ids_twice(spark):
    stores, products, _ = lists(spark)
    rows = [event(2, quantity="", unit_price=None, store_id="", event_timestamp="2026-07-03T09:05:07")]
    out = rejected_records(events_df(spark, rows), stores, products).first()
    assert out["rejection_reason"] == "Missing required field: store_id; Unknown store"


def test_row_key_reads_time_as_utc_and_survives_dates_before_1970(spark):
    df = spark.createDataFrame(
        [("ST-BRA-001", "2026-07-23 20:32:41", "EVT-00037948"), ("ST-1", "1969-12-31 23:59:59", "E")],
        "s string, ts string, e string",
    )
    key = keyed.row_key(F.col("s"), F.col("ts").try_cast("timestamp_ntz"), F.col("e"))
    got = [r[0] for r in df.select(key).collect()]
    assert got == ["ST-BRA-001#9223370252016014807#EVT-00037948", "ST-1#9223372036854776807#E"]


def test_row_key_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "ts string")
        key = keyed.row_key(F.lit("S"), F.col("ts").try_cast("timestamp_ntz"), F.lit("E"))
        assert df.select(key).first()[0] == "S#9223370263917775807#E"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_pipeline_filter_cells(spark):
    rows = [
        event(2),
        event(3, event_id="   "),
        event(4, event_timestamp="2026-02-30 10:00:00"),
        event(5, event_timestamp="2026-13-01 10:00:00"),
        event(6, quantity="1.5"),
        event(7, quantity=" 3"),
        event(8, unit_price="12."),
        event(9, unit_price=".5"),
        event(10, discount_amount="-1"),
        event(11, quantity="3000000000"),
        event(12, store_id="  ST-BRA-001 "),
        event(13, event_id="event_id"),
        event(14, transaction_id=" \t"),
        event(15, quantity="0"),
    ]
    clean = clean_events(events_df(spark, rows))
    kept = sorted(r["event_id"] for r in clean.collect())
    assert kept == sorted(["EVT-0000000000002", "", "EVT-0000000000004", "EVT-0000000000005", "EVT-0000000000012"])
    padded = clean.where(F.col("event_id") == "EVT-0000000000012").first()
    assert padded["store_id"] == "ST-BRA-001"
    impossible = transform_events(clean).where(F.col("event_id") == "EVT-0000000000004").first()
    assert impossible["hour_of_day"] is None and impossible["day_of_week"] is None
    assert impossible["weekend_indicator"] is None and impossible["net_sales"] == 9.0


def test_transform_derived_columns(spark):
    rows = [
        event(2, event_timestamp="2026-07-25 20:32:41", quantity="2", unit_price="5.00", discount_amount="1.00"),
        event(3, event_timestamp="2026-07-27 08:00:00", unit_price="0", discount_amount="1", final_price="0",
              promotion_flag="y"),
        event(4, promotion_flag=None, promotion_id="PR0001"),
        event(5, promotion_flag="Y"),
    ]
    out = {r["event_id"][-1]: r for r in transform_events(clean_events(events_df(spark, rows))).collect()}
    assert (out["2"]["day_of_week"], out["2"]["weekend_indicator"], out["2"]["hour_of_day"]) == ("Saturday", "Y", 20)
    assert out["2"]["net_sales"] == 9.0 and out["2"]["discount_percentage"] == pytest.approx(10.0)
    assert (out["3"]["day_of_week"], out["3"]["weekend_indicator"]) == ("Monday", "N")
    assert out["3"]["discount_percentage"] == 0.0 and out["3"]["net_sales"] == -1.0
    assert out["3"]["promotion_status"] == "Non-Promotional"
    assert out["4"]["promotion_status"] is None
    assert out["5"]["promotion_status"] == "Promotional"


def test_typed_view_keeps_wall_clock_times_in_any_session_zone(spark):
    from tillsight.operators import views

    stores, products, _ = lists(spark)
    rows = [event(2, event_timestamp="2026-03-08 02:30:00"), event(3, event_timestamp="2026-11-01 01:30:00")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        typed = views.typed_events(keyed.build_keyed(events_df(spark, rows), stores, products))
        got = sorted(str(r[0]) for r in typed.select("event_timestamp").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2026-03-08 02:30:00", "2026-11-01 01:30:00"]


def test_accepted_lines_are_those_without_a_reason(spark):
    amounts = ["-0", "-0.0e5", "-.0", "+.5", "5.", "0", "00.10", "1e-400", "-1", "-0.01", "0e9", ".", "", "e5", "-", "+-1", "NaN", "1,5", " 1　", " 2\t", "1 2", None]
    rows = [event(2 + i, **{name: amount}) for i, amount in enumerate(amounts) for name in ("quantity", "unit_price", "discount_amount", "final_price")]
    stores, products, _ = lists(spark)
    judged = with_ingest_reasons(validate_for_ingest(events_df(spark, rows), stores, products))
    assert judged.where("accepted <> (reasons = '')").count() == 0
    assert judged.where("accepted").count() == 6 + 3 * 11
