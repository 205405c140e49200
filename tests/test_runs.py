"""Pipeline runs, keyed table loads and lookups, checked by their laws and by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import event, events_df, lists
from tillsight.operators import changes, keyed
from tillsight.operators.validation import validate_for_ingest
from tillsight.plans import catalog, etl
from tillsight.sources.tables import read_reference_lists, read_retail_events, read_table


def test_etl_run_counts_every_stage_and_refuses_to_overwrite(spark, sf0001, scratch_dir):
    raw = read_retail_events(spark, sf0001)
    stores, products, promotions = read_reference_lists(spark, sf0001)
    out = os.path.join(scratch_dir, "run")
    counts, exports = etl.etl_run(raw, stores, products, promotions, out)
    got = {r["stage"]: r["row_count"] for r in counts.collect()}
    assert got["raw"] == raw.count()
    assert got["clean_events"] == catalog.clean_events(spark, sf0001).count()
    assert got["store_sales"] == catalog.store_sales(spark, sf0001).count()
    assert got["top_stores"] == min(10, got["store_sales"])
    assert got["enrich_events"] >= got["transform_events"] == got["clean_events"] <= got["raw"]
    lines = spark.read.text(os.path.join(out, "stages", "product_sales")).count()
    assert lines == got["product_sales"]
    assert {r["dataset"] for r in exports.collect()} == set(etl.EXPORTED_DATASETS)
    assert all(r["matches"] for r in exports.collect())
    with pytest.raises(Exception):
        etl.etl_run(raw, stores, products, promotions, out)


def test_delimited_output_writes_null_as_empty_and_no_quotes(spark, scratch_dir):
    from tillsight.sources.delimited import write_delimited

    df = spark.createDataFrame([("a,b", None, 1.5), ('q"x', "y", None)], "s string, t string, d double")
    path = os.path.join(scratch_dir, "out")
    write_delimited(df, path)
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["a,b,,1.5", 'q"x,y,']


def test_export_datasets_reconciles_six_datasets(spark, sf0001):
    rows = catalog.export_datasets(spark, sf0001).collect()
    assert len(rows) == 6 and all(r["processed"] == r["exported"] and r["matches"] for r in rows)


def test_load_writes_sorted_table_and_summary_law(spark, sf0001, scratch_dir):
    raw = read_retail_events(spark, sf0001)
    stores, products, _ = read_reference_lists(spark, sf0001)
    table, summary = keyed.load_keyed_events(
        raw, stores, products, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r")
    )
    s = summary.first()
    assert s["processed"] == s["inserted"] + s["rejected"] + s["errors"] and s["errors"] == 0
    assert table.count() <= s["inserted"]
    assert spark.read.parquet(os.path.join(scratch_dir, "r")).count() == s["rejected"]
    # On disk: every file sorted, and files in name order cover increasing key ranges.
    import pyarrow.parquet as pq

    folder = os.path.join(scratch_dir, "t")
    keys = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
        keys += pq.read_table(os.path.join(folder, name), columns=["row_key"]).column(0).to_pylist()
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(keys) == table.count()
    rerun, _ = keyed.load_keyed_events(raw, stores, products, os.path.join(scratch_dir, "t2"))
    assert_same_rows(rerun.collect(), table.collect())


def test_last_arrival_wins(spark):
    stores, products, _ = lists(spark)
    rows = [
        event(2, source="incoming/2026-07-23/a.csv", payment_type="Cash"),
        event(2, source="incoming/2026-07-25/b.csv", payment_type="Debit"),
        event(2, source="incoming/2026-07-24/c.csv", payment_type="Mobile"),
    ]
    rows = [r[:0] + ("EVT-X",) + r[1:] for r in rows]
    table = keyed.build_keyed(events_df(spark, rows), stores, products)
    assert [r["payment_type"] for r in table.collect()] == ["Debit"]


def test_lookups_match_brute_force(spark, sf001):
    table = keyed.build_keyed(read_retail_events(spark, sf001), *read_reference_lists(spark, sf001)[:2])
    rows = table.collect()
    ordered = sorted(rows, key=lambda r: r["row_key"].encode("utf-8"))
    store = ordered[len(ordered) // 2]["store_id"]
    product = ordered[len(ordered) // 3]["product_id"]
    txn = ordered[len(ordered) // 4]["transaction_id"]
    assert [r["row_key"] for r in keyed.keyed_scan(table, 3).collect()] == [r["row_key"] for r in ordered[:3]]
    assert keyed.keyed_get(table, ordered[7]["row_key"]).collect() == [ordered[7]]
    assert keyed.keyed_get(table, ordered[7]["row_key"] + " ").count() == 0
    want = [r["row_key"] for r in ordered if r["row_key"].startswith(store + "#")][:5]
    assert [r["row_key"] for r in keyed.store_prefix_scan(table, store, 5).collect()] == want
    want = [r["row_key"] for r in ordered if r["product_id"] == product][:5]
    assert [r["row_key"] for r in keyed.product_lookup(table, product, 5).collect()] == want
    want = [r["row_key"] for r in ordered if r["transaction_id"] == txn]
    assert [r["row_key"] for r in keyed.transaction_lookup(table, txn).collect()] == want


def test_prefix_scan_does_not_match_longer_store_ids(spark):
    df = spark.createDataFrame(
        [("ST-1#9223370252016014807#E1", "t"), ("ST-10#9223370252016014807#E2", "t"), ("ST-1#9223370252016014808#E3", "t")],
        "row_key string, event_timestamp string",
    ).select("row_key", "event_timestamp", *[F.lit("x").alias(c) for c in ("transaction_id", "product_name", "final_price")])
    assert [r[0] for r in keyed.store_prefix_scan(df, "ST-1").collect()] == [
        "ST-1#9223370252016014807#E1",
        "ST-1#9223370252016014808#E3",
    ]


def test_prefix_scan_is_pushed_to_parquet(spark, sf0001, scratch_dir):
    table, _ = keyed.load_keyed_events(
        read_retail_events(spark, sf0001), *read_reference_lists(spark, sf0001)[:2], os.path.join(scratch_dir, "t")
    )
    plan = keyed.store_prefix_scan(table, "ST-BRA-001")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,ST-BRA-001#)" in plan
    assert "TakeOrderedAndProject" in plan


def test_changes_are_idempotent(spark, sf0001):
    stores, products, _ = read_reference_lists(spark, sf0001)
    base = keyed.build_keyed(read_retail_events(spark, sf0001), stores, products)
    feed = read_table(spark, sf0001, "event_changes")
    once, ignored = changes.apply_event_changes(base, feed, stores, products)
    twice, _ = changes.apply_event_changes(once, feed, stores, products)
    assert_same_rows(twice.collect(), once.collect())
    assert ignored.where(F.col("ignore_reason").isNull()).count() == 0


def test_preview_rows_come_from_the_transformed_lines(spark, sf0001):
    preview = catalog.preview_events(spark, sf0001, 5).collect()
    assert len(preview) == 5
    full = catalog.transform_events(spark, sf0001)
    assert full.join(spark.createDataFrame(preview, full.schema), full.columns, "left_semi").count() >= 1
    assert set(map(tuple, preview)) <= set(map(tuple, full.collect()))


def test_ingest_summary_counts_rejects(spark):
    stores, products, _ = lists(spark)
    df = events_df(spark, [event(2), event(3, quantity="0"), event(4, store_id=None)])
    s = keyed.load_summary(validate_for_ingest(df, stores, products)).first()
    assert (s["processed"], s["inserted"], s["rejected"], s["errors"]) == (3, 1, 2, 0)


def test_families_round_trip(spark, sf0001):
    table = keyed.build_keyed(read_retail_events(spark, sf0001), *read_reference_lists(spark, sf0001)[:2])
    families = keyed.to_families(table)
    assert families.columns == ["row_key", "transaction", "product", "store", "sales"]
    assert "city" in families.schema["store"].dataType.fieldNames()
    back = keyed.flatten_families(families)
    assert back.columns == table.columns
    assert_same_rows(back.collect(), table.collect())


def test_typed_csv_keeps_rows_with_bad_numbers(spark, scratch_dir):
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

    from tillsight.sources.lines import read_typed_csv

    # Made-up file: header, a good row, a row with unreadable numbers, a repeated header.
    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("event_id,quantity,unit_price\nE1,2,4.50\nE2,two,x\nevent_id,quantity,unit_price\n")
    schema = StructType(
        [StructField("event_id", StringType()), StructField("quantity", IntegerType()), StructField("unit_price", DoubleType())]
    )
    rows = sorted(tuple(r) for r in read_typed_csv(spark, path, schema).collect())
    assert rows == [("E1", 2, 4.5), ("E2", None, None)]


def test_report_refresh_registers_views_and_runs_every_report(spark, sf0001, scratch_dir):
    from tillsight.plans import reporting

    raw = read_retail_events(spark, sf0001)
    stores, products, _ = read_reference_lists(spark, sf0001)
    reports, counts = reporting.report_refresh(raw, stores, products, os.path.join(scratch_dir, "refresh"))
    got = {r["report"]: r["row_count"] for r in counts.collect()}
    assert got["keyed_count"] == 1 and got["value_histogram"] == 15 and "load_summary" in got
    keys = spark.sql("SELECT count(*) FROM retail_events_flat").first()[0]
    assert reports["keyed_count"].first()["key_count"] == keys
    assert spark.sql("SELECT count(*) FROM retail_events_analytics").first()[0] == keys
    assert spark.sql("SELECT count(*) FROM transaction_summary").first()[0] == reports[
        "transaction_overview"
    ].first()["total_transactions"]


def test_keyed_files_keep_key_order_when_split(spark, sf0001, scratch_dir):
    import pyarrow.parquet as pq

    table = keyed.build_keyed(read_retail_events(spark, sf0001), *read_reference_lists(spark, sf0001)[:2])
    folder = os.path.join(scratch_dir, "split")
    keyed.write_keyed(table, folder, partitions=3, max_rows_per_file=200)
    names = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(names) > 3
    keys = []
    for name in names:
        keys += pq.read_table(os.path.join(folder, name), columns=["row_key"]).column(0).to_pylist()
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(keys) == table.count()


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_list_joins_keep_null_keys_with_and_without_broadcast(spark, threshold):
    from tillsight.functions import membership
    from tillsight.operators import enrich

    stores, products, promotions = lists(spark)
    rows = [event(2, promotion_id="PR0001"), event(3, promotion_id=None), event(4, store_id=None),
            event(5, store_id="ST-NOPE-1")]
    df = events_df(spark, rows).select("event_id", "store_id", "product_id", "promotion_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        joined = enrich.join_promotions(enrich.join_stores(df, stores), promotions).orderBy("event_id").collect()
        known = membership.flag_known(df, F.col("store_id"), stores, "store_id", "k").orderBy("event_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r["reference_store_city"] for r in joined] == ["Brabrook", "Brabrook", None, None]
    assert [r["promotion_name"] for r in joined] == ["Dairy days", None, None, None]
    assert [r["k"] for r in known] == [True, True, False, False]


def test_summary_checks_an_expected_line_count(spark):
    stores, products, _ = lists(spark)
    validated = validate_for_ingest(events_df(spark, [event(2), event(3, quantity="0")]), stores, products)
    assert keyed.load_summary(validated, expected_processed=2).first()["matches_expected"] is True
    assert keyed.load_summary(validated, expected_processed=3).first()["matches_expected"] is False
    assert "matches_expected" not in keyed.load_summary(validated).columns
