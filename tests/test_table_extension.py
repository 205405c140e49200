"""Adding a delivery to a stored keyed table, and quoted fields, against values worked out by hand."""

from __future__ import annotations

from tests.rows import event, events_df, lists
from tillsight.operators.keyed import load_keyed_events
from tillsight.sources.lines import read_quoted_lines


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_two_loads_equal_one_and_a_repeat_changes_nothing(spark, scratch_dir):
    stores, products, _ = lists(spark)
    first = [event(n) for n in range(2, 30)]
    later = "incoming/2026-07-24/a.csv"
    second = [event(5, later, payment_type="Mobile"), event(40, later), event(41, later, store_id="unknown")]
    load = lambda rows, name, **more: load_keyed_events(events_df(spark, rows), stores, products, f"{scratch_dir}/{name}", **more)
    whole, _ = load(first + second, "whole")
    base, _ = load(first, "base", rows_per_range=2)
    assert len(base.inputFiles()) > len(whole.inputFiles())  # ranges follow the rows
    added, summary = load(second, "added", existing=base, reject_path=f"{scratch_dir}/rejects")
    again, _ = load(second, "again", existing=added)
    assert _rows(whole) == _rows(added) == _rows(again) and added.count() == 29
    assert added.where("payment_type = 'Mobile'").count() == 1
    assert tuple(summary.first())[:3] == (3, 2, 1)
    assert [r.line_number for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == [41]


def test_keys_read_the_time_in_the_given_zone(spark, scratch_dir):
    stores, products, _ = lists(spark)
    rows = events_df(spark, [event(2, event_timestamp="1970-01-01 01:00:00")])
    table, _ = load_keyed_events(rows, stores, products, f"{scratch_dir}/zoned", zone="+01:00")
    assert table.first().row_key == "ST-BRA-001#9223372036854775807#EVT-0000000000002"


def test_quoted_fields(spark):
    lines = ['1,"a, ""b"" c",x', '2,"abc"def,y', '3,"",z', '4,"open, end', ',5,6', '"7",,"8"\r']
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_number long, line string")
    got = {r.event_id: (r.transaction_id, r.store_id) for r in read_quoted_lines(rows).collect()}
    assert got == {"1": ('a, "b" c', "x"), "2": ("abcdef", "y"), "3": (None, "z"), "4": ("open, end", None), "7": (None, "8")}
