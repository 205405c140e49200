"""How much is written, sent between executors and held in memory, told from plans, files and recorded writes."""

from __future__ import annotations

import glob
import os
import re
from pyspark.sql import functions as F

from tests.rows import event, events_df, lists
from tillsight.operators import keyed, quality
from tillsight.sources.delimited import write_delimited
from tillsight.sources.tables import read_reference_lists, read_retail_events


def test_delimited_text_is_stored_compressed(spark, scratch_dir):
    rows = spark.range(5000).select("id", F.lit("the same words in every row").alias("words"))
    assert write_delimited(rows, f"{scratch_dir}/text") == 5000
    assert sum(map(os.path.getsize, glob.glob(f"{scratch_dir}/text/part-*"))) < 5000 * 32 / 3
    assert spark.read.text(f"{scratch_dir}/text").where("value = '7,the same words in every row'").count() == 1


def test_repeated_ids_are_counted_after_lines_are_dealt_out(spark):
    found = quality.duplicate_event_ids(events_df(spark, [event(2), event(2), event(2, "incoming/2026-07-24/a.csv"), event(3)]))
    assert [tuple(r) for r in found.collect()] == [("EVT-0000000000002", 3, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Aggregate" not in plan[plan.index("Exchange "):]
    tasks = lambda **more: quality.duplicate_event_ids(events_df(spark, [event(n) for n in range(2, 42)]), **more)._jdf.queryExecution().executedPlan().toString()
    assert ", 8), REPARTITION_BY_NUM" in tasks() and ", 20), REPARTITION_BY_NUM" in tasks(lines_per_task=2)


def test_validation_stays_small_enough_to_be_compiled(spark, sf0001, monkeypatch, capsys):
    monkeypatch.setattr(keyed, "store_once", lambda df, name: df)
    stores, products, _ = read_reference_lists(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed.line_verdicts(read_retail_events(spark, sf0001), stores, products).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The JVM interprets methods of more than 8,000 bytes, which takes several times as long.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))) < 8000
