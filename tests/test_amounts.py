"""Very large and very precise amounts in the keyed revenue reports, and batches without accepted lines."""

from __future__ import annotations

import pytest

from tillsight.functions.numeric import whole_part
from tillsight.operators.quality import basket_consistency
from tillsight.sources.delimited import write_header_csv

COLUMNS = "store_id string, store_city string, province string, store_region string, transaction_id string, payment_type string, loyalty_flag string, quantity string, final_price string"


def keyed(spark, *lines):
    rows = [("S", "Ottawa", province, "East", "T", "Cash", "Y", quantity, price) for province, quantity, price in lines]
    return spark.createDataFrame(rows, COLUMNS)


def test_a_missing_province_splits_a_basket(spark):
    assert basket_consistency(keyed(spark, ("ON", "1", "1"), (None, "1", "1"))).count() == 1
    assert basket_consistency(keyed(spark, ("ON", "1", "1"), ("ON", "1", "1"))).count() == 0


def test_header_csv_keeps_outer_spaces(spark, tmp_path):
    write_header_csv(spark.createDataFrame([(" EVT-1 ",)], "event_id string"), str(tmp_path / "out"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).first().event_id == " EVT-1 "


def test_whole_part_is_cut_from_the_written_digits(spark):
    cases = {
        "1.12345678901e11": 112345678901, "199999999999.5e-11": 1, "1.99999999999": 1, "3": 3, "+4.": 4, ".5": 0, "-1.9": -1, "-0.9e0": 0,
        "1e2": 100, "12.5E+1": 125, "0.0012e3": 1, "5e-99999999999": 0, "0e99999999999": 0, "1e99999999999": None, "1e19": None,
        "9223372036854775807.9": 9223372036854775807, "9223372036854775808": None, "000123e1": 1230, "two": None, "1.5d": None, "NaN": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.n for r in rows.select("text", whole_part(rows.text, "long").alias("n")).collect()} == cases
