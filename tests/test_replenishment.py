"""Reorder levels against a plain count of weeks. All sales are made up here."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tillsight.operators.replenishment import reorder_levels

ROWS = "store_id string, product_id string, event_timestamp timestamp_ntz, quantity int"


@pytest.mark.parametrize("level", [0.95, 0.5, 1.0, 0.05])
def test_levels_equal_a_plain_count(spark, level):
    rng = random.Random(4)
    start = datetime.datetime(2026, 1, 4, 23, 59)  # a Sunday: the first week has one day
    rows = [(rng.choice("AB"), f"P{min(rng.randrange(9), 5)}", start + datetime.timedelta(days=rng.randrange(134)), rng.choice([1, 2, 3, 9, None])) for _ in range(500)]
    rows += [("A", "P0", start, 1), ("A", "P0", start + datetime.timedelta(days=19 * 7), 1)]
    week = lambda t: (t.date() - datetime.date(2025, 12, 29)).days // 7
    demand = Counter()
    for store, product, time, quantity in rows:
        demand[store, product, week(time)] += quantity or 0
    assert {w for _, _, w in demand} == set(range(20))
    for r in reorder_levels(spark.createDataFrame(rows, ROWS), level).collect():
        weekly = [demand.get((r.store_id, r.product_id, w), 0) for w in range(20)]
        enough = next(n for n in range(1000) if sum(d <= n for d in weekly) >= math.ceil(Fraction(str(level)) * 20))
        sold = sum((r.store_id, r.product_id, w) in demand for w in range(20))
        assert tuple(r)[2:] == (enough, sold, max(weekly), pytest.approx(sum(weekly) / 20))


def test_no_sales(spark):
    assert reorder_levels(spark.createDataFrame([], ROWS)).count() == 0
