"""Exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillsight.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _run(spark, values, slices=None):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", PROBS, slices=slices).first()
    return [row[f"q{i}"] for i in range(len(PROBS))], row["n"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50).map(lambda i: i / 4), min_size=1, max_size=40))
def test_matches_numpy(spark, values):
    got, n = _run(spark, values, slices=3)
    want = np.quantile(np.array(values), PROBS)
    assert n == len(values)
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_nulls_skipped_and_empty_input(spark):
    got, n = _run(spark, [None, 5.0, None, 1.0])
    assert n == 2 and got == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0])
    got, n = _run(spark, [None])
    assert n == 0 and got == [None] * len(PROBS)


def test_one_value_repeated_on_most_rows(spark):
    values = [7.0] * 500 + [1.0, 100.0]
    got, _ = _run(spark, values, slices=8)
    assert got == pytest.approx(list(np.quantile(np.array(values), PROBS)))


def test_extreme_values_among_ordinary_ones(spark):
    values = [1e300, -1e300, 5e-324, 0.0, -0.0, float("inf"), *[i / 100 for i in range(1, 3000)]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    assert list(row)[:3] == pytest.approx(list(np.quantile(np.array(values), [0.25, 0.5, 0.75])))
