"""Distribution statistics against numpy and pandas on the same values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import stats
from tillsight.plans import catalog


def _edges(values: np.ndarray, bins: int) -> list[float]:
    lo, hi = float(values.min()), float(values.max())
    if lo == hi:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        base, top = lo - pad, lo + pad
        w = (top - base) / bins
        return [base] + [base + i * w for i in range(1, bins)] + [top]
    w = (hi - lo) / bins
    return [lo - 0.001 * (hi - lo)] + [lo + i * w for i in range(1, bins)] + [hi]


def _label(x: float) -> str:
    text = f"{round(x, 3):.3f}".rstrip("0")
    return text + "0" if text.endswith(".") else text


def _histogram(values: np.ndarray, bins: int) -> list[tuple[str, int]]:
    edges = _edges(values, bins)
    counts = pd.Series(pd.cut(values, bins=edges, right=True)).value_counts(sort=False).tolist()
    return [(f"({_label(edges[i])}, {_label(edges[i + 1])}]", int(counts[i])) for i in range(bins)]


def _extract(spark, values):
    rows = [(f"T{i}", "S", "R", "Y", "Cash", 1, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "transaction_id string, store_id string, store_region string, loyalty_flag string, payment_type string, "
        "total_quantity long, distinct_products long, transaction_value double",
    )


@pytest.mark.parametrize(
    "values",
    [
        [1.85, 201.09, 15.133, 15.134, 50.0, 50.0, 100.5],
        [7.0, 7.0, 7.0],
        [0.0],
        [-3.5, 2.25, 9.0, 9.0, 14.75],
    ],
)
def test_histogram_matches_pandas_cut(spark, values):
    got = [(r[0], r[1]) for r in stats.value_histogram(_extract(spark, values)).collect()]
    assert got == _histogram(np.array(values), 15)
    assert sum(c for _, c in got) == len(values)


def test_histogram_known_edges(spark):
    got = [r[0] for r in stats.value_histogram(_extract(spark, [1.85, 201.09])).collect()]
    assert got[0] == "(1.651, 15.133]" and got[-1] == "(187.807, 201.09]"


def test_histogram_of_no_values_is_empty(spark):
    assert stats.value_histogram(_extract(spark, [None])).count() == 0


def test_extract_statistics_match_pandas(spark, sf001):
    extract = catalog.transaction_extract(spark, sf001)
    frame = pd.DataFrame(extract.collect(), columns=extract.columns)
    v = frame["transaction_value"].astype(float)

    summary = stats.value_summary(extract).first()
    assert summary["count"] == v.count()
    assert summary["mean"] == pytest.approx(v.mean())
    assert summary["standard_deviation"] == pytest.approx(v.std(ddof=1))
    assert summary["q1"] == pytest.approx(v.quantile(0.25))
    assert summary["median"] == pytest.approx(v.quantile(0.5))
    assert summary["iqr"] == pytest.approx(v.quantile(0.75) - v.quantile(0.25))

    described = {r["column"]: r for r in stats.describe_numeric(extract).collect()}
    for column in ("transaction_value", "total_quantity", "distinct_products"):
        s = frame[column].astype(float)
        assert described[column]["p75"] == pytest.approx(s.quantile(0.75))
        assert described[column]["std"] == pytest.approx(s.std(ddof=1))

    q1, q3 = v.quantile(0.25), v.quantile(0.75)
    lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    outliers = frame[(v < lower) | (v > upper)]
    assert stats.iqr_outliers(extract).count() == len(outliers)
    iqr = stats.iqr_summary(extract).first()
    assert iqr["outlier_count"] == len(outliers)
    assert iqr["outlier_percentage"] == pytest.approx(len(outliers) * 100 / len(frame))


def test_approx_quantiles_are_input_values_within_rank_error(spark, sf001):
    extract = catalog.transaction_extract(spark, sf001)
    values = np.array(sorted(r[0] for r in extract.select("transaction_value").collect() if r[0] is not None))
    n = len(values)
    row = stats.approx_value_quantiles(extract).first()
    for q, got in zip((0.25, 0.5, 0.75), (row["approx_q1"], row["approx_median"], row["approx_q3"])):
        assert got in set(values.tolist())
        assert np.sum(values < got) <= q * n + 0.01 * n
        assert np.sum(values <= got) >= q * n - 0.01 * n


def test_coerce_numeric_reads_back_the_csv(spark, sf001):
    rows = {r["column"]: r for r in catalog.coerce_numeric(spark, sf001).collect()}
    total = catalog.transaction_extract(spark, sf001).count()
    assert list(rows) == ["transaction_value", "total_quantity", "distinct_products"]
    assert all(r["non_null"] + r["missing"] == total for r in rows.values())


def test_coerce_marks_unreadable_text_missing(spark):
    df = spark.createDataFrame(
        [("T1", "S", "R", "Y", "Cash", "3", "2", "12.5"), ("T2", "S", "R", "Y", "Cash", "", "x", "NaN")],
        "transaction_id string, store_id string, store_region string, loyalty_flag string, payment_type string, "
        "total_quantity string, distinct_products string, transaction_value string",
    )
    rows = [(r[0], r[1], r[2]) for r in stats.coerce_numeric(df).collect()]
    assert rows == [("transaction_value", 1, 1), ("total_quantity", 1, 1), ("distinct_products", 1, 1)]
    assert not math.isnan(stats.value_summary(df).first()["mean"])


def test_numbers_are_coerced_without_becoming_text(spark):
    values = [0.1, -0.0, 1e300, 5e-324, 12345678.91, float("nan"), float("inf"), -float("inf"), None]
    extract = _extract(spark, values)
    coerced = stats.coerce_measures(extract)
    assert "RLIKE" not in coerced._jdf.queryExecution().optimizedPlan().toString()
    as_text = stats.coerce_measures(extract.withColumns({c: extract[c].cast("string") for c in stats.MEASURES}))
    assert [repr(r) for r in coerced.collect()] == [repr(r) for r in as_text.collect()]
    assert [r.transaction_value for r in coerced.collect()] == values[:5] + [None] * 4
