"""Every query with reference SQL returns the same rows as that SQL, at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillsight.operators.reference_sql import QUERY_SQL
from tillsight.plans import catalog


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, QUERY_SQL[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    cols, expected = duckdb_rows(odd_dir, QUERY_SQL[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
