"""Test that every query with a DuckDB SQL equivalent returns the same rows and column types."""

import importlib

import pytest

from tests.comparing import assert_same_rows, run_sql
from tierfolio.queries.listing import all_queries


def queries_with_sql():
    for name, query in all_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(data_dir, statement)
    assert_same_rows(query(spark, data_dir), expected)
