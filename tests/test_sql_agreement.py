"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

import importlib

import pytest

from tests.support import assert_same_rows, run_sql

PACKAGES = [
    "tidewheel.plans.budget",
    "tidewheel.plans.capture",
    "tidewheel.plans.diffs",
    "tidewheel.plans.energy",
    "tidewheel.plans.orders",
    "tidewheel.plans.storms",
    "tidewheel.streaming",
]


def find_queries_with_sql():
    """Pair each query with the uppercase constant of the same name in its package's ``sql`` module."""
    for package in PACKAGES:
        statements = vars(importlib.import_module(f"{package}.sql"))
        for name, query in vars(importlib.import_module(f"{package}.queries")).items():
            if callable(query) and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)
