"""Tests that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from claimsift.cli import discover_queries
from tests.helpers import assert_matches_sql


def iter_queries_with_sql():
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            statement := getattr(import_module(module), name.upper(), None)
        ):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), tables, statement)
