"""Tests that each query with a DuckDB reference statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

from notecast import queries
from tests.support.compare import assert_matches_sql


def get_queries_with_sql():
    """Yield test cases pairing each query ``<topic>.name`` with its SQL in ``<topic>_sql.NAME``."""
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            sql_members = vars(importlib.import_module(module.name))
            query_members = vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            )
            for name, sql in sql_members.items():
                if name.isupper() and callable(query_members.get(name.lower())):
                    yield pytest.param(
                        query_members[name.lower()], sql, id=name.lower()
                    )


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
