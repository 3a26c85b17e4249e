"""Tests that each built-in query matches its DuckDB reference SQL, where one exists."""

import sys

import pytest

from switchtally import plans
from tests.compare import assert_matches_sql

QUERIES = plans.get_query_registry()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def check(spark, folder, query_name):
    assert_matches_sql(
        QUERIES[query_name](spark, folder), SQL_STATEMENTS[query_name], folder
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()


def test_only_approximate_model_and_storage_size_queries_lack_reference_sql():
    assert set(QUERIES) - set(SQL_STATEMENTS) == {
        "approx_active_subscribers",
        "approx_session_quantiles",
        "compromise_classifier",
        "scheduled_retention",
        "switch_load_forecast",
        "usage_segments",
    }
