"""Test analysis queries and lookups on a sharded warehouse after retention has expired some of its reports."""

import inspect

import pytest

from switchtally import plans
from switchtally.jobs import ingest, shards
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.jobs.maintenance import RETENTION
from switchtally.sources.extracts import Extracts
from switchtally.streaming.upkeep import maintain
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import (
    DIMENSIONS,
    EXPIRED_REPORTS_TABLE,
    FACT_TABLES,
    REPORTS_TABLE,
)
from tests.compare import assert_matches_sql
from tests.rows import values
from tests.test_plans_against_sql import SQL_STATEMENTS

QUERY_SOURCES = {
    name: inspect.getsource(query) for name, query in plans.get_query_registry().items()
}
ANALYSIS_QUERY_NAMES = [
    name
    for name, source in QUERY_SOURCES.items()
    if "tables_at(" in source or "sessions_with_plan(" in source
]


@pytest.fixture(scope="module")
def folders(spark, awkward):
    """Build a warehouse with expired reports and return its path and the path of its source extracts."""
    extracts = Extracts(spark, awkward)
    warehouse = Warehouse.scratch(spark, shards=3)
    ingest.load_history(warehouse, extracts.staged())
    replace_dimensions(warehouse, {name: extracts.table(name) for name in DIMENSIONS})
    ingestion_times = values(extracts.staged(), "created_at")
    reopened = Warehouse(spark, warehouse.folder.root)
    maintain(reopened, ingestion_times[len(ingestion_times) // 2][0] + RETENTION)
    assert reopened.partitions(REPORTS_TABLE) and reopened.partitions(
        EXPIRED_REPORTS_TABLE
    )
    return {"aged": (reopened.folder.root, awkward)}


def check(spark, paths, name):
    warehouse_path, extracts_path = paths
    result_df = plans.get_query_registry()[name](spark, warehouse_path)
    # Delivery-level queries only see rows still in staging, and approximate queries have no reference SQL.
    if name in SQL_STATEMENTS and ".staged()" not in QUERY_SOURCES[name]:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], extracts_path)
    else:
        result_df.collect()


@pytest.mark.parametrize("tables", ["aged"])
@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_retention_preserves_session_and_report_query_results(outcomes, name, tables):
    outcomes[name, tables].result()


def test_subscriber_rows_are_colocated_in_one_shard_per_layer(spark, folders):
    warehouse = Warehouse(spark, folders["aged"][0])
    [summary] = (
        shards.totals_by_subscriber(warehouse).filter("id_subscriber = 1").collect()
    )
    stg_rows, ods_rows, totals = (
        values(shards.read_subscriber_rows(warehouse, table, 1), "shard")
        for table in FACT_TABLES
    )
    assert stg_rows == [(summary.shard,)] * summary.stg_rows
    assert ods_rows == [(summary.shard,)] * summary.ods_rows
    assert set(totals) == {(summary.shard,)}


def test_rejects_shard_count_change(spark, folders):
    with pytest.raises(ValueError, match="cannot have 4 shards"):
        Warehouse(spark, folders["aged"][0], shards=4)
