"""Tests for jobs that restate stored data: misrouted report repair and SCD Type 2 client history."""

import pytest

from switchtally.jobs import ingest
from switchtally.jobs.client_history import CLIENT_VERSIONS, merge_export
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.jobs.mart import read_sessions
from switchtally.jobs.repairs import restate_misrouted
from switchtally.jobs.summaries import verify_totals
from switchtally.warehouse.tables import FACT_TABLES, STAGING_TABLE
from tests.rows import client, make_dataframe, parse_moscow_time, report, staged, values
from tests.stops import FAILURE_POINTS, list_data_files, stopped_at


def test_repair_reconverts_units_deduplicates_and_recovers_from_failure(
    spark, warehouse, reopen
):
    switches = [
        {"id": 0, "psx": "66.1", "transmit_units": "bits"},
        {"id": 3, "psx": "62.0", "transmit_units": "bytes"},
    ]
    replace_dimensions(
        warehouse, {"switch_attrs": make_dataframe(spark, "switch_attrs", switches)}
    )
    rows = [report(1), report(2, id_psx=0, up_tx=15), report(3, id_psx=9, id_session=2)]
    rows.append(report(4, id_psx=9, source_file="of no switch"))
    ingest.load_history(warehouse, staged(spark, rows))
    staging_files = list_data_files(warehouse, STAGING_TABLE)
    with stopped_at(*FAILURE_POINTS["before_record"]):
        restate_misrouted(warehouse)
    reopened = reopen()
    restate_misrouted(reopened)
    assert values(read_sessions(reopened), "id_psx", "id_session", "up_tx") == [
        (3, 1, 15),
        (3, 2, 10),
        (9, 1, 10),
    ]
    assert values(verify_totals(reopened)) == [(3, "agrees", 2), (9, "agrees", 1)]

    files = [list_data_files(reopened, table) for table in FACT_TABLES]
    restate_misrouted(reopened)
    assert [
        list_data_files(reopened, table) for table in FACT_TABLES
    ] == files and files[0] == staging_files


def test_deleted_client_gets_new_version_when_reinserted(spark, warehouse):
    def merge_snapshot(effective_date, **client_plans):
        rows = [
            {"id": client(ord(name)).upper(), "id_plan": plan}
            for name, plan in client_plans.items()
        ]
        merge_export(warehouse, make_dataframe(spark, "accounts", rows), effective_date)

    merge_snapshot(None, j=1, k=None)
    merge_snapshot("2024-02-01", k=None)
    for _ in range(2):
        merge_snapshot("2024-03-01", j=1, k=2)
    assert values(
        warehouse.read(CLIENT_VERSIONS),
        "id_client",
        "version_no",
        "valid_from",
        "valid_to",
        "id_plan",
    ) == [
        (client(ord("j")), 1, None, parse_moscow_time("2024-02-01"), 1),
        (client(ord("j")), 2, parse_moscow_time("2024-03-01"), None, 1),
        (client(ord("k")), 1, None, parse_moscow_time("2024-03-01"), None),
        (client(ord("k")), 2, parse_moscow_time("2024-03-01"), None, 2),
    ]
    with pytest.raises(ValueError, match="takes effect later"):
        merge_snapshot("2024-02-15", j=5)
