from collections import Counter
from datetime import timedelta

import pytest

from switchtally.jobs import ingest, maintenance
from switchtally.jobs.mart import read_sessions
from switchtally.jobs.summaries import verify_totals
from switchtally.operators.reports import clean_reports, parse_reports
from switchtally.plans import upkeep
from switchtally.streaming.upkeep import maintain
from switchtally.warehouse import Load
from switchtally.warehouse.tables import (
    QUARANTINED_LINES_TABLE,
    FACT_TABLES,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
)
from tests.compare import assert_matches_sql
from tests.rows import parse_moscow_time, report, staged, values
from tests.stops import FAILURE_POINTS, list_data_files, to_local_path, stopped_at

AS_OF = parse_moscow_time("2024-01-10 06:00:00")


def test_compaction_rewrites_only_days_before_cutoff_and_is_idempotent(
    spark, warehouse
):
    later_day = {"start_session": "2024-01-02 12:00:00"}
    rows = [
        report(1),
        report(2, up_tx=7),
        report(3, **later_day),
        report(4, **later_day),
    ]
    duplicates_df = parse_reports(staged(spark, rows))
    Load.once(
        warehouse, "copies", lambda load: load.write({REPORTS_TABLE: duplicates_df})
    )
    later_day_files = {
        path
        for path in list_data_files(warehouse, REPORTS_TABLE)
        if "=20240102/" in path
    }

    maintenance.compact_reports(warehouse, before=20240102)
    assert values(warehouse.read(REPORTS_TABLE), "seq", "up_tx") == [
        (1, 7),
        (3, 10),
        (4, 10),
    ]
    files_after_compaction = list_data_files(warehouse, REPORTS_TABLE)
    assert len(files_after_compaction) == 2 and later_day_files < files_after_compaction
    maintenance.compact_reports(warehouse, before=20240102)
    assert list_data_files(warehouse, REPORTS_TABLE) == files_after_compaction


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_totals_compaction_does_not_lose_or_duplicate_data(
    spark, warehouse, reopen, stop
):
    ingest_times = ["2024-01-01 22:30", "2024-01-01 23:30", "2024-01-02 00:30"]
    rows = [
        report(n, source_file=f"f{n}", created_at=parse_moscow_time(ts))
        for n, ts in enumerate(ingest_times)
    ]
    ingest.load_hourly_totals(warehouse, clean_reports(staged(spark, rows)))
    with stopped_at(*FAILURE_POINTS[stop]):
        maintenance.compact_totals(warehouse)
    reopened = reopen()
    assert values(read_sessions(reopened), "up_tx") == [(30,)]
    maintenance.compact_totals(reopened)
    assert values(reopened.read(PARTIAL_AGGREGATES_TABLE), "ingest_day", "up_tx") == [
        (20240101, 20),
        (20240102, 10),
    ]


@pytest.fixture
def aged(spark, warehouse):
    """Return a warehouse with reports well past, exactly at and just within the retention limit at ``AS_OF``."""
    ages = [
        timedelta(days=6),
        timedelta(hours=72),
        timedelta(hours=72, microseconds=-1),
    ]
    rows = [
        report(n, source_file=f"f{n}", created_at=AS_OF - age)
        for n, age in enumerate(ages)
    ]
    ingest.load_staging(warehouse, staged(spark, rows), "staged")
    ingest.load_reports(warehouse, staged(spark, rows), "typed")
    return warehouse


def test_retention_uses_ingest_time_and_preserves_totals(aged):
    totals_files = list_data_files(aged, PARTIAL_AGGREGATES_TABLE)
    maintenance.apply_retention(aged, AS_OF)
    assert (
        values(aged.read(STAGING_TABLE), "seq")
        == values(aged.read(REPORTS_TABLE), "seq")
        == [(2,)]
    )
    assert aged.folder.glob("stg/traffic/*/*") == [
        "stg/traffic/" + aged.partitions(STAGING_TABLE)[0].path
    ]
    assert [partition.place for partition in aged.partitions(STAGING_TABLE)] == [
        "ingest_day=20240107"
    ]
    assert (
        list_data_files(aged, PARTIAL_AGGREGATES_TABLE) == totals_files
        and aged.leftovers() == {}
    )

    remaining_files = [list_data_files(aged, table) for table in FACT_TABLES]
    maintenance.apply_retention(aged, AS_OF)
    assert [list_data_files(aged, table) for table in FACT_TABLES] == remaining_files


def test_retention_expires_rows_but_leaves_files_from_earlier_runs_for_manual_cleanup(
    aged, reopen
):
    files = list_data_files(aged, STAGING_TABLE)
    with stopped_at(*FAILURE_POINTS["after_record"]):
        maintenance.apply_retention(reopen(), AS_OF)
    reopened = reopen()
    maintenance.apply_retention(reopened, AS_OF)
    assert (
        values(reopened.read(STAGING_TABLE), "seq")
        == values(reopened.read(REPORTS_TABLE), "seq")
        == [(2,)]
    )

    maintenance.apply_retention(reopened, AS_OF + timedelta(days=1))
    assert reopen().partitions(STAGING_TABLE) == []
    assert files < list_data_files(reopened, STAGING_TABLE)
    sizes = Counter()
    for table in (STAGING_TABLE, REPORTS_TABLE):
        for path in (
            f"{reopened.location(table)}/{name}"
            for name in list_data_files(reopened, table)
        ):
            sizes[path.rpartition("/")[0]] += to_local_path(path).stat().st_size
    assert reopened.leftovers() == sizes


def test_maintenance_uses_custom_retention_and_reports_orphan_files(aged, reopen):
    reopened = reopen()
    orphan_sizes = maintain(reopened, AS_OF, keep=timedelta(days=5))
    assert values(reopened.read(REPORTS_TABLE), "seq") == [(1,), (2,)]
    assert orphan_sizes == reopened.leftovers() and min(orphan_sizes.values()) > 0
    assert any(path.endswith("ingest_day=20240104") for path in orphan_sizes)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_scheduled_retention_reports_retained_content_and_storage_size(
    spark, folders, tables
):
    stats_df = upkeep.scheduled_retention(spark, folders[tables])
    assert_matches_sql(
        stats_df.drop("live_size", "leftover_size"),
        upkeep.RETAINED_CONTENT_SQL,
        folders[tables],
    )
    assert all(
        (live_size > 0) == (retained_count > 0)
        for retained_count, live_size in values(stats_df, "kept", "live_size")
    )
    last_run = values(stats_df, "as_of", "layer", "leftover_size")[-3:]
    assert [(layer, size > 0) for _, layer, size in last_run] == [
        ("dds", False),
        ("ods", True),
        ("stg", True),
    ]


def test_small_files_are_compacted_once_min_loads_is_reached(spark, warehouse):
    for line_no in (1, 2):
        rejected_df = spark.createDataFrame(
            [("f", line_no, "field_count", "x")], QUARANTINED_LINES_TABLE.columns
        )
        Load.anew(
            warehouse,
            "lines",
            lambda load: load.write({QUARANTINED_LINES_TABLE: rejected_df}),
        )
        maintenance.compact_files(warehouse, QUARANTINED_LINES_TABLE, min_loads=2)
    assert len(warehouse.partitions(QUARANTINED_LINES_TABLE)) == 1
    assert values(warehouse.read(QUARANTINED_LINES_TABLE), "line_no") == [(1,), (2,)]


def test_verify_totals_detects_mismatches_with_reports(spark, warehouse):
    stored_reports = [report(n, id_psx=n) for n in (3, 4, 5, 6)]
    aggregated_reports = [
        report(3),
        report(4, id_psx=4, up_tx=11),
        report(6, id_psx=6),
        report(7, id_psx=7),
    ]
    aggregated_reports.append(report(8, id_psx=6, source_file="older"))
    ingest.load_reports(
        warehouse, staged(spark, stored_reports), "typed", with_totals=False
    )
    ingest.load_hourly_totals(
        warehouse, clean_reports(staged(spark, aggregated_reports))
    )
    assert values(verify_totals(warehouse)) == [
        (3, "agrees", 1),
        (4, "differs", 1),
        (5, "uncounted", 1),
        (6, "partly_expired", 1),
        (7, "expired", 1),
    ]
