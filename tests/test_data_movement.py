"""Tests for how often load and maintenance jobs shuffle and rewrite fact table rows."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest

from switchtally.jobs import ingest, maintenance
from switchtally.jobs.mart import read_sessions
from switchtally.jobs.summaries import late_copies
from switchtally.operators.reports import parse_reports
from switchtally.warehouse import Load, Warehouse, loads
from switchtally.warehouse.lookups import BROADCAST_SETTING, find_duplicate_candidates
from switchtally.warehouse.tables import (
    EXPIRED_REPORTS_TABLE,
    FACT_TABLES,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
)
from tests.compare import get_executed_plan
from tests.rows import (
    make_dataframe,
    message,
    parse_moscow_time,
    report,
    staged,
    values,
)
from tests.stops import list_data_files, to_local_path


def count_shuffles(df, by: str = "") -> int:
    return len(re.findall(rf"Exchange \w+partitioning\({by}", get_executed_plan(df)))


@contextmanager
def counting_shuffles() -> Iterator[dict[str, int]]:
    """Yield a dict that maps each table folder to the shuffle count of its latest write."""
    counts, original_writer = {}, loads._writer

    def counting_writer(table, *args):
        writer = original_writer(table, *args)
        counts[table.folder] = count_shuffles(writer._df)
        return writer

    with mock.patch.object(loads, "_writer", counting_writer):
        yield counts


@pytest.mark.parametrize("shards", [0, 2])
def test_initial_load_and_compaction_shuffle_once_and_write_zstd_files(
    spark, tmp_path, shards
):
    warehouse = Warehouse(spark, str(tmp_path), f"t{uuid.uuid4().hex[:10]}_", shards)
    with counting_shuffles() as counts:
        ingest.load_history(
            warehouse, staged(spark, [report(1), report(2), report(3, id_subscriber=2)])
        )
    assert counts[REPORTS_TABLE.folder] == 1
    ingest.load_reports(warehouse, staged(spark, [report(4, up_tx=7)]), "corrected")
    with counting_shuffles() as counts:
        maintenance.compact_reports(warehouse)
        maintenance.compact_totals(warehouse)
    assert counts == {REPORTS_TABLE.folder: 1, PARTIAL_AGGREGATES_TABLE.folder: 1}
    for table in (REPORTS_TABLE, PARTIAL_AGGREGATES_TABLE):
        assert values(warehouse.read(table), "id_subscriber", "up_tx") == [
            (1, 7),
            (2, 10),
        ]
    files = [
        to_local_path(warehouse.location(table)) / name
        for table in FACT_TABLES
        for name in list_data_files(warehouse, table)
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_compaction_rewrites_merged_reports_only_in_partitions_with_multiple_loads(
    spark, warehouse, reopen
):
    unchanged_day = {"start_session": "2024-01-02 12:00:00"}
    ingest.load_reports(
        warehouse,
        staged(
            spark, [report(1), report(2, **unchanged_day), report(3, **unchanged_day)]
        ),
        "first",
    )
    ingest.load_reports(warehouse, staged(spark, [report(4, up_tx=7)]), "corrected")
    reopened = reopen()
    maintenance.compact_reports(reopened)
    partition_loads = sorted(
        (part.values["start_day"], part.load_name.partition("-")[0])
        for part in reopened.partitions(REPORTS_TABLE)
    )
    assert partition_loads == [("20240101", "compacted"), ("20240102", "first")]
    assert values(reopened.read(REPORTS_TABLE), "seq", "up_tx") == [(1, 7), (2, 10)]


def test_retention_avoids_shuffles_and_late_duplicate_count_shuffles_only_by_session(
    spark, warehouse
):
    recent = {
        "source_file": "recent",
        "created_at": parse_moscow_time("2024-01-01 14:00:00"),
    }
    ingest.load_history(warehouse, staged(spark, [report(1), report(2, **recent)]))
    with counting_shuffles() as counts:
        maintenance.apply_retention(warehouse, "2024-01-04 13:00:00")
    assert counts == {
        STAGING_TABLE.folder: 0,
        REPORTS_TABLE.folder: 0,
        EXPIRED_REPORTS_TABLE.folder: 0,
    }
    assert values(warehouse.read(EXPIRED_REPORTS_TABLE), "seq") == [(1,)] and values(
        warehouse.read(REPORTS_TABLE), "seq"
    ) == [(2,)]

    resent = [report(3), report(4), report(5, **recent), report(6, id_session=2)]
    ingest.upsert_messages(
        warehouse,
        make_dataframe(spark, "report_messages", [*map(message, resent)]),
        "resent",
    )
    duplicate_counts_df = late_copies(warehouse, "resent")
    assert values(
        duplicate_counts_df, "id_session", "up_tx", "expired_reports", "late_copies"
    ) == [(1, 20, 1, 2), (2, 10, 0, 0)]
    assert (
        count_shuffles(duplicate_counts_df)
        == count_shuffles(duplicate_counts_df, by=r"id_psx#\w+, id_session")
        == 2
    )


def test_large_merge_does_not_shuffle_reports_for_duplicate_lookup_or_write(
    spark, warehouse, setting
):
    ingest.load_reports(
        warehouse, staged(spark, [report(1), report(2, id_session=2)]), "history"
    )
    setting(BROADCAST_SETTING, 1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    batch_df = staged(spark, [report(3, up_tx=7), report(4, source_file="new")])
    candidates_df = find_duplicate_candidates(
        Load(warehouse, "trial"), REPORTS_TABLE, parse_reports(batch_df)
    )
    assert "SortMergeJoin" not in get_executed_plan(candidates_df) and values(
        candidates_df, "seq"
    ) == [(1,)]
    with counting_shuffles() as counts:
        ingest.load_reports(warehouse, batch_df, "batch")
    assert counts[REPORTS_TABLE.folder] == 0
    assert values(warehouse.read(REPORTS_TABLE), "seq", "up_tx") == [
        (1, 7),
        (1, 10),
        (2, 10),
        (4, 10),
    ]

    maintenance.apply_retention(warehouse, "2024-02-01")
    ingest.load_reports(warehouse, batch_df, "after-expiry")
    assert values(read_sessions(warehouse), "id_session", "up_tx") == [(1, 17), (2, 10)]
