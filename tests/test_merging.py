"""Tests for merging incremental report loads into a populated warehouse."""

from unittest import mock

import pytest

from switchtally.jobs import ingest, layers, maintenance
from switchtally.jobs.layers import read_current_reports
from switchtally.jobs.mart import read_sessions
from switchtally.operators.reports import clean_reports, parse_reports
from switchtally.operators.sessions import roll_up
from switchtally.warehouse import Load, loads, lookups
from switchtally.warehouse.tables import (
    QUARANTINED_MESSAGES_TABLE,
    QUARANTINED_REPORTS_TABLE,
    REPORTS_TABLE,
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
from tests.stops import FAILURE_POINTS, list_data_files, stopped_at

ONE, TWO, THREE = (f"2024-01-01 {hour}:00:00" for hour in (13, 14, 15))


def part(session_id, source_file, end_time=None, **overrides):
    return {
        "id_session": session_id,
        "source_file": source_file,
        "end_session": end_time,
        **overrides,
    }


def make_sequenced_reports(records):
    return [report(seq, **fields) for seq, fields in enumerate(records)]


LOADS = [
    [
        part(1, "a", ONE),
        part(1, "b", TWO),
        part(2, "a", ONE),
        part(3, "a"),
        part(3, "b", TWO),
    ],
    [
        # Retracting an end time restores the previous one, or reopens the session if there is none.
        part(1, "b"),
        part(2, "a", up_tx=25),
        # An end time added to an earlier report does not override a later report's end time.
        part(3, "a", THREE, created_at=parse_moscow_time("2024-01-02 09:00:00")),
        part(4, "a", ONE),
    ],
    [part(2, "b", THREE), part(2, "a", up_tx=4), part(4, "a", TWO), part(1, "a", ONE)],
]


@pytest.mark.parametrize(
    "broadcast_limit", [0, 3, 100], ids=["no_keys", "known_files", "all_keys"]
)
def test_incremental_corrections_match_full_load(
    spark, warehouse, setting, broadcast_limit
):
    setting(lookups.BROADCAST_SETTING, broadcast_limit)
    for load_index, records in enumerate(LOADS):
        ingest.load_reports(
            warehouse,
            staged(spark, make_sequenced_reports(records)),
            f"load-{load_index}",
        )
        if load_index == 1:
            maintenance.compact_totals(warehouse)
    full_load_df = clean_reports(staged(spark, make_sequenced_reports(sum(LOADS, []))))
    assert values(read_current_reports(warehouse)) == values(full_load_df)
    assert values(read_sessions(warehouse)) == values(roll_up(full_load_df))
    assert values(read_sessions(warehouse), "id_session", "end_session", "up_tx") == [
        (1, parse_moscow_time(ONE), 20),
        (2, parse_moscow_time(THREE), 14),
        (3, parse_moscow_time(TWO), 20),
        (4, parse_moscow_time(TWO), 10),
    ]


@pytest.mark.parametrize(
    "files", [2, lookups.MAX_LISTED_FILES + 1], ids=["listed", "too_many_to_list"]
)
def test_duplicate_lookup_is_limited_to_batch_source_files(
    spark, warehouse, setting, files
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    ingest.load_reports(
        warehouse,
        staged(spark, make_sequenced_reports([part(1, "old"), part(1, "file-1")])),
        "history",
    )
    batch_df = parse_reports(
        staged(
            spark, make_sequenced_reports(part(1, f"file-{n}") for n in range(files))
        )
    )
    candidates_df = lookups.find_duplicate_candidates(
        Load(warehouse, "next"), REPORTS_TABLE, batch_df
    )
    assert values(candidates_df, "source_file") == [("file-1",)]
    assert ("PushedFilters: [In(source_file" in get_executed_plan(candidates_df)) == (
        files == 2
    )


def test_message_upsert_is_idempotent_after_failure_and_replay(
    spark, warehouse, reopen
):
    ingest.load_reports(warehouse, staged(spark, [report(1000)]), "history")
    rows = [
        report(1, up_tx=7),
        report(2, source_file="b"),
        report(3, end_session="junk"),
    ]
    messages_df = make_dataframe(
        spark, "report_messages", [*map(message, rows), {"msg_offset": 4}]
    )
    with stopped_at(*FAILURE_POINTS["before_record"]):
        ingest.upsert_messages(warehouse, messages_df, "messages")
    reopened = reopen()
    assert values(read_sessions(reopened), "up_tx") == [(10,)]

    ingest.upsert_messages(reopened, messages_df, "messages")
    assert values(
        reopened.read(QUARANTINED_MESSAGES_TABLE), "msg_offset", "reason"
    ) == [(4, "not_json_object")]
    assert values(reopened.read(QUARANTINED_REPORTS_TABLE), "seq", "reason") == [
        (3, "bad_end")
    ]
    ingest.upsert_messages(reopened, messages_df, "same-messages")
    assert values(read_sessions(reopened), "up_tx") == [(17,)]
    assert values(read_current_reports(reopened), "up_tx") == [(7,), (10,)]
    maintenance.compact_reports(reopened)
    assert values(reopened.read(REPORTS_TABLE), "up_tx") == [(7,), (10,)]


def test_last_loaded_end_time_takes_precedence_after_all_reports_expire(
    spark, warehouse
):
    ingest.load_reports(
        warehouse, staged(spark, [report(1000, end_session=TWO)]), "history"
    )
    maintenance.apply_retention(warehouse, "2024-02-01")
    ingest.load_reports(
        warehouse, staged(spark, make_sequenced_reports([part(1, "b", ONE)])), "late"
    )
    assert values(read_sessions(warehouse), "end_session", "up_tx") == [
        (parse_moscow_time(ONE), 20)
    ]


def test_duplicates_and_corrections_of_expired_reports_match_full_load(
    spark, warehouse, reopen
):
    def remap_source_files(records):
        file_names = {"a": "psx_62.0_2024-01-01 23:50:00.csv", "b": "no log name"}
        return [
            {**fields, "source_file": file_names[fields["source_file"]]}
            for fields in records
        ]

    batches = [remap_source_files(records) for records in (*LOADS, LOADS[2])]
    for load_index, records in enumerate(batches):
        reopened = reopen()
        maintenance.apply_retention(reopened, "2024-02-01")
        assert reopened.partitions(REPORTS_TABLE) == []
        ingest.load_reports(
            reopened,
            staged(spark, make_sequenced_reports(records)),
            f"load-{load_index}",
        )
        full_load_df = clean_reports(
            staged(spark, make_sequenced_reports(sum(batches[: load_index + 1], [])))
        )
        assert values(read_sessions(reopened)) == values(roll_up(full_load_df))


def test_merge_parses_timestamps_once_and_is_append_only(spark, warehouse):
    ingest.load_reports(
        warehouse,
        staged(spark, make_sequenced_reports(part(n, "a") for n in range(100))),
        "history",
    )
    files = list_data_files(warehouse, REPORTS_TABLE)
    with (
        mock.patch.object(
            layers, "materialized", wraps=layers.materialized
        ) as materialized_spy,
        mock.patch.object(loads, "_writer", wraps=loads._writer) as writer_spy,
        mock.patch.object(layers.Extent, "of", wraps=layers.Extent.of) as extent_spy,
    ):
        ingest.load_reports(
            warehouse,
            staged(spark, make_sequenced_reports([part(1, "a", ONE)])),
            "resent",
        )
    evaluated_dfs = [
        call.args[0] for call in materialized_spy.mock_calls + extent_spy.mock_calls
    ]
    evaluated_dfs += [call.args[1] for call in writer_spy.mock_calls]
    assert (
        sum(
            "RLIKE" in df._jdf.queryExecution().analyzed().toString()
            for df in evaluated_dfs
        )
        == 1
    )
    assert (
        files < list_data_files(warehouse, REPORTS_TABLE)
        and warehouse.read(REPORTS_TABLE).count() == 101
    )


def test_hourly_reload_overwrites_only_that_hour(spark, warehouse):
    def load(*rows):
        ingest.load_hourly_totals(warehouse, clean_reports(staged(spark, list(rows))))

    load(report(1), report(2, source_file="b", created_at=parse_moscow_time(TWO)))
    load(report(1, up_tx=5))
    assert values(read_sessions(warehouse), "up_tx") == [(15,)]
    maintenance.compact_totals(warehouse)
    with pytest.raises(ValueError, match="not loaded by hour"):
        load(report(1))
