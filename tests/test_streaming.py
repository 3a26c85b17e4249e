"""Test each streaming job on small batches, restarting after each batch and replaying the last one."""

import threading
from unittest import mock

import pytest
from pyspark.sql import functions as F

from switchtally.jobs import maintenance
from switchtally.jobs.ingest import load_staging
from switchtally.jobs.mart import read_session_view, read_sessions
from switchtally.operators.heavy_hitters import find_heavy_hitters
from switchtally.sources.switch_logs import LogFolder
from switchtally.streaming import alerts, monitors, stages, upkeep
from switchtally.streaming.followers import read_staging_stream
from switchtally.streaming.logs import watch_logs
from switchtally.warehouse.tables import (
    QUARANTINED_LINES_TABLE,
    QUARANTINED_MESSAGES_TABLE,
    QUARANTINED_REPORTS_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
)
from tests.rows import log_line, parse_moscow_time, report, staged, values, write_log
from tests.stops import list_data_files, force_last_batch_replay

END = "2024-01-01 13:00:00"


def finish(query, warehouse, repeat=False):
    query.awaitTermination()
    if repeat:
        force_last_batch_replay(warehouse, query.name.removeprefix(warehouse.prefix))


def follow(warehouse, job, *batches):
    for batch_number, rows in enumerate(batches, 1):
        load_staging(warehouse, staged(warehouse.spark, rows), f"batch-{batch_number}")
        finish(
            job(read_staging_stream(warehouse), warehouse),
            warehouse,
            repeat=batch_number == len(batches),
        )
    finish(job(read_staging_stream(warehouse), warehouse), warehouse)


def make_distinct_report(seq, **overrides):
    return report(seq, source_file=f"file-{seq}", **overrides)


def test_late_arriving_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    write_log(
        tmp_path / "logs", "psx_66.1_2024-01-02 00:20:00.txt", log_line(1), "cut|off"
    )
    logs = LogFolder(spark, tmp_path / "logs")
    finish(watch_logs(logs, warehouse, to_mart=True), warehouse, repeat=True)
    write_log(tmp_path / "logs", "late/psx_62.0_2024-01-02 00:10:00.csv", log_line(1))
    finish(watch_logs(logs, warehouse, to_mart=True), warehouse)
    assert values(read_sessions(warehouse), "up_tx") == [(20,)]
    assert len(set(values(warehouse.read(STAGING_TABLE), "seq"))) == 2
    assert values(warehouse.read(QUARANTINED_LINES_TABLE), "line_no") == [(3,)]


def test_counts_all_deliveries_without_recounting_retention_rewrites(warehouse):
    redelivery = report(2, created_at=parse_moscow_time("2024-01-01 20:00"))
    follow(warehouse, stages.count_deliveries, [report(1), redelivery])
    maintenance.apply_retention(warehouse, "2024-01-04 18:00")
    finish(
        stages.count_deliveries(read_staging_stream(warehouse), warehouse), warehouse
    )
    assert values(read_sessions(warehouse), "up_tx") == [(20,)]


@pytest.mark.parametrize("files", ["deleted", "left_behind"])
def test_consumer_started_after_retention_reads_each_remaining_row_once(
    spark, warehouse, reopen, files
):
    rows = [
        make_distinct_report(
            hour, created_at=parse_moscow_time(f"2024-01-01 {hour}:00")
        )
        for hour in (10, 15, 20)
    ]
    load_staging(warehouse, staged(spark, rows), "early")
    for hour in (12, 18):
        maintenance.apply_retention(
            warehouse if files == "deleted" else reopen(), f"2024-01-04 {hour}:00"
        )
    finish(stages.normalize(read_staging_stream(warehouse), warehouse), warehouse)
    delivered_seqs = [seq for (seq,) in values(warehouse.read(REPORTS_TABLE), "seq")]
    assert delivered_seqs == ([20] if files == "deleted" else [10, 15, 20])


def test_detects_duplicate_after_original_expires(warehouse):
    follow(warehouse, stages.deduplicate, [report(1)])
    upkeep.maintain(warehouse, "2024-02-01")
    load_staging(
        warehouse, staged(warehouse.spark, [report(2), make_distinct_report(3)]), "late"
    )
    finish(stages.deduplicate(read_staging_stream(warehouse), warehouse), warehouse)
    assert values(warehouse.read(stages.FIRST_DELIVERIES), "seq") == [(3,)]


@pytest.mark.parametrize(
    "job, state",
    [
        (alerts.emit_session_closes, alerts.OPEN_SESSIONS),
        (alerts.raise_usage_alerts, alerts.CUMULATIVE_USAGE),
    ],
    ids=["closes", "alerts"],
)
def test_small_batch_updates_large_state_incrementally(spark, warehouse, job, state):
    def process_batch(row_count, source_file):
        fields = {
            name: F.lit(value)
            for name, value in report(0, source_file=source_file).items()
        }
        id_columns = {
            "id_session": F.col("id"),
            "id_subscriber": F.col("id"),
            "seq": F.col("id") + len(source_file) * 10**6,
        }
        load_staging(
            warehouse,
            spark.range(row_count).withColumns({**fields, **id_columns}),
            source_file,
        )
        finish(job(read_staging_stream(warehouse), warehouse), warehouse)
        return list_data_files(warehouse, state)

    assert process_batch(100_000, "many") < process_batch(10, "a-few")
    assert warehouse.read(state).count() == 100_010
    upkeep.maintain(warehouse, END)
    assert values(warehouse.read(state).groupBy("reports").count()) == [
        (1, 99_990),
        (2, 10),
    ]


def test_deduplication_keeps_first_delivery(warehouse):
    reformatted_duplicate = report(4, start_session="1.1.2024 12:00:00", up_tx=4)
    follow(
        warehouse,
        stages.deduplicate,
        [report(2, up_tx=2), report(1)],
        [make_distinct_report(3), reformatted_duplicate],
    )
    assert values(warehouse.read(stages.FIRST_DELIVERIES), "seq", "up_tx") == [
        (1, 10),
        (3, 10),
    ]


def test_emits_only_first_close_event_per_session(warehouse):
    other_session = {"id_session": 2, "end_session": END}
    first_batch = [make_distinct_report(1), make_distinct_report(2, **other_session)]
    corrected_duplicate = report(3, source_file="file-1", end_session=END)
    second_batch = [
        corrected_duplicate,
        *(make_distinct_report(n, end_session=END) for n in (4, 5)),
        report(6, **other_session),
    ]
    follow(warehouse, alerts.emit_session_closes, first_batch, second_batch)
    closes_df = warehouse.read(alerts.SESSION_CLOSES)
    assert values(closes_df, "id_session", "close_seq", "reports", "up_tx") == [
        (1, 4, 2, 20),
        (2, 2, 1, 10),
    ]
    upkeep.maintain(warehouse, END)
    assert warehouse.read(alerts.OPEN_SESSIONS).isEmpty()


def test_alerts_once_when_usage_recrosses_threshold(warehouse):
    def make_usage_report(seq, subscriber_id, megabytes):
        return make_distinct_report(
            seq, id_subscriber=subscriber_id, up_tx=0, down_tx=megabytes * 10**6
        )

    first_batch = [
        make_usage_report(1, 1, 1000),
        make_usage_report(2, 1, -500),
        make_usage_report(3, 2, 999),
    ]
    follow(
        warehouse,
        alerts.raise_usage_alerts,
        first_batch,
        [
            make_usage_report(4, 1, 900),
            make_usage_report(5, 2, 1),
            make_usage_report(6, 2, 1),
        ],
    )
    alert_rows = values(
        warehouse.read(alerts.USAGE_ALERTS), "id_subscriber", "alert_seq", "reports"
    )
    assert alert_rows == [(1, 1, 1), (2, 5, 2)]


def test_detects_late_reports_across_batches(warehouse):
    def make_slot_report(seq, slot_time, **overrides):
        return report(
            seq, source_file=f"psx_62.0_2024-01-01 {slot_time}:00.csv", **overrides
        )

    second_batch = [
        make_slot_report(2, "11:30"),
        make_slot_report(3, "11:20"),
        make_slot_report(4, "08:00", id_psx=4),
    ]
    follow(
        warehouse,
        monitors.flag_late_reports,
        [make_slot_report(1, "12:00")],
        second_batch,
    )
    assert values(warehouse.read(monitors.LATE_REPORTS), "seq", "minutes_behind") == [
        (3, 40)
    ]


def test_late_row_updates_all_six_sliding_windows(warehouse):
    late_report = report(2, created_at=parse_moscow_time("2024-01-01 11:20:00"))
    follow(warehouse, monitors.track_switch_load, [report(1)], [late_report])
    windows = values(warehouse.read(monitors.SWITCH_LOAD), "window_start", "deliveries")
    assert [deliveries for _, deliveries in windows] == [1] * 5 + [2] + [1] * 5
    assert windows[5][0] == parse_moscow_time("2024-01-01 11:20:00")


def test_flood_counters_persist_across_restarts(warehouse):
    follow(
        warehouse,
        monitors.track_floods,
        [report(1), report(2, id_subscriber=2)],
        [report(3)],
    )
    assert values(find_heavy_hitters(warehouse.read(monitors.FLOOD_SUMMARY), 0.5)) == [
        (1, 2, 3)
    ]


def test_failed_maintenance_retries_and_propagates_error(warehouse):
    attempts = threading.Semaphore(0)

    def fail(*_):
        attempts.release()
        raise OSError("storage is away")

    with mock.patch.object(upkeep, "maintain", fail), pytest.raises(
        OSError, match="away"
    ):
        with upkeep.background_upkeep(warehouse, pause_seconds=0.05):
            assert attempts.acquire(timeout=30) and attempts.acquire(timeout=30)
