"""Tests for publishing and loading folders of log files."""

import json
import os
import time
from pathlib import Path
from unittest import mock

import pytest

from switchtally.jobs import ingest, maintenance, publish
from switchtally.jobs.layers import read_current_reports
from switchtally.jobs.mart import read_sessions
from switchtally.sources.switch_logs import LogFolder
from switchtally.streaming import logs as watching
from switchtally.warehouse.tables import (
    QUARANTINED_LINES_TABLE,
    FACT_TABLES,
    REPORTS_TABLE,
    STAGING_TABLE,
)
from tests.rows import log_line, parse_moscow_time, report, staged, values, write_log
from tests.stops import FAILURE_POINTS, list_data_files, stopped_at


@pytest.fixture
def logs(tmp_path):
    folder = tmp_path / "logs"
    write_log(folder, "psx_66.1_2024-01-02 00:10:00.txt", log_line(1))
    write_log(
        folder, "psx_66.2_2024-01-02 00:20:00.txt", log_line(2), log_line(2), "cut|off"
    )
    write_log(folder, "psx_62.0_2024-01-02 00:25:00.csv", log_line(3))
    write_log(folder, "psx_62.0_2024-01-02 00:40:00.csv")
    return str(folder)


def test_strict_load_reports_invalid_line_and_writes_nothing(warehouse, logs):
    with pytest.raises(ValueError, match="00:20:00.txt, line 4: field_count"):
        ingest.load_logs(warehouse, logs, strict=True)
    assert not any(list_data_files(warehouse, table) for table in FACT_TABLES)


def test_loaded_files_are_not_double_counted_after_reports_expire(
    warehouse, reopen, logs
):
    ingest.load_logs(warehouse, logs)
    maintenance.apply_retention(warehouse, "2999-01-01")
    write_log(Path(logs), "psx_66.3_2024-01-02 00:10:00.txt", log_line(4))
    with stopped_at(*FAILURE_POINTS["before_record"]):
        ingest.load_logs(warehouse, logs)
    reopened = reopen()
    ingest.load_logs(reopened, logs)
    assert values(read_sessions(reopened), "id_session", "up_tx") == [
        (n, 10) for n in (1, 2, 3, 4)
    ]
    assert reopened.read(QUARANTINED_LINES_TABLE).count() == 1


def test_backfill_updates_only_target_switch_and_is_idempotent(spark, warehouse, logs):
    log_fields = {
        "start_session": "2024-01-02 00:00:05",
        "source_file": "psx_66.2_2024-01-02 00:20:00.txt",
    }
    history = [report(50), report(60, id_session=2, id_psx=0, up_tx=8, **log_fields)]
    ingest.load_reports(warehouse, staged(spark, history), "history")
    other_switch_files = {
        path for path in list_data_files(warehouse, REPORTS_TABLE) if "id_psx=3" in path
    }

    ingest.backfill_switch(warehouse, logs, "66.2")
    assert values(read_current_reports(warehouse), "seq", "id_session", "up_tx") == [
        (50, 1, 10),
        (60, 2, 10),
    ]
    assert values(read_sessions(warehouse), "id_session", "duration") == [
        (1, 60),
        (2, 595),
    ]
    files = [list_data_files(warehouse, table) for table in FACT_TABLES]
    assert other_switch_files < files[1]
    ingest.backfill_switch(warehouse, logs, "66.2")
    assert [list_data_files(warehouse, table) for table in FACT_TABLES] == files


NAME = "psx_66.1_2024-01-02 00:10:00.txt"


def write_log_version(folder, mtime, *lines):
    write_log(folder, NAME, *lines)
    os.utime(folder / NAME, (mtime, mtime))


def test_reloads_same_size_correction_but_skips_mtime_only_change(warehouse, tmp_path):
    for mtime, up_tx in enumerate((80, 96, 96), 1):
        write_log_version(
            tmp_path / "logs", mtime, log_line(1, up_tx=up_tx), log_line(2)
        )
        ingest.load_logs(warehouse, str(tmp_path / "logs"))
    assert values(read_sessions(warehouse), "id_session", "up_tx") == [(1, 12), (2, 10)]
    assert warehouse.read(STAGING_TABLE).count() == 4


def test_reads_folders_with_any_name_and_splits_lines_only_on_lf(spark, tmp_path):
    for session_id, folder in enumerate(
        ("plain", "_resend", "a/.old/b", "_x/_y", "_a=1", "_[1]")
    ):
        write_log(
            tmp_path,
            f"{folder}/{NAME}",
            log_line(session_id) + "\r",
            "junk\r" + log_line(9),
        )
    assert values(LogFolder(spark, tmp_path).reports(), "id_session") == [
        (n,) for n in range(6)
    ]


def test_running_stream_discovers_new_hidden_folder(spark, warehouse, tmp_path):
    (tmp_path / "logs").mkdir()
    with mock.patch.object(watching, "SWEEP_SECONDS", 0.5):
        query = watching.watch_logs(
            LogFolder(spark, tmp_path / "logs"), warehouse, every="1 second"
        )
        try:
            write_log(tmp_path / "arriving", NAME, log_line(1))
            (tmp_path / "arriving").rename(tmp_path / "logs" / "_resend")
            deadline = time.monotonic() + 120
            while (
                not warehouse.partitions(STAGING_TABLE) and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            query.stop()
    assert values(warehouse.read(STAGING_TABLE), "id_session") == [(1,)]
