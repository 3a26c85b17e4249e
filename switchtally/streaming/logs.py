"""Streams that watch the log folder and process each file once on arrival, however late it is.

Spark's file source ignores hidden folders such as ``_resend``. Batch ingestion scans those
instead: once when the stream starts, then periodically while it runs.
"""

import logging
import threading
from functools import partial
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from switchtally.jobs import layers
from switchtally.jobs.log_intake import process_new_files
from switchtally.jobs.publish import send_lines
from switchtally.sources.switch_logs import LogFolder
from switchtally.sources.topics import Topic
from switchtally.streaming.runner import BatchHandler, start_streaming_load
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import STAGING_TABLE

_log = logging.getLogger(__name__)

SWEEP_SECONDS = 60

# Size of the seq range reserved for the lines in each batch of log files.
_LINES_PER_BATCH = 1 << 40


def _start_file_watcher(
    logs: LogFolder,
    warehouse: Warehouse,
    job: str,
    handler: BatchHandler,
    every: str | None,
    max_files: int | None,
    turn: str,
) -> StreamingQuery:
    def process_batch(load: Load, lines: DataFrame) -> None:
        with logs.checked(lines) as checked_lines:
            handler(load, checked_lines)

    def scan_hidden_folders() -> None:
        if hidden_logs := logs.hidden_part():
            with warehouse.turn(turn):
                process_new_files(warehouse, hidden_logs, f"stream {job}", handler)

    def poll_hidden_folders() -> None:
        while not query.awaitTermination(SWEEP_SECONDS):
            try:
                scan_hidden_folders()
            except Exception:
                _log.exception(
                    "a sweep of the hidden log folders failed, and will be made again"
                )

    scan_hidden_folders()
    query = start_streaming_load(
        logs.stream_lines(max_files), warehouse, job, process_batch, every, turn
    )
    if every:
        threading.Thread(
            target=inheritable_thread_target(warehouse.spark)(poll_hidden_folders),
            daemon=True,
        ).start()
    return query


def watch_logs(
    logs: LogFolder,
    warehouse: Warehouse,
    every: str | None = None,
    to_mart: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stage each log file; with ``to_mart``, also load it into all downstream layers."""

    def ingest_lines(load: Load, checked_lines: DataFrame) -> None:
        layers.stage_log_lines(
            load, checked_lines, first_seq=load.notes.get("batch", 0) * _LINES_PER_BATCH
        )
        if to_mart:
            layers.merge_reports(load, load.written(STAGING_TABLE))

    return _start_file_watcher(
        logs, warehouse, "files", ingest_lines, every, max_files, layers.MERGING
    )


def publish_watched_logs(
    logs: LogFolder,
    warehouse: Warehouse,
    topic: Topic,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Publish valid lines to the topic, preserving order within each file, and quarantine the rest.

    Files are published independently, so an idle switch does not block the others.
    """
    job = f"publish_{sha256(topic.address.encode()).hexdigest()[:8]}"
    return _start_file_watcher(
        logs, warehouse, job, partial(send_lines, topic=topic), every, max_files, job
    )
