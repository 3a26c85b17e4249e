"""Background compaction and retention for an application that also ingests and queries data."""

import logging
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from switchtally.functions.times import DatetimeLike
from switchtally.jobs import log_intake, maintenance
from switchtally.streaming import alerts, followers, monitors, stages
from switchtally.warehouse import Warehouse, tables

_log = logging.getLogger(__name__)

# Retention also applies to the streams' deduplication state; only the keys needed to detect duplicates remain.
_EXPIRING = (
    tables.STAGING_TABLE,
    tables.REPORTS_TABLE,
    stages.FIRST_DELIVERIES,
    alerts.CLOSE_DEDUP_STATE,
    alerts.ALERT_DEDUP_STATE,
)
_APPEND_ONLY = (
    tables.QUARANTINED_LINES_TABLE,
    tables.QUARANTINED_MESSAGES_TABLE,
    tables.QUARANTINED_REPORTS_TABLE,
    log_intake.PROCESSED_FILES,
    alerts.SESSION_CLOSES,
    alerts.USAGE_ALERTS,
    monitors.LATE_REPORTS,
    *map(tables.remains_of, _EXPIRING),
)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def get_latest_ingest_time(warehouse: Warehouse) -> datetime:
    """Return the ingest time of the latest staged row, for use as the clock during a backfill."""
    with warehouse.reading():
        days = [
            int(partition.values["ingest_day"])
            for partition in warehouse.partitions(tables.STAGING_TABLE)
        ]
        latest_rows = warehouse.read(tables.STAGING_TABLE).filter(
            F.col("ingest_day") == max(days, default=0)
        )
        return datetime.fromtimestamp(
            latest_rows.agg(F.max(F.unix_seconds("created_at"))).first()[0] or 0,
            timezone.utc,
        )


def maintain(
    warehouse: Warehouse,
    as_of: DatetimeLike | None = None,
    keep: timedelta = maintenance.RETENTION,
) -> dict[str, int]:
    """Run maintenance once. Warn about orphaned folders that need manual cleanup and return their sizes in bytes."""
    maintenance.apply_retention(
        warehouse, as_of or _now(), keep, filter(warehouse.has, _EXPIRING)
    )
    maintenance.compact_reports(warehouse)
    maintenance.compact_totals(warehouse)
    compactors = {
        alerts.OPEN_SESSIONS: partial(alerts.fold_open_sessions, warehouse),
        alerts.CUMULATIVE_USAGE: alerts.fold_usage,
    }
    for table in warehouse.tables():
        if table in compactors:
            maintenance.compact_table(warehouse, table, compactors[table])
        elif table in _APPEND_ONLY or table.name.startswith(followers.PORTIONS_PREFIX):
            maintenance.compact_files(warehouse, table)
    orphan_sizes = warehouse.leftovers()
    if orphan_sizes:
        _log.warning(
            "%d unused folders of earlier runs hold %d bytes",
            len(orphan_sizes),
            sum(orphan_sizes.values()),
        )
    return orphan_sizes


@contextmanager
def background_upkeep(
    warehouse: Warehouse,
    pause_seconds: float = 3600,
    clock: Callable[[], DatetimeLike] = _now,
    keep: timedelta = maintenance.RETENTION,
) -> Iterator[None]:
    """Run ``maintain`` in the background, immediately and after each pause, until the context exits.

    Loads can run concurrently. So can queries inside ``warehouse.reading()``: they see each table
    either entirely before or entirely after a partition swap, and no file is deleted mid-read. A
    failed run is logged and retried after the pause; if the last run failed, its exception is
    raised on exit.
    """
    stop_event = threading.Event()

    def run_maintenance_loop() -> None:
        warehouse.spark.sparkContext.setLocalProperty("spark.scheduler.pool", "upkeep")
        while True:
            try:
                maintain(warehouse, clock(), keep)
            except Exception:
                _log.exception("a pass of warehouse upkeep failed")
                if stop_event.wait(pause_seconds):
                    raise
            else:
                if stop_event.wait(pause_seconds):
                    return

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(warehouse.spark)(run_maintenance_loop)
        )
        try:
            yield
        finally:
            stop_event.set()
        future.result()
