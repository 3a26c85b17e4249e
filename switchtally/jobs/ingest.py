"""Batch ingestion of traffic from staged history, messages and log files.

Jobs that take a ``load_name`` are idempotent: they do nothing if that load has already completed.
Upserts are append-only, so their cost scales with the batch size. A new version of a report
supersedes older ones in ``read_current_reports``; compaction removes them later.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from switchtally.jobs import layers
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.jobs.log_intake import process_new_files
from switchtally.jobs.maintenance import MAINTENANCE
from switchtally.jobs.mart import ensure_view, read_session_view
from switchtally.jobs.session_bounds import record_partition_bounds
from switchtally.operators.sessions import build_hourly_partials
from switchtally.runtime import cached, run_concurrently
from switchtally.sources.switch_logs import LogFolder
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.lookups import find_matching_partitions, upsert
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE, STAGING_TABLE

_HOURLY_LOAD = "hours"


def load_staging(warehouse: Warehouse, staged: DataFrame, load_name: str) -> None:
    """Append externally staged rows to the staging table, preserving their ingestion timestamps."""
    Load.once(
        warehouse,
        load_name,
        lambda load: load.write(
            {STAGING_TABLE: layers.with_staging_partition_columns(staged)}
        ),
    )


def load_reports(
    warehouse: Warehouse,
    staged: DataFrame,
    load_name: str,
    with_totals: bool = True,
    as_latest: bool = True,
) -> dict:
    """Parse staged rows and merge them into the typed table and, optionally, the session totals.

    Set ``as_latest=False`` if the rows are numbered in the same sequence as the stored ones.
    """
    merge_batch = partial(
        layers.merge_reports,
        staged=staged,
        with_totals=with_totals,
        as_latest=as_latest,
    )
    with warehouse.turn(layers.MERGING):
        return Load.once(warehouse, load_name, merge_batch)


def load_history(
    warehouse: Warehouse,
    staged: DataFrame,
    load_name: str = "history",
    as_latest: bool = True,
) -> None:
    """Load externally staged rows into all three fact layers."""
    run_concurrently(
        warehouse.spark,
        lambda: load_reports(warehouse, staged, load_name, as_latest=as_latest),
        lambda: load_staging(warehouse, staged, f"staged-{load_name}"),
    )


def load_hourly_totals(warehouse: Warehouse, reports_df: DataFrame) -> None:
    """Write the session totals of clean reports by ingest hour, without storing the reports.

    Intended for history older than the report retention period. Reloading a switch and hour
    overwrites its totals. Raises ``ValueError`` if other loads or compaction have written to that
    day, since its totals can no longer be separated by hour.
    """
    partials_df = build_hourly_partials(reports_df)

    def upsert_totals(load: Load) -> None:
        if not warehouse.partitions(PARTIAL_AGGREGATES_TABLE):
            load.write({PARTIAL_AGGREGATES_TABLE: partials_df})
        else:
            with cached(partials_df):
                for partition in find_matching_partitions(
                    warehouse, PARTIAL_AGGREGATES_TABLE, partials_df
                ):
                    if not partition.load_id.startswith(f"{_HOURLY_LOAD}-"):
                        raise ValueError(
                            f"{partition.place} holds totals that were not loaded by hour"
                        )
                upsert(
                    load,
                    PARTIAL_AGGREGATES_TABLE,
                    partials_df,
                    ["batch_hour", "id_psx"],
                )
        record_partition_bounds(load)

    with warehouse.turn(layers.MERGING), warehouse.turn(MAINTENANCE):
        Load.anew(warehouse, _HOURLY_LOAD, upsert_totals)


def upsert_messages(
    warehouse: Warehouse, messages_df: DataFrame, load_name: str
) -> dict:
    """Upsert a batch of messages into all layers: new sessions, extensions, closes and corrections."""

    def stage_and_merge(load: Load) -> None:
        layers.stage_messages(load, messages_df)
        layers.merge_reports(load, load.written(STAGING_TABLE))

    with warehouse.turn(layers.MERGING):
        return Load.once(warehouse, load_name, stage_and_merge)


def load_logs(warehouse: Warehouse, log_folder: str, **read_options: Any) -> dict:
    """Ingest a folder of switch logs into all layers and return the load's ledger record.

    Previously loaded files are skipped. ``read_options`` are passed to ``LogFolder``.
    """
    logs = LogFolder(warehouse.spark, log_folder, **read_options)

    def stage_and_merge(load: Load, checked_df: DataFrame) -> None:
        layers.stage_log_lines(load, checked_df)
        layers.merge_reports(load, load.written(STAGING_TABLE))

    with warehouse.turn(layers.MERGING):
        return process_new_files(warehouse, logs, "load", stage_and_merge)


def load_logs_to_mart(
    warehouse: Warehouse, log_folder: str, exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the pipeline end to end: load log files and dimensions, and return the published view."""
    run_concurrently(
        warehouse.spark,
        lambda: load_logs(warehouse, log_folder),
        lambda: replace_dimensions(warehouse, exports),
        lambda: ensure_view(warehouse),
    )
    return read_session_view(warehouse)


def backfill_switch(warehouse: Warehouse, log_folder: str, code: str) -> dict:
    """Backfill one switch's log files. Days and switches with no incoming reports are left unchanged."""
    return load_logs(warehouse, log_folder, codes=[code])
