"""Staging and merge steps for a load of reports, shared by batch and streaming jobs.

Loads are append-only, so the typed table may hold several versions of a report until it is
compacted; ``read_current_reports`` deduplicates them on read.
"""

from contextlib import nullcontext
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.functions.time_parsing import format_report_time
from switchtally.functions.times import day_key, instant
from switchtally.jobs.arrivals import assign_arrival_seq
from switchtally.operators import log_lines, messages
from switchtally.operators.changes import (
    corrects_end,
    report_changes,
    restated_ends,
    total_adjustments,
)
from switchtally.operators.reports import (
    validate_timestamps,
    latest_copies,
    select_valid_rows,
    rejected_rows,
)
from switchtally.operators.sessions import build_hourly_partials, merge_by_hour
from switchtally.runtime import (
    COMPRESSED_PARQUET_OPTIONS,
    materialized,
    run_concurrently,
    spread,
)
from switchtally.schemas import SESSION_KEY, STAGED_COLUMNS
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.lookups import (
    Extent,
    SessionRanges,
    has_reports,
    find_duplicate_candidates,
)
from switchtally.warehouse.tables import (
    QUARANTINED_LINES_TABLE,
    QUARANTINED_MESSAGES_TABLE,
    QUARANTINED_REPORTS_TABLE,
    EXPIRED_REPORTS_TABLE,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
)

# Lock that serializes report merges, since each merge depends on all previously completed ones.
MERGING = "merging"

# Load metadata key indicating that the load wrote no duplicate typed reports.
DISTINCT_REPORTS = "distinct_reports"


def read_current_reports(warehouse: Warehouse) -> DataFrame:
    """Read the typed reports within the retention period, deduplicated to one row per report."""
    return latest_copies(warehouse.read(REPORTS_TABLE))


def read_report_versions(warehouse: Warehouse) -> DataFrame:
    """Read all stored report versions, including the archived records of expired reports."""
    columns = (*STAGED_COLUMNS, "last_seq")
    versions_df = warehouse.read(REPORTS_TABLE).select(*columns)
    if warehouse.has(EXPIRED_REPORTS_TABLE):
        versions_df = versions_df.union(
            warehouse.read(EXPIRED_REPORTS_TABLE).select(*columns)
        )
    return versions_df


def with_staging_partition_columns(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {"origin": F.lit(None), "ingest_day": day_key("created_at")}
    )


def _now() -> Column:
    return instant(datetime.now(timezone.utc))


def stage_messages(load: Load, batch_df: DataFrame, use_sent_at: bool = False) -> None:
    """Stage valid messages with the current time (``sent_at`` if ``use_sent_at``) and quarantine invalid ones."""
    parsed_df = messages.decode_messages(spread(batch_df, "msg_offset"))
    with materialized(
        messages.without_valid_payloads(parsed_df), **COMPRESSED_PARQUET_OPTIONS
    ) as decoded_df:
        staged_df = with_staging_partition_columns(
            messages.landed_reports(
                decoded_df, F.col("sent_at") if use_sent_at else _now()
            )
        )
        load.write(
            {
                STAGING_TABLE: staged_df,
                QUARANTINED_MESSAGES_TABLE: messages.invalid_messages(decoded_df),
            }
        )


def stage_log_lines(load: Load, checked_df: DataFrame, first_seq: int = 0) -> None:
    """Stage valid log lines with an ingestion timestamp and quarantine invalid ones."""
    staging_columns = {
        "seq": F.col("seq") + first_seq,
        "start_session": format_report_time("start_session"),
        "end_session": format_report_time("end_session"),
        "created_at": _now(),
    }
    staged_df = with_staging_partition_columns(
        log_lines.select_valid_reports(checked_df, "seq").withColumns(staging_columns)
    )
    load.write(
        {
            STAGING_TABLE: staged_df,
            QUARANTINED_LINES_TABLE: log_lines.select_invalid_lines(checked_df),
        }
    )


def merge_reports(
    load: Load, staged: DataFrame, with_totals: bool = True, as_latest: bool = True
) -> None:
    """Merge staged rows into the typed table and the session totals.

    With ``as_latest``, the rows are treated as newer than all stored rows; otherwise their own ``seq``
    orders them. A stored or expired report takes the values of a newer version but keeps its position.
    """
    warehouse, checked_df = load.warehouse, validate_timestamps(staged)
    layout = warehouse.layout(REPORTS_TABLE)
    load.notes[DISTINCT_REPORTS] = True

    def run_initial_load() -> None:
        min_seq, max_seq = staged.agg(F.min("seq"), F.max("seq")).first()
        incoming_df = layout.arrange(
            assign_arrival_seq(
                load, select_valid_rows(checked_df), min_seq, max_seq, as_latest
            )
        )
        load.write(
            {REPORTS_TABLE: latest_copies(incoming_df, *layout.partition_by)},
            arranged=True,
        )
        if with_totals:
            load.write(
                {
                    PARTIAL_AGGREGATES_TABLE: build_hourly_partials(
                        load.written(REPORTS_TABLE)
                    )
                }
            )

    def run_merge() -> None:
        valid_df = select_valid_rows(checked_df)
        extent = Extent.of(valid_df, layout)
        existing_df = find_duplicate_candidates(load, REPORTS_TABLE, valid_df, extent)
        incoming_df = assign_arrival_seq(
            load, valid_df, extent.first_seq, extent.last_seq, as_latest
        )
        merged_df = report_changes(
            existing_df, incoming_df, *layout.partition_by, arrange=layout.arrange
        )
        with materialized(
            merged_df.sortWithinPartitions(layout.order), **COMPRESSED_PARQUET_OPTIONS
        ) as changes_df:
            writes = [lambda: load.write({REPORTS_TABLE: changes_df}, arranged=True)]
            if with_totals:
                writes.append(
                    lambda: load.write(
                        {
                            PARTIAL_AGGREGATES_TABLE: _compute_total_deltas(
                                warehouse, changes_df
                            )
                        }
                    )
                )
            run_concurrently(warehouse.spark, *writes)

    # A merge scans its input several times, so materialize it to parse the timestamps only once.
    is_merge = has_reports(load, REPORTS_TABLE)
    with (
        materialized(checked_df, **COMPRESSED_PARQUET_OPTIONS)
        if is_merge
        else nullcontext(checked_df)
    ) as checked_df:
        quarantine_outputs = {QUARANTINED_REPORTS_TABLE: rejected_rows(checked_df)}
        run_concurrently(
            warehouse.spark,
            run_merge if is_merge else run_initial_load,
            lambda: load.write(quarantine_outputs),
        )


def _compute_total_deltas(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Compute the partial aggregates that apply ``changes_df`` to the session totals."""
    partials_df = total_adjustments(changes_df)
    corrections_df = changes_df.filter(corrects_end())
    affected_ranges = SessionRanges(corrections_df)
    if affected_ranges.by_switch:
        existing_df = affected_ranges.narrow(read_report_versions(warehouse))
        versions_df = existing_df.unionByName(
            affected_ranges.narrow(changes_df.select(*existing_df.columns))
        )
        reports_df = latest_copies(
            versions_df.join(
                corrections_df.select(*SESSION_KEY), list(SESSION_KEY), "left_semi"
            )
        )
        partials_df = partials_df.unionByName(restated_ends(reports_df))
    return merge_by_hour(partials_df)
