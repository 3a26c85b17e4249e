"""Reassign reports with the wrong switch id to the switch that produced their log file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.numbers import counter_to_bytes
from switchtally.jobs.layers import MERGING, read_report_versions
from switchtally.jobs.maintenance import MAINTENANCE, rewrite_partitions
from switchtally.operators.audits import with_routing_check
from switchtally.operators.reports import validate_timestamps, latest_copies
from switchtally.operators.sessions import build_hourly_partials
from switchtally.runtime import broadcast_if_small, materialized
from switchtally.schemas import COUNTERS, REPORT_KEY, SESSION_KEY, STAGED_COLUMNS
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import (
    DIMENSIONS,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
    Partition,
    Table,
)


def _find_misrouted_reports(warehouse: Warehouse) -> DataFrame:
    """Return misrouted typed reports with the correct switch id (``right_psx``) and their raw staged counters."""
    switches = warehouse.read(DIMENSIONS["switch_attrs"])
    switch_lookup = switches.groupBy(F.col("psx").alias("file_code")).agg(
        F.min("id").alias("right_psx")
    )
    staged = with_routing_check(warehouse.read(STAGING_TABLE), switches).dropna(
        subset="reason"
    )
    staged = staged.join(
        broadcast_if_small(switch_lookup, switches.count()), "file_code"
    ).select(*STAGED_COLUMNS, "right_psx")
    # A typed report has the ingestion time of the staged row that supplied its values.
    join_keys = [*REPORT_KEY, "created_at"]
    staged_counters = (
        validate_timestamps(staged)
        .filter(F.col("reason").isNull())
        .withColumn("start_session", F.col("start_time"))
        .groupBy(*join_keys, "right_psx")
        .agg(*(F.max_by(name, "seq").alias(name) for name in COUNTERS))
    )
    typed_reports = latest_copies(
        with_routing_check(warehouse.read(REPORTS_TABLE), switches).dropna(
            subset="reason"
        )
    )
    return typed_reports.drop(*COUNTERS).join(staged_counters, join_keys)


def _read_partitions_excluding_keys(
    warehouse: Warehouse, table: Table, keys: DataFrame
) -> tuple[list[Partition], DataFrame]:
    """Return the partitions containing any of ``keys``, and the rows in them that do not match ``keys``."""
    matched_rows = warehouse.read(table).join(keys, keys.columns, "left_semi")
    paths = (
        matched_rows.select(warehouse.layout(table).partition_of_row())
        .distinct()
        .collect()
    )
    partitions = [Partition(path) for (path,) in paths]
    return partitions, table.conform(
        warehouse.read(table, partitions).join(keys, keys.columns, "left_anti")
    )


def _restate(warehouse: Warehouse, misrouted: DataFrame) -> None:
    rerouted = misrouted.withColumn("id_psx", F.col("right_psx"))
    rerouted = REPORTS_TABLE.conform(
        rerouted.withColumns({name: counter_to_bytes(name) for name in COUNTERS})
    )
    session_keys = (
        misrouted.select(*SESSION_KEY).union(rerouted.select(*SESSION_KEY)).distinct()
    )
    expected_count = (
        warehouse.read(PARTIAL_AGGREGATES_TABLE)
        .join(session_keys, list(SESSION_KEY), "left_semi")
        .agg(F.sum("reports"))
    )
    with materialized(
        read_report_versions(warehouse).join(
            session_keys, list(SESSION_KEY), "left_semi"
        )
    ) as versions:
        if expected_count.first()[0] != latest_copies(versions).count():
            raise ValueError(
                "the totals of the sessions to repair were not made from the typed reports alone"
            )
        unchanged = versions.join(
            misrouted.select(*REPORT_KEY), list(REPORT_KEY), "left_anti"
        )
        new_partials = build_hourly_partials(
            latest_copies(unchanged.unionByName(rerouted.select(*versions.columns)))
        )
        report_partitions, other_reports = _read_partitions_excluding_keys(
            warehouse, REPORTS_TABLE, misrouted.select(*REPORT_KEY)
        )
        aggregate_partitions, other_partials = _read_partitions_excluding_keys(
            warehouse, PARTIAL_AGGREGATES_TABLE, session_keys
        )
        rewrite_partitions(
            warehouse,
            "repaired",
            {
                REPORTS_TABLE: report_partitions,
                PARTIAL_AGGREGATES_TABLE: aggregate_partitions,
            },
            {
                REPORTS_TABLE: other_reports.union(rerouted),
                PARTIAL_AGGREGATES_TABLE: other_partials.union(
                    PARTIAL_AGGREGATES_TABLE.conform(new_partials)
                ),
            },
        )


def restate_misrouted(warehouse: Warehouse) -> None:
    """Repair retained reports whose switch id does not match their source file.

    Each report is assigned the id of the file's switch (the lowest if several share the code), and its
    staged counters are converted again. It keeps its sequence position and may duplicate an existing
    report on that switch. Affected sessions are re-aggregated, or removed if they have no reports left.
    Both tables are updated in one load, staging is not modified, and the job is idempotent.
    """
    with warehouse.turn(MERGING), warehouse.turn(MAINTENANCE), materialized(
        _find_misrouted_reports(warehouse)
    ) as misrouted:
        if not misrouted.isEmpty():
            _restate(warehouse, misrouted)
