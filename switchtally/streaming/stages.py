"""Individual stages downstream of staging, for running the layers as separate streams.

Together, ``normalize`` and ``count_deliveries`` are an alternative to ``topic_to_mart`` that never
reads historical data. This is cheaper, but a redelivered report is counted again in the session
totals. Use only one of the two approaches per warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from switchtally.operators.reports import (
    first_copies,
    get_rejected_reports,
    parse_reports,
)
from switchtally.operators.sessions import build_hourly_partials, merge_partials
from switchtally.runtime import cached
from switchtally.schemas import REPORT_KEY, SESSION_COLUMNS
from switchtally.streaming.followers import follow
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.lookups import has_reports, find_duplicate_candidates
from switchtally.warehouse.tables import (
    QUARANTINED_REPORTS_TABLE,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    Table,
    report_schema,
)


def first_deliveries_table(layer: str, name: str) -> Table:
    """Define a table for the first delivery of each report, which also serves as deduplication state."""
    columns = f"{report_schema('timestamp')}, start_day int"
    return Table(
        layer, name, columns, partition_by=("start_day", "id_psx"), sort_by=REPORT_KEY
    )


FIRST_DELIVERIES = first_deliveries_table("ods", "first_copies")


def append_first_deliveries(load: Load, table: Table, reports: DataFrame) -> None:
    """Append the first delivery of each report in a batch, skipping reports ever stored in ``table``.

    Spark's ``dropDuplicates`` would keep an arbitrary duplicate from the batch rather than the first.
    """
    if not has_reports(load, table):
        load.write({table: first_copies(reports)})
        return
    with cached(first_copies(reports)) as deduplicated:
        existing = find_duplicate_candidates(load, table, deduplicated)
        load.write({table: deduplicated.join(existing, list(REPORT_KEY), "left_anti")})


def normalize(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse staged rows into the reports table and quarantine invalid ones. Duplicates are kept."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        load.write(
            {
                REPORTS_TABLE: parse_reports(batch),
                QUARANTINED_REPORTS_TABLE: get_rejected_reports(batch),
            }
        )

    return follow(staged, warehouse, "normalize", process_batch, every)


def deduplicate(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first delivery of each report to ``FIRST_DELIVERIES`` and drop later duplicates."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        append_first_deliveries(load, FIRST_DELIVERIES, parse_reports(batch))

    return follow(staged, warehouse, "deduplicate", process_batch, every)


def count_deliveries(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add every parsable delivery to the stored session totals.

    Sessions never expire, so a streaming aggregation would have unbounded state. Appending
    each batch's partial aggregates is stateless.
    """

    def process_batch(load: Load, batch: DataFrame) -> None:
        load.write(
            {PARTIAL_AGGREGATES_TABLE: build_hourly_partials(parse_reports(batch))}
        )

    return follow(staged, warehouse, "totals", process_batch, every)


def read_delivery_totals(warehouse: Warehouse) -> DataFrame:
    """Return the session totals written by ``count_deliveries``, with each session's delivery count."""
    sessions = merge_partials(
        warehouse.read(PARTIAL_AGGREGATES_TABLE)
    ).withColumnRenamed("reports", "deliveries")
    return sessions.select(*SESSION_COLUMNS, "deliveries")
