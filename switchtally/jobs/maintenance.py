"""Compaction and retention.

Each job writes the retained rows as a new load that replaces the partitions it read. Concurrent
loads are unaffected, so ingestion can continue, and an interrupted job loses no data.
Replaced files written by an earlier run are not deleted; ``Warehouse.leftovers`` lists them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.file_names import file_day
from switchtally.functions.times import DatetimeLike, day_key, instant, add_seconds
from switchtally.jobs.arrivals import LAST_SEQ
from switchtally.jobs.layers import DISTINCT_REPORTS
from switchtally.jobs.session_bounds import record_partition_bounds
from switchtally.operators.reports import latest_copies
from switchtally.operators.sessions import merge_partials
from switchtally.runtime import run_concurrently
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import (
    LOAD_ID,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
    Partition,
    Table,
    remains_of,
)

RETENTION = timedelta(days=3)

# Lock held while replacing fact partitions, so that no two jobs replace the same ones.
MAINTENANCE = "upkeep"

# Labels for retention and compaction loads.
_RETAINED = "retained"
_COMPACTED = "compacted"

Reducer = Callable[[DataFrame], DataFrame]


def _group_by_day_and_switch(partitions: Iterable[Partition]) -> list[list[Partition]]:
    groups = defaultdict(list)
    for partition in partitions:
        groups[partition.place].append(partition)
    return list(groups.values())


def _is_compacted(partition: Partition) -> bool:
    return partition.load_id.startswith(f"{_COMPACTED}-")


def _is_fully_merged(warehouse: Warehouse, table: Table, partition: Partition) -> bool:
    """Return whether compacting this partition alone would leave its rows unchanged."""
    return _is_compacted(partition) or (
        table == REPORTS_TABLE
        and warehouse.ledger.record(partition.load_name).get(DISTINCT_REPORTS, False)
    )


def _find_uncompacted_partitions(
    warehouse: Warehouse,
    table: Table,
    since: int | None = None,
    before: int | None = None,
) -> list[Partition]:
    """Return the partitions in a day range, skipping fully merged ones with no later appends."""

    def get_day(partition: Partition) -> int:
        return int(partition.values[table.partition_by[0]])

    return [
        partition
        for group in _group_by_day_and_switch(warehouse.partitions(table))
        if len(group) > 1 or not _is_fully_merged(warehouse, table, group[0])
        for partition in group
        if (since is None or get_day(partition) >= since)
        and (before is None or get_day(partition) < before)
    ]


def rewrite_partitions(
    warehouse: Warehouse,
    label: str,
    old_partitions: Mapping[Table, list[Partition]],
    outputs: Mapping[Table, DataFrame],
    arranged: bool = False,
) -> None:
    """Replace ``old_partitions`` with ``outputs``, preserving their arrival sequence high-water mark."""

    def write_and_replace(load: Load) -> None:
        load_names = {
            partition.load_name
            for partitions in old_partitions.values()
            for partition in partitions
        }
        last_seqs = [warehouse.ledger.record(name).get(LAST_SEQ) for name in load_names]
        load.notes[LAST_SEQ] = None if None in last_seqs else max(last_seqs)
        load.write(outputs, arranged)
        if PARTIAL_AGGREGATES_TABLE in outputs:
            record_partition_bounds(load)
        for table, partitions in old_partitions.items():
            load.replace(table, partitions)

    if any(old_partitions.values()):
        Load.anew(warehouse, label, write_and_replace, guard=False)


def _compact_partitions(
    warehouse: Warehouse,
    table: Table,
    partitions: list[Partition],
    reducer: Reducer,
    arranged: bool = False,
) -> None:
    if partitions:
        compacted_df = reducer(warehouse.read(table, partitions))
        rewrite_partitions(
            warehouse, _COMPACTED, {table: partitions}, {table: compacted_df}, arranged
        )


def compact_table(
    warehouse: Warehouse,
    table: Table,
    reducer: Reducer,
    since: int | None = None,
    before: int | None = None,
) -> None:
    """Compact a table's appended data with ``reducer``, optionally within a range of days (yyyyMMdd)."""
    with warehouse.turn(MAINTENANCE):
        _compact_partitions(
            warehouse,
            table,
            _find_uncompacted_partitions(warehouse, table, since, before),
            reducer,
        )


def _merge_by_key(
    warehouse: Warehouse,
    table: Table,
    merge_fn: Callable[..., DataFrame],
    since: int | None,
    before: int | None,
) -> None:
    """Compact like ``compact_table`` in one shuffle; ``merge_fn`` must merge by sort key within the given columns."""
    layout = warehouse.layout(table)

    def merge_rows(df: DataFrame) -> DataFrame:
        return merge_fn(layout.arrange(df), *layout.partition_by)

    with warehouse.turn(MAINTENANCE):
        _compact_partitions(
            warehouse,
            table,
            _find_uncompacted_partitions(warehouse, table, since, before),
            merge_rows,
            arranged=True,
        )


def compact_reports(
    warehouse: Warehouse, since: int | None = None, before: int | None = None
) -> None:
    """Deduplicate the stored typed reports, optionally within a range of start days (yyyyMMdd)."""
    _merge_by_key(warehouse, REPORTS_TABLE, latest_copies, since, before)


def compact_totals(
    warehouse: Warehouse, since: int | None = None, before: int | None = None
) -> None:
    """Merge each session's partial aggregates per ingest day, leaving the session view unchanged."""
    merge_fn = partial(
        merge_partials, batch_hour="max(batch_hour)", last_heard="max(last_heard)"
    )
    _merge_by_key(warehouse, PARTIAL_AGGREGATES_TABLE, merge_fn, since, before)


def compact_files(warehouse: Warehouse, table: Table, min_loads: int = 100) -> None:
    """Compact an append-only table's small files once ``min_loads`` loads accumulate in a partition.

    Row contents are unchanged, and previously compacted data is not rewritten.
    """
    with warehouse.turn(MAINTENANCE):
        uncompacted = (
            part for part in warehouse.partitions(table) if not _is_compacted(part)
        )
        eligible_groups = (
            group
            for group in _group_by_day_and_switch(uncompacted)
            if len(group) >= min_loads
        )
        _compact_partitions(
            warehouse,
            table,
            [part for group in eligible_groups for part in group],
            lambda df: df,
        )


def apply_retention(
    warehouse: Warehouse,
    as_of: DatetimeLike,
    keep: timedelta = RETENTION,
    tables: Iterable[Table] = (STAGING_TABLE, REPORTS_TABLE),
) -> None:
    """Expire the staged and typed reports ingested at or before ``as_of - keep``.

    Only partitions that span the cutoff are rewritten. Session totals never expire, and late
    duplicates cannot corrupt them because expired typed reports are archived in the same load.
    """
    cutoff = add_seconds(instant(as_of), -int(keep.total_seconds()))
    is_retained = F.col("created_at") > cutoff

    def expire_rows(table: Table) -> None:
        candidates_df = warehouse.read(table)
        layout = warehouse.layout(table)
        if "ingest_day" in table.partition_by:
            candidates_df = candidates_df.filter(F.col("ingest_day") <= day_key(cutoff))
        affected_partitions = (
            candidates_df.groupBy(*layout.partition_columns)
            .agg(
                F.bool_and(is_retained).alias("all_stay"),
                F.bool_or(is_retained).alias("some_stay"),
            )
            .filter(~F.col("all_stay"))
            .select(layout.partition_of_row().alias("path"), "some_stay")
            .collect()
        )
        old_partitions = [Partition(row.path) for row in affected_partitions]
        outputs = {}
        if partially_expired := [
            Partition(row.path) for row in affected_partitions if row.some_stay
        ]:
            outputs[table] = warehouse.read(table, partially_expired).filter(
                is_retained
            )
        if table != STAGING_TABLE:
            expired_df = warehouse.read(table, old_partitions).filter(~is_retained)
            outputs[remains_of(table)] = expired_df.withColumn(
                "file_day", file_day("source_file")
            )
        elif partially_expired:
            outputs[table] = outputs[table].withColumn(
                "origin", F.coalesce("origin", LOAD_ID)
            )
        # The source files are already partitioned by day, so no shuffle is needed.
        rewrite_partitions(
            warehouse, _RETAINED, {table: old_partitions}, outputs, arranged=True
        )

    with warehouse.turn(MAINTENANCE):
        run_concurrently(
            warehouse.spark, *(partial(expire_rows, table) for table in tables)
        )
