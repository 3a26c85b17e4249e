"""Look up and upsert the stored rows that match a batch, without touching the rest of the table."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import is_among
from switchtally.functions.file_names import file_day
from switchtally.runtime import broadcast_if_small, cached
from switchtally.schemas import REPORT_KEY, SESSION_KEY
from switchtally.warehouse.catalog import Warehouse
from switchtally.warehouse.loads import Load
from switchtally.warehouse.tables import Partition, Table, remains_of

# Maximum number of 8-byte key hashes to broadcast.
BROADCAST_SETTING = "spark.switchtally.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000

# Maximum number of file names to list in a filter: half a day of six feeds.
MAX_LISTED_FILES = 500
_MAX_LISTED_SWITCHES = 100


def _can_broadcast(batch_df: DataFrame, batch_row_count: int) -> bool:
    return batch_row_count <= int(
        batch_df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )


def find_matching_partitions(
    warehouse: Warehouse, table: Table, batch_df: DataFrame
) -> list[Partition]:
    """Return the stored partitions for the days and switches in ``batch_df``, across all shards."""
    stored_partitions = warehouse.partitions(table)
    if not stored_partitions:
        return []
    path_rows = (
        batch_df.select(*table.partition_by)
        .distinct()
        .select(table.place_of_row())
        .collect()
    )
    batch_paths = {path for (path,) in path_rows}
    return [
        partition
        for partition in stored_partitions
        if partition.place.partition("/shard=")[0] in batch_paths
    ]


class Extent(NamedTuple):
    """Summary statistics for a batch of typed reports. ``files`` is None if there are too many to list."""

    rows: int
    first_seq: int | None
    last_seq: int | None
    places: set[str]
    file_days: set[int]
    files: list[str] | None

    @classmethod
    def of(cls, batch_df: DataFrame, layout: Table) -> "Extent":
        """Compute batch statistics in one pass; ``places`` holds the target partition paths in ``layout``."""
        daily_stats = (
            layout.with_shard(batch_df)
            .groupBy("source_file", *layout.partition_by)
            .agg(
                F.count("*").alias("rows"),
                F.min("seq").alias("first"),
                F.max("seq").alias("last"),
            )
            .groupBy(file_day("source_file").alias("day"))
            .agg(
                F.sum("rows").alias("rows"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.collect_set(layout.place_of_row()).alias("places"),
                F.slice(F.collect_set("source_file"), 1, MAX_LISTED_FILES + 1).alias(
                    "files"
                ),
            )
            .collect()
        )
        files = [name for stats in daily_stats for name in stats.files]
        return cls(
            sum(stats.rows for stats in daily_stats),
            min((stats.first for stats in daily_stats), default=None),
            max((stats.last for stats in daily_stats), default=None),
            {path for stats in daily_stats for path in stats.places},
            {stats.day for stats in daily_stats},
            files if len(files) <= MAX_LISTED_FILES else None,
        )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Prefilter ``stored_df`` during the scan with a broadcast semi join on the key hashes of ``batch_df``.

    All matching rows are kept, but false positives are possible, so the caller must still join or
    group on the exact keys. If the batch is too large to broadcast, ``stored_df`` is returned unfiltered.
    """
    if not _can_broadcast(batch_df, batch_row_count):
        return stored_df
    key_hashes_df = F.broadcast(batch_df.select(F.xxhash64(*keys).alias("key_hash")))
    return stored_df.join(
        key_hashes_df, F.xxhash64(*keys) == F.col("key_hash"), "left_semi"
    )


def prefilter_by_session_ranges(
    df: DataFrame, ranges_by_switch: Mapping[int, tuple[int, int]]
) -> DataFrame:
    """Filter ``df`` to a session ID range per switch, unless there are too many switches to list."""
    predicates = (
        f"(id_psx = {switch}L AND id_session >= {min_id}L AND id_session <= {max_id}L)"
        for switch, (min_id, max_id) in ranges_by_switch.items()
    )
    return (
        df.filter(" OR ".join(predicates) or "false")
        if len(ranges_by_switch) <= _MAX_LISTED_SWITCHES
        else df
    )


class SessionRanges:
    """A batch's session keys and their session ID range per switch."""

    def __init__(self, batch_df: DataFrame):
        self._keys = batch_df.select(*SESSION_KEY)
        stats = (
            batch_df.groupBy("id_psx")
            .agg(F.min("id_session"), F.max("id_session"), F.count("*"))
            .collect()
        )
        self.by_switch = {
            switch: (min_id, max_id) for switch, min_id, max_id, _ in stats
        }
        self._rows = sum(row[-1] for row in stats)

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Apply ``prefilter_by_keys``, also skipping files outside the batch's session ID ranges."""
        return prefilter_by_keys(
            prefilter_by_session_ranges(stored_df, self.by_switch),
            self._keys,
            SESSION_KEY,
            self._rows,
        )


def has_reports(load: Load, table: Table) -> bool:
    """Return whether a report table has any current or expired reports."""
    return load.warehouse.has(remains_of(table)) or bool(load.found(table))


def find_duplicate_candidates(
    load: Load, table: Table, batch_df: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Return the stored reports and expired-report records that a batch of typed reports may duplicate.

    Duplicates share a file name, and stored reports are sorted by it. For a batch from a few files,
    Parquet statistics therefore prune nearly all of the table, however many days are retained.
    """
    warehouse = load.warehouse
    expired_table = remains_of(table)
    extent = extent or Extent.of(batch_df, warehouse.layout(table))
    stored_df = warehouse.read(
        table,
        [
            partition
            for partition in load.found(table)
            if partition.place in extent.places
        ],
    )
    if warehouse.has(expired_table):
        expired_df = warehouse.read(expired_table).filter(
            F.col("file_day").isin(extent.file_days)
        )
        stored_df = stored_df.unionByName(
            expired_df.drop("file_day"), allowMissingColumns=True
        )
    if extent.files is not None:
        stored_df = stored_df.filter(is_among("source_file", extent.files))
    batch_row_count = extent.rows
    if not _can_broadcast(batch_df, batch_row_count):
        # Most of a batch comes from new files; only rows from known files can be duplicates.
        known_files_df = stored_df.select("source_file").distinct()
        batch_df = batch_df.join(
            broadcast_if_small(known_files_df, known_files_df.count()),
            "source_file",
            "left_semi",
        )
        batch_row_count = batch_df.count()
    return prefilter_by_keys(stored_df, batch_df, REPORT_KEY, batch_row_count)


def upsert(
    load: Load, table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``updates_df`` into ``table`` on ``keys``, rewriting only the affected partitions.

    The keys must determine the partition. ``updates_df`` is evaluated several times, so cache it if
    it is expensive to compute.
    """
    affected_partitions = find_matching_partitions(load.warehouse, table, updates_df)
    stored_df = load.warehouse.read(table, affected_partitions)
    unchanged_df = stored_df.join(
        updates_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    load.write(
        {table: table.conform(unchanged_df).unionByName(table.conform(updates_df))}
    )
    load.replace(table, affected_partitions)


def upsert_aggregates(
    load: Load,
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
) -> list[Partition]:
    """Merge ``updates_df`` into a table aggregated by ``keys``, rewriting only the affected partitions.

    ``agg_exprs`` must give the same result when reapplied to their own partial aggregates.
    Returns the replaced partitions, whose previous values stay readable until the load finishes.
    """
    with cached(
        table.conform(updates_df.groupBy(*keys).agg(*agg_exprs))
    ) as batch_agg_df:
        affected_partitions = find_matching_partitions(
            load.warehouse, table, batch_agg_df
        )
        combined_df = table.conform(
            load.warehouse.read(table, affected_partitions)
        ).unionByName(batch_agg_df)
        load.write({table: combined_df.groupBy(*keys).agg(*agg_exprs)})
    load.replace(table, affected_partitions)
    return affected_partitions
