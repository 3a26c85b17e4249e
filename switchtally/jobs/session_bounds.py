"""Partition pruning for the permanent session table, using min/max statistics recorded at load time.

Bulk loads and compaction record bounds. Streaming micro-batches do not, so their partitions are
always scanned until they are compacted.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE, Partition

_BOUNDS_METADATA_KEY = "session_bounds"


class PartitionBounds(NamedTuple):
    """Min/max statistics for a partition's session start times (epoch seconds) and session ids."""

    first_start: float = -math.inf
    last_start: float = math.inf
    last_closed_start: float | None = math.inf
    lowest_session: float = -math.inf
    highest_session: float = math.inf


def record_partition_bounds(load: Load) -> None:
    """Record the bounds of each partition that a load wrote to the partial aggregates table."""
    start = F.unix_seconds("start_session")
    layout = load.warehouse.layout(PARTIAL_AGGREGATES_TABLE)
    closed_start = F.when(F.col("end_session").isNotNull(), start)
    agg_exprs = (
        F.min(start),
        F.max(start),
        F.max(closed_start),
        F.min("id_session"),
        F.max("id_session"),
    )
    stats = (
        load.written(PARTIAL_AGGREGATES_TABLE)
        .groupBy(*layout.partition_by)
        .agg(F.array(*agg_exprs).alias("bounds"))
    )
    load.notes[_BOUNDS_METADATA_KEY] = dict(
        stats.select(layout.place_of_row(), "bounds").collect()
    )


def get_partition_bounds(warehouse: Warehouse) -> dict[Partition, PartitionBounds]:
    """Return the bounds of every partial aggregate partition, defaulting to unbounded if none were recorded."""
    return {
        partition: PartitionBounds(
            *warehouse.ledger.record(partition.load_name)
            .get(_BOUNDS_METADATA_KEY, {})
            .get(partition.place, ())
        )
        for partition in warehouse.partitions(PARTIAL_AGGREGATES_TABLE)
    }


def read_partials_in_ranges(
    warehouse: Warehouse,
    bounds: Mapping[Partition, PartitionBounds],
    ranges_by_switch: Mapping[int, tuple[int, int]],
) -> DataFrame:
    """Read the partial aggregate partitions whose bounds overlap the session id range for their switch."""

    def overlaps(partition: Partition) -> bool:
        id_range = ranges_by_switch.get(int(partition.values["id_psx"]))
        stats = bounds[partition]
        return (
            id_range is not None
            and id_range[0] <= stats.highest_session
            and stats.lowest_session <= id_range[1]
        )

    return warehouse.read(PARTIAL_AGGREGATES_TABLE, list(filter(overlaps, bounds)))
