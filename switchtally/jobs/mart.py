"""The session view: one row per session, enriched with its subscriber's client, contacts and plan."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.times import DAY, DatetimeLike, as_datetime
from switchtally.jobs.dimensions import PROFILE_TABLES, read_profiles
from switchtally.jobs.session_bounds import (
    PartitionBounds,
    read_partials_in_ranges,
    get_partition_bounds,
)
from switchtally.operators.profiles import PROFILE_COLUMNS, with_profile_sql
from switchtally.operators.sessions import (
    MERGE_RULES,
    get_latest_closed,
    merge_partials,
)
from switchtally.runtime import broadcast_if_small
from switchtally.schemas import SESSION_COLUMNS, SESSION_KEY, SOURCE_FIELD_NAMES
from switchtally.warehouse import Warehouse
from switchtally.warehouse.lookups import SessionRanges, prefilter_by_session_ranges
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE, Partition

VIEW = "traffic"
VIEW_COLUMNS = (*SESSION_COLUMNS, *PROFILE_COLUMNS)


def _to_camel_case(column: str) -> str:
    pascal_case = SOURCE_FIELD_NAMES.get(column, column.title().replace("_", ""))
    return pascal_case[0].lower() + pascal_case[1:]


def publish_view(
    warehouse: Warehouse, name: str = VIEW, camel_case: bool = False
) -> str:
    """Create or replace the view in the dm layer and return its catalog name.

    The view is not materialized: it merges partial aggregates and joins profiles at query time.
    With ``camel_case``, columns are named ``idPSX``, ``startSession`` and so on, for compatibility
    with saved queries that use those names.
    """
    agg_exprs = (f"{MERGE_RULES[column]} AS {column}" for column in SESSION_COLUMNS[3:])
    keys = ", ".join(SESSION_KEY)
    totals_sql = f"(SELECT {keys}, {', '.join(agg_exprs)} FROM {warehouse.name(PARTIAL_AGGREGATES_TABLE)} GROUP BY {keys})"
    columns = map(_to_camel_case, VIEW_COLUMNS) if camel_case else VIEW_COLUMNS
    view_name = f"{warehouse.namespace('dm')}.`{name.replace('`', '``')}`"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} ({', '.join(columns)}) AS "
        + with_profile_sql(totals_sql, *map(warehouse.query, PROFILE_TABLES))
    )
    return view_name


def ensure_view(warehouse: Warehouse) -> str:
    """Create the session view if it is missing from the catalog, and return its catalog name."""
    view_name = f"{warehouse.namespace('dm')}.{VIEW}"
    for table in (PARTIAL_AGGREGATES_TABLE, *PROFILE_TABLES):
        warehouse.name(table)
    with warehouse.turn("view"):
        if not warehouse.spark.catalog.tableExists(view_name):
            publish_view(warehouse)
    return view_name


def read_session_view(warehouse: Warehouse) -> DataFrame:
    """Read the session view."""
    return warehouse.spark.table(ensure_view(warehouse))


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read only the merged session totals, for queries that need no customer data."""
    return merge_partials(warehouse.read(PARTIAL_AGGREGATES_TABLE)).select(
        *SESSION_COLUMNS
    )


def sessions_started(
    warehouse: Warehouse, since: DatetimeLike | None, until: DatetimeLike | None
) -> DataFrame:
    """Return the view rows for sessions starting in ``[since, until)``, without merging other history.

    A session's start time comes from one of its partial aggregates, so the partials in the range
    identify all candidate sessions.
    """
    if since is None and until is None:
        return read_session_view(warehouse)
    start_ts = -math.inf if since is None else as_datetime(since).timestamp()
    end_ts = math.inf if until is None else as_datetime(until).timestamp()
    in_range = (F.unix_seconds("start_session") >= start_ts) & (
        F.unix_seconds("start_session") < end_ts
    )
    partition_bounds = get_partition_bounds(warehouse)
    overlapping_partitions = [
        partition
        for partition, bounds in partition_bounds.items()
        if start_ts <= bounds.last_start and bounds.first_start < end_ts
    ]
    candidate_keys_df = (
        warehouse.read(PARTIAL_AGGREGATES_TABLE, overlapping_partitions)
        .filter(in_range)
        .select(*SESSION_KEY)
    )
    session_ranges = SessionRanges(candidate_keys_df)
    partials_df = session_ranges.narrow(
        read_partials_in_ranges(warehouse, partition_bounds, session_ranges.by_switch)
    )
    merged_df = merge_partials(partials_df).join(
        candidate_keys_df, list(SESSION_KEY), "left_semi"
    )
    return read_profiles(warehouse).attach(
        merged_df.filter(in_range).select(*SESSION_COLUMNS)
    )


class _RecencyRank(NamedTuple):
    """Sort key for a session or partial aggregate; ascending order puts the latest start first."""

    negated_start: int
    id_psx: int
    id_session: int
    id_subscriber: int


def _collect_top_ranks(totals_df: DataFrame, rows: int) -> list[_RecencyRank]:
    ranks_df = get_latest_closed(totals_df, rows).select(
        -F.unix_seconds("start_session"), *SESSION_KEY
    )
    return sorted(map(_RecencyRank._make, ranks_df.collect()))


def _find_latest_candidates(
    warehouse: Warehouse,
    partition_bounds: Mapping[Partition, PartitionBounds],
    limit: int,
) -> list[_RecencyRank]:
    """Rank the most recently started closed partials, widening the partition lookback only as needed."""
    latest_starts = {
        part: bounds.last_closed_start
        for part, bounds in partition_bounds.items()
        if bounds.last_closed_start is not None
    }
    max_start, lookback = (
        max(filter(math.isfinite, latest_starts.values()), default=0),
        DAY,
    )
    while True:
        recent_partitions = [
            partition
            for partition, start in latest_starts.items()
            if start > max_start - lookback
        ]
        candidates = _collect_top_ranks(
            warehouse.read(PARTIAL_AGGREGATES_TABLE, recent_partitions), limit
        )
        if (
            len(recent_partitions) == len(latest_starts)
            or sum(-rank.negated_start > max_start - lookback for rank in candidates)
            == limit
        ):
            return candidates
        lookback *= 8


def _session_ranges_by_switch(ranks: list[_RecencyRank]) -> dict[int, tuple[int, int]]:
    ids_by_switch = defaultdict(list)
    for rank in ranks:
        ids_by_switch[rank.id_psx].append(rank.id_session)
    return {
        switch: (min(session_ids), max(session_ids))
        for switch, session_ids in ids_by_switch.items()
    }


def _filter_to_sessions(rows: DataFrame, ranks: list[_RecencyRank]) -> DataFrame:
    """Filter to the sessions in ``ranks``. Range predicates are pushed down to files sorted by session ID."""
    keys_json = json.dumps([dict(zip(SESSION_KEY, rank[1:])) for rank in ranks])
    schema = f"array<struct<{', '.join(f'{name}: bigint' for name in SESSION_KEY)}>>"
    keys_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(keys_json), schema))
    )
    prefiltered_df = prefilter_by_session_ranges(rows, _session_ranges_by_switch(ranks))
    return prefiltered_df.join(
        broadcast_if_small(keys_df, len(ranks)), list(SESSION_KEY), "left_semi"
    )


def latest_closed_sessions(warehouse: Warehouse, rows: int = 1000) -> DataFrame:
    """Return the view rows for the most recently started closed sessions as of this call, newest first.

    Every closed session has a partial with an end time, and merging can only make its start earlier.
    A session missing from a shortlist of the latest closed partials therefore ranks after the last
    candidate. If enough candidates still rank at or above that cutoff after merging, they are the
    top N. Otherwise, this falls back to merging the full history.
    """
    partition_bounds = get_partition_bounds(warehouse)
    candidate_limit = 2 * rows
    candidates = _find_latest_candidates(warehouse, partition_bounds, candidate_limit)
    partials_df = read_partials_in_ranges(
        warehouse, partition_bounds, _session_ranges_by_switch(candidates)
    )
    top_ranks = _collect_top_ranks(
        merge_partials(_filter_to_sessions(partials_df, candidates)), rows
    )
    if (
        len(candidates) == candidate_limit
        and sum(rank <= candidates[-1] for rank in top_ranks) < rows
    ):
        top_ranks = _collect_top_ranks(read_sessions(warehouse), rows)
    return get_latest_closed(
        _filter_to_sessions(read_session_view(warehouse), top_ranks), rows
    )
