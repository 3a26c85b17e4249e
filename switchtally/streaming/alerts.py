"""Events that are emitted once: a session's first close, and a subscriber reaching the daily limit.

Both count only the first delivery of each report and expect their stream in ``seq`` order. Their
state is stored in tables and committed in the same load as their output, so the two stay consistent.
Each batch appends partial aggregates and reads state only for its own keys; maintenance compacts them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchtally.functions.columns import sum_columns
from switchtally.functions.numbers import total_bytes
from switchtally.functions.times import day_key, local_date
from switchtally.operators.reports import parse_reports
from switchtally.operators.sessions import merge_partials
from switchtally.operators.triggers import (
    USAGE_KEY,
    find_limit_crossings,
    find_overrunning_sessions,
    aggregate_until_first_close,
    find_limit_candidates,
)
from switchtally.runtime import cached, materialized, run_concurrently
from switchtally.schemas import SESSION_KEY
from switchtally.streaming.followers import follow
from switchtally.streaming.stages import append_first_deliveries, first_deliveries_table
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.lookups import SessionRanges, prefilter_by_keys
from switchtally.warehouse.tables import SESSION_TOTALS_SCHEMA, Table

SESSION_CLOSES = Table(
    "dm",
    "session_closes",
    f"{SESSION_TOTALS_SCHEMA}, reports bigint, close_seq bigint, closed_at timestamp",
    sort_by=SESSION_KEY,
)
OPEN_SESSIONS = Table(
    "state",
    "open_sessions",
    f"{SESSION_TOTALS_SCHEMA}, reports bigint",
    sort_by=SESSION_KEY,
)
CLOSE_DEDUP_STATE = first_deliveries_table("state", "seen_by_closes")

USAGE_ALERTS = Table(
    "dm",
    "usage_alerts",
    """id_subscriber bigint, usage_date date, alert_seq bigint, alert_at timestamp, id_psx bigint,
    reports bigint, total_bytes bigint, usage_day int""",
    partition_by=("usage_day",),
)
CUMULATIVE_USAGE = Table(
    "state",
    "usage_so_far",
    "id_subscriber bigint, reports bigint, total_bytes bigint, usage_day int",
    partition_by=("usage_day",),
    sort_by=("id_subscriber",),
)
ALERT_DEDUP_STATE = first_deliveries_table("state", "seen_by_alerts")


def fold_open_sessions(warehouse: Warehouse, partials: DataFrame) -> DataFrame:
    """Compact ``OPEN_SESSIONS`` rows to one per session, dropping sessions that have since closed."""
    return merge_partials(_to_open_sessions(partials)).join(
        warehouse.read(SESSION_CLOSES), list(SESSION_KEY), "left_anti"
    )


def fold_usage(shares: DataFrame) -> DataFrame:
    """Aggregate ``CUMULATIVE_USAGE`` rows to one per subscriber and day."""
    return shares.groupBy(*USAGE_KEY).agg(*sum_columns(("reports", "total_bytes")))


def _to_open_sessions(partials: DataFrame) -> DataFrame:
    return OPEN_SESSIONS.conform(partials).withColumn(
        "end_seq", F.lit(None).cast("bigint")
    )


def emit_session_closes(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each session's totals as of its first close to ``SESSION_CLOSES``."""
    is_open = F.col("end_seq").isNull()

    def process_batch(load: Load, batch: DataFrame) -> None:
        append_first_deliveries(load, CLOSE_DEDUP_STATE, parse_reports(batch))
        reports = load.written(CLOSE_DEDUP_STATE)
        session_ranges = SessionRanges(reports)
        already_closed, open_state = (
            session_ranges.narrow(warehouse.read(t))
            for t in (SESSION_CLOSES, OPEN_SESSIONS)
        )
        with materialized(find_overrunning_sessions(reports)) as overrunning:
            updates = aggregate_until_first_close(reports, overrunning).join(
                already_closed, list(SESSION_KEY), "left_anti"
            )
            with cached(updates):
                partials = updates.filter(~is_open).unionByName(
                    _to_open_sessions(open_state), allowMissingColumns=True
                )
                closes = merge_partials(
                    partials, close_seq="max(end_seq)", closed_at="max(closed_at)"
                )
                load.write(
                    {
                        SESSION_CLOSES: closes.filter(~is_open),
                        OPEN_SESSIONS: updates.filter(is_open),
                    }
                )

    return follow(staged, warehouse, "closes", process_batch, every)


def raise_usage_alerts(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limit: int = 1_000_000_000,
) -> StreamingQuery:
    """Append to ``USAGE_ALERTS`` the report that brings a subscriber's daily usage to ``limit`` bytes.

    Reports are sorted only for subscriber-days that may reach the limit in the current batch, so a
    high-volume gateway needs only a sum once its alert for the day has been raised.
    """
    keys = list(USAGE_KEY)

    def write_alerts(
        load: Load, prior_usage: DataFrame, usage: DataFrame, days: list[int]
    ) -> None:
        existing_alerts = warehouse.read(USAGE_ALERTS).filter(
            F.col("usage_day").isin(days)
        )
        candidates = find_limit_candidates(prior_usage, usage, limit).join(
            existing_alerts, keys, "left_anti"
        )
        with materialized(usage.join(candidates, keys, "left_semi")) as candidate_usage:
            alerts = find_limit_crossings(prior_usage, candidate_usage, limit)
            load.write(
                {USAGE_ALERTS: alerts.withColumn("usage_date", local_date("alert_at"))}
            )

    def process_batch(load: Load, batch: DataFrame) -> None:
        append_first_deliveries(load, ALERT_DEDUP_STATE, parse_reports(batch))
        usage = load.written(ALERT_DEDUP_STATE).select(
            "seq",
            "id_subscriber",
            "id_psx",
            "created_at",
            day_key("created_at").alias("usage_day"),
            F.lit(1).alias("reports"),
            total_bytes().alias("total_bytes"),
        )
        with cached(fold_usage(usage)) as usage_deltas:
            counts_by_day = dict(usage_deltas.groupBy("usage_day").count().collect())
            usage_state = warehouse.read(CUMULATIVE_USAGE).filter(
                F.col("usage_day").isin(list(counts_by_day))
            )
            prior_usage = fold_usage(
                prefilter_by_keys(
                    usage_state, usage_deltas, keys, sum(counts_by_day.values())
                )
            )
            run_concurrently(
                warehouse.spark,
                lambda: load.write({CUMULATIVE_USAGE: usage_deltas}),
                lambda: write_alerts(load, prior_usage, usage, list(counts_by_day)),
            )

    return follow(staged, warehouse, "alerts", process_batch, every)
