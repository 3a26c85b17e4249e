"""Aggregate reports into sessions, directly or through partial aggregates that are merged later.

A session is defined by its key alone: there is no inactivity timeout or cutoff for late reports.
A *partial* aggregates a subset of a session's reports. Merging is associative and commutative,
so a single report, a batch, a day and a whole session all share the same schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.times import HOUR, day_key, floor_timestamp, add_seconds
from switchtally.schemas import SESSION_COLUMNS, SESSION_KEY

# Merge expressions for partials, written in SQL because the session view shares them. end_session
# is the last reported value, not necessarily the maximum. A partial without an end time has a
# null end_seq, so it cannot reopen a session.
MERGE_RULES = {
    "start_session": "min(start_session)",
    "end_session": "max_by(end_session, end_seq)",
    "duration": "sum(duration)",
    "up_tx": "sum(up_tx)",
    "down_tx": "sum(down_tx)",
    "end_seq": "max(end_seq)",
    "reports": "sum(reports)",
}


def to_partial_aggregates(reports: DataFrame) -> DataFrame:
    """Convert each typed report to a single-report partial aggregate."""
    end_seq = F.when(F.col("end_session").isNotNull(), F.col("seq"))
    return reports.withColumns({"end_seq": end_seq, "reports": F.lit(1).cast("bigint")})


def merge_partials(partials: DataFrame, *within: str, **more_rules: str) -> DataFrame:
    """Merge partials by session key and ``within`` columns, adding any ``more_rules`` aggregates."""
    rules = {**MERGE_RULES, **more_rules}
    agg_exprs = (F.expr(f"{rule} AS {name}") for name, rule in rules.items())
    return partials.groupBy(*dict.fromkeys((*within, *SESSION_KEY))).agg(*agg_exprs)


def roll_up(reports: DataFrame) -> DataFrame:
    """Return one row per session: earliest start, last reported end, total duration and bytes."""
    return merge_partials(to_partial_aggregates(reports)).select(*SESSION_COLUMNS)


def merge_by_hour(partials: DataFrame) -> DataFrame:
    """Merge partials by session and ingest hour (``created_at``), adding ``ingest_day`` and ``last_heard``."""
    batched = partials.withColumn("batch_hour", floor_timestamp("created_at", HOUR))
    merged = merge_partials(batched, "batch_hour", last_heard="max(created_at)")
    return merged.withColumn("ingest_day", day_key("batch_hour"))


def build_hourly_partials(reports: DataFrame) -> DataFrame:
    """Aggregate typed reports into hourly partials for the permanent session table."""
    return merge_by_hour(to_partial_aggregates(reports))


def get_latest_closed(sessions: DataFrame, limit: int) -> DataFrame:
    """Return the most recently started closed sessions, using a per-partition top-N, not a full sort."""
    closed = sessions.filter(F.col("end_session").isNotNull())
    return closed.orderBy(F.desc("start_session"), *SESSION_KEY).limit(limit)


def with_stop_time(sessions: DataFrame) -> DataFrame:
    """Add an exclusive ``stop`` timestamp and keep only sessions that stop after they start.

    For an open session, ``stop`` is the start time plus the reported duration.
    """
    stop = F.coalesce("end_session", add_seconds("start_session", F.col("duration")))
    return sessions.withColumn("stop", stop).filter(
        F.col("stop") > F.col("start_session")
    )
