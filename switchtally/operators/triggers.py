"""Find the first report, in arrival order, that meets a trigger condition.

Each function takes a batch and the aggregated state of earlier batches. Plain aggregations resolve
most keys. Where order matters, the batch is split into quantile buckets of ``seq`` to handle
arbitrary skew towards one session, subscriber or switch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.numbers import int_div
from switchtally.functions.times import MINUTE, seconds_between
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_quantile,
    with_running_aggregates,
)
from switchtally.operators.sessions import to_partial_aggregates, merge_partials
from switchtally.schemas import SESSION_KEY

USAGE_KEY = ("id_subscriber", "usage_day")


def _prepend_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Bucket a batch by ``seq`` and add the state rows in a separate bucket that sorts first."""
    bucketed = batch.withColumn("stretch", bucket_by_quantile(batch, "seq"))
    return bucketed.unionByName(
        state.withColumn("stretch", F.lit(-1)), allowMissingColumns=True
    )


def find_overrunning_sessions(reports: DataFrame) -> DataFrame:
    """Return sessions with reports after their first close, with its ``seq`` as ``first_close``."""
    return (
        to_partial_aggregates(reports)
        .groupBy(*SESSION_KEY)
        .agg(F.min("end_seq").alias("first_close"), F.max("seq").alias("last_heard"))
        .filter(F.col("last_heard") > F.col("first_close"))
        .drop("last_heard")
    )


def aggregate_until_first_close(
    reports: DataFrame, overrunning: DataFrame
) -> DataFrame:
    """Aggregate each session's reports up to and including the first with an end time.

    Closed sessions get that report's ``end_seq`` and ``closed_at``; both are null for open ones.
    ``overrunning`` is the result of ``find_overrunning_sessions`` for the same reports.
    """
    key_conditions = (
        F.col(f"report.{name}") == F.col(f"session.{name}") for name in SESSION_KEY
    )
    after_first_close = [*key_conditions, F.col("seq") > F.col("first_close")]
    until_close = reports.alias("report").join(
        overrunning.alias("session"), after_first_close, "left_anti"
    )
    return merge_partials(
        to_partial_aggregates(until_close), closed_at="max_by(created_at, end_seq)"
    )


def find_limit_candidates(totals: DataFrame, usage: DataFrame, limit: int) -> DataFrame:
    """Return the subscriber-days whose total could reach ``limit`` under some ordering of ``usage``."""
    increments = usage.select(
        *USAGE_KEY, F.greatest("total_bytes", F.lit(0)).alias("total_bytes")
    )
    # Derive the key from an aggregate so Spark can split a skewed gateway key in downstream joins.
    return (
        increments.unionByName(totals.select(*increments.columns))
        .groupBy(*USAGE_KEY)
        .agg(
            F.max("id_subscriber").alias("subscriber"),
            F.sum("total_bytes").alias("highest"),
        )
        .filter(F.col("highest") >= limit)
        .select(F.col("subscriber").alias("id_subscriber"), "usage_day")
    )


def find_limit_crossings(totals: DataFrame, usage: DataFrame, limit: int) -> DataFrame:
    """Return the first ``usage`` row per subscriber and day where the running total reaches ``limit``.

    Both inputs have ``reports`` and ``total_bytes``: ``totals`` holds the day's prior totals, and
    ``usage`` holds per-report deltas.
    """
    running_totals = with_running_aggregates(
        _prepend_state(totals, usage),
        USAGE_KEY,
        ["seq"],
        F.col("stretch"),
        reports=RunningAggregate(F.sum, "reports"),
        total_bytes=RunningAggregate(F.sum, "total_bytes"),
    )
    return (
        running_totals.filter(
            F.col("seq").isNotNull() & (F.col("total_bytes") >= limit)
        )
        .groupBy(*USAGE_KEY)
        .agg(
            F.min("seq").alias("alert_seq"),
            F.min_by("created_at", "seq").alias("alert_at"),
            *(
                F.min_by(name, "seq").alias(name)
                for name in ("id_psx", "reports", "total_bytes")
            ),
        )
    )


def find_late_reports(
    latest_slots: DataFrame, reports: DataFrame, max_lag_minutes: int
) -> DataFrame:
    """Return reports whose slot is over ``max_lag_minutes`` behind their switch's latest slot so far."""
    max_prior_slot = RunningAggregate(F.max, "slot", before=True)
    with_latest_slot = with_running_aggregates(
        _prepend_state(latest_slots, reports),
        ["id_psx"],
        ["seq"],
        F.col("stretch"),
        newest_slot=max_prior_slot,
    )
    lag_minutes = int_div(seconds_between("slot", "newest_slot"), MINUTE)
    return with_latest_slot.withColumn("minutes_behind", lag_minutes).filter(
        F.col("minutes_behind") > max_lag_minutes
    )
