"""Interval operations on sessions: start and stop events, overlap merging and handovers.

Sessions that start in the same second are pre-aggregated, and ordered windows are partitioned by
day. There are no self-joins on sessions, so overlapping sessions add no extra cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchtally.functions.columns import sum_columns
from switchtally.functions.numbers import total_bytes
from switchtally.functions.times import seconds_between
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_day,
    with_running_aggregates,
)
from switchtally.operators.sessions import with_stop_time
from switchtally.runtime import materialize


def count_session_events(sessions: DataFrame, *keys: str) -> DataFrame:
    """Count sessions ``started`` and the net ``change`` in concurrency per key and timestamp ``at``."""
    boundary_events = F.array(
        F.struct(F.col("start_session").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")),
    )
    return (
        with_stop_time(sessions)
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )


def merge_online_intervals(sessions: DataFrame) -> DataFrame:
    """Merge each subscriber's overlapping or adjacent sessions into continuous online intervals."""
    subscriber_key = "id_subscriber"
    start_time = F.col("at")
    agg_exprs = [F.max("stop").alias("stop"), *sum_columns(("sessions", "total_bytes"))]
    starts = materialize(
        with_stop_time(sessions)
        .withColumns({"sessions": F.lit(1), "total_bytes": total_bytes()})
        .groupBy(subscriber_key, F.col("start_session").alias("at"))
        .agg(*agg_exprs)
    )
    max_prior_stop = RunningAggregate(F.max, "stop", before=True)
    with_prior_stop = with_running_aggregates(
        starts, [subscriber_key], ["at"], bucket_by_day("at"), reach=max_prior_stop
    )

    # A new interval begins when a session starts after all earlier ones have stopped. Intervals
    # are split into daily segments, and only the first segment has a non-null opening.
    is_interval_start = F.col("reach").isNull() | (start_time > F.col("reach"))
    day_window = Window.partitionBy(subscriber_key, "day")
    segments = (
        with_prior_stop.withColumn("day", bucket_by_day("at"))
        .withColumn(
            "opening",
            F.max(F.when(is_interval_start, start_time)).over(day_window.orderBy("at")),
        )
        .groupBy(subscriber_key, "day", "opening")
        .agg(*agg_exprs)
    )

    # Only a day's last interval can continue, so at most two segments a day need cross-day merging.
    interval_start = F.col("opening")
    finalized_start = F.when(
        interval_start < F.max(interval_start).over(day_window), interval_start
    )
    cross_day_window = Window.partitionBy(subscriber_key, "settled").orderBy(
        "day", "opening"
    )
    return (
        segments.withColumn("settled", finalized_start)
        .withColumn("span_start", F.max(interval_start).over(cross_day_window))
        .groupBy(subscriber_key, "settled", "span_start")
        .agg(*agg_exprs)
        .select(
            subscriber_key,
            "span_start",
            F.col("stop").alias("span_end"),
            seconds_between("span_start", "stop").alias("online_seconds"),
            "sessions",
            "total_bytes",
        )
    )


def count_handovers(sessions: DataFrame) -> DataFrame:
    """Count switch transitions between subscribers' consecutive sessions, including same-switch ones."""
    start_counts = sessions.groupBy("id_subscriber", "start_session", "id_psx").count()
    order_cols = ["start_session", "id_psx"]
    previous = RunningAggregate(F.max, F.struct(*order_cols), before=True)
    with_previous = with_running_aggregates(
        start_counts,
        ["id_subscriber"],
        order_cols,
        bucket_by_day("start_session"),
        previous=previous,
    )
    # When sessions start together on a switch, all but the first count as same-switch transitions.
    incoming = F.struct(
        F.col("previous.id_psx").alias("from_psx"), F.lit(1).alias("moves")
    )
    same_switch = F.struct(
        F.col("id_psx").alias("from_psx"), (F.col("count") - 1).alias("moves")
    )
    transitions = (
        with_previous.select(
            "id_subscriber", "id_psx", F.inline(F.array(incoming, same_switch))
        )
        .filter(F.col("from_psx").isNotNull() & (F.col("moves") > 0))
        .groupBy("from_psx", F.col("id_psx").alias("to_psx"))
        .agg(
            F.sum("moves").alias("moves"),
            F.count_distinct("id_subscriber").alias("subscribers"),
        )
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_psx"))
    return transitions.withColumn("move_share", F.col("moves") / total_outgoing)
