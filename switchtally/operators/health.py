"""Feed health metrics: gaps, outages, stale sessions and ingest lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.feeds import SLOT_SECONDS
from switchtally.functions.file_names import file_code
from switchtally.functions.numbers import ceil_div, int_div
from switchtally.functions.times import (
    DAY,
    HOUR,
    DatetimeLike,
    floor_timestamp,
    instant,
    local_date,
    add_seconds,
    seconds_between,
)
from switchtally.operators.reports import with_slot
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_day,
    with_running_aggregates,
)
from switchtally.operators.sessions import merge_partials
from switchtally.runtime import materialize, run_concurrently
from switchtally.schemas import SESSION_KEY, TOTALS


def find_feed_gaps(reports: DataFrame, switches: DataFrame) -> DataFrame:
    """Find each switch's runs of slots without reports, bounded by slots that have reports."""
    switch_ids = switches.groupBy("psx").agg(F.min("id").alias("id_psx"))
    reported_slots = (
        with_slot(reports.select("source_file").distinct())
        .select(file_code("source_file").alias("psx"), "slot")
        .distinct()
    )
    previous_slot = RunningAggregate(F.max, "slot", before=True)
    missing_slots = int_div(seconds_between("previous", "slot"), SLOT_SECONDS) - 1
    return (
        with_running_aggregates(
            reported_slots,
            ["psx"],
            ["slot"],
            bucket_by_day("slot"),
            previous=previous_slot,
        )
        .filter(missing_slots > 0)
        .join(switch_ids, "psx")
        .select(
            "id_psx",
            add_seconds("previous", SLOT_SECONDS).alias("first_missing"),
            "psx",
            add_seconds("slot", -SLOT_SECONDS).alias("last_missing"),
            missing_slots.alias("missing_slots"),
        )
    )


def compute_outage_impact(
    gaps: DataFrame, sessions: DataFrame, min_slots: int = 3
) -> DataFrame:
    """Count dropped, moved and returned subscribers for each gap of at least ``min_slots``.

    A subscriber is *dropped* if a session ended in the ten minutes before the outage, has
    *moved* if it then started one on another switch, and has *returned* if it started one on the
    same switch in the hour after. These periods align with slots, so sessions are reduced to their
    start and end slots, and a dropped subscriber joins only to its own slots on the outage's days.
    """
    outage_key = ["id_psx", "first_missing", "last_missing"]
    event_times = F.create_map(
        F.lit("start"), "start_session", F.lit("end"), "end_session"
    )
    slot_events = (
        sessions.select(
            "id_subscriber", "id_psx", F.explode(event_times).alias("event", "at")
        )
        .withColumn("at", floor_timestamp("at", SLOT_SECONDS))
        .distinct()
    )
    outages, events = run_concurrently(
        sessions.sparkSession,
        lambda: materialize(
            gaps.filter(F.col("missing_slots") >= min_slots).select(*outage_key)
        ),
        lambda: materialize(slot_events),
    )

    event_time = F.col("at")
    outage_end = F.col("last_missing")
    outage_start = add_seconds("first_missing", -SLOT_SECONDS)
    recovery_end = add_seconds("last_missing", HOUR)
    starts = events.filter(F.col("event") == "start").select(
        "id_subscriber",
        F.col("id_psx").alias("next_psx"),
        "at",
        bucket_by_day("at").alias("day"),
    )
    # A misdated file can create a gap of years, so keep only the days on which sessions start.
    outage_days = outages.withColumn(
        "day",
        F.explode(F.sequence(bucket_by_day(outage_start), bucket_by_day(recovery_end))),
    ).join(starts.select("day").distinct(), "day")

    def join_dropped_subscribers(outage_rows: DataFrame) -> DataFrame:
        preceding_slots = outage_rows.withColumn(
            "at", add_seconds(outage_start, -SLOT_SECONDS)
        )
        ends = events.filter(F.col("event") == "end")
        return preceding_slots.join(ends, ["id_psx", "at"]).drop("at")

    same_switch = F.col("next_psx") == F.col("id_psx")
    reconnects = (
        join_dropped_subscribers(outage_days)
        .join(starts, ["id_subscriber", "day"])
        .withColumns(
            {
                "moved": ~same_switch
                & (event_time >= outage_start)
                & (event_time < outage_end),
                "returned": same_switch
                & (event_time >= outage_end)
                & (event_time < recovery_end),
            }
        )
    )
    return (
        outages.unionByName(join_dropped_subscribers(outages), allowMissingColumns=True)
        .unionByName(reconnects, allowMissingColumns=True)
        .groupBy(*outage_key, "id_subscriber")
        .agg(F.bool_or("moved").alias("moved"), F.bool_or("returned").alias("returned"))
        .groupBy(*outage_key)
        .agg(
            F.count("id_subscriber").alias("dropped"),
            F.count_if("moved").alias("moved"),
            F.count_if("returned").alias("returned"),
        )
    )


def find_stale_sessions(
    partials: DataFrame, as_of: DatetimeLike, timeout_seconds: int = HOUR
) -> DataFrame:
    """Find open sessions with no report ingested for more than ``timeout_seconds``."""
    as_of_time = instant(as_of)
    return (
        merge_partials(partials, last_heard="max(last_heard)")
        .filter(F.col("end_session").isNull())
        .filter(F.col("last_heard") < add_seconds(as_of_time, -timeout_seconds))
        .select(
            *SESSION_KEY,
            "start_session",
            "last_heard",
            seconds_between("last_heard", as_of_time).alias("silent_seconds"),
            "reports",
            *TOTALS,
        )
    )


def ingest_lag(staged: DataFrame, late_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Compute exact percentiles of the lag from slot end to ingestion, per switch and ingest date.

    Percentiles come from a histogram with one-second bins, which avoids sorting the staged rows.
    """
    keys = ["id_psx", "ingest_date"]
    lag = F.col("lag")
    histogram = (
        with_slot(staged)
        .groupBy(
            "id_psx",
            local_date("created_at").alias("ingest_date"),
            seconds_between("slot", "created_at").alias("lag"),
        )
        .count()
    )
    delivery_counts = histogram.groupBy(*keys).agg(F.sum("count").alias("deliveries"))
    ranked = with_running_aggregates(
        histogram,
        keys,
        ["lag"],
        F.floor(lag / DAY),
        rank=RunningAggregate(F.sum, "count"),
    )

    def percentile(percent: int) -> Column:
        target_rank = ceil_div(F.col("deliveries") * percent, 100)
        return F.min(F.when(F.col("rank") >= target_rank, lag)).alias(
            f"p{percent}_seconds"
        )

    late_count = F.when(lag > late_seconds, F.col("count")).otherwise(0)
    return (
        ranked.join(delivery_counts, keys)
        .groupBy(*keys, "deliveries")
        .agg(
            F.sum(late_count).alias("late_deliveries"),
            percentile(50),
            percentile(99),
            F.max(lag).alias("max_seconds"),
        )
    )
