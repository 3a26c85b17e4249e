"""Abuse detection: upload spikes, cloned credentials, unauthorized lines, reconnect storms and beaconing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchtally.functions.clients import is_line_active
from switchtally.functions.columns import first_matching_label, sum_columns
from switchtally.functions.numbers import int_div, lower_median
from switchtally.functions.times import (
    DAY,
    MINUTE,
    DatetimeLike,
    instant,
    local_date,
    add_seconds,
    seconds_between,
)
from switchtally.operators.dimensions import deduplicate_plans
from switchtally.operators.profiles import (
    CustomerDimensions,
    with_account,
    with_profile,
)
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_day,
    with_running_aggregates,
)
from switchtally.operators.sessions import with_stop_time
from switchtally.operators.timelines import count_session_events
from switchtally.runtime import materialize
from switchtally.schemas import COUNTERS, SESSION_KEY


def detect_upload_spikes(
    daily_usage: DataFrame,
    customers: CustomerDimensions,
    min_bytes: int = 100_000_000,
    factor: int = 10,
    min_history: int = 3,
) -> DataFrame:
    """Find days when a subscriber uploaded at least ``factor`` times its median of the prior week."""
    baseline_window = (
        Window.partitionBy("id_subscriber")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-7, -1)
    )
    upload_bytes = F.col("up_tx")
    spikes = (
        daily_usage.withColumn(
            "earlier", F.collect_list(upload_bytes).over(baseline_window)
        )
        .select(
            "id_subscriber",
            "usage_date",
            upload_bytes,
            lower_median("earlier").alias("baseline_up_tx"),
            F.size("earlier").alias("history_days"),
        )
        .filter(F.col("history_days") >= min_history)
        .filter(
            (upload_bytes >= min_bytes)
            & (upload_bytes >= F.col("baseline_up_tx") * factor)
        )
    )
    return with_profile(spikes, customers, "name", "email", "phones")


def detect_cloned_sessions(sessions: DataFrame) -> DataFrame:
    """Find sessions that start while their subscriber is active on another switch.

    Overlaps are counted rather than enumerated. One sweep-line pass counts a subscriber's active
    sessions per switch, a second counts them overall, and the difference is the count elsewhere.
    """
    subscriber_key = "id_subscriber"
    day_bucket = bucket_by_day("at")
    intervals = materialize(
        sessions.select(*SESSION_KEY, "start_session", "end_session", "duration")
    )
    event_counts = count_session_events(intervals, subscriber_key, "id_psx")
    switch_concurrency = materialize(
        with_running_aggregates(
            event_counts,
            [subscriber_key, "id_psx"],
            ["at"],
            day_bucket,
            here=RunningAggregate(F.sum, "change"),
        )
    )

    active_on_switch = F.col("here")
    switch_count_delta = (active_on_switch > 0).cast("int") - (
        active_on_switch - F.col("change") > 0
    ).cast("int")
    total_concurrency = with_running_aggregates(
        switch_concurrency.groupBy(subscriber_key, "at").agg(
            F.sum("change").alias("change"),
            F.sum(switch_count_delta).alias("turned_busy"),
        ),
        [subscriber_key],
        ["at"],
        day_bucket,
        anywhere=RunningAggregate(F.sum, "change"),
        busy_switches=RunningAggregate(F.sum, "turned_busy"),
    )
    overlapping_starts = (
        switch_concurrency.filter(F.col("started") > 0)
        .join(
            total_concurrency.filter(F.col("busy_switches") > 1), [subscriber_key, "at"]
        )
        .select(
            subscriber_key,
            "id_psx",
            F.col("at").alias("start_session"),
            (F.col("anywhere") - active_on_switch).alias("other_sessions"),
            (F.col("busy_switches") - 1).cast("int").alias("other_switches"),
        )
    )
    return (
        with_stop_time(intervals)
        .join(overlapping_starts, [subscriber_key, "id_psx", "start_session"])
        .select(*SESSION_KEY, "start_session", "other_sessions", "other_switches")
    )


def detect_unauthorized_traffic(
    sessions: DataFrame, subscribers: DataFrame, accounts: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return subscribers with traffic but no active line, account or enabled plan, with the reason."""
    usage = sessions.groupBy("id_subscriber").agg(
        F.count("*").alias("sessions"),
        *sum_columns(COUNTERS),
        F.max("start_session").alias("last_start"),
    )
    plan_lookup = deduplicate_plans(plans).select(
        F.col("id").alias("offered_plan"), "enabled"
    )
    violation_rules = {
        "unknown_subscriber": ~F.col("has_line"),
        "line_not_on": ~is_line_active(),
        "no_account": ~F.col("has_account"),
        "unknown_plan": F.col("offered_plan").isNull(),
        "plan_disabled": ~F.col("enabled"),
    }
    return (
        with_account(usage, subscribers, accounts)
        .join(plan_lookup, F.col("id_plan") == F.col("offered_plan"), "left")
        .withColumn("reason", first_matching_label(violation_rules))
        .dropna(subset="reason")
        .select("id_subscriber", "reason", "sessions", *COUNTERS, "last_start")
    )


def detect_reconnect_storms(
    sessions: DataFrame, min_burst: int = 10, window_seconds: int = 600
) -> DataFrame:
    """Find days with at least ``min_burst`` session starts within ``window_seconds``.

    The window is partitioned by subscriber, switch and day. Starts near the end of a day are
    replicated into the next day's partition to catch bursts that span midnight.
    """
    if not 0 < window_seconds <= DAY // 2:
        raise ValueError("a burst lasts from one second to half a day")
    start_time = F.col("start_session")
    burst_size = F.col("burst")
    keys = ("id_subscriber", "id_psx", "start_date")
    window_dates = F.array_distinct(
        F.array("own_date", local_date(add_seconds(start_time, window_seconds - 1)))
    )
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_seconds(start_time))
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        sessions.groupBy("id_subscriber", "id_psx", start_time)
        .count()
        .withColumn("own_date", local_date(start_time))
        .withColumn("start_date", F.explode(window_dates))
        .withColumn("burst", F.sum("count").over(trailing_window))
        .filter((F.col("start_date") == F.col("own_date")) & (burst_size >= min_burst))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("storm_sessions"),
            F.max(burst_size).alias("peak_burst"),
            F.min(F.struct(-burst_size, start_time))["start_session"].alias("peak_at"),
        )
    )


def detect_beaconing(
    sessions: DataFrame, min_gaps: int = 10, min_minutes: int = 5
) -> DataFrame:
    """Find subscribers for whom at least half the gaps between session starts are equal, to the minute."""
    starts = sessions.select(
        "id_subscriber", F.col("start_session").alias("at")
    ).distinct()
    previous_start = RunningAggregate(F.max, "at", before=True)
    gap_minutes = int_div(seconds_between("previous", "at") + MINUTE // 2, MINUTE)
    candidate_period = F.struct((-F.col("count")).alias("rarity"), "minutes", "count")
    return (
        with_running_aggregates(
            starts,
            ["id_subscriber"],
            ["at"],
            bucket_by_day("at"),
            previous=previous_start,
        )
        .dropna(subset="previous")
        .groupBy("id_subscriber", gap_minutes.alias("minutes"))
        .count()
        .groupBy("id_subscriber")
        .agg(
            F.sum("count").alias("gaps"),
            F.min(F.when(F.col("minutes") >= min_minutes, candidate_period)).alias(
                "period"
            ),
        )
        .filter(
            (F.col("gaps") >= min_gaps) & (F.col("period.count") * 2 >= F.col("gaps"))
        )
        .select(
            "id_subscriber",
            "gaps",
            F.col("period.minutes").alias("period_minutes"),
            F.col("period.count").alias("period_gaps"),
            (F.col("period.count") / F.col("gaps")).alias("regularity"),
        )
    )


def find_sessions_active_at(
    sessions: DataFrame, customers: CustomerDimensions, as_of: DatetimeLike
) -> DataFrame:
    """Return the sessions active at ``as_of``, enriched with customer profiles."""
    as_of_time = instant(as_of)
    active = with_stop_time(sessions).filter(
        (F.col("start_session") <= as_of_time) & (as_of_time < F.col("stop"))
    )
    return with_profile(active.drop("stop"), customers)
