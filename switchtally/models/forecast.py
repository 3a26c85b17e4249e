"""Forecast each switch's new sessions per hour from its daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchtally.functions.times import (
    HOUR,
    DatetimeLike,
    instant,
    local_date,
    add_seconds,
    seconds_between,
)


def aggregate_hourly_load(
    sessions: DataFrame, switches: DataFrame, origin: DatetimeLike, history_days: int
) -> DataFrame:
    """Count sessions per listed switch and ``hour``, from ``history_days`` before ``origin`` to a day after.

    Hours are offsets from the origin. Hours with no sessions have a ``load`` of 0.
    """
    first_hour, last_hour = -24 * history_days, 23
    session_counts = (
        sessions.withColumn(
            "hour", F.floor(seconds_between(instant(origin), "start_session") / HOUR)
        )
        .filter(F.col("hour").between(first_hour, last_hour))
        .groupBy("id_psx", "hour")
        .agg(F.count("*").alias("load"))
    )
    hours = F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour)))
    return (
        switches.select(F.col("id").alias("id_psx"), hours.alias("hour"))
        .join(session_counts, ["id_psx", "hour"], "left")
        .fillna({"load": 0})
        .withColumn("hour_start", add_seconds(instant(origin), F.col("hour") * HOUR))
    )


def forecast_load(
    sessions: DataFrame,
    switches: DataFrame,
    origin: DatetimeLike,
    history_days: int = 7,
    switch_weight: float = 0.5,
) -> DataFrame:
    """Forecast the 24 hours from ``origin``, alongside the actual load and a flat baseline.

    A switch's seasonal profile is its median load per hour over training days of the same type
    (weekday or weekend); the median is robust to a single outage or surge. A short history makes
    it noisy, so it is blended with the network-wide profile, scaled to the switch's volume.
    """
    if history_days < 7:
        raise ValueError("a week of training is needed to see both kinds of day")
    is_past = F.col("hour") < 0
    past_load = F.when(is_past, F.col("load"))
    is_weekend = F.weekday(local_date("hour_start")) >= 5

    # These windows run over aggregated data with one row per switch and hour.
    switch_window = Window.partitionBy("id_psx")
    hour_window = Window.partitionBy("hour")
    seasonal_window = Window.partitionBy(
        "id_psx", F.pmod("hour", F.lit(24)), is_weekend
    )
    volume_share = F.try_divide(F.col("size"), F.sum("size").over(hour_window))
    network_profile = F.zeroifnull(F.sum("rhythm").over(hour_window) * volume_share)
    return (
        aggregate_hourly_load(sessions, switches, origin, history_days)
        .withColumn("baseline", F.avg(past_load).over(switch_window))
        .withColumn("rhythm", F.median(past_load).over(seasonal_window))
        .filter(~is_past)
        .withColumn("size", F.sum("rhythm").over(switch_window))
        .select(
            "id_psx",
            "hour_start",
            F.col("load").alias("actual"),
            "baseline",
            (
                switch_weight * F.col("rhythm") + (1 - switch_weight) * network_profile
            ).alias("forecast"),
        )
    )
