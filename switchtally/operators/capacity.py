"""Switch capacity metrics: load per slot and hour, peaks, percentiles and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchtally.feeds import SLOT_SECONDS
from switchtally.functions.columns import first_matching_label, sum_columns
from switchtally.functions.numbers import lower_median, total_bytes
from switchtally.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    local_date,
    add_seconds,
)
from switchtally.operators.reports import with_slot
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_day,
    with_running_aggregates,
)
from switchtally.operators.timelines import count_session_events
from switchtally.runtime import materialize
from switchtally.schemas import COUNTERS

SLOTS_PER_HOUR = HOUR // SLOT_SECONDS
SLOTS_PER_DAY = DAY // SLOT_SECONDS


def aggregate_slot_traffic(reports: DataFrame) -> DataFrame:
    """Aggregate report counts, subscriber counts, bytes and throughput per switch and ten-minute slot."""
    return (
        with_slot(reports)
        .groupBy("id_psx", "slot")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("id_subscriber").alias("subscribers"),
            F.count("end_session").alias("closed_reports"),
            *sum_columns(COUNTERS),
        )
        .withColumn("total_bytes", total_bytes())
        .withColumn(
            "mbit_per_s", F.col("total_bytes") * 8.0 / (SLOT_SECONDS * 1_000_000)
        )
    )


def aggregate_slot_bytes(reports: DataFrame) -> DataFrame:
    """Compute only the ``total_bytes`` of ``aggregate_slot_traffic``, parsing each file name just once."""
    file_totals = reports.groupBy("id_psx", "source_file").agg(
        F.sum(total_bytes()).alias("total_bytes")
    )
    return (
        with_slot(file_totals)
        .groupBy("id_psx", "slot")
        .agg(*sum_columns(["total_bytes"]))
    )


def compute_load_percentiles(slots: DataFrame) -> DataFrame:
    """Compute each switch's daily median, 95th-percentile and peak slot load, treating missing slots as 0."""
    # The collected list is bounded by the number of slots in a day.
    daily_loads = slots.groupBy("id_psx", local_date("slot").alias("slot_date")).agg(
        F.collect_list("total_bytes").alias("loads")
    )
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), SLOTS_PER_DAY - F.size("loads")
    )
    sorted_loads = F.col("ascending")

    def nearest_rank(percentile: int) -> Column:
        return F.element_at(
            sorted_loads, F.ceil(F.size(sorted_loads) * percentile / 100).cast("int")
        )

    return daily_loads.withColumn(
        "ascending", F.sort_array(F.concat("loads", zero_padding))
    ).select(
        "id_psx",
        "slot_date",
        F.size("loads").alias("slots_reported"),
        nearest_rank(50).alias("p50_bytes"),
        nearest_rank(95).alias("p95_bytes"),
        nearest_rank(100).alias("max_bytes"),
    )


def detect_load_anomalies(
    slots: DataFrame, factor: int = 3, history_days: int = 7, min_history_days: int = 3
) -> DataFrame:
    """Find slots whose traffic is over ``factor`` times above or below that slot's median on previous days."""
    epoch_seconds = F.unix_seconds("slot")
    history_window = (
        Window.partitionBy("id_psx", F.pmod(epoch_seconds, F.lit(DAY)))
        .orderBy(epoch_seconds)
        .rangeBetween(-history_days * DAY, -DAY)
    )
    load = F.col("total_bytes")
    baseline = F.col("baseline_bytes")
    anomaly_kind = first_matching_label(
        {"surge": load > baseline * factor, "drop": load * factor < baseline}
    )
    return (
        slots.withColumn("earlier", F.collect_list(load).over(history_window))
        .withColumns(
            {
                "baseline_bytes": lower_median("earlier"),
                "history_days": F.size("earlier"),
            }
        )
        .filter((F.col("history_days") >= min_history_days) & (baseline > 0))
        .select(
            "id_psx", "slot", anomaly_kind.alias("kind"), load, baseline, "history_days"
        )
        .dropna(subset="kind")
    )


def find_busy_hours(reports: DataFrame) -> DataFrame:
    """Find each switch's daily busy hour (six consecutive slots) and its top subscriber by traffic.

    Busy hours are selected from slot totals; per-subscriber totals are computed only for those hours.
    """
    traffic = materialize(
        with_slot(reports).select(
            "id_psx", "slot", "id_subscriber", total_bytes().alias("bytes")
        )
    )

    def explode_hour_slots(
        df: DataFrame, start_column: str, direction: int, output_column: str
    ) -> DataFrame:
        offsets = [direction * SLOT_SECONDS * step for step in range(SLOTS_PER_HOUR)]
        exploded = df.withColumn("offset", F.explode(F.lit(offsets)))
        return exploded.withColumn(
            output_column, add_seconds(start_column, F.col("offset"))
        )

    slot_totals = traffic.groupBy("id_psx", "slot").agg(F.sum("bytes").alias("bytes"))
    peak_hours = (
        explode_hour_slots(slot_totals, "slot", 1, "last_slot")
        .groupBy("id_psx", "last_slot")
        .agg(F.sum("bytes").alias("bytes"), F.min("offset").alias("nearest"))
        .filter(F.col("nearest") == 0)
        .groupBy("id_psx", local_date("last_slot").alias("slot_date"))
        .agg(
            F.min(F.struct(-F.col("bytes"), "last_slot"))["last_slot"].alias(
                "last_slot"
            )
        )
    )
    peak_slots = materialize(explode_hour_slots(peak_hours, "last_slot", -1, "slot"))
    hour_key = ("id_psx", "slot_date", "last_slot")
    top_subscriber = F.min(F.struct(-F.col("bytes"), "id_subscriber"))["id_subscriber"]
    return (
        traffic.join(peak_slots, ["id_psx", "slot"])
        .groupBy(*hour_key, "id_subscriber")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy(*hour_key)
        .agg(
            F.sum("bytes").alias("total_bytes"),
            F.count("*").alias("subscribers"),
            top_subscriber.alias("top_subscriber"),
            F.max("bytes").alias("top_bytes"),
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each switch's peak concurrent sessions for every hour in which a session starts."""
    events = count_session_events(sessions, "id_psx")
    concurrency = with_running_aggregates(
        events,
        ["id_psx"],
        ["at"],
        bucket_by_day("at"),
        load=RunningAggregate(F.sum, "change"),
    )
    return (
        concurrency.filter(F.col("started") > 0)
        .groupBy("id_psx", floor_timestamp("at", HOUR).alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("load").alias("peak_sessions"),
            F.min(F.struct(-F.col("load"), "at"))["at"].alias("peak_at"),
        )
    )


def prorate_hourly_traffic(
    sessions: DataFrame, max_duration_seconds: int = 7 * DAY
) -> DataFrame:
    """Estimate hourly switch traffic by prorating each session evenly between its start and end.

    A session that is open, has a non-positive duration or exceeds ``max_duration_seconds`` is
    attributed entirely to its start hour.
    """
    start = F.unix_seconds("start_session")
    end = F.unix_seconds("end_session")
    effective_end = F.when(
        (end - start).between(1, max_duration_seconds), end
    ).otherwise(start + 1)
    hours = F.sequence(
        F.unix_seconds(floor_timestamp("start_session", HOUR)),
        effective_end - 1,
        F.lit(HOUR),
    )
    hour = F.col("hour")
    overlap_fraction = (
        F.least(effective_end, hour + HOUR) - F.greatest(start, hour)
    ) / (effective_end - start)
    return (
        sessions.withColumn("hour", F.explode(hours))
        .groupBy("id_psx", F.timestamp_seconds(hour).alias("hour_start"))
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.sum(F.col(counter) * overlap_fraction).alias(counter)
                for counter in COUNTERS
            ),
        )
    )
