"""Live operational monitoring tables: switch load, plan traffic, late reports and floods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchtally.functions.clients import type_label
from switchtally.functions.columns import sum_columns
from switchtally.functions.numbers import total_bytes
from switchtally.functions.times import HOUR, day_key, floor_timestamp
from switchtally.jobs.dimensions import read_profiles
from switchtally.operators.heavy_hitters import update_summary
from switchtally.operators.messages import decode_messages, landed_reports
from switchtally.operators.reports import parse_reports, with_slot
from switchtally.operators.triggers import find_late_reports
from switchtally.runtime import cached, spread
from switchtally.schemas import COUNTERS
from switchtally.streaming.followers import follow
from switchtally.streaming.runner import start_streaming_load
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.lookups import upsert_aggregates
from switchtally.warehouse.tables import Table

SWITCH_LOAD = Table(
    "dm",
    "switch_load",
    """id_psx bigint, window_start timestamp, deliveries bigint, closed_reports bigint,
    up_tx bigint, down_tx bigint, max_report_bytes bigint, window_day int""",
    partition_by=("window_day",),
    sort_by=("id_psx", "window_start"),
)
PLAN_TRAFFIC = Table(
    "dm",
    "plan_traffic",
    """hour_start timestamp, id_plan bigint, client_type string, plan_name string,
    deliveries bigint, up_tx bigint, down_tx bigint, last_sent_at timestamp, sent_day int""",
    partition_by=("sent_day",),
    sort_by=("hour_start", "id_plan"),
)
LATE_REPORTS = Table(
    "dm",
    "late_reports",
    """seq bigint, id_psx bigint, source_file string, slot timestamp, newest_slot timestamp,
    minutes_behind bigint""",
)
LATEST_SLOTS = Table("state", "newest_slots", "id_psx bigint, slot timestamp")
FLOOD_SUMMARY = Table(
    "state", "flood_summary", "id_subscriber bigint, estimated_rows bigint"
)


def track_switch_load(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate deliveries per switch into ``SWITCH_LOAD``, in one-hour windows sliding every ten minutes.

    Each batch is upserted into the days it affects, so late rows are never dropped and the stream is stateless.
    """
    agg_exprs = *sum_columns(("deliveries", "closed_reports", *COUNTERS)), F.max(
        "max_report_bytes"
    ).alias("max_report_bytes")

    def process_batch(load: Load, batch: DataFrame) -> None:
        windows = parse_reports(batch).select(
            "id_psx",
            F.window("created_at", "1 hour", "10 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("deliveries"),
            F.col("end_session").isNotNull().cast("int").alias("closed_reports"),
            *COUNTERS,
            total_bytes().alias("max_report_bytes"),
        )
        updates = windows.withColumn("window_day", day_key("window_start"))
        upsert_aggregates(
            load,
            SWITCH_LOAD,
            updates,
            ["window_day", "id_psx", "window_start"],
            *agg_exprs,
        )

    return follow(staged, warehouse, "switch_load", process_batch, every)


def track_plan_traffic(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate hourly traffic per plan and client type into ``PLAN_TRAFFIC``, counting every delivery.

    Each batch is pre-aggregated by subscriber, so a high-volume gateway needs one lookup per hour of data.
    """

    def process_batch(load: Load, batch: DataFrame) -> None:
        raw_reports = landed_reports(
            decode_messages(spread(batch, "msg_offset")), created_at=F.col("sent_at")
        )
        hourly = (
            parse_reports(raw_reports)
            .groupBy(
                "id_subscriber",
                floor_timestamp("created_at", HOUR).alias("hour_start"),
                day_key("created_at").alias("sent_day"),
            )
            .agg(
                F.count("*").alias("deliveries"),
                *sum_columns(COUNTERS),
                F.max("created_at").alias("last_sent_at"),
            )
        )
        enriched = read_profiles(warehouse).attach(
            hourly, "id_plan", "client_type", "plan_name"
        )
        upsert_aggregates(
            load,
            PLAN_TRAFFIC,
            enriched.withColumn("client_type", type_label()),
            ["sent_day", "hour_start", "id_plan", "client_type"],
            *sum_columns(("deliveries", *COUNTERS)),
            F.max_by("plan_name", "last_sent_at").alias("plan_name"),
            F.max("last_sent_at").alias("last_sent_at"),
        )

    return start_streaming_load(
        messages.drop("headers"), warehouse, "plan_traffic", process_batch, every
    )


def flag_late_reports(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None, minutes: int = 30
) -> StreamingQuery:
    """Append rows that lag their switch's latest slot to ``LATE_REPORTS``, with ``minutes`` as the threshold."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        latest_slots = LATEST_SLOTS.conform(warehouse.read(LATEST_SLOTS))
        with cached(
            with_slot(batch.select("seq", "id_psx", "source_file"))
        ) as batch_slots:
            slots = latest_slots.unionByName(LATEST_SLOTS.conform(batch_slots))
            load.write(
                {
                    LATE_REPORTS: find_late_reports(latest_slots, batch_slots, minutes),
                    LATEST_SLOTS: slots.groupBy("id_psx").agg(
                        F.max("slot").alias("slot")
                    ),
                }
            )
        load.replace(LATEST_SLOTS)

    return follow(staged, warehouse, "late_reports", process_batch, every)


def track_floods(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    counters: int = 2000,
) -> StreamingQuery:
    """Track the subscribers with the most rows in ``FLOOD_SUMMARY``, a fixed-size heavy-hitters summary."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        load.write(
            {
                FLOOD_SUMMARY: update_summary(
                    warehouse.read(FLOOD_SUMMARY), batch, counters
                )
            }
        )
        load.replace(FLOOD_SUMMARY)

    return follow(staged, warehouse, "floods", process_batch, every)
