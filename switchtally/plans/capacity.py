"""Switch load and capacity queries."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.operators import capacity, timelines
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import tables_at

_SLOTS_SQL = f"""{sql.SESSIONS}, {sql.SLOTTED}, slots AS (
    SELECT id_psx, slot, count(*) AS reports, count(DISTINCT id_subscriber) AS subscribers,
        count(end_session) AS closed_reports, {sql.COUNTER_SUMS},
        {sql.total("up_tx + down_tx", "total_bytes")}, total_bytes * 8 / 600000000 AS mbit_per_s
    FROM slotted GROUP BY id_psx, slot)"""


def switch_slot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per switch and ten-minute slot."""
    return capacity.aggregate_slot_traffic(tables_at(spark, data_dir).reports())


SWITCH_SLOT_TRAFFIC_SQL = sql.statement(_SLOTS_SQL, "SELECT * FROM slots")


def switch_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each switch's daily median, 95th-percentile and peak slot traffic."""
    return capacity.compute_load_percentiles(
        capacity.aggregate_slot_bytes(tables_at(spark, data_dir).reports())
    )


SWITCH_LOAD_PERCENTILES_SQL = sql.statement(
    _SLOTS_SQL,
    f"""SELECT id_psx, slot_date, slots_reported,
        loads[72] AS p50_bytes, loads[137] AS p95_bytes, loads[144] AS max_bytes
    FROM (SELECT id_psx, {sql.date_of("slot")} AS slot_date,
              CAST(count(*) AS INTEGER) AS slots_reported,
              list_sort(list_resize(list(total_bytes), 144, 0)) AS loads
          FROM slots GROUP BY ALL)""",
)


def switch_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which a switch's traffic surges or drops relative to its baseline."""
    return capacity.detect_load_anomalies(
        capacity.aggregate_slot_bytes(tables_at(spark, data_dir).reports())
    )


SWITCH_LOAD_ANOMALIES_SQL = sql.statement(
    _SLOTS_SQL,
    """judged AS (
        SELECT this.id_psx, this.slot, this.total_bytes, CAST(count(*) AS INTEGER) AS history_days,
            list_sort(list(past.total_bytes))[(count(*) + 1) // 2] AS baseline_bytes
        FROM slots AS this JOIN slots AS past ON past.id_psx = this.id_psx
            AND epoch(past.slot) % 86400 = epoch(this.slot) % 86400
            AND epoch(this.slot) - epoch(past.slot) BETWEEN 86400 AND 7 * 86400
        GROUP BY ALL)""",
    """SELECT id_psx, slot, CASE WHEN total_bytes > 3 * baseline_bytes THEN 'surge'
            WHEN 3 * total_bytes < baseline_bytes THEN 'drop' END AS kind,
        total_bytes, baseline_bytes, history_days
    FROM judged WHERE history_days >= 3 AND baseline_bytes > 0 AND kind IS NOT NULL""",
)


def switch_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour per switch and day."""
    return capacity.find_busy_hours(tables_at(spark, data_dir).reports())


SWITCH_BUSY_HOUR_SQL = sql.statement(
    _SLOTS_SQL,
    f"""busiest AS (
        SELECT id_psx, {sql.date_of("slot")} AS slot_date, slot AS last_slot
        FROM (SELECT *, sum(total_bytes) OVER (
                  PARTITION BY id_psx ORDER BY epoch(slot) RANGE 3000 PRECEDING) AS hour_bytes
              FROM slots)
        QUALIFY row_number() OVER (
            PARTITION BY id_psx, slot_date ORDER BY hour_bytes DESC, slot) = 1)""",
    f"""SELECT id_psx, slot_date, last_slot, {sql.total("amount", "total_bytes")},
        count(*) AS subscribers,
        first(id_subscriber ORDER BY amount DESC, id_subscriber) AS top_subscriber,
        max(amount) AS top_bytes
    FROM (SELECT busiest.*, id_subscriber, {sql.total("up_tx + down_tx", "amount")}
          FROM busiest JOIN slotted USING (id_psx)
          WHERE epoch(last_slot) - epoch(slot) BETWEEN 0 AND 3000 GROUP BY ALL)
    GROUP BY ALL""",
)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per switch and hour."""
    return capacity.compute_peak_concurrency(tables_at(spark, data_dir).sessions())


PEAK_CONCURRENT_SESSIONS_SQL = sql.statement(
    sql.SESSIONS,
    sql.INTERVALS,
    f"""SELECT id_psx, {sql.floor_timestamp("start_session", 3600)} AS hour_start, count(*) AS started,
        max(running) AS peak_sessions,
        first(start_session ORDER BY running DESC, start_session) AS peak_at
    FROM (SELECT *, (SELECT count(*) FROM intervals AS other WHERE other.id_psx = this.id_psx
                     AND other.start_session <= this.start_session
                     AND other.stop > this.start_session) AS running
          FROM intervals AS this)
    GROUP BY ALL""",
)


def hourly_prorated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly switch traffic by prorating session totals."""
    return capacity.prorate_hourly_traffic(tables_at(spark, data_dir).sessions())


HOURLY_PRORATED_TRAFFIC_SQL = sql.statement(
    sql.SESSIONS,
    """spread AS (
        SELECT *, CAST(epoch(start_session) AS BIGINT) AS began,
            CAST(epoch(end_session) AS BIGINT) AS ended,
            CASE WHEN ended > began AND ended - began <= 7 * 86400 THEN ended END AS stopped
        FROM sessions)""",
    """shares AS (
        SELECT *, CASE WHEN stopped IS NULL THEN 1
            ELSE (least(stopped, clock + 3600) - greatest(began, clock)) / (stopped - began)
            END AS share
        FROM (SELECT *, unnest(range(CAST(floor(began / 3600) AS BIGINT) * 3600,
                  coalesce(stopped, began + 1), 3600)) AS clock FROM spread))""",
    """SELECT id_psx, to_timestamp(clock) AS hour_start, count(*) AS sessions,
        sum(up_tx * share) AS up_tx, sum(down_tx * share) AS down_tx
    FROM shares GROUP BY ALL""",
)


def switch_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switch transitions between subscribers' consecutive sessions."""
    return timelines.count_handovers(tables_at(spark, data_dir).sessions())


SWITCH_HANDOVERS_SQL = sql.statement(
    sql.SESSIONS,
    """SELECT from_psx, id_psx AS to_psx, count(*) AS moves,
        count(DISTINCT id_subscriber) AS subscribers,
        moves / sum(moves) OVER (PARTITION BY from_psx) AS move_share
    FROM (SELECT *, lag(id_psx) OVER (
              PARTITION BY id_subscriber ORDER BY start_session, id_psx, id_session) AS from_psx
          FROM sessions)
    WHERE from_psx IS NOT NULL GROUP BY from_psx, id_psx""",
)
