"""Queries that monitor switch feed health."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.functions.times import DatetimeLike
from switchtally.operators import health
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import tables_at

_GAPS_SQL = f"""{sql.SESSIONS}, {sql.SLOTTED}, gaps AS (
    SELECT id_psx, slot + INTERVAL 10 MINUTES AS first_missing, psx,
        next_slot - INTERVAL 10 MINUTES AS last_missing,
        CAST((epoch(next_slot) - epoch(slot)) / 600 - 1 AS BIGINT) AS missing_slots
    FROM (SELECT min(id) AS id_psx, psx, slot,
              lead(slot) OVER (PARTITION BY psx ORDER BY slot) AS next_slot
          FROM slotted JOIN switch_attrs ON psx = substr(source_file, 5, 4) GROUP BY psx, slot)
    WHERE missing_slots > 0)"""


def switch_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each switch's feed. Duplicates cannot affect the result, so deduplication is skipped."""
    tables = tables_at(spark, data_dir)
    return health.find_feed_gaps(
        tables.report_copies(), tables.dimension("switch_attrs")
    )


SWITCH_FEED_GAPS_SQL = sql.statement(_GAPS_SQL, "SELECT * FROM gaps")


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers disconnected by each outage, and how many changed switches or reconnected."""
    sessions = tables_at(spark, data_dir).sessions()
    return health.compute_outage_impact(switch_feed_gaps(spark, data_dir), sessions)


OUTAGE_IMPACT_SQL = sql.statement(
    _GAPS_SQL,
    """victims AS (
        SELECT DISTINCT gaps.id_psx, first_missing, last_missing, id_subscriber
        FROM gaps LEFT JOIN sessions ON sessions.id_psx = gaps.id_psx
            AND end_session >= first_missing - INTERVAL 20 MINUTES
            AND end_session < first_missing - INTERVAL 10 MINUTES
        WHERE missing_slots >= 3)""",
    """SELECT victims.id_psx, first_missing, last_missing,
        count(DISTINCT id_subscriber) AS dropped,
        count(DISTINCT id_subscriber) FILTER (sessions.id_psx != victims.id_psx
            AND start_session >= first_missing - INTERVAL 10 MINUTES
            AND start_session < last_missing) AS moved,
        count(DISTINCT id_subscriber) FILTER (sessions.id_psx = victims.id_psx
            AND start_session >= last_missing
            AND start_session < last_missing + INTERVAL 1 HOUR) AS returned
    FROM victims LEFT JOIN sessions USING (id_subscriber) GROUP BY 1, 2, 3""",
)


def stale_open_sessions(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-05 00:10:00"
) -> DataFrame:
    """Find open sessions whose last report arrived more than an hour before ``as_of``."""
    return health.find_stale_sessions(tables_at(spark, data_dir).partials(), as_of)


STALE_OPEN_SESSIONS_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT {sql.KEY}, min(start_session) AS start_session, max(created_at) AS last_heard,
        (epoch_us({sql.from_moscow_time("'2024-03-05 00:10:00'")}) - epoch_us(last_heard))
            // 1000000 AS silent_seconds,
        count(*) AS reports, {sql.SUMS}
    FROM reports GROUP BY {sql.KEY}
    HAVING count(end_session) = 0 AND last_heard < {sql.from_moscow_time("'2024-03-04 23:10:00'")}""",
)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the end of a report's slot and its arrival in the warehouse."""
    return health.ingest_lag(tables_at(spark, data_dir).staged())


INGEST_LAG_SQL = f"""
    SELECT id_psx, {sql.date_of("created_at")} AS ingest_date, count(*) AS deliveries,
        count(*) FILTER (delay > 600) AS late_deliveries,
        list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_seconds,
        list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_seconds,
        max(delay) AS max_seconds
    FROM (SELECT *, CAST(floor(epoch(created_at)) - epoch({sql.SLOT}) AS BIGINT) AS delay
          FROM stg_reports)
    WHERE delay IS NOT NULL GROUP BY ALL"""
