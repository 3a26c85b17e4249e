"""Queries for abuse detection and point-in-time session lookups."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.functions.times import DatetimeLike
from switchtally.operators import security
from switchtally.operators.usage import aggregate_daily_usage
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import tables_at
from switchtally.schemas import UNKNOWN_CLIENT_ID


def upload_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a subscriber's upload volume far exceeds their rolling baseline."""
    tables = tables_at(spark, data_dir)
    return security.detect_upload_spikes(
        aggregate_daily_usage(tables.sessions()), tables.customers()
    )


UPLOAD_SPIKES_SQL = sql.statement(
    sql.SESSIONS,
    sql.DAILY_USAGE,
    sql.CUSTOMERS,
    """judged AS (
        SELECT id_subscriber, this.usage_date, this.up_tx,
            list_sort(list(past.up_tx))[(count(*) + 1) // 2] AS baseline_up_tx,
            CAST(count(*) AS INTEGER) AS history_days
        FROM daily AS this JOIN daily AS past USING (id_subscriber)
        WHERE this.usage_date - past.usage_date BETWEEN 1 AND 7 GROUP BY ALL)""",
    sql.enrich_with_profile("judged"),
    """SELECT id_subscriber, usage_date, up_tx, baseline_up_tx, history_days, name, email, phones
    FROM mart WHERE history_days >= 3 AND up_tx >= 100000000 AND up_tx >= 10 * baseline_up_tx""",
)


def cloned_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that start while the subscriber has an active session on another switch."""
    return security.detect_cloned_sessions(tables_at(spark, data_dir).sessions())


CLONED_SUBSCRIBER_SESSIONS_SQL = sql.statement(
    sql.SESSIONS,
    sql.INTERVALS,
    """SELECT this.id_psx, this.id_session, id_subscriber, this.start_session,
        count(*) AS other_sessions, CAST(count(DISTINCT other.id_psx) AS INTEGER) AS other_switches
    FROM intervals AS this JOIN intervals AS other USING (id_subscriber)
    WHERE other.id_psx != this.id_psx
        AND other.start_session <= this.start_session AND this.start_session < other.stop
    GROUP BY ALL""",
)


def unauthorized_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who have traffic but lack an active line, an account or a valid plan."""
    tables = tables_at(spark, data_dir)
    dimensions = map(tables.dimension, ("subscribers", "accounts", "tariff_plans"))
    return security.detect_unauthorized_traffic(tables.sessions(), *dimensions)


UNAUTHORIZED_TRAFFIC_SQL = sql.statement(
    sql.SESSIONS,
    sql.LINE,
    sql.ACCOUNT,
    sql.PLAN,
    f"""SELECT id_subscriber, CASE
            WHEN line.id IS NULL THEN 'unknown_subscriber'
            WHEN upper(trim(status, ' ')) != 'ON' THEN 'line_not_on'
            WHEN account.id IS NULL THEN 'no_account'
            WHEN plan.id IS NULL THEN 'unknown_plan'
            WHEN NOT enabled THEN 'plan_disabled' END AS reason,
        count(*) AS sessions, {sql.COUNTER_SUMS}, max(start_session) AS last_start
    FROM sessions LEFT JOIN line ON line.id = id_subscriber
    LEFT JOIN account ON account.id = coalesce(id_client, '{UNKNOWN_CLIENT_ID}')
    LEFT JOIN plan ON plan.id = coalesce(id_plan, 0)
    WHERE reason IS NOT NULL GROUP BY ALL""",
)


def reconnect_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who open at least ten sessions on one switch within ten minutes."""
    return security.detect_reconnect_storms(tables_at(spark, data_dir).sessions())


RECONNECT_STORMS_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT id_subscriber, id_psx, {sql.date_of("start_session")} AS start_date,
        count(*) AS storm_sessions, max(burst) AS peak_burst,
        first(start_session ORDER BY burst DESC, start_session) AS peak_at
    FROM (SELECT *, count(*) OVER (PARTITION BY id_subscriber, id_psx
              ORDER BY epoch(start_session) RANGE 599 PRECEDING) AS burst FROM sessions)
    WHERE burst >= 10 GROUP BY ALL""",
)


def beaconing_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers whose sessions start at regular intervals."""
    return security.detect_beaconing(tables_at(spark, data_dir).sessions())


BEACONING_SUBSCRIBERS_SQL = sql.statement(
    sql.SESSIONS,
    """pauses AS (
        SELECT id_subscriber, CAST(floor((epoch(start_session) - epoch(lag(start_session) OVER (
            PARTITION BY id_subscriber ORDER BY start_session))) / 60 + 0.5) AS BIGINT) AS pause
        FROM (SELECT DISTINCT id_subscriber, start_session FROM sessions))""",
    """periods AS (
        SELECT id_subscriber, gaps, pause AS period_minutes, count(*) AS period_gaps
        FROM (SELECT *, count(pause) OVER (PARTITION BY id_subscriber) AS gaps FROM pauses)
        WHERE pause >= 5 GROUP BY id_subscriber, gaps, pause
        QUALIFY row_number() OVER (
            PARTITION BY id_subscriber ORDER BY period_gaps DESC, pause) = 1)""",
    """SELECT *, period_gaps / gaps AS regularity FROM periods
    WHERE gaps >= 10 AND 2 * period_gaps >= gaps""",
)


def sessions_active_at(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-01 19:45:00"
) -> DataFrame:
    """Return the sessions active at ``as_of``, with contract and contact details."""
    tables = tables_at(spark, data_dir)
    return security.find_sessions_active_at(
        tables.sessions(), tables.customers(), as_of
    )


SESSIONS_ACTIVE_AT_SQL = sql.statement(
    sql.MART,
    f"""SELECT * FROM mart WHERE start_session <= {sql.from_moscow_time("'2024-03-01 19:45:00'")}
        AND coalesce(end_session, start_session + to_seconds(duration))
            > {sql.from_moscow_time("'2024-03-01 19:45:00'")}""",
)
