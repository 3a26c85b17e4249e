"""Usage by subscriber, client, plan and day."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.functions.times import DatetimeLike
from switchtally.jobs import sketches
from switchtally.operators import timelines, usage
from switchtally.plans import common_sql as sql
from switchtally.plans.inputs import sessions_with_plan, tables_at
from switchtally.warehouse import Warehouse


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, online time and bytes per subscriber and day."""
    return usage.aggregate_daily_usage(tables_at(spark, data_dir).sessions())


SUBSCRIBER_DAILY_USAGE_SQL = sql.statement(
    sql.SESSIONS, sql.DAILY_USAGE, "SELECT * FROM daily"
)


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day, switch, plan and client type, with all subtotals."""
    tables = tables_at(spark, data_dir)
    return usage.traffic_cube(tables.sessions(), tables.customers())


TRAFFIC_CUBE_SQL = sql.statement(
    sql.MART,
    f"""SELECT coalesce(CAST(usage_date AS VARCHAR), 'ALL') AS day_label,
        coalesce(CAST(id_psx AS VARCHAR), 'ALL') AS switch_label,
        coalesce(CAST(id_plan AS VARCHAR), 'ALL') AS plan_label,
        coalesce(kind, 'ALL') AS type_label,
        count(*) AS sessions, count(DISTINCT id_subscriber) AS subscribers, {sql.SUMS}
    FROM (SELECT *, {sql.date_of("start_session")} AS usage_date,
              coalesce(client_type, 'Unknown') AS kind FROM mart)
    GROUP BY CUBE (usage_date, id_psx, id_plan, kind) HAVING count(*) > 0""",
)


def top_subscribers_daily(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return each day's ``top_n`` subscribers by total bytes."""
    tables = tables_at(spark, data_dir)
    return usage.top_subscribers(
        usage.aggregate_daily_usage(tables.sessions()), tables.customers(), top_n
    )


TOP_SUBSCRIBERS_DAILY_SQL = sql.statement(
    sql.SESSIONS,
    sql.DAILY_USAGE,
    sql.CUSTOMERS,
    sql.enrich_with_profile("(SELECT *, up_tx + down_tx AS total_bytes FROM daily)"),
    """SELECT usage_date, CAST(row_number() OVER (
            PARTITION BY usage_date ORDER BY total_bytes DESC, id_subscriber) AS INTEGER) AS place,
        id_subscriber, total_bytes,
        total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY usage_date), 0) AS day_share,
        name, client_type, plan_name
    FROM mart QUALIFY place <= 100""",
)


def client_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's usage across all its subscriber lines."""
    tables = tables_at(spark, data_dir)
    return usage.build_client_statements(tables.sessions(), tables.customers())


CLIENT_USAGE_STATEMENT_SQL = sql.statement(
    sql.MART,
    f"""SELECT id_client, contract, name, client_type, plan_name,
        count(DISTINCT id_subscriber) AS subscribers, count(*) AS sessions, {sql.SUMS},
        min(start_session) AS first_start, max(start_session) AS last_start,
        first(id_subscriber ORDER BY line_bytes DESC, id_subscriber) AS top_subscriber
    FROM (SELECT *, sum(up_tx + down_tx) OVER (PARTITION BY id_subscriber) AS line_bytes FROM mart)
    GROUP BY ALL""",
)


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of closed session durations for each switch."""
    return usage.compute_duration_histogram(tables_at(spark, data_dir).sessions())


SESSION_DURATION_HISTOGRAM_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT *, sum(sessions) OVER (PARTITION BY id_psx ORDER BY bucket_seconds)
        / sum(sessions) OVER (PARTITION BY id_psx) AS cumulative_share
    FROM (SELECT id_psx, bucket_seconds, count(*) AS sessions,
              {sql.total("up_tx + down_tx", "total_bytes")}
          FROM (SELECT *, (SELECT coalesce(max(1::BIGINT << bit), 0) FROM range(62) AS bits(bit)
                           WHERE 1::BIGINT << bit <= duration) AS bucket_seconds FROM sessions)
          WHERE end_session IS NOT NULL GROUP BY ALL)""",
)


def rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling seven-day active, new and retained subscribers."""
    return usage.compute_rolling_activity(tables_at(spark, data_dir).sessions())


ROLLING_ACTIVE_SUBSCRIBERS_SQL = sql.statement(
    sql.SESSIONS,
    sql.DAILY_USAGE,
    """SELECT usage_date, count(*) AS active,
        (SELECT count(DISTINCT id_subscriber) FROM daily
         WHERE daily.usage_date BETWEEN today.usage_date - 6 AND today.usage_date) AS active_7d,
        count(*) FILTER (previous IS NULL) AS first_seen,
        count(*) FILTER (previous = usage_date - 1) AS retained
    FROM (SELECT *, lag(usage_date) OVER (PARTITION BY id_subscriber ORDER BY usage_date) AS previous
          FROM daily) AS today
    GROUP BY usage_date""",
)


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of traffic by subscriber percentile."""
    return usage.compute_traffic_concentration(tables_at(spark, data_dir).sessions())


TRAFFIC_CONCENTRATION_SQL = sql.statement(
    sql.SESSIONS,
    f"""ranked AS (
        SELECT {sql.total("up_tx + down_tx", "amount")}, CAST(ceil(100
            * row_number() OVER (ORDER BY amount DESC, id_subscriber)
            / count(*) OVER ()) AS INTEGER) AS top_percent
        FROM sessions GROUP BY id_subscriber)""",
    f"""SELECT top_percent, count(*) AS subscribers, {sql.total("amount", "total_bytes")},
        min(amount) AS min_bytes, sum(total_bytes) OVER (ORDER BY top_percent)
            / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share
    FROM ranked GROUP BY top_percent""",
)


def idle_subscribers(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-05 00:00:00"
) -> DataFrame:
    """Return enabled subscriber lines that started no session in the three days before ``as_of``."""
    tables = tables_at(spark, data_dir)
    return usage.find_idle_lines(tables.sessions(), tables.customers(), as_of)


IDLE_SUBSCRIBERS_SQL = sql.statement(
    sql.SESSIONS,
    sql.CUSTOMERS,
    sql.enrich_with_profile(
        "(SELECT id AS id_subscriber FROM line WHERE upper(trim(status, ' ')) = 'ON')"
    ),
    f"""SELECT id_subscriber, id_client, name, plan_name, max(start_session) FILTER (
        start_session < {sql.from_moscow_time("'2024-03-05'")}) AS last_start
    FROM mart LEFT JOIN sessions USING (id_subscriber) GROUP BY ALL
    HAVING last_start IS NULL OR last_start < {sql.from_moscow_time("'2024-03-02'")}""",
)


def subscriber_online_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subscriber's sessions into continuous online intervals."""
    return timelines.merge_online_intervals(tables_at(spark, data_dir).sessions())


SUBSCRIBER_ONLINE_SPANS_SQL = sql.statement(
    sql.SESSIONS,
    sql.INTERVALS,
    """openings AS (
        SELECT DISTINCT id_subscriber, start_session AS span_start FROM intervals AS this
        WHERE NOT EXISTS (
            SELECT 1 FROM intervals AS other WHERE other.id_subscriber = this.id_subscriber
            AND other.start_session < this.start_session AND other.stop >= this.start_session))""",
    f"""SELECT intervals.id_subscriber, span_start, max(stop) AS span_end,
        CAST(epoch(max(stop)) - epoch(span_start) AS BIGINT) AS online_seconds,
        count(*) AS sessions, {sql.total("up_tx + down_tx", "total_bytes")}
    FROM intervals ASOF JOIN openings
        ON openings.id_subscriber = intervals.id_subscriber AND start_session >= span_start
    GROUP BY intervals.id_subscriber, span_start""",
)


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers per day and switch, with totals, from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches.add_to_sketches(warehouse, tables_at(spark, data_dir).staged(), "history")
    return sketches.estimate_active_subscribers(warehouse.read(sketches.SKETCHES))


# Exact counts, used to validate the estimates.
EXACT_ACTIVE_SUBSCRIBERS_SQL = f"""
    SELECT coalesce(CAST(ingest_date AS VARCHAR), 'ALL') AS day_label,
        coalesce(CAST(id_psx AS VARCHAR), 'ALL') AS switch_label,
        count(*) AS deliveries, count(DISTINCT id_subscriber) AS subscribers
    FROM (SELECT *, {sql.date_of("created_at")} AS ingest_date FROM stg_reports)
    GROUP BY CUBE (ingest_date, id_psx)"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration and bytes for closed sessions, per plan."""
    return usage.estimate_plan_quantiles(sessions_with_plan(spark, data_dir))


# All values in sorted order, used to validate the approximate quantiles.
SORTED_SESSION_MEASURES_SQL = sql.statement(
    sql.SESSIONS_WITH_PLAN,
    """SELECT id_plan, measure, list(amount ORDER BY amount) AS amounts
    FROM (UNPIVOT planned ON duration, up_tx, down_tx INTO NAME measure VALUE amount)
    WHERE end_session IS NOT NULL GROUP BY ALL""",
)
