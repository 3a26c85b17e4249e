"""Queries that load the warehouse layers from extracts and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchtally.jobs import dashboard, ingest, mart, shards
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.operators.audits import classify_session_changes
from switchtally.operators.reports import parse_reports
from switchtally.plans import common_sql as sql
from switchtally.runtime import materialize, run_concurrently
from switchtally.schemas import SESSION_COLUMNS, SESSION_KEY, TYPED_COLUMNS
from switchtally.sources.extracts import Extracts
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE, REPORTS_TABLE


def build_warehouse_with_view(
    extracts: Extracts, count_copies: bool = False
) -> Warehouse:
    """Load dimensions and session totals into a scratch warehouse and publish the session view."""
    warehouse = Warehouse.scratch(extracts.spark)
    reports = parse_reports(extracts.staged()) if count_copies else extracts.reports()
    run_concurrently(
        extracts.spark,
        lambda: ingest.load_hourly_totals(warehouse, reports),
        lambda: replace_dimensions(warehouse, extracts.customer_exports()),
        lambda: mart.publish_view(warehouse),
    )
    return warehouse


def ods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged rows and return the typed report table, with one row per report."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_reports(
        warehouse, Extracts(spark, data_dir).staged(), "history", with_totals=False
    )
    return warehouse.read(REPORTS_TABLE).select(*TYPED_COLUMNS)


ODS_LOAD_SQL = sql.statement(sql.SESSIONS, "SELECT * EXCLUDE (last_seq) FROM reports")


def dds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reports and return the permanent session table, with one row per session and hour."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_hourly_totals(warehouse, Extracts(spark, data_dir).reports())
    return warehouse.read(PARTIAL_AGGREGATES_TABLE).select(
        "batch_hour", *SESSION_COLUMNS, "end_seq", "ingest_day"
    )


DDS_LOAD_SQL = sql.statement(sql.SESSIONS, sql.PARTIALS, "SELECT * FROM partials")


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged rows directly into one row per session."""
    return Extracts(spark, data_dir).sessions()


SESSION_ROLLUP_SQL = sql.statement(sql.SESSIONS, "SELECT * FROM sessions")


def session_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the published session view."""
    return mart.read_session_view(build_warehouse_with_view(Extracts(spark, data_dir)))


SESSION_MART_SQL = sql.statement(sql.MART, "SELECT * FROM mart")


def delivery_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session view with duplicate report deliveries included in the totals.

    Use this to validate a migration from a warehouse that aggregates reports before
    deduplicating them.
    """
    return mart.read_session_view(
        build_warehouse_with_view(Extracts(spark, data_dir), count_copies=True)
    )


DELIVERY_MART_SQL = sql.statement(
    sql.typed(),
    sql.CUSTOMERS,
    sql.enrich_with_profile(
        f"(SELECT {sql.KEY}, {sql.SESSION_AGGREGATES} FROM typed GROUP BY {sql.KEY})"
    ),
    "SELECT * FROM mart",
)


def latest_closed_sessions(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the most recently started closed sessions from the published session view."""
    return mart.latest_closed_sessions(
        build_warehouse_with_view(Extracts(spark, data_dir)), limit
    )


LATEST_CLOSED_SESSIONS_SQL = sql.statement(
    sql.MART,
    f"""SELECT * FROM mart WHERE end_session IS NOT NULL
    ORDER BY start_session DESC, {sql.KEY} LIMIT 1000""",
)


def upsert_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into a populated warehouse and label each session inserted, updated or unchanged."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_reports(warehouse, extracts.staged(), "history")
    before = materialize(mart.read_sessions(warehouse))
    ingest.upsert_messages(warehouse, extracts.table("report_messages"), "messages")
    return classify_session_changes(before, mart.read_sessions(warehouse))


UPSERT_NEW_REPORTS_SQL = sql.statement(
    sql.MESSAGES,
    sql.union_with_staging("landed"),
    sql.sessions("stg_reports", "old_"),
    sql.sessions("combined"),
    f"""SELECT sessions.*, CASE
        WHEN old_sessions.start_session IS NULL THEN 'inserted'
        WHEN old_sessions IS DISTINCT FROM sessions THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM sessions LEFT JOIN old_sessions USING ({sql.KEY})""",
)


def refresh_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's client and plan from the view, before and after loading a new account export."""
    extracts = Extracts(spark, data_dir)
    warehouse = build_warehouse_with_view(extracts)
    old_plan = F.col("id_plan").alias("old_id_plan")
    before = materialize(
        mart.read_session_view(warehouse).select(*SESSION_KEY, "id_client", old_plan)
    )
    replace_dimensions(warehouse, {"accounts": extracts.table("accounts_next")})
    refreshed_columns = ("contract", "email", "id_plan", "plan_name")
    after = mart.read_session_view(warehouse).select(*SESSION_KEY, *refreshed_columns)
    return before.join(after, list(SESSION_KEY))


REFRESH_LOOKUPS_SQL = sql.statement(
    sql.MART,
    f"""refreshed AS (
        WITH accounts AS (SELECT * FROM accounts_next), {sql.ACCOUNT}, {sql.enrich_with_profile("sessions")}
        SELECT * FROM mart)""",
    f"""SELECT {sql.KEY}, mart.id_client, mart.id_plan AS old_id_plan, refreshed.contract,
        refreshed.email, refreshed.id_plan, refreshed.plan_name
    FROM mart JOIN refreshed USING ({sql.KEY})""",
)


def shard_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact layers sharded by subscriber and return each subscriber's shard and row counts."""
    warehouse = Warehouse.scratch(spark, shards.DEFAULT_SHARDS)
    ingest.load_history(warehouse, Extracts(spark, data_dir).staged())
    return shards.totals_by_subscriber(warehouse).select(
        "id_subscriber", "stg_rows", "ods_rows", "sessions", "shard"
    )


SHARD_BY_SUBSCRIBER_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT id_subscriber, count(*) AS stg_rows,
        (SELECT count(*) FROM reports WHERE id_subscriber = staged.id_subscriber) AS ods_rows,
        (SELECT count(*) FROM sessions WHERE id_subscriber = staged.id_subscriber) AS sessions,
        {sql.shard_of(shards.DEFAULT_SHARDS)} AS shard
    FROM stg_reports AS staged GROUP BY id_subscriber""",
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: dashboard.Filters = dashboard.Filters()
) -> DataFrame:
    """Compute the data points for all dashboard charts from the published session view."""
    return dashboard.refresh_dashboard(
        build_warehouse_with_view(Extracts(spark, data_dir)), filters
    )


def _chart_sql(chart: str, label_expr: str, extra_clauses: str = "") -> str:
    return f"""(SELECT '{chart}' AS chart, {label_expr} AS label, count(*) AS sessions,
        count(*) - count(end_session) AS open_sessions,
        count(DISTINCT id_subscriber) AS subscribers, {sql.SUMS} FROM mart GROUP BY 1, 2 {extra_clauses})"""


DASHBOARD_REFRESH_SQL = sql.statement(
    sql.MART,
    " UNION ALL ".join(
        [
            _chart_sql("total", "'ALL'"),
            _chart_sql(
                "by_hour",
                f"strftime({sql.local('start_session')}, '%Y-%m-%d %H:00:00')",
            ),
            _chart_sql("by_switch", "CAST(id_psx AS VARCHAR)"),
            _chart_sql("by_plan", "concat_ws(' ', id_plan, nullif(plan_name, ''))"),
            _chart_sql("by_client_type", "coalesce(client_type, 'Unknown')"),
            _chart_sql(
                "top_subscribers",
                "concat_ws(' ', id_subscriber, name)",
                "ORDER BY sum(mart.up_tx + mart.down_tx) DESC, min(id_subscriber) LIMIT 20",
            ),
        ]
    ),
)
