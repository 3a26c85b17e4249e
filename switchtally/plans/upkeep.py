"""Compaction, retention, repair and reconciliation plans for a warehouse loaded from extracts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchtally.functions.times import DatetimeLike, instant
from switchtally.jobs import ingest, maintenance, repairs
from switchtally.jobs.dimensions import replace_dimensions
from switchtally.jobs.mart import read_sessions
from switchtally.jobs.summaries import (
    measure_layer_changes,
    late_copies,
    storage_by_layer,
    verify_totals,
)
from switchtally.operators.audits import classify_session_changes
from switchtally.plans import common_sql as sql
from switchtally.plans.audits import MISROUTED_REPORTS_SQL
from switchtally.runtime import materialize
from switchtally.schemas import SESSION_COLUMNS
from switchtally.sources.extracts import Extracts
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import PARTIAL_AGGREGATES_TABLE, REPORTS_TABLE


def compact_dds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after compacting its hourly rows to one per session and ingest day."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_hourly_totals(warehouse, Extracts(spark, data_dir).reports())
    maintenance.compact_totals(warehouse)
    return warehouse.read(PARTIAL_AGGREGATES_TABLE).select(
        "ingest_day", *SESSION_COLUMNS, "end_seq"
    )


COMPACT_DDS_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT {sql.day_key_of("created_at")} AS ingest_day, {sql.KEY}, {sql.SESSION_AGGREGATES},
        max(seq) FILTER (end_session IS NOT NULL) AS end_seq
    FROM reports GROUP BY ALL""",
)


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-05 06:00:00"
) -> DataFrame:
    """Return row counts per fact layer and day, before and after applying retention at ``as_of``."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_history(warehouse, Extracts(spark, data_dir).staged())
    return measure_layer_changes(
        warehouse, partial(maintenance.apply_retention, as_of=as_of)
    )


APPLY_RETENTION_SQL = sql.statement(
    sql.SESSIONS,
    sql.PARTIALS,
    f"""SELECT layer, day_key, count(*) AS rows_before,
        count(*) FILTER (layer = 'dds'
            OR created_at + INTERVAL 72 HOURS > {sql.from_moscow_time("'2024-03-05 06:00:00'")}) AS rows_after
    FROM (SELECT 'stg' AS layer, {sql.day_key_of("created_at")} AS day_key, created_at
          FROM stg_reports
          UNION ALL SELECT 'ods', start_day, created_at FROM reports
          UNION ALL SELECT 'dds', ingest_day, batch_hour FROM partials)
    GROUP BY layer, day_key""",
)


def stored_totals_audit(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-05 06:00:00"
) -> DataFrame:
    """Reconcile stored totals with the reports retained at ``as_of``, counting sessions per switch and verdict."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_reports(warehouse, Extracts(spark, data_dir).staged(), "history")
    maintenance.apply_retention(warehouse, as_of, tables=[REPORTS_TABLE])
    return verify_totals(warehouse)


STORED_TOTALS_AUDIT_SQL = sql.statement(
    sql.SESSIONS,
    f"""SELECT id_psx, CASE WHEN kept = 0 THEN 'expired' WHEN kept < loaded THEN 'partly_expired'
            ELSE 'agrees' END AS verdict, count(*) AS sessions
    FROM (SELECT {sql.KEY}, count(*) AS loaded, count(*) FILTER (
              created_at + INTERVAL 72 HOURS > {sql.from_moscow_time("'2024-03-05 06:00:00'")}) AS kept
          FROM reports GROUP BY {sql.KEY})
    GROUP BY ALL""",
)


def redelivery_after_expiry(
    spark: SparkSession, data_dir: str, as_of: DatetimeLike = "2024-03-07 12:00:00"
) -> DataFrame:
    """Apply retention at ``as_of``, upsert the topic's messages, and return the session totals."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_history(warehouse, extracts.staged())
    maintenance.apply_retention(warehouse, as_of)
    ingest.upsert_messages(warehouse, extracts.table("report_messages"), "messages")
    return late_copies(warehouse, "messages")


REDELIVERY_AFTER_EXPIRY_SQL = sql.statement(
    sql.MESSAGES,
    sql.union_with_staging("landed"),
    sql.sessions("stg_reports", "old_"),
    sql.sessions("combined"),
    sql.typed("landed", "sent"),
    f"gone AS (SELECT * FROM old_reports WHERE NOT {sql.is_retained('2024-03-07 12:00:00')})",
    f"""SELECT sessions.*, coalesce(expired, 0) AS expired_reports, coalesce(late, 0) AS late_copies
    FROM sessions
    LEFT JOIN (SELECT {sql.KEY}, count(*) AS expired FROM gone GROUP BY ALL) USING ({sql.KEY})
    LEFT JOIN (SELECT {sql.KEY}, count(*) AS late FROM sent SEMI JOIN gone USING ({sql.REPORT_KEY})
               GROUP BY ALL) USING ({sql.KEY})""",
)

_SCHEDULE = ("2024-03-01 06:00:00", "2024-03-05 06:00:00", "2024-03-09 06:00:00")


def scheduled_retention(
    spark: SparkSession, data_dir: str, run_times: Sequence[DatetimeLike] = _SCHEDULE
) -> DataFrame:
    """Return per-layer content and storage metrics after each scheduled run.

    Each run reopens the warehouse, loads new reports and applies retention.
    """
    location = Warehouse.scratch(spark).folder.root
    pending = Extracts(spark, data_dir).staged()
    run_metrics = []
    for run_index, as_of in enumerate(run_times):
        warehouse = Warehouse(spark, location)
        is_due = F.col("created_at") < instant(as_of)
        ingest.load_history(
            warehouse, pending.filter(is_due), f"run-{run_index}", as_latest=False
        )
        maintenance.apply_retention(warehouse, as_of)
        run_metrics.append(
            materialize(
                storage_by_layer(warehouse).select(instant(as_of).alias("as_of"), "*")
            )
        )
        pending = pending.filter(~is_due)
    return reduce(DataFrame.union, run_metrics)


def _run_sql(as_of: str) -> str:
    return f"""(WITH loaded AS (SELECT * FROM stg_reports WHERE created_at < {sql.from_moscow_time(repr(as_of))}),
            {sql.sessions("loaded")}
        SELECT {sql.from_moscow_time(repr(as_of))} AS as_of, layer, count(up_tx) AS kept,
            CAST(coalesce(sum(up_tx), 0) AS BIGINT) AS up_tx, CAST(coalesce(sum(down_tx), 0) AS BIGINT) AS down_tx
        FROM (VALUES ('stg'), ('ods'), ('dds')) AS layers(layer)
        LEFT JOIN (SELECT 'stg' AS layer, up_tx, down_tx FROM loaded WHERE {sql.is_retained(as_of)}
                   UNION ALL SELECT 'ods', up_tx, down_tx FROM reports WHERE {sql.is_retained(as_of)}
                   UNION ALL SELECT 'dds', up_tx, down_tx FROM sessions) USING (layer)
        GROUP BY layer)"""


# Storage sizes are omitted because they depend on the physical files.
RETAINED_CONTENT_SQL = " UNION ALL ".join(map(_run_sql, _SCHEDULE))


def restate_misrouted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign misrouted reports to their source file's switch and return every session with its change type."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_history(warehouse, extracts.staged())
    replace_dimensions(warehouse, {"switch_attrs": extracts.table("switch_attrs")})
    sessions_before = materialize(read_sessions(warehouse))
    repairs.restate_misrouted(warehouse)
    return classify_session_changes(sessions_before, read_sessions(warehouse))


RESTATE_MISROUTED_REPORTS_SQL = sql.statement(
    f"""moves AS (SELECT seq, min(id) AS right_psx FROM ({MISROUTED_REPORTS_SQL})
        JOIN switch_attrs ON psx = file_code GROUP BY seq)""",
    """repaired AS (SELECT stg_reports.* REPLACE (coalesce(right_psx, id_psx) AS id_psx)
        FROM stg_reports LEFT JOIN moves USING (seq))""",
    sql.sessions("stg_reports", "old_"),
    sql.sessions("repaired"),
    f"""SELECT {sql.KEY}, sessions.* EXCLUDE ({sql.KEY}), CASE
        WHEN old_sessions.start_session IS NULL THEN 'inserted'
        WHEN sessions.start_session IS NULL THEN 'removed'
        WHEN old_sessions IS DISTINCT FROM sessions THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM sessions FULL JOIN old_sessions USING ({sql.KEY})""",
)
