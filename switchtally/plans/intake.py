"""Queries that validate and inspect log lines and messages before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from switchtally.functions.times import DatetimeLike, day_key, local_text
from switchtally.operators import log_lines, messages
from switchtally.plans import common_sql as sql
from switchtally.runtime import spread
from switchtally.sources.extracts import Extracts
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import (
    QUARANTINED_LINES_TABLE,
    QUARANTINED_MESSAGES_TABLE,
    Table,
)


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).table("switch_log_lines")


def _load_quarantine(table: Table, rejected: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rejected.sparkSession)
    Load.once(warehouse, "rejected", lambda load: load.write({table: rejected}))
    return table.conform(warehouse.read(table))


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines and return the quarantine table."""
    validated = log_lines.validate_lines(
        log_lines.with_file_metadata(_read_log_lines(spark, data_dir))
    )
    return _load_quarantine(
        QUARANTINED_LINES_TABLE, log_lines.select_invalid_lines(validated)
    )


QUARANTINE_LOG_LINES_SQL = sql.statement(
    sql.LOGS,
    "SELECT file_path, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL",
)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be parsed into typed reports and return the quarantine table."""
    raw = spread(Extracts(spark, data_dir).table("report_messages"), "msg_offset")
    return _load_quarantine(
        QUARANTINED_MESSAGES_TABLE,
        messages.untypable_messages(messages.decode_messages(raw)),
    )


QUARANTINE_MESSAGES_SQL = sql.statement(
    sql.MESSAGES,
    f"""SELECT msg_offset, coalesce(fault, CASE
            WHEN {sql.parse_report_time("start_session")} IS NULL THEN 'bad_start'
            WHEN end_session IS NOT NULL AND {sql.parse_report_time("end_session")} IS NULL THEN 'bad_end'
            END) AS reason,
        payload, [header FOR header IN headers IF header.key = 'df_file'][1].value AS df_file
    FROM decoded WHERE reason IS NOT NULL""",
)


def align_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and missing switches for each slot."""
    return log_lines.align_slots(
        log_lines.summarize_feed_files(_read_log_lines(spark, data_dir))
    )


ALIGN_SLOTS_SQL = sql.statement(
    sql.LOGS,
    """SELECT slot, files, CAST(len(codes) AS INTEGER) AS switches,
        coalesce(array_to_string([code FOR code IN ['62.0', '65.0', '66.1', '66.2', '66.3', '69.0']
            IF NOT list_contains(codes, code)], ','), '') AS missing_codes,
        len(codes) = 6 AS is_complete, data_lines
    FROM (SELECT slot, count(DISTINCT file_path) AS files, list(DISTINCT code) AS codes,
              count(*) FILTER (line_no > 1 AND line_text != '') AS data_lines
          FROM feed_lines GROUP BY slot)""",
)


def convert_switch_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log report timestamps from each switch's time zone to the warehouse time zone."""
    lines = log_lines.with_file_metadata(_read_log_lines(spark, data_dir))
    return log_lines.select_valid_reports(
        log_lines.validate_lines(lines, in_switch_zones=True)
    ).select(
        "id_session",
        "id_psx",
        "id_subscriber",
        "source_file",
        "start_session",
        "end_session",
        local_text("start_session").alias("start_moscow"),
        day_key("start_session").alias("start_day"),
    )


CONVERT_SWITCH_ZONES_SQL = sql.statement(
    sql.LOGS,
    f"""SELECT *, strftime({sql.local("start_session")}, '%Y-%m-%d %H:%M:%S') AS start_moscow,
        {sql.day_key_of("start_session")} AS start_day
    FROM (SELECT id_session, id_psx, id_subscriber, source_file,
              timezone('UTC', start_clock - ahead) AS start_session,
              timezone('UTC', end_clock - ahead) AS end_session
          FROM (SELECT *, to_hours(CASE WHEN source_file LIKE '%.txt' THEN 5 ELSE 6 END) AS ahead
                FROM logged))""",
)


def rebase_log_times(
    spark: SparkSession, data_dir: str, anchor: DatetimeLike = "2024-06-01 00:00:00"
) -> DataFrame:
    """Shift log report timestamps so that the earliest slot falls on ``anchor``."""
    lines = _read_log_lines(spark, data_dir)
    reports = log_lines.select_valid_reports(
        log_lines.validate_lines(log_lines.with_file_metadata(lines))
    )
    return log_lines.rebase_times(
        reports, log_lines.summarize_feed_files(lines), anchor
    )


REBASE_LOG_TIMES_SQL = sql.statement(
    sql.LOGS,
    f"""SELECT id_session, id_psx, id_subscriber,
        to_timestamp(epoch(start_session) + shift) AS start_session,
        to_timestamp(epoch(end_session) + shift) AS end_session,
        duration, up_tx, down_tx, source_file, to_timestamp(epoch(slot) + shift) AS slot
    FROM (SELECT *, epoch({sql.from_moscow_time("'2024-06-01'")})
              - (SELECT epoch(min(slot)) FROM feed_lines) AS shift FROM logged)""",
)
