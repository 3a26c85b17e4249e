"""Summary metrics computed from the warehouse layers, for inspecting job results."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import sum_columns
from switchtally.functions.file_names import parse_file_time
from switchtally.jobs.arrivals import FIRST_SEQ, LAST_SEQ
from switchtally.jobs.layers import read_current_reports
from switchtally.jobs.mart import read_sessions
from switchtally.operators.audits import reconcile_session_totals
from switchtally.operators.reports import parse_reports
from switchtally.runtime import materialize
from switchtally.schemas import COUNTERS, REPORT_KEY, SESSION_KEY, TOTALS
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import (
    EXPIRED_REPORTS_TABLE,
    FACT_TABLES,
    LOAD_ID,
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
)


def staged_by_file(warehouse: Warehouse) -> DataFrame:
    """Summarise staged reports per log file. Counters remain in the switch's native unit."""
    return (
        warehouse.read(STAGING_TABLE)
        .groupBy("source_file")
        .agg(
            parse_file_time("source_file").alias("slot"),
            F.count("*").alias("reports"),
            F.count("end_session").alias("closed_reports"),
            *sum_columns(COUNTERS),
        )
    )


def backfilled_by_day(warehouse: Warehouse, load_record: dict) -> DataFrame:
    """Summarise typed reports per day and switch, counting those whose values came from the given merge load."""
    is_backfilled = F.col("last_seq").between(
        F.lit(load_record.get(FIRST_SEQ)), F.lit(load_record.get(LAST_SEQ))
    )
    return (
        read_current_reports(warehouse)
        .groupBy(*REPORTS_TABLE.partition_by)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_backfilled).alias("backfilled"),
            *sum_columns(COUNTERS),
        )
    )


def verify_totals(warehouse: Warehouse) -> DataFrame:
    """Reconcile session totals against the retained reports and count sessions per switch and verdict."""
    reconciled = reconcile_session_totals(
        warehouse.read(PARTIAL_AGGREGATES_TABLE), read_current_reports(warehouse)
    )
    return reconciled.groupBy("id_psx", "verdict").agg(F.count("*").alias("sessions"))


def late_copies(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return sessions with counts of ``expired_reports`` and their duplicates staged by a load (``late_copies``)."""
    key_columns = list(SESSION_KEY)
    expired = warehouse.read(EXPIRED_REPORTS_TABLE).select(
        *REPORT_KEY, F.lit(True).alias("is_expired")
    )
    incoming = parse_reports(
        warehouse.read(STAGING_TABLE).filter(F.col(LOAD_ID) == load_name)
    )
    # Repartition by session key so both aggregations and the join share one shuffle.
    counts = (
        expired.union(incoming.select(*REPORT_KEY, F.lit(False)).dropna())
        .repartition(*key_columns)
        .groupBy(*REPORT_KEY)
        .agg(
            F.bool_or("is_expired").alias("has_expired"),
            F.count_if(~F.col("is_expired")).alias("count"),
        )
        .filter("has_expired")
        .groupBy(key_columns)
        .agg(F.count("*").alias("expired_reports"), F.sum("count").alias("late_copies"))
    )
    return (
        read_sessions(warehouse)
        .join(counts, key_columns, "left")
        .fillna(0, ["expired_reports", "late_copies"])
    )


def storage_by_layer(warehouse: Warehouse) -> DataFrame:
    """Return each fact layer's record count, counter totals, and live and leftover storage in bytes."""
    layer_dfs = (
        warehouse.read(STAGING_TABLE),
        read_current_reports(warehouse),
        read_sessions(warehouse),
    )
    layer_stats = (
        df.select(
            F.lit(table.layer).alias("layer"),
            F.count("*").alias("kept"),
            *sum_columns(COUNTERS),
            F.lit(warehouse.live_size(table)).cast("bigint").alias("live_size"),
            F.lit(sum(warehouse.leftovers([table]).values()))
            .cast("bigint")
            .alias("leftover_size"),
        )
        for table, df in zip(FACT_TABLES, layer_dfs)
    )
    return reduce(DataFrame.union, layer_stats).fillna(0)


def measure_report_changes(
    warehouse: Warehouse, job: Callable[[Warehouse], None]
) -> DataFrame:
    """Run a job and return the reports table's before/after row counts and final totals per day and switch."""
    partition_columns = list(REPORTS_TABLE.partition_by)
    before = materialize(
        warehouse.read(REPORTS_TABLE)
        .groupBy(partition_columns)
        .agg(F.count("*").alias("rows_before"))
    )
    job(warehouse)
    after = (
        warehouse.read(REPORTS_TABLE)
        .groupBy(partition_columns)
        .agg(
            F.count("*").alias("rows_after"),
            F.count("end_session").alias("closed_reports"),
            *sum_columns(TOTALS),
        )
    )
    return before.join(after, partition_columns, "full").fillna(0)


def measure_layer_changes(
    warehouse: Warehouse, job: Callable[[Warehouse], None]
) -> DataFrame:
    """Run a job and return before/after row counts per fact layer and day."""

    def count_rows_by_day(count_column: str) -> DataFrame:
        layer_dfs = (
            warehouse.read(table).select(
                F.lit(table.layer).alias("layer"),
                F.col(table.partition_by[0]).alias("day_key"),
            )
            for table in FACT_TABLES
        )
        return (
            reduce(DataFrame.union, layer_dfs)
            .groupBy("layer", "day_key")
            .agg(F.count("*").alias(count_column))
        )

    before = materialize(count_rows_by_day("rows_before"))
    job(warehouse)
    return before.join(
        count_rows_by_day("rows_after"), ["layer", "day_key"], "full"
    ).fillna(0)
