"""Queries for a warehouse whose fact layers are sharded by subscriber.

Shards are partitions rather than buckets. A subscriber lookup scans one shard either way, but a
bucket is read by a single task, while a partition skewed by a gateway can be split across many.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import sum_columns
from switchtally.operators.sessions import merge_partials
from switchtally.schemas import REPORT_KEY, TOTALS
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import (
    PARTIAL_AGGREGATES_TABLE,
    REPORTS_TABLE,
    STAGING_TABLE,
    Table,
)

DEFAULT_SHARDS = 8


def read_subscriber_rows(
    warehouse: Warehouse, table: Table, id_subscriber: int
) -> DataFrame:
    """Read one subscriber's rows from a fact table, pruning to its shard if the warehouse is sharded."""
    df = warehouse.read(table).filter(F.col("id_subscriber") == id_subscriber)
    return (
        df.filter(F.col("shard") == id_subscriber % warehouse.shards)
        if warehouse.shards
        else df
    )


def totals_by_subscriber(warehouse: Warehouse) -> DataFrame:
    """Return staged row, typed report and session counts, plus usage totals, per subscriber and shard."""
    dfs_by_metric = {
        "stg_rows": warehouse.read(STAGING_TABLE).select("id_subscriber", "shard"),
        "ods_rows": warehouse.read(REPORTS_TABLE)
        .select(*REPORT_KEY, "shard")
        .distinct(),
        "sessions": merge_partials(warehouse.read(PARTIAL_AGGREGATES_TABLE), "shard"),
    }
    tagged = (df.withColumn(metric, F.lit(1)) for metric, df in dfs_by_metric.items())
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return (
        combined.groupBy("id_subscriber", "shard")
        .agg(*sum_columns((*dfs_by_metric, *TOTALS)))
        .fillna(0)
    )
