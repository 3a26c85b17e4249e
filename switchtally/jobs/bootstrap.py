"""Initialize a new warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.jobs.dimensions import load_exports
from switchtally.jobs.mart import publish_view
from switchtally.warehouse import Warehouse
from switchtally.warehouse.tables import FACT_TABLES, LAYERS


def bootstrap(
    warehouse: Warehouse, export_folder: str, plans_as_array: bool = False
) -> None:
    """Create the five layers with their tables and the session view, and load all dimensions.

    On a populated warehouse, this reloads the dimensions and leaves the traffic data unchanged.
    """
    for layer in LAYERS:
        warehouse.namespace(layer)
    for table in FACT_TABLES:
        warehouse.name(table)
    load_exports(warehouse, export_folder, plans_as_array=plans_as_array)
    publish_view(warehouse)


def list_tables_with_counts(warehouse: Warehouse) -> DataFrame:
    """List every catalog table and view in the five layers with its row count."""
    spark = warehouse.spark
    count_dfs = [
        spark.table(f"{table.namespace}.{table.tableName}").select(
            F.lit(layer).alias("layer"),
            F.lit(table.tableName).alias("entity"),
            F.count("*").alias("row_count"),
        )
        for layer in LAYERS
        for table in spark.sql(f"SHOW TABLES IN {warehouse.namespace(layer)}").collect()
        if not table.isTemporary
    ]
    return reduce(DataFrame.unionByName, count_dfs)
