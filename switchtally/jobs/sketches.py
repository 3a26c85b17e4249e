"""Persisted HyperLogLog sketches of active subscribers, mergeable across days and switches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import rollup_label
from switchtally.functions.times import local_date
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import Table

# 2**14 registers: a sketch takes at most 16 KiB and has a standard error of 0.8%.
_PRECISION = 14

SKETCHES = Table(
    "dm",
    "subscriber_sketches",
    "ingest_date date, id_psx bigint, deliveries bigint, sketch binary",
)


def add_to_sketches(warehouse: Warehouse, staged: DataFrame, load_name: str) -> None:
    """Merge staged rows into the HyperLogLog sketch for their ingest date and switch."""
    keys = ["ingest_date", "id_psx"]
    new_sketches = (
        staged.withColumn("ingest_date", local_date("created_at"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("id_subscriber", _PRECISION).alias("sketch"),
        )
    )

    def merge_sketches(load: Load) -> None:
        all_sketches = new_sketches.unionByName(
            SKETCHES.conform(warehouse.read(SKETCHES))
        )
        merged = all_sketches.groupBy(*keys).agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        load.write({SKETCHES: merged})
        load.replace(SKETCHES)

    with warehouse.turn("sketches"):
        Load.once(warehouse, load_name, merge_sketches)


def estimate_active_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per day and switch, with subtotals and a grand total."""
    return (
        sketches.cube("ingest_date", "id_psx")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subscribers"),
        )
        .select(
            rollup_label("ingest_date").alias("day_label"),
            rollup_label("id_psx").alias("switch_label"),
            "deliveries",
            "subscribers",
        )
    )
