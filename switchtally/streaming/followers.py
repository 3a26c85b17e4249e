"""Streaming consumers that process each row of the staging table exactly once.

Retention rewrites unexpired rows to new files, which a file stream then redelivers. Each consumer
therefore tracks the *portions* it has processed, a portion being the rows that one load wrote to one
partition, and accepts rewritten rows only from unprocessed portions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchtally.runtime import run_concurrently
from switchtally.schemas import STAGED_COLUMNS
from switchtally.streaming.runner import BatchHandler, start_streaming_load
from switchtally.warehouse import Load, Warehouse
from switchtally.warehouse.tables import LOAD_ID, STAGING_TABLE, Table

PORTIONS_PREFIX = "portions_of_"


def read_staging_stream(warehouse: Warehouse) -> DataFrame:
    """Read the staging table as a stream, for use with ``follow``.

    Each batch includes all new files, so loads arrive complete and in order on any file system with
    atomic directory renames.
    """
    warehouse.name(STAGING_TABLE)
    layout = warehouse.layout(STAGING_TABLE)
    stream = warehouse.spark.readStream.schema(layout.stored_columns).parquet(
        warehouse.location(STAGING_TABLE)
    )
    return stream.select(
        *STAGED_COLUMNS,
        F.concat_ws("/", F.coalesce("origin", LOAD_ID), *layout.partition_by).alias(
            "portion"
        ),
        F.when(F.col("origin").isNotNull(), F.col(LOAD_ID))
        .otherwise("")
        .alias("moved_by"),
    )


def follow(
    staged: DataFrame,
    warehouse: Warehouse,
    job: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_streaming_load`` on a stream from ``read_staging_stream``, skipping redelivered rows."""
    portions_table = Table("state", PORTIONS_PREFIX + job, "portion string")

    def process_new_rows(load: Load, batch: DataFrame) -> None:
        new_rows = batch
        if not batch.filter(F.col("moved_by") != "").isEmpty():
            # A batch may contain several versions of a portion if retention could not delete the old files.
            largest_versions = (
                batch.groupBy("portion", "moved_by")
                .count()
                .groupBy("portion")
                .agg(
                    F.max_by("moved_by", F.struct("count", "moved_by")).alias(
                        "moved_by"
                    )
                )
            )
            processed = warehouse.read(portions_table).select(
                F.col("portion").alias("had")
            )
            pending = largest_versions.join(
                processed,
                (F.col("portion") == F.col("had")) & (F.col("moved_by") != ""),
                "left_anti",
            )
            new_rows = batch.join(pending, ["portion", "moved_by"], "left_semi")
        run_concurrently(
            warehouse.spark,
            lambda: handler(load, new_rows.select(*STAGED_COLUMNS)),
            lambda: load.write({portions_table: batch.select("portion").distinct()}),
        )

    return start_streaming_load(staged, warehouse, job, process_new_rows, every)
