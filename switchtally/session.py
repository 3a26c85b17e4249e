"""SparkSession builder with settings tuned for the jobs.

The library returns the same results in any session; these settings only affect performance.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by a gateway's rows, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that enable data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reports compress well and are expensive to parse, so split even a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a few days of partitions on the driver is faster than starting a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The default codegen cache is too small to reuse all compiled stages across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "switchtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from the submit environment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
