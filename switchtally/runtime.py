"""Helpers for scratch directories, materialization, caching and concurrent Spark actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from switchtally.files import Folder

# Skip the _SUCCESS marker for directories whose readers detect completion by other means.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Writer options for mostly sorted numeric data: delta encodings and a higher-compression codec.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_MAX_BROADCAST_ROWS = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="switchtally-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary(
        f"switchtally-{label}"
    )


def _write_and_reload(scratch_dir: str, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS, **options).parquet(
        f"{scratch_dir}/table"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/table")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics for downstream joins.
    """
    return _write_and_reload(create_scratch_dir(rows.sparkSession, "rows"), rows)


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` with writer ``options`` and delete the table on exit, as streaming jobs require."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "rows")
    try:
        yield _write_and_reload(scratch_dir, rows, **options)
    finally:
        Folder(rows.sparkSession, scratch_dir).remove()


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each result and then deleting the previous one."""
    spark = rows.sparkSession
    current_dir = create_scratch_dir(spark, "rows")
    rows = _write_and_reload(current_dir, rows)
    while not is_done(rows):
        previous_dir = current_dir
        current_dir = create_scratch_dir(spark, "rows")
        rows = _write_and_reload(current_dir, step(rows))
        Folder(spark, previous_dir).remove()
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count``, an upper bound, is within the threshold.

    Use this for joins on low-cardinality keys, such as plans or switches, where a shuffle would be
    heavily skewed. The hint applies even when automatic broadcast joins are disabled.
    """
    return rows.hint("broadcast") if row_count <= _MAX_BROADCAST_ROWS else rows


def spread(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Rebalance rows by key before expensive work if the source has too few partitions.

    For example, a topic is read by one task per partition, regardless of cluster size.
    """
    spark = rows.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        rows.hint("rebalance", *key_columns)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
