"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from switchtally.runtime import materialize, materialized

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

# Each session's original config value, with one entry per active write. The last write to finish restores it.
_settings: dict[SparkSession, list[str]] = {}
_conf_lock = threading.Lock()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since a write's shuffle files are not needed once it finishes."""
    with _conf_lock:
        saved_values = _settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_FREE_SHUFFLES)
        )
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _conf_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _settings[spark]
                spark.conf.set(_FREE_SHUFFLES, original_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that persists until the application exits."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def materialize_scratch(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup(rows.sparkSession):
                return stack.enter_context(materialized(rows))

        yield materialize_scratch
