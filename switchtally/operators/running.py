"""Running aggregates that stay parallel on skewed keys.

A window partitioned by subscriber or switch sends a gateway's whole history to one task. Instead,
the sort order is split into range *buckets*. Each bucket is aggregated map-side, the few bucket
aggregates per key are accumulated, and each bucket then runs its own window, seeded with the
aggregate of the preceding buckets.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchtally.functions.columns import as_column
from switchtally.functions.times import DAY


class RunningAggregate(NamedTuple):
    """An aggregate function (``F.sum``, ``F.max`` or ``F.min``) and the value to accumulate.

    If ``before`` is set, the current row is excluded, so each key's first row gets null.
    """

    combine: Callable[[str], Column]
    value: Column | str
    before: bool = False


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per key.

    ``order_by`` must be unique within each key, and ``bucket`` must be non-decreasing in that order.
    """
    bucketed = rows.withColumns(
        {
            "_stretch": bucket,
            **{name: as_column(agg.value) for name, agg in aggregates.items()},
        }
    )
    preceding_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.combine(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_opening", F.lit(True))
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(
        F.desc_nulls_last("_opening"), *order_by
    )
    running_columns = {
        name: agg.combine(name).over(
            bucket_window.rowsBetween(
                Window.unboundedPreceding, -1 if agg.before else 0
            )
        )
        for name, agg in aggregates.items()
    }
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(running_columns)
        .filter(F.col("_opening").isNull())
        .drop("_stretch", "_opening")
    )


def bucket_by_day(timestamp: Column | str) -> Column:
    """Assign daily buckets. With one row per key and second, each holds at most 86,400 rows per key."""
    return F.floor(F.unix_seconds(timestamp) / DAY)


def bucket_by_quantile(rows: DataFrame, column: str) -> Column:
    """Assign roughly equal-sized buckets, one per shuffle partition, to numbers of unknown distribution.

    This scans ``rows`` once for the bucket boundaries, which affect only load balance, never results.
    """
    num_buckets = max(
        2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = sorted(
        set(rows.approxQuantile(column, probabilities, 0.25 / num_buckets))
    ) or [0.0]
    boundary_array = F.expr(
        f"array({', '.join(f'{boundary!r}D' for boundary in boundaries)})"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_search(position: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, position + step - 1) <= F.col(column).cast(
            "double"
        )
        return F.when(can_advance, position + step).otherwise(position)

    # Binary search for the number of boundaries at or below the value.
    return F.aggregate(steps, F.lit(0), advance_search)
