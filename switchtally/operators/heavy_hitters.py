"""Find the subscribers with the most rows using a fixed-size frequency summary.

This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With
k counters, it never overestimates a count and underestimates by at most total / (k + 1),
regardless of row order. The summary row with a null subscriber holds the exact total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def update_summary(
    summary: DataFrame, batch: DataFrame, num_counters: int
) -> DataFrame:
    """Merge the row counts of ``batch`` into a summary, keeping at most ``num_counters`` subscribers."""
    is_total = F.col("id_subscriber").isNull()
    estimate = F.col("estimated_rows")
    sort_order = [is_total.desc(), estimate.desc(), F.col("id_subscriber")]
    top_counts = (
        batch.rollup("id_subscriber")
        .agg(F.count("*").alias("estimated_rows"))
        .unionByName(summary.select("id_subscriber", "estimated_rows"))
        .groupBy("id_subscriber")
        .agg(F.sum(estimate).alias("estimated_rows"))
        .orderBy(*sort_order)
        .limit(num_counters + 2)
    )
    # Decrement every subscriber's counter by the (k + 1)-th largest subscriber count.
    rank_window = Window.orderBy(*sort_order)
    rank_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.zeroifnull(F.nth_value(estimate, num_counters + 2).over(rank_window))
    adjusted_estimate = F.when(is_total, estimate).otherwise(estimate - decrement)
    return top_counts.withColumn("estimated_rows", adjusted_estimate).filter(
        estimate > 0
    )


def find_heavy_hitters(summary: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return the subscribers whose estimated count is at least ``min_share`` of all rows."""
    total = (
        summary.filter(F.col("id_subscriber").isNull())
        .select("estimated_rows")
        .scalar()
    )
    return (
        summary.dropna(subset="id_subscriber")
        .select("id_subscriber", "estimated_rows", total.alias("total_rows"))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
