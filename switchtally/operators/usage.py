"""Usage aggregations by day, client, plan and rank.

Sessions are pre-aggregated per subscriber before any join or window, so even a gateway with a
third of all sessions does not skew those steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchtally.functions.clients import is_line_active, type_label
from switchtally.functions.columns import rollup_label, sum_columns
from switchtally.functions.numbers import (
    ceil_div,
    int_div,
    power_of_two_floor,
    total_bytes,
)
from switchtally.functions.times import (
    DAY,
    DatetimeLike,
    instant,
    local_date,
    add_seconds,
)
from switchtally.operators.profiles import (
    CustomerDimensions,
    build_subscriber_profiles,
    with_profile,
)
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_quantile,
    with_running_aggregates,
)
from switchtally.runtime import materialize
from switchtally.schemas import TOTALS


def _usage_date() -> Column:
    return local_date("start_session").alias("usage_date")


def aggregate_daily_usage(sessions: DataFrame) -> DataFrame:
    """Aggregate session counts, duration and bytes by subscriber and session start date."""
    return sessions.groupBy("id_subscriber", _usage_date()).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("end_session").isNull()).alias("open_sessions"),
        F.count_distinct("id_psx").alias("switches"),
        *sum_columns(TOTALS),
    )


def traffic_cube(sessions: DataFrame, customers: CustomerDimensions) -> DataFrame:
    """Build a traffic cube over day, switch, plan and client type, with exact subscriber counts.

    A subscriber has one plan and one type, so distinct counts are only needed for the four
    grouping sets of day and switch. Those counts are additive across plans and types.
    """
    additive_cols = ("sessions", *TOTALS)
    subscriber_usage = sessions.groupBy("id_subscriber", _usage_date(), "id_psx").agg(
        F.count("*").alias("sessions"), *sum_columns(TOTALS)
    )
    enriched = with_profile(subscriber_usage, customers, "id_plan", "client_type")
    enriched = enriched.withColumn("client_type", type_label())
    keys = ["id_subscriber", "id_plan", "client_type"]
    grouping_sets = [
        keys,
        [*keys, "usage_date"],
        [*keys, "id_psx"],
        [*keys, "usage_date", "id_psx"],
    ]
    label_cols = ["day_label", "switch_label"]
    by_plan_and_type = (
        enriched.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*sum_columns(additive_cols))
        .withColumns(
            {
                "day_label": rollup_label("usage_date"),
                "switch_label": rollup_label("id_psx"),
            }
        )
        .groupBy(*label_cols, "id_plan", "client_type")
        .agg(F.count("*").alias("subscribers"), *sum_columns(additive_cols))
    )
    subtotal_sets = [
        label_cols,
        [*label_cols, "id_plan"],
        [*label_cols, "client_type"],
        [*label_cols, *keys[1:]],
    ]
    return (
        by_plan_and_type.groupingSets(subtotal_sets, *subtotal_sets[-1])
        .agg(*sum_columns(("subscribers", *additive_cols)))
        .select(
            *label_cols,
            rollup_label("id_plan").alias("plan_label"),
            rollup_label("client_type").alias("type_label"),
            "sessions",
            "subscribers",
            *TOTALS,
        )
    )


def top_subscribers(
    daily_usage: DataFrame, customers: CustomerDimensions, top_n: int = 100
) -> DataFrame:
    """Return each day's top subscribers by traffic, with their profile and share of the daily total.

    For ``top_n`` up to 1000, Spark applies the limit per partition before shuffling by day. Above
    that, each day is first ranked in hash buckets so that no task receives all its subscribers.
    """
    totals = daily_usage.select(
        "usage_date", "id_subscriber", total_bytes().alias("total_bytes")
    )
    day_totals = totals.groupBy("usage_date").agg(
        F.sum("total_bytes").alias("day_bytes")
    )

    def select_top_n(df: DataFrame, *extra_keys: Column) -> DataFrame:
        rank_window = Window.partitionBy("usage_date", *extra_keys).orderBy(
            F.desc("total_bytes"), "id_subscriber"
        )
        return df.withColumn("place", F.row_number().over(rank_window)).filter(
            F.col("place") <= top_n
        )

    ranked = (
        select_top_n(
            totals
            if top_n <= 1000
            else select_top_n(totals, F.xxhash64("id_subscriber") % 32)
        )
        .join(day_totals, "usage_date")
        .select(
            "usage_date",
            "place",
            "id_subscriber",
            "total_bytes",
            F.try_divide("total_bytes", "day_bytes").alias("day_share"),
        )
    )
    return with_profile(ranked, customers, "name", "client_type", "plan_name")


def build_client_statements(
    sessions: DataFrame, customers: CustomerDimensions
) -> DataFrame:
    """Build one statement per client across its lines, grouping unknown lines under the nil UUID."""
    line_totals = sessions.groupBy("id_subscriber").agg(
        F.count("*").alias("sessions"),
        *sum_columns(TOTALS),
        F.min("start_session").alias("first_start"),
        F.max("start_session").alias("last_start"),
    )
    client_cols = ("id_client", "contract", "name", "client_type", "plan_name")
    top_subscriber = F.min(F.struct(-total_bytes(), "id_subscriber"))["id_subscriber"]
    return (
        with_profile(line_totals, customers, *client_cols)
        .groupBy(*client_cols)
        .agg(
            F.count("*").alias("subscribers"),
            *sum_columns(("sessions", *TOTALS)),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            top_subscriber.alias("top_subscriber"),
        )
    )


def compute_duration_histogram(sessions: DataFrame) -> DataFrame:
    """Compute a histogram of closed session durations per switch, using power-of-two buckets."""
    buckets = (
        sessions.filter(F.col("end_session").isNotNull())
        .groupBy("id_psx", power_of_two_floor("duration").alias("bucket_seconds"))
        .agg(F.count("*").alias("sessions"), F.sum(total_bytes()).alias("total_bytes"))
    )
    # Window partitions stay small: a switch has at most 64 buckets.
    switch_window = Window.partitionBy("id_psx")
    cumulative_sessions = F.sum("sessions").over(
        switch_window.orderBy("bucket_seconds")
    )
    return buckets.withColumn(
        "cumulative_share", cumulative_sessions / F.sum("sessions").over(switch_window)
    )


def compute_rolling_activity(sessions: DataFrame) -> DataFrame:
    """Compute exact counts of daily active, seven-day active, new and retained subscribers.

    Each active date is exploded into at most seven days, stopping before the subscriber's next
    active date. Each subscriber-day is therefore unique, so plain counts equal distinct counts.
    """
    date = F.col("usage_date")
    subscriber_window = Window.partitionBy("id_subscriber").orderBy("usage_date")
    active_days = (
        sessions.select("id_subscriber", _usage_date())
        .distinct()
        .select(
            "usage_date",
            F.datediff(date, F.lag(date).over(subscriber_window)).alias("since_last"),
            F.least(
                F.datediff(F.lead(date).over(subscriber_window), date), F.lit(7)
            ).alias("reach"),
        )
    )
    is_active_day = F.col("ahead") == 0
    return (
        active_days.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(F.date_add(date, "ahead").alias("usage_date"))
        .agg(
            F.count_if(is_active_day).alias("active"),
            F.count("*").alias("active_7d"),
            F.count_if(is_active_day & F.col("since_last").isNull()).alias(
                "first_seen"
            ),
            F.count_if(is_active_day & (F.col("since_last") == 1)).alias("retained"),
        )
        .filter(F.col("active") > 0)
    )


def compute_traffic_concentration(sessions: DataFrame) -> DataFrame:
    """Compute traffic per subscriber percentile, using exact ranks in descending traffic order.

    Tied subscribers are interchangeable, so only the distinct byte totals are sorted. Each total
    covers a range of ranks, which is allocated across the percentiles it overlaps.
    """
    per_subscriber = sessions.groupBy("id_subscriber").agg(
        F.sum(total_bytes()).alias("amount")
    )
    amount_counts = materialize(
        per_subscriber.groupBy("amount")
        .count()
        .withColumn("descending", -F.col("amount"))
    )
    total_count = amount_counts.agg(F.sum("count")).first()[0] or 1
    bucket = bucket_by_quantile(amount_counts, "descending")
    ranked = with_running_aggregates(
        amount_counts, [], ["descending"], bucket, last=RunningAggregate(F.sum, "count")
    )

    percentile = F.col("top_percent")
    last_rank = F.col("last")
    prev_rank = F.col("last") - F.col("count")
    percentile_range = F.sequence(
        ceil_div((prev_rank + 1) * 100, total_count),
        ceil_div(last_rank * 100, total_count),
    )
    upper = int_div(percentile * total_count, 100)
    lower = int_div((percentile - 1) * total_count, 100)
    overlap_count = F.least(last_rank, upper) - F.greatest(prev_rank, lower)
    percentile_totals = (
        ranked.withColumn("top_percent", F.explode(percentile_range))
        .withColumn("members", overlap_count)
        .filter(F.col("members") > 0)
        .groupBy(percentile.cast("int").alias("top_percent"))
        .agg(
            F.sum("members").alias("subscribers"),
            F.sum(F.col("members") * F.col("amount")).alias("total_bytes"),
            F.min("amount").alias("min_bytes"),
        )
    )
    # Unpartitioned windows are safe here: at most 100 rows remain.
    cumulative_bytes = F.sum("total_bytes").over(Window.orderBy("top_percent"))
    grand_total = F.sum("total_bytes").over(Window.partitionBy())
    return percentile_totals.withColumn(
        "cumulative_share", F.try_divide(cumulative_bytes, grand_total)
    )


def find_idle_lines(
    sessions: DataFrame,
    customers: CustomerDimensions,
    as_of: DatetimeLike,
    idle_seconds: int = 3 * DAY,
) -> DataFrame:
    """Return active lines that started no session in the ``idle_seconds`` before ``as_of``."""
    as_of_ts = instant(as_of)
    last_start = F.col("last_start")
    last_starts = (
        sessions.filter(F.col("start_session") < as_of_ts)
        .groupBy("id_subscriber")
        .agg(F.max("start_session").alias("last_start"))
    )
    return (
        build_subscriber_profiles(customers)
        .filter(is_line_active())
        .select(
            F.col("id_on_psx").alias("id_subscriber"), "id_client", "name", "plan_name"
        )
        .join(last_starts, "id_subscriber", "left")
        .filter(
            last_start.isNull() | (last_start < add_seconds(as_of_ts, -idle_seconds))
        )
    )


def estimate_plan_quantiles(
    sessions: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles of duration and bytes for closed sessions per ``id_plan``.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        sessions.filter(F.col("end_session").isNotNull())
        .groupBy("id_plan")
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.percentile_approx(name, quantiles, accuracy).alias(name)
                for name in TOTALS
            ),
        )
        .unpivot(["id_plan", "sessions"], list(TOTALS), "measure", "estimates")
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "position"))
        .select("id_plan", "measure", "pct", "sessions", "estimate")
    )
