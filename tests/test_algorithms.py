"""Test the distributed algorithms against pure Python reference implementations."""

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from switchtally.operators.heavy_hitters import update_summary
from switchtally.operators.linking import connected_components
from switchtally.operators.reports import parse_reports
from switchtally.operators.running import (
    RunningAggregate,
    bucket_by_quantile,
    with_running_aggregates,
)
from switchtally.operators.triggers import (
    USAGE_KEY,
    find_limit_crossings,
    find_overrunning_sessions,
    aggregate_until_first_close,
    find_limit_candidates,
)
from tests.rows import report, staged, values


def test_running_aggregates_carry_across_buckets(spark):
    rng = random.Random(0)
    positions = sorted({int(rng.lognormvariate(10, 8)) % 2**62 for _ in range(900)})
    rows = [
        (rng.choice([1, 1, 2, 3]), position, rng.randint(-9, 9))
        for position in positions
    ]
    df = spark.createDataFrame(rows, "key int, place bigint, amount bigint")
    bucket = bucket_by_quantile(df, "place")
    aggregates = {
        "total": RunningAggregate(F.sum, "amount"),
        "best": RunningAggregate(F.max, "amount", before=True),
    }

    expected = []
    for key in (1, 2, 3):
        group_rows = [row for row in rows if row[0] == key]
        amounts = [row[2] for row in group_rows]
        running = zip(
            group_rows, accumulate(amounts), [None, *accumulate(amounts, max)]
        )
        expected += [
            (*row, total, previous_max) for row, total, previous_max in running
        ]
    assert (
        values(with_running_aggregates(df, ["key"], ["place"], bucket, **aggregates))
        == expected
    )
    bucket_sizes = [
        count for _, count in values(df.groupBy(bucket.alias("stretch")).count())
    ]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < len(rows) / 5


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(599, node) for node in range(300, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_heavy_hitter_summary_respects_size_and_error_bounds(spark):
    rng, num_counters = random.Random(0), 10
    batches = [
        [1] * 300 + list(range(100, 400)),
        [rng.randrange(40) for _ in range(900)],
        [2] * 250,
    ]
    summary = []
    for batch in batches:
        summary_df = spark.createDataFrame(
            summary, "id_subscriber bigint, estimated_rows bigint"
        )
        batch_df = spark.createDataFrame(
            [(subscriber,) for subscriber in batch], "id_subscriber bigint"
        )
        summary = values(update_summary(summary_df, batch_df, num_counters))
        assert len(summary) <= num_counters + 1

    exact_counts = Counter(sum(batches, []))
    estimates = dict(summary)
    assert estimates[None] == exact_counts.total()
    for subscriber, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(subscriber, 0)
            <= exact_counts.total() / (num_counters + 1)
        )


def test_first_closes_and_limit_crossings_match_sequential_reference(spark):
    rng, limit = random.Random(0), 60
    end_times = [None] * 9 + ["2024-01-01 13:00:00"]
    rows = [
        report(
            seq,
            id_subscriber=1 if rng.random() < 1 / 3 else rng.randrange(2, 60),
            end_session=rng.choice(end_times),
            up_tx=rng.randint(-40, 45),
            down_tx=0,
        )
        for seq in range(900)
    ]
    totals = Counter()
    expected_closes = {}
    expected_crossings = {}
    for row in rows:
        subscriber = row["id_subscriber"]
        totals[subscriber] += row["up_tx"]
        if row["end_session"]:
            expected_closes.setdefault(
                subscriber, (subscriber, row["seq"], totals[subscriber])
            )
        if totals[subscriber] >= limit:
            expected_crossings.setdefault(
                subscriber, (subscriber, row["seq"], totals[subscriber])
            )

    reports_df = parse_reports(staged(spark, rng.sample(rows, len(rows))))
    sessions_df = aggregate_until_first_close(
        reports_df, find_overrunning_sessions(reports_df)
    )
    actual_closes = values(
        sessions_df.dropna(subset="end_seq"), "id_subscriber", "end_seq", "up_tx"
    )
    assert actual_closes == sorted(expected_closes.values())

    usage_df = reports_df.withColumns(
        {"usage_day": F.lit(1), "reports": F.lit(1), "total_bytes": F.col("up_tx")}
    )
    empty_totals_df = usage_df.select(*USAGE_KEY, "reports", "total_bytes").limit(0)
    candidates_df = usage_df.join(
        find_limit_candidates(empty_totals_df, usage_df, limit),
        list(USAGE_KEY),
        "left_semi",
    )
    actual_crossings = values(
        find_limit_crossings(empty_totals_df, candidates_df, limit),
        "id_subscriber",
        "alert_seq",
        "total_bytes",
    )
    assert actual_crossings == sorted(expected_crossings.values())
    assert any(totals[subscriber] < limit for subscriber in expected_crossings)
