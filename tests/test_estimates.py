"""Tests that approximate results stay within their error bounds of the exact values."""

import math

import pytest

from switchtally.jobs import sketches
from switchtally.plans import usage
from tests.compare import run_sql
from tests.rows import report, staged, values


def test_approx_active_subscribers_are_within_five_percent(spark, samples):
    folder = str(samples / "sf0.1")
    exact = run_sql(usage.EXACT_ACTIVE_SUBSCRIBERS_SQL, folder)
    expected = sorted(tuple(row.values()) for row in exact.to_pylist())
    estimated = values(usage.approx_active_subscribers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimated, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_incremental_loads_merge_into_same_sketch(spark, warehouse):
    for load_name, subscribers in (
        ("first", [1, 2]),
        ("second", [2, 3]),
        ("second", [2, 3]),
    ):
        batch_df = staged(
            spark,
            [
                report(subscriber_id, id_subscriber=subscriber_id)
                for subscriber_id in subscribers
            ],
        )
        sketches.add_to_sketches(warehouse, batch_df, load_name)
    sketches_df = warehouse.read(sketches.SKETCHES)
    assert sketches_df.count() == 1
    assert set(
        values(
            sketches.estimate_active_subscribers(sketches_df),
            "deliveries",
            "subscribers",
        )
    ) == {(4, 3)}


@pytest.mark.parametrize("size", ["awkward", "sf0.1"])
def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, samples, awkward, size
):
    folder = awkward if size == "awkward" else str(samples / size)
    exact = run_sql(usage.SORTED_SESSION_MEASURES_SQL, folder).to_pylist()
    sorted_amounts = {(row["id_plan"], row["measure"]): row["amounts"] for row in exact}
    estimates = values(usage.approx_session_quantiles(spark, folder))
    assert len(estimates) == 3 * len(sorted_amounts)
    for plan, measure, percentile, count, estimate in estimates:
        amounts = sorted_amounts[plan, measure]
        min_rank = max(1, math.floor((percentile - 0.5) * count / 100))
        assert count == len(amounts)
        assert (
            estimate
            in amounts[min_rank - 1 : math.ceil((percentile + 0.5) * count / 100)]
        )
