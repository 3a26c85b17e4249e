"""Tests for the physical plan properties that let queries scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from switchtally import plans
from switchtally.operators.profiles import with_account, with_profile
from switchtally.operators.reports import parse_reports
from switchtally.runtime import broadcast_if_small, spread
from switchtally.sources.extracts import Extracts
from tests.compare import get_executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "beaconing_subscribers",
        "ingest_lag",
        "peak_concurrent_sessions",
        "switch_feed_gaps",
        "switch_handovers",
        "top_subscribers_daily",
        "traffic_cube",
    ],
)
def test_branching_queries_scan_reports_once_and_avoid_python_udfs(
    spark, folders, name
):
    plan = get_executed_plan(plans.get_query_registry()[name](spark, folders["sample"]))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*(start_session|source_file)", plan))
        == 1
    )
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|Exchange rangepartitioning", plan
    )


def test_sessions_use_two_shuffles_with_partial_aggregation(spark, awkward):
    plan = get_executed_plan(Extracts(spark, awkward).sessions())
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("functions=[partial_")
        == 2
    )
    assert not re.search("Sort|Window|created_at", plan)


def test_timestamps_are_parsed_in_single_plan_node(spark, awkward):
    plan = get_executed_plan(parse_reports(Extracts(spark, awkward).staged()))
    assert len([node for node in plan.splitlines() if "RLIKE" in node]) == 1


def test_daily_rankings_apply_window_group_limit_before_shuffle(spark, awkward):
    plan = get_executed_plan(
        plans.get_query_registry()["top_subscribers_daily"](spark, awkward)
    )
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize("lookup", ["profile", "account"])
def test_hot_key_uses_skew_join_when_customers_are_too_large_to_broadcast(
    spark, folders, setting, lookup
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", 32)
    skewed_key = F.when(F.col("id") % 3 == 0, 700001).otherwise(F.col("id"))
    facts_df = spark.range(60_000, numPartitions=8).select(
        "id", skewed_key.alias("id_subscriber")
    )
    customers = Extracts(spark, folders["sample"]).customers()
    if lookup == "profile":
        enriched_df = with_profile(facts_df, customers, "id_plan")
    else:
        enriched_df = with_account(facts_df, customers.subscribers, customers.accounts)
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[id_subscriber", get_executed_plan(enriched_df)
    )


def test_switch_joins_use_broadcast_when_auto_broadcast_is_disabled(
    spark, awkward, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(
        plans.get_query_registry()["misrouted_reports"](spark, awkward)
    )
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_table_with_high_row_count_is_not_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    large_df = broadcast_if_small(spark.range(200_000), 200_000)
    assert "Broadcast" not in get_executed_plan(spark.range(10).join(large_df, "id"))


def test_repartitions_only_sources_with_too_few_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 2)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    one_partition_df, two_partition_df = (
        spark.range(100, numPartitions=count) for count in (1, 2)
    )
    assert spread(one_partition_df, "id").rdd.getNumPartitions() == 2
    assert spread(two_partition_df, "id") is two_partition_df
