import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchtally.llm.shard_tree import assign_blocks_to_shards, hypergeometric
from switchtally.llm.source_mixing import Mixture, build_mixed_shards, plan_mix
from tests.llm.corpus import collect_sorted_by_id, documents, split_words

MIXTURE = Mixture((5, 2, 1), block_words=100, min_shards=5)

# Sources in code point order, nulls last. Two are too small for their weights, and one has no words.
DOCUMENTS_PER_SOURCE = {
    "B": 3,
    "a": 400,
    "b": 60,
    "empty": 0,
    "z": 20,
    "é": 90,
    None: 100,
}
RNG = random.Random(12)
ROWS = [
    *(
        {"source": source, "text": "w " * RNG.randint(0, 60)}
        for source in Counter(DOCUMENTS_PER_SOURCE).elements()
    ),
    {"source": "empty", "text": None},
    *[{"doc_id": 9_000, "source": None, "text": "the very same row"}] * 2,
]


def compute_redistributed_targets(sizes, weights):
    targets, total = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


@pytest.fixture(scope="module")
def plan(spark):
    return collect_sorted_by_id(plan_mix(documents(spark, ROWS), MIXTURE))


def test_sources_are_sampled_to_capped_targets(plan):
    sizes, sampled_words = Counter(), Counter()
    for input_row, row in zip(ROWS, plan, strict=True):
        sizes[input_row["source"]] += len(split_words(input_row["text"]))
        sampled_words[input_row["source"]] += row.taken
        assert row.size == len(split_words(input_row["text"])) and row.taken in [
            n * row.size for n in range(4)
        ]
    targets = compute_redistributed_targets(
        sizes, dict(zip(DOCUMENTS_PER_SOURCE, (5, 2, 1) * 3))
    )
    assert [row.source_size for row in plan] == [
        sizes[input_row["source"]] for input_row in ROWS
    ]
    assert [row.target for row in plan] == pytest.approx(
        [targets[input_row["source"]] for input_row in ROWS]
    )
    assert all(
        abs(sampled_words[source] - target) <= 5 for source, target in targets.items()
    )


def test_shards_match_earlier_plan_and_are_shuffled(spark, plan):
    mixed_df = build_mixed_shards(documents(spark, ROWS).repartition(7), MIXTURE)
    rows = mixed_df.select(
        "row.doc_id", "shard", "row.source", F.spark_partition_id().alias("part")
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row.doc_id, shard) for row in plan for shard in row.shards
    )
    assert all(row.part == row.shard for row in rows)
    assert (
        sum(row.source != next_row.source for row, next_row in zip(rows, rows[1:]))
        > len(rows) / 2
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark, [{"source": source, "text": "one two"} for source in ("a", "b", None)]
    )
    assert [
        row.taken
        for row in collect_sorted_by_id(
            plan_mix(docs_df, Mixture({"a": 1, None: 2}, min_shards=1))
        )
    ] == [2, 0, 4]


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = {0: 6_000, 1: 1, 2: 0, 3: 3_000}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source_no int, quota long")
    assignments = assign_blocks_to_shards(quotas_df, 9_001, 7, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {1_285, 1_286}
    block_counts = Counter(
        row.shard for row in assignments if row.source_no == 3
    ).values()
    assert len(set(block_counts)) > 2 and all(
        abs(count - 3_000 / 7) < 70 for count in block_counts
    )


def test_samples_follow_hypergeometric_distribution(spark):
    sample_column = hypergeometric(F.lit(20), F.lit(14), F.lit(9), F.col("id"))
    counts = dict(
        spark.range(20_000)
        .select(sample_column.alias("drawn"))
        .groupBy("drawn")
        .count()
        .collect()
    )
    for outcome in range(10):
        expected = (
            20_000
            * math.comb(14, outcome)
            * math.comb(6, 9 - outcome)
            / math.comb(20, 9)
        )
        assert abs(counts.get(outcome, 0) - expected) <= 4 * math.sqrt(expected)
