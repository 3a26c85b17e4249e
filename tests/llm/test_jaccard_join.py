import random
import re
from contextlib import contextmanager
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from switchtally.llm import jaccard_join as joining
from switchtally.llm import scratch
from switchtally.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
)
from switchtally.llm.metric_regions import BOTH, ShingleSpace, join_region
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_words,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_jaccard_clusters(sets, threshold_percent=80):
    """Return each set's size, the smallest index in its connected component, and its neighbor count."""
    neighbors = [
        [
            j
            for j, right in enumerate(sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]
    component_ids = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in component_ids:
                component_ids[index] = root
                stack += neighbors[index]
    return [
        (len(shingle_set), component_ids[index], len(neighbors[index]))
        for index, shingle_set in enumerate(sets)
    ]


def make_edge_case_corpus():
    """Build a dense cluster, a long chain, texts sharing a passage, pairs at the threshold, and singletons."""
    rng = random.Random(3)
    base_words, chain_words, shared_passage = (
        generate_words(rng, count) for count in (90, 700, 60)
    )
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 3)) for _ in range(90)]
    texts += [chain_words[start : start + 80] for start in range(0, 600, 5)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(0, 30)) for _ in range(60)
    ]
    for size in (5, 10, 50):
        words = [f"w{size}x{index}" for index in range(size + 4)]
        texts += [words, words[size // 5 :], words[: -size // 5 - 1]]
    texts += [generate_words(rng, rng.randint(1, 40)) for _ in range(40)]
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    "task_weight", [2_000_000, 50_000], ids=["within_tasks", "across_tasks"]
)
def test_components_and_links_match_brute_force(spark, task_weight):
    texts = make_edge_case_corpus()
    with mock.patch.object(joining, "_divided", wraps=joining._divided) as split_spy:
        rows = collect_sorted_by_id(
            jaccard_join(documents(spark, texts), JoinSettings(task_weight=task_weight))
        )
    assert [row[1:] for row in rows] == brute_force_jaccard_clusters(
        [shingles(text) for text in texts]
    )
    assert split_spy.called == (task_weight == 50_000)


def test_materializes_at_most_about_half_of_shingles_at_once_when_all_texts_are_linked(
    spark,
):
    rng = random.Random(6)
    originals = [generate_words(rng, 200) for _ in range(20)]
    texts = [" ".join(words[start:]) for words in originals for start in (0, 10)]
    sets = [shingles(text) for text in texts]
    active_counts = []
    totals = []
    materialized = scratch.materialized

    @contextmanager
    def materialized_spy(df):
        with materialized(df) as stored_df:
            array_columns = [
                name for name, dtype in stored_df.dtypes if dtype == "array<bigint>"
            ]
            active_counts.append(
                count := sum(
                    stored_df.agg(F.sum(F.size(name))).first()[0]
                    for name in array_columns
                )
            )
            totals.append(sum(active_counts))
            yield stored_df
            active_counts.remove(count)

    with mock.patch.object(scratch, "materialized", materialized_spy):
        rows = collect_sorted_by_id(
            jaccard_join(documents(spark, texts), JoinSettings(task_weight=3_000))
        )
    assert [row[1:] for row in rows] == brute_force_jaccard_clusters(sets)
    assert 0 < max(totals) < 0.6 * sum(map(len, sets))


def test_shingle_arrays_are_materialized_in_quarters_and_not_shuffled_with_broadcast_disabled(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(7)
    originals = [generate_words(rng, 200) for _ in range(20)]
    texts = [" ".join(words) for words in (*originals, originals[0], originals[1][10:])]
    sets = [shingles(text) for text in texts]
    sizes = []
    shuffled_columns = set()
    materialized = scratch.materialized

    @contextmanager
    def materialized_spy(df):
        df.explain("formatted")
        for columns in re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out):
            shuffled_columns.update(re.findall(r"(\w+)#", columns))
        with materialized(df) as stored_df:
            array_columns = [
                name for name, dtype in stored_df.dtypes if dtype == "array<bigint>"
            ]
            sizes.append(
                {
                    name: stored_df.agg(F.sum(F.size(name))).first()[0]
                    for name in array_columns
                }
            )
            yield stored_df

    with mock.patch.object(scratch, "materialized", materialized_spy):
        rows = collect_sorted_by_id(jaccard_join(documents(spark, texts)))
    assert [row[1:] for row in rows] == brute_force_jaccard_clusters(sets)
    assert "shingle" in shuffled_columns
    assert not shuffled_columns & set().union(*sizes)
    assert (
        0
        < max(sum(column_sizes.values()) for column_sizes in sizes)
        < 0.3 * sum(map(len, sets))
    )


def test_shingle_counts_as_unique_when_shared_only_by_duplicates_of_one_set(spark):
    shingles_df = spark.createDataFrame(
        [
            (1, 1, [10, 11, 12]),
            (4, 1, [10, 11, 12]),
            (2, 1, [12, 13]),
            (3, 2, [14, 15, 16]),
            (5, 1, []),
        ],
        "node long, copies long, shingles array<long>",
    )
    sets_df = spark.createDataFrame(
        [(1, 2, 2), (2, 1, 2), (3, 2, 2), (5, 1, 2)],
        "node long, copies long, spare long",
    )
    assert {
        row.node: row.spare
        for row in joining._prune_isolated_sets(sets_df, shingles_df).collect()
    } == {1: 0, 2: 1, 5: 2}


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_windows_find_each_link_exactly_once_and_pivots_prune_most_pairs(percent):
    rng = random.Random(percent)
    starts = [1_000 * rng.randrange(5) + rng.randrange(40) for _ in range(400)]
    sets = [set(range(start, start + rng.randint(50, 70))) for start in starts]
    region = pa.table(
        {
            "node": range(400),
            "side": [BOTH] * 400,
            "copies": [1] * 400,
            "shingles": [sorted(shingle_set) for shingle_set in sets],
        }
    )
    with mock.patch.object(
        ShingleSpace, "links", autospec=True, side_effect=ShingleSpace.links
    ) as links_spy:
        actual = {
            row["node"]: (row["root"], row["links"])
            for row in join_region(region, percent).to_pylist()
        }
    assert [actual.get(node, (node, 0)) for node in range(400)] == [
        row[1:] for row in brute_force_jaccard_clusters(sets, percent)
    ]
    num_comparisons = sum(
        len(call.args[1]) * len(call.args[2]) for call in links_spy.mock_calls
    )
    assert percent == 50 or num_comparisons < 400 * 400 / 2


def test_overlaps_count_common_and_rare_shingles():
    rng = random.Random(4)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 5_000), 30)}
        for _ in range(200)
    ]
    overlaps = ShingleSpace(
        pa.table({"shingles": [sorted(shingle_set) for shingle_set in sets]})
    ).overlaps(np.arange(120), np.arange(80, 200))
    assert overlaps.tolist() == [
        [len(left & right) for right in sets[80:]] for left in sets[:120]
    ]


def test_keeps_one_row_per_cluster_including_duplicate_and_null_ids(spark):
    words = generate_words(random.Random(5), 60)
    original = " ".join(words)
    near_duplicate = " ".join(words[1:])
    rows = [
        (None, original),
        (7, near_duplicate),
        (9, original),
        (7, near_duplicate),
        (None, "alone"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(deduped_df)] == [
        (3, None),
        (4, ""),
        (7, near_duplicate),
        (None, "alone"),
    ]
