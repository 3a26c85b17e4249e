import itertools
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from switchtally.llm import fingerprints
from switchtally.llm.fingerprints import (
    build_tree,
    diff_trees,
    compare_trees,
    fingerprint_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_words,
)


def join_lines(lines):
    return "".join(f"{line}\n" for line in lines)


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map("".join, itertools.product(["", "a", " ", "\n"], repeat=5)),
    ]
    root_hashes = [
        row.fingerprint
        for row in collect_sorted_by_id(fingerprint_documents(documents(spark, texts)))
    ]
    normalized_texts = [text or "" for text in texts]
    assert (
        len(set(root_hashes))
        == len(set(normalized_texts))
        == len(set(zip(root_hashes, normalized_texts)))
    )


def test_diff_returns_exactly_the_changed_paragraphs():
    rng = random.Random(2)
    for _ in range(300):
        old_lines = generate_words(rng, rng.choice([1, 5, 300]))
        new_lines = apply_random_edits(rng, old_lines, rng.randint(0, 6))
        old, new = join_lines(old_lines), join_lines(new_lines)
        similarity, removed, added = diff_trees(build_tree(old), build_tree(new))
        removed_text, added_text = (
            "".join(text[a:b] for a, b in spans)
            for text, spans in ((old, removed), (new, added))
        )
        assert Counter(removed_text.split()) == Counter(old_lines) - Counter(new_lines)
        assert Counter(added_text.split()) == Counter(new_lines) - Counter(old_lines)
        assert similarity == pytest.approx(
            1 - len(removed_text + added_text) / len(old + new)
        )


def test_diff_reads_few_nodes_for_insertion_into_long_text():
    lines = [f"paragraph {index}" for index in range(20_000)]
    old_tree = build_tree(join_lines(lines))
    new_tree = build_tree(join_lines(["new", *lines]))
    with mock.patch.object(fingerprints, "_read", wraps=fingerprints._read) as read_spy:
        assert diff_trees(old_tree, new_tree)[1:] == ([], [(0, 4)])
    assert read_spy.call_count < 40


def test_empty_texts_match_and_null_tree_returns_null(spark):
    trees_df = fingerprint_documents(documents(spark, [None]))
    null_tree = F.lit(None).cast("binary")
    self_diff, null_diff = trees_df.select(
        compare_trees("tree", "tree"), compare_trees("tree", null_tree)
    ).first()
    assert (tuple(self_diff), null_diff) == ((1.0, [], []), None)
