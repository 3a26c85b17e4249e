"""Run the pipeline on the sample corpus and validate each stage's output against its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_jaccard_join as joining
from tests.llm import test_line_dedup as lines
from tests.llm.corpus import collect_sorted_by_id, split_words


@pytest.fixture(scope="module")
def tables(spark, samples):
    """Return the input rows of each stage, followed by the final output rows."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, folder):
            stage_inputs.append(collect_sorted_by_id(docs_df))
            return stage(spark, docs_df, folder)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result_df = corpus_pipeline.run(spark, str(samples / "sf0.001"))
    return [*stage_inputs, collect_sorted_by_id(result_df)]


def test_quality_rules_drop_low_quality_and_keep_clean_texts(tables, samples):
    labels = pq.read_table(samples / "sf0.001" / "labels.parquet").to_pylist()
    kept_ids = {row.doc_id for row in tables[1]}
    confusion_matrix = Counter(
        (label["quality"], label["doc_id"] in kept_ids) for label in labels
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, True] > 10 * confusion_matrix[1, False]
    )


def test_line_dedup_updates_text_and_length(tables):
    deduped = lines.brute_force_line_dedup([row.text for row in tables[1]], 80)
    expected = [
        (row.doc_id, text, len(text))
        for row, (text, _) in zip(tables[1], deduped)
        if split_words(text)
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in tables[2]] == expected


def test_keeps_one_document_per_duplicate_cluster(tables):
    clusters = joining.brute_force_jaccard_clusters(
        [joining.shingles(row.text) for row in tables[2]]
    )
    assert tables[3] == [
        row for index, row in enumerate(tables[2]) if clusters[index][1] == index
    ]


def test_mixing_preserves_word_count_and_every_row_is_encoded(tables):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in tables[3:5]
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert set(tables[4]) < set(tables[3]) and 1 < max(Counter(tables[4]).values()) <= 3
    assert [(row.doc_id, row.round_trip) for row in tables[5]] == [
        (row.doc_id, True) for row in tables[4]
    ]
