"""Test every operator and stage on empty input and on input with nulls, duplicates and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from switchtally.llm import queries
from switchtally.llm.fingerprints import fingerprint_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_prose

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """key row size score label node turn shard shards words lines line tokens removed_lines n_words
    kept first count source_no epoch weight odd.name""".split()

OPERATORS = {
    "token_counts": queries.token_counts,
    "fingerprints": lambda spark, folder: fingerprint_documents(
        queries.read_table(spark, folder)
    ),
    "jaccard_join": queries.near_duplicate_classes,
    "language_model": queries.language_model_scores,
    "toxicity": queries.toxicity_scores,
    "quality_classifier": queries.quality_scores,
    "mix_plan": queries.source_mix,
    "quality_verdicts": queries.quality_verdicts,
    "segmentations": queries.piece_segmentations,
    "deduplicated_lines": queries.deduplicated_lines,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rng = random.Random(18)
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            {"text": generate_prose(rng, 40), name: None}
            for name in ("doc_id", "lang", "source") * 2
        ),
    ]
    rows += [{"doc_id": 50, "text": generate_prose(rng, 40)}] * 3 + [
        {"doc_id": 50, "text": generate_prose(rng, 40)}
    ]
    rows += [dict.fromkeys(("doc_id", "text", "lang", "source"))] * 2
    docs_df = documents(spark, rows).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    labels_df = labels(
        spark, "quality", {0: 1, 1: 0, 3: None, 7: 0, 50: 1, None: 1}
    ).withColumn("toxic", F.col("quality"))
    paths = {}
    for name, count in (("odd", len(rows)), ("empty", 0)):
        paths[name] = str(tmp_path_factory.mktemp(name))
        docs_df.limit(count).write.parquet(f"{paths[name]}/documents.parquet")
        labels_df.union(labels_df).withColumn("text", F.lit("mine")).limit(
            count
        ).write.parquet(f"{paths[name]}/labels.parquet")
    return paths


def ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def check(spark, folder, name):
    docs_df = queries.read_table(spark, folder)
    result_df = (
        OPERATORS[name](spark, folder)
        if name in OPERATORS
        else dict(STAGES)[name](spark, docs_df, folder)
    )
    output_rows = result_df.collect()
    input_rows = docs_df.collect()
    if name in dict(STAGES[:-1]):
        assert result_df.dtypes == docs_df.dtypes and bool(output_rows) == bool(
            input_rows
        )
        assert all(
            row[column] == "mine"
            for row in output_rows
            for column in CONFLICTING_COLUMNS
        )
    else:
        assert ids(output_rows) == ids(input_rows)
        non_null_columns = set(result_df.columns) - {
            "doc_id",
            "component_id",
            "text",
            "distance",
        }
        assert all(
            row[column] is not None
            for row in output_rows
            for column in non_null_columns
        )


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_handles_edge_case_and_empty_tables(outcomes, name, tables):
    outcomes[name, tables].result()
