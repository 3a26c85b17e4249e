"""Predefined queries that each apply one operator to the ``documents`` table in a data directory.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchtally.llm.jaccard_join import jaccard_join
from switchtally.llm.language_model import score_texts, train_language_model
from switchtally.llm.line_dedup import dedup_lines
from switchtally.llm.quality_classifier import classify, train_classifier
from switchtally.llm.quality_rules import evaluate_quality
from switchtally.llm.sentence_pieces import encode_pieces
from switchtally.llm.source_mixing import Mixture, plan_mix
from switchtally.llm.token_counts import prefix_token_counts
from switchtally.llm.toxicity import score_toxicity, train_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
MIXTURE = Mixture(weights=(5, 2, 1))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null IDs are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, whether it exceeds the context limit, and its prefix token counts."""
    counts = prefix_token_counts(
        read_table(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "prefix_steps"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's connected component and match count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on the corpus, holding out 10% of the texts."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(10, 0)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a lexicon learned from the labels, holding out 20% of them."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, "evidence", "matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a classifier trained on the labels, holding out a third of them."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    weights = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(classify(docs, weights), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's word allocation in a corpus-sized mixture with source weights 5, 2, 1, ..."""
    return plan_mix(read_table(spark, data_dir), MIXTURE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the fixed rules and outlier detection."""
    return evaluate_quality(read_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that are at least 80% similar to an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's four best segmentations and whether the best round-trips to the original text."""
    return encode_pieces(read_table(spark, data_dir), tokenizer_file(PIECE_MODEL))
