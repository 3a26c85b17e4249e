"""Turn raw documents into tokenised training data: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output and the table directory. All but the
last preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchtally.llm.jaccard_join import drop_near_duplicates
from switchtally.llm.line_dedup import drop_duplicate_lines
from switchtally.llm.quality_rules import drop_low_quality
from switchtally.llm.queries import MIXTURE, PIECE_MODEL, read_table, tokenizer_file
from switchtally.llm.scratch import scratch_tables, stored
from switchtally.llm.sentence_pieces import encode_pieces
from switchtally.llm.source_mixing import mix_sources


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, drop documents left with no words, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight and shuffle into shards."""
    return mix_sources(docs, MIXTURE)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and check the decode round trip; a null text has no tokens."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir)
    with scratch_tables() as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(STAGES[-1][1](spark, docs, sf_dir))
