import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from switchtally.llm import queries
from switchtally.llm.batches import lengths_to_offsets
from switchtally.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

# Contractions, special tokens, and characters that normalisation composes, decomposes, reorders or drops.
TEXT_FRAGMENTS = [
    *"aab e'rslvt.,!1 \n\t<>éİΣß😀中\x00\x1c\x85",
    *"  ̸̣́̈́क़ཱི각K",
    *("'re", "'ll", "<|endoftext|>", "<|startoftext|>", "</w>", "the", "ing", "aaaa"),
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def prefixes(text):
    return [text[:end] for end in range(len(text) + 1)]


def test_prefix_counts_match_tokenizer(path, count):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(2_000)
    ]
    for text, deltas in zip(
        texts, PrefixCounter(path).steps(pa.array(texts)), strict=True
    ):
        assert lengths_to_offsets(deltas).tolist() == count(prefixes(text)), ascii(text)


def test_counts_edge_case_and_long_texts_without_truncation(spark, path, count):
    texts = [*EDGE_CASE_TEXTS, "xyzé" * 20_000]
    rows = collect_sorted_by_id(prefix_token_counts(documents(spark, texts), path))
    assert [row.n_tokens for row in rows] == count([text or "" for text in texts])
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_stored_counts_support_prefix_and_token_budget_lookups(spark, path, count):
    text = "They're unquestionably tokenising it."
    expected_counts = count(prefixes(text))
    budgets = (0, 2, 4, 99)
    result_df = prefix_token_counts(documents(spark, [text]), path).select(
        tokens_in_prefix("prefix_steps", 13),
        tokens_in_prefix("prefix_steps", 999),
        *(longest_prefix_within("prefix_steps", budget) for budget in budgets),
    )
    expected_lengths = [
        max(end for end, tokens in enumerate(expected_counts) if tokens <= budget)
        for budget in budgets
    ]
    assert list(result_df.first()) == [
        expected_counts[13],
        expected_counts[-1],
        *expected_lengths,
    ]


def test_sample_corpus_counts_match_tokenizer(spark, samples, count):
    texts = (
        pq.read_table(samples / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.token_counts(spark, str(samples / "sf0.01")))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (n, n > 2048) for n in count(texts)
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="marks word ends"):
        PrefixCounter(queries.tokenizer_file("byte_bpe_50k.json"))
