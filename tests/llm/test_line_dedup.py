import random

import pytest

from switchtally.llm import line_dedup
from switchtally.llm.line_dedup import dedup_lines, drop_duplicate_lines
from switchtally.llm.scratch import stored
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)


def brute_force_line_dedup(texts, percent):
    """Return the deduplicated text and the removed line numbers for each input text."""
    seen, results = set(), []
    for text in texts:
        kept_lines, removed_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            tokens = frozenset(split_words(line.lower()))
            if tokens and any(
                100 * len(tokens & other) >= percent * len(tokens | other)
                for other in seen
            ):
                removed_line_numbers.append(line_number)
            else:
                kept_lines.append(line)
            seen.add(tokens)
        results.append((text and "\n".join(kept_lines), removed_line_numbers))
    return results


def make_edge_case_corpus():
    """Build a corpus of repeatedly edited short and long lines, so many pairs are near the similarity threshold."""
    rng, lines = random.Random(16), ["", " "] * 10
    for size in (1, 2, 4, 5, 9, 10, 20, 45, 120, 400):
        variants = [generate_words(rng, size)]
        for _ in range(70):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 4)
                )
            )
        lines += [
            rng.choice([str, str.upper])(" ".join(rng.sample(words, len(words))))
            for words in variants
        ]
    rng.shuffle(lines)
    return [
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
    ]


@pytest.mark.parametrize(
    "percent, hot_class, bits",
    [(80, 14, 14), (55, 7, 9)],
    ids=["usual", "hot_and_crowded"],
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, percent, hot_class, bits):
    monkeypatch.setattr(line_dedup, "_HOT_CLASS", hot_class)
    monkeypatch.setattr(line_dedup, "_SALTED_CLASS", hot_class - 3)
    monkeypatch.setattr(line_dedup, "_DRAWN_CLASS", hot_class // 2)
    texts = make_edge_case_corpus()
    rows = collect_sorted_by_id(dedup_lines(documents(spark, texts), percent, bits))
    assert [(row.text, row.removed_lines) for row in rows] == brute_force_line_dedup(
        texts, percent
    )


def test_emptied_documents_are_dropped_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "b\nc"),
        (2, "A\n\nb"),
        (2, "A\n\nb"),
        (1, "a"),
        (3, "b\n "),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_duplicate_lines(
        documents(spark, [{"doc_id": n, "text": text} for n, text in rows]),
        rarity_bits=8,
    )
    expected = [(1, "a"), (2, "\nb"), (2, "\nb"), (4, None), (5, ""), (None, "c")]
    assert [
        (row.doc_id, row.text) for row in collect_sorted_by_id(deduped_df)
    ] == expected


def test_candidate_sample_is_bounded_regardless_of_posting_list_size(spark):
    for frequency_class in (10, 16):
        token = frequency_class << line_dedup._SLOT_BITS
        constant_columns = (
            "20L AS size",
            "20L AS rest",
            "0L AS bitmap",
            "0L AS half_map",
        )
        postings_df = spark.range(1 << frequency_class).selectExpr(
            "id", "id AS place", f"{token} AS token", *constant_columns
        )
        sampled_df = line_dedup._sample_earlier_candidates(
            postings_df.filter(postings_df.id == (1 << frequency_class) - 1),
            postings_df,
            80,
        )
        assert 0 < sampled_df.count() <= 1 << line_dedup._DRAWN_CLASS


def test_token_frequency_table_is_not_copied_into_rows(spark):
    lines_df = stored(line_dedup._hash_lines(documents(spark, ["a few words"])))
    plan = get_executed_plan(
        line_dedup._build_signatures(
            lines_df, stored(line_dedup._build_token_table(lines_df, 8)), 8, 80
        )
    )
    assert "Subquery" in plan and " AS table" not in plan
