import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from switchtally.llm import context_mixing
from switchtally.llm.context_mixing import (
    Mixer,
    compute_code_lengths,
    extract_byte_windows,
)
from switchtally.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_prose,
)

RNG = random.Random(6)
TRAINING_TEXTS = [*(generate_prose(RNG, 200) for _ in range(150)), None, "Two words"]
HELD_OUT_TEXTS = [generate_prose(RNG, 200) for _ in range(10)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS), slots=1 << 18)


def bits(model, texts, mixer=None):
    return compute_code_lengths(
        pa.array([text.lower() for text in texts]),
        model.predictors,
        mixer or model.mixer,
    )


@pytest.mark.parametrize(
    "broadcast_words", [0, 300], ids=["joined", "partly_broadcast"]
)
def test_baseline_score_matches_smoothed_unigram_formula(spark, model, broadcast_words):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    texts = [*HELD_OUT_TEXTS, *EDGE_CASE_TEXTS]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            score_texts(documents(spark, texts), model, broadcast_words)
        ),
        strict=True,
    ):
        train_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        probabilities = (
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in train_counts
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-9
        )
        assert (
            row.score == pytest.approx(-row.bits * math.log10(2))
            and -math.inf < row.score < 0
        )


def test_next_byte_probabilities_sum_to_one(model):
    context = extract_byte_windows(pa.array(["bace dif"]), 5)[0][-2] & (1 << 40) - 1
    logits, gates, lengths = model.predictors.predict(np.arange(256) << 40 | context)
    losses = np.logaddexp(0, -model.mixer.votes(logits, gates).sum(axis=1))
    assert np.exp(
        -np.add.reduceat(losses, np.cumsum(lengths) - lengths)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_batched_code_lengths_match_sequential_reference(model):
    texts = [HELD_OUT_TEXTS[0], "", HELD_OUT_TEXTS[1][:50], "zq" * 300]
    for text, actual in zip(texts, bits(model, texts)):
        logits = model.mixer.votes(
            *model.predictors.predict(
                extract_byte_windows(pa.array([text.lower()]), 5)[0]
            )[:2]
        )
        weights = np.ones(4)
        delta = np.zeros(4)
        expected = 0.0
        for bit_number, bit_logits in enumerate(logits, 1):
            probability = 1 / (1 + math.exp(-bit_logits @ weights))
            expected -= math.log2(probability)
            delta += context_mixing._TRUST_RATE * (1 - probability) * bit_logits
            if bit_number % context_mixing._STEP_BITS == 0:
                weights = np.clip(weights + delta, 0, 2)
                delta = np.zeros(4)
        assert actual == pytest.approx(expected, rel=1e-4)


def test_held_out_prose_compresses_better_than_shuffled_text_and_improves_with_training(
    model,
):
    shuffled = [
        "".join(random.Random(7).sample(text, len(text))) for text in HELD_OUT_TEXTS
    ]
    assert np.all(2 * bits(model, HELD_OUT_TEXTS) < bits(model, shuffled))
    assert (
        bits(model, HELD_OUT_TEXTS).sum()
        < bits(model, HELD_OUT_TEXTS, Mixer.untrained(4)).sum()
    )
    assert bits(model, HELD_OUT_TEXTS).sum() < 2.2 * sum(map(len, HELD_OUT_TEXTS))


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained = train_language_model(documents(spark, []), slots=1 << 10)
    [row] = score_texts(documents(spark, ["some text"]), untrained).collect()
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
