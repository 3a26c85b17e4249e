import math
import random

import numpy as np
import pytest

from switchtally.llm import queries
from switchtally.llm.examples import labelled_examples
from switchtally.llm.quality_classifier import FtrlParams, classify, train_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    generate_prose,
    generate_words,
)


def test_ftrl_updates_match_reference_and_keep_weak_features_at_zero():
    ftrl = FtrlParams(slots=3, alpha=0.5, beta=1.0, l1=0.5, l2=0.1)
    rng = random.Random(10)
    state = np.zeros((2, 3))
    z = [0.0] * 3
    n = [0.0] * 3

    def compute_weight(i):
        thresholded = (
            0.0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        )
        return -thresholded / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for _ in range(200):
        x = [rng.uniform(-1, 1), rng.random(), rng.random() / 100]
        label = int(x[0] > 0)
        ftrl.learn(state, np.arange(3), np.array(x), label)
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in range(3)))) - label
        )
        for i, gradient in enumerate(error * value for value in x):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    assert ftrl.weights(*state).tolist() == pytest.approx(
        [compute_weight(i) for i in range(3)]
    )
    assert compute_weight(0) > 1 and compute_weight(2) == 0


def test_shard_averaged_model_classifies_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr("switchtally.llm.quality_classifier._SHARD_BYTES", 20_000)
    rng = random.Random(11)
    # Synthetic low-quality text: a navigation menu, all caps, and repeated words.
    junk_formatters = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words[:8] * 8)),
    ]
    texts = [
        (
            rng.choice(junk_formatters)(generate_words(rng, 60))
            if n % 3 == 0
            else generate_prose(rng, 60)
        )
        for n in range(300)
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    labels_by_id = {n: int(n % 3 > 0) for n in range(200)}
    rows = collect_sorted_by_id(
        classify(
            docs_df, train_classifier(docs_df, labels(spark, "quality", labels_by_id))
        )
    )
    assert [row.score >= 0.5 for row in rows[200:300]] == [
        n % 3 > 0 for n in range(200, 300)
    ]
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[300].score == rows[301].score
    )


def test_score_is_one_half_without_training_examples(spark):
    docs_df = documents(spark, ["some text", None])
    weights = train_classifier(docs_df, labels(spark, "quality", {0: None, 5: 1}))
    assert [row.score for row in classify(docs_df, weights).collect()] == [0.5, 0.5]


def test_labelled_examples_respects_limit(spark):
    labels_df = labels(spark, "quality", dict.fromkeys(range(50), 1))
    assert (
        labelled_examples(
            documents(spark, ["text"] * 50), labels_df, "quality", 7
        ).count()
        == 7
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, samples):
    folder = str(samples / "sf0.01")
    predictions_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        predictions_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
