import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from switchtally.llm.quality_rules import (
    BASE_STATISTICS,
    evaluate_quality,
    compute_text_statistics,
)
from switchtally.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from switchtally.llm.scratch import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    generate_words,
    split_words,
)


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(13)
    fragments = ["a ", "a ", "b ", "ab ", "a\n", "\n", " ", "\r", "#", "é<", "😀\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(400)),
    ]
    rows = collect_sorted_by_id(
        compute_text_statistics(documents(spark, texts)).select(
            "key.doc_id", *BASE_STATISTICS
        )
    )
    assert [row[1:] for row in rows] == [
        compute_base_statistics(text) for text in texts
    ]


def test_robust_estimates_tolerate_one_third_outliers(spark):
    rng = np.random.default_rng(14)
    covariance = np.array([[400.0, 240.0], [240.0, 225.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4_000)
    points = np.vstack(
        [inliers, rng.normal([90, -90], 3, (2_000, 2)), inliers, np.ones((5, 2))]
    )
    group_ids = np.repeat([0, 1, 2], [6_000, 4_000, 5])
    points_df = stored(
        spark.createDataFrame(
            pa.table({"peers": group_ids, "x": points[:, 0], "y": points[:, 1]})
        )
    )
    fits_df = fit_robust_covariance(points_df, ["x", "y"], 0.6, stored)
    contaminated_fit, clean_fit, constant_fit = sorted(fits_df.collect())

    def reconstruct_covariance(fit):
        cholesky = np.array([[fit.root_0_0, 0], [fit.root_1_0, fit.root_1_1]])
        return cholesky @ cholesky.T

    assert (contaminated_fit.mean_0, contaminated_fit.mean_1) == pytest.approx(
        (50, -20), abs=2
    )
    assert reconstruct_covariance(clean_fit) == pytest.approx(covariance, rel=0.15)
    assert reconstruct_covariance(constant_fit) == pytest.approx(np.eye(2))
    row = (
        with_mahalanobis_distance(points_df.join(fits_df, "peers"), ["x", "y"])
        .filter("peers = 0")
        .first()
    )
    offset = np.array(
        [row.x - contaminated_fit.mean_0, row.y - contaminated_fit.mean_1]
    )
    assert row.distance == pytest.approx(
        offset @ np.linalg.solve(reconstruct_covariance(contaminated_fit), offset)
    )
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(15)
    # Synthetic low-quality text: a navigation menu and all caps. All caps is normal for the telegrams source.
    menu = " | ".join(generate_words(rng, 80))
    all_caps = generate_prose(rng, 150).upper()
    inliers = [generate_prose(rng, rng.randint(10, 300)) for _ in range(120)]
    inliers += [
        {"source": "telegrams", "text": generate_prose(rng, 150).upper()}
        for _ in range(55)
    ]
    inliers += [
        {"source": None, "text": generate_prose(rng, 99)},
        {"lang": None, "text": generate_prose(rng, 99)},
    ]
    outliers = [*[menu] * 25, all_caps, {"source": "rare", "text": menu}]
    outliers.append({"source": "telegrams", "text": generate_prose(rng, 150)})
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, inliers + outliers + EDGE_CASE_TEXTS))
    )
    expected = (
        [(False, True)] * len(inliers)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(EDGE_CASE_TEXTS)
    )
    assert [(row.base_failed, row.kept) for row in rows] == expected
