import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from switchtally.models import compromise, forecast, outliers, segments
from switchtally.plans import models
from switchtally.sources.extracts import Extracts
from switchtally.warehouse.tables import SESSION_TOTALS_SCHEMA
from tests.rows import make_dataframe, parse_moscow_time, values


def make_sessions(spark, totals, start_times=None):
    """Build one session per (duration, up_tx, down_tx) tuple, each with a distinct subscriber on switch 0."""
    start_times = start_times or [parse_moscow_time("2024-03-01 10:00")] * len(totals)
    rows = [
        (0, n, n, start, None, *measures)
        for n, (measures, start) in enumerate(zip(totals, start_times))
    ]
    return spark.createDataFrame(rows, SESSION_TOTALS_SCHEMA)


def test_segments_have_low_inertia_and_saved_model_reproduces_assignments(
    spark, folders, tmp_path
):
    path = str(tmp_path / "model")
    segments_df = models.usage_segments(spark, folders["sample"], path)
    segments_pdf = segments_df.toPandas()
    points = segments_pdf[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}

    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert np.mean(assigned_distances <= squared_distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.45 * (points**2).sum()
    reassigned_df = segments.assign_segments(
        PipelineModel.load(path), segments_df.drop("segment")
    )
    assert values(reassigned_df) == values(segments_df)


def test_identical_subscribers_share_a_segment(spark, tmp_path):
    segments_df = segments.segment_subscribers(
        make_sessions(spark, [(60, -5, 0)] * 3), str(tmp_path / "m")
    )
    features = (0.0, 0.0, pytest.approx(np.log(61)), 1.0)
    assert values(segments_df) == [
        (subscriber, *features, 0) for subscriber in range(3)
    ]


def test_classifier_meets_holdout_auc_threshold_and_reports_auc(
    spark, samples, tmp_path
):
    folder = str(samples / "sf0.1")
    scores_pdf = models.compromise_classifier(
        spark, folder, output_folder=str(tmp_path)
    ).toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.label.isna() == (scores_pdf.data_split == "unlabelled")).all()

    holdout_pdf = scores_pdf[scores_pdf.data_split == "test"]
    is_compromised = holdout_pdf.label.astype(bool)
    score_diffs = (
        holdout_pdf.score[is_compromised].to_numpy()[:, None]
        - holdout_pdf.score[~is_compromised].to_numpy()
    )
    auc = np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2
    assert min(score_diffs.shape) >= 50 and auc >= 0.85
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    features_df = compromise.build_traffic_features(Extracts(spark, folder).sessions())
    rescored_df = compromise.with_score(
        PipelineModel.load(str(tmp_path / "model")), features_df
    )
    scores = dict(zip(scores_pdf.id_subscriber, scores_pdf.score))
    assert dict(values(rescored_df, "id_subscriber", "score")) == pytest.approx(scores)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    sessions_df = make_sessions(spark, [(60, 10**n, 1000) for n in range(1, 7)])

    def compute_scores(holdout_label):
        # (subscriber ID, day in March, label). An undecided review does not override an earlier label.
        cases = [
            (0, 6, False),
            (0, 13, None),
            (5, 6, False),
            (5, 6, True),
            (2, 12, holdout_label),
        ]
        reviews = [
            dict(
                review_id=n,
                id_subscriber=subscriber_id,
                reviewed_at=parse_moscow_time(f"2024-03-{day:02}"),
                is_compromised=label,
            )
            for n, (subscriber_id, day, label) in enumerate(cases)
        ]
        folder = str(tmp_path / str(holdout_label))
        reviews_df = make_dataframe(spark, "abuse_reviews", reviews)
        return values(
            compromise.score_subscribers(sessions_df, reviews_df, "2024-03-12", folder)
        )

    original_scores = compute_scores(True)
    flipped_label_scores = compute_scores(False)
    assert [row[3] for row in original_scores] == pytest.approx(
        [row[3] for row in flipped_label_scores]
    )
    labelled = [row[:3] for row in original_scores if row[2] != "unlabelled"]
    assert labelled == [(0, False, "train"), (2, True, "test"), (5, True, "train")]


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (False, 0.0), (True, 1.0)])
def test_scores_are_constant_without_both_label_classes(
    spark, tmp_path, verdict, score
):
    review = {
        "review_id": 1,
        "id_subscriber": 0,
        "reviewed_at": parse_moscow_time("2024-03-06"),
    }
    reviews_df = make_dataframe(
        spark, "abuse_reviews", [{**review, "is_compromised": verdict}]
    )
    sessions_df = make_sessions(spark, [(0, 0, 0), (60, 5, -5)])
    scores_df = compromise.score_subscribers(
        sessions_df, reviews_df, "2024-03-12", str(tmp_path)
    )
    assert values(scores_df, "score") == [(score,), (score,)]


def test_forecast_outperforms_flat_baseline_on_holdout_day(spark, samples):
    forecast_pdf = models.switch_load_forecast(spark, str(samples / "sf0.1")).toPandas()
    assert (
        len(forecast_pdf) == 6 * 24
        and forecast_pdf.actual.sum() >= 5000
        and (forecast_pdf.forecast >= 0).all()
    )
    errors = [
        (forecast_pdf[prediction_col] - forecast_pdf.actual).abs().sum()
        for prediction_col in ("forecast", "baseline")
    ]
    assert errors[0] <= 0.7 * errors[1]


def test_forecast_excludes_target_day_from_training(spark):
    monday = parse_moscow_time("2024-03-04")
    start_times = [monday + timedelta(days=-day, hours=9) for day in range(1, 9)] + [
        monday
    ] * 5
    sessions_df = make_sessions(spark, [(1, 1, 1)] * len(start_times), start_times)
    switches_df = make_dataframe(spark, "switch_attrs", [{"id": 0}, {"id": 1}])
    rows = values(forecast.forecast_load(sessions_df, switches_df, monday))
    assert len(rows) == 48
    assert [row for row in rows if row[2] or row[4]] == [
        (0, monday, 5, pytest.approx(7 / 168), 0.0),
        (0, monday + timedelta(hours=9), 0, pytest.approx(7 / 168), 1.0),
    ]


@pytest.mark.parametrize(
    "totals",
    [
        [(60, n, n * n) for n in range(9)],
        [(n * n, n, n) for n in range(9)],
        [(1, 2, 3), (9, 4, 1)],
    ],
    ids=["constant", "collinear", "too_few"],
)
def test_singular_covariance_returns_null_scores(spark, totals):
    scores_df = outliers.compute_anomaly_scores(make_sessions(spark, totals))
    assert values(scores_df, "score", "is_anomaly") == [(None, False)] * len(totals)


def test_outlier_clipping_iterates_until_remaining_rates_are_equal(spark):
    totals = [(10, 70, 0)] * 30 + [(10, 700, 0), (1, 10**15, 0), (0, 5, 0), (5, -1, 0)]
    sessions_df = make_sessions(spark, totals).withColumnRenamed("id_psx", "id_plan")
    [row] = values(outliers.compute_upload_baselines(sessions_df))
    assert row == (0, 32, 30, pytest.approx(np.log(7)), 0.0, pytest.approx(7))
