"""Subscriber segmentation by usage, using k-means clustering."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.functions.numbers import clamped_log1p
from switchtally.functions.times import local_hour
from switchtally.runtime import cached, materialize, run_concurrently

FEATURES = ("log_down", "log_up", "log_duration", "office_share")


def build_usage_features(sessions: DataFrame) -> DataFrame:
    """Compute each subscriber's log mean traffic and duration, and share of sessions started in office hours."""
    in_office_hours = local_hour("start_session").between(9, 17)
    return sessions.groupBy("id_subscriber").agg(
        clamped_log1p(F.avg("down_tx")).alias("log_down"),
        clamped_log1p(F.avg("up_tx")).alias("log_up"),
        clamped_log1p(F.avg("duration")).alias("log_duration"),
        F.avg(in_office_hours.cast("int")).alias("office_share"),
    )


def train_segmentation_model(
    features: DataFrame, n_segments: int = 4, n_init: int = 3
) -> PipelineModel:
    """Fit a scaling and k-means pipeline, which can be saved to segment new subscribers consistently.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is kept.
    """
    scaling_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="scaled", withMean=True),
        ]
    ).fit(features)
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=n_segments,
        maxIter=50,
        tol=0.01,
        solver="row",
    )
    with cached(scaling_model.transform(features).select("scaled")) as scaled_features:
        fit_tasks = (
            partial(kmeans.fit, scaled_features, {kmeans.seed: seed})
            for seed in range(n_init)
        )
        models = run_concurrently(features.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return PipelineModel([*scaling_model.stages, best_model])


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the nearest cluster's index as ``segment`` to rows from ``build_usage_features``."""
    return model.transform(features).select(*features.columns, "segment")


def segment_subscribers(sessions: DataFrame, model_path: str) -> DataFrame:
    """Train a model on ``sessions``, save it to a new path, and assign every subscriber a segment."""
    features = materialize(build_usage_features(sessions))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model = train_segmentation_model(features)
    model.save(model_path)
    return assign_segments(model, features)
