"""Unsupervised outlier detection for sessions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.functions.numbers import clamped_log1p
from switchtally.runtime import broadcast_if_small, materialize
from switchtally.schemas import SESSION_KEY, TOTALS

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 16.27

# Correlation matrix eigenvalues below this are floating-point noise and are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


def _mahalanobis_squared(features: DataFrame, columns: tuple[str, ...]) -> Column:
    """Fit mean and covariance in one pass; return the squared Mahalanobis distance, or null if singular."""
    moments = features.agg(
        F.array(*(F.avg(column) for column in columns)).alias("mean"),
        F.array(*(F.covar_pop(x, y) for x in columns for y in columns)).alias(
            "covariance"
        ),
    ).first()
    covariance = np.array(moments.covariance, dtype=float).reshape(len(columns), -1)
    stddevs = np.sqrt(np.diag(covariance))
    if not np.all(stddevs > 0):
        return F.lit(None).cast("double")
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return F.lit(None).cast("double")

    # After whitening, the squared distance is the sum of the squared components.
    whitening = (eigenvectors / stddevs[:, None] / np.sqrt(eigenvalues)).T.tolist()
    centred = [F.col(column) - mean for column, mean in zip(columns, moments.mean)]
    components = [
        sum(value * weight for value, weight in zip(centred, row)) for row in whitening
    ]
    return sum(component * component for component in components)


def compute_anomaly_scores(
    sessions: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score each session by the squared Mahalanobis distance of its log duration, upload and download."""
    features = materialize(
        sessions.select(
            *SESSION_KEY, *(clamped_log1p(name).alias(name) for name in TOTALS)
        )
    )
    scored = features.select(
        *SESSION_KEY, _mahalanobis_squared(features, TOTALS).alias("score")
    )
    return scored.withColumn(
        "is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False))
    )


def compute_upload_baselines(sessions: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each ``id_plan``'s baseline log upload rate and alarm threshold by iterative sigma clipping.

    A plan's retained values always form an interval, so each iteration needs only its two bounds.
    An iteration scans the values once without shuffling them, and skips plans that have converged.
    """
    log_rate = F.col("value")
    mean = F.col("log_mean")
    stddev = F.col("log_deviation")
    log_rates = materialize(
        sessions.filter((F.col("up_tx") > 0) & (F.col("duration") > 0)).select(
            "id_plan", F.log(F.col("up_tx") / F.col("duration")).alias("value")
        )
    )

    def compute_plan_stats(retained: DataFrame, session_count: Column) -> DataFrame:
        min_value = F.col("least")
        max_value = F.col("most")
        low = mean - n_sigma * stddev
        high = mean + n_sigma * stddev
        return (
            retained.groupBy("id_plan")
            .agg(
                session_count.alias("sessions"),
                F.count("*").alias("kept"),
                F.avg(log_rate).alias("log_mean"),
                F.stddev_pop(log_rate).alias("log_deviation"),
                F.min(log_rate).alias("least"),
                F.max(log_rate).alias("most"),
            )
            .withColumn(
                "log_deviation", F.when(min_value == max_value, 0.0).otherwise(stddev)
            )
            .withColumn(
                "clips",
                (min_value < max_value) & ((min_value < low) | (max_value > high)),
            )
            .withColumns(
                {"low": F.greatest(min_value, low), "high": F.least(max_value, high)}
            )
        )

    plan_stats = compute_plan_stats(log_rates, F.count("*"))
    while True:
        plan_stats = materialize(plan_stats)
        bounds = plan_stats.filter("clips").select("id_plan", "sessions", "low", "high")
        n_unconverged = bounds.count()
        if not n_unconverged:
            break
        with_bounds = log_rates.join(
            broadcast_if_small(bounds, n_unconverged), "id_plan"
        )
        retained = with_bounds.filter(log_rate.between(F.col("low"), F.col("high")))
        plan_stats = plan_stats.filter(~F.col("clips")).unionByName(
            compute_plan_stats(retained, F.max("sessions"))
        )

    alarm_rate = F.exp(mean + n_sigma * stddev).alias("alarm_rate")
    return plan_stats.select("id_plan", "sessions", "kept", mean, stddev, alarm_rate)
