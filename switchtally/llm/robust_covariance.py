"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator", 1999) refit each group's mean and covariance to the points that lie closest under
the previous fit. These points are selected from a histogram of distances that stores the moments of each
bin, so a step is a single aggregation with map-side combine, regardless of group size.

Features must be scaled by their minimum meaningful spread. Each covariance is regularised by adding the
identity matrix, so a near-constant feature does not make it singular.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.llm.scratch import Materializer
from switchtally.runtime import broadcast_if_small

_BINS_PER_E = 32
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.01
_FITS_PER_TASK = 100


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _subtract_expr(first: str, terms: Sequence[str]) -> str:
    return " - ".join([first, *terms])


def with_mahalanobis_distance(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, to points already joined to their group's fit."""
    whitened = [
        f"({_subtract_expr(f'{name} - mean_{i}', [f'root_{i}_{k} * white_{k}' for k in range(i)])}) / root_{i}_{i} AS white_{i}"
        for i, name in enumerate(columns)
    ]
    sum_of_squares = " + ".join(f"white_{i} * white_{i}" for i in range(len(columns)))
    return points.selectExpr("*", *whitened, f"{sum_of_squares} AS distance")


def _moment_exprs(columns: Sequence[str]) -> dict[str, str]:
    products = {
        f"sum_{i}_{j}": f"{columns[i]} * {columns[j]}"
        for i, j in _lower_triangle_indices(len(columns))
    }
    return {
        "n": "1D",
        **{f"sum_{i}": name for i, name in enumerate(columns)},
        **products,
    }


def _fit_from_moments(
    moments: DataFrame, num_features: int, consistency_factor: float
) -> DataFrame:
    """Compute the means and the covariance's Cholesky factor (``root``) and ``log_determinant`` from summed moments."""
    cholesky_exprs = []
    for i, j in _lower_triangle_indices(num_features):
        covariance = (
            f"{consistency_factor}D * (sum_{i}_{j} / n - sum_{i} / n * sum_{j} / n)"
        )
        residual = _subtract_expr(
            covariance, [f"root_{i}_{k} * root_{j}_{k}" for k in range(j)]
        )
        cholesky_exprs.append(
            f"{f'sqrt(1 + {residual})' if i == j else f'({residual}) / root_{j}_{j}'} AS root_{i}_{j}"
        )
    means = [f"sum_{i} / n AS mean_{i}" for i in range(num_features)]
    log_determinant = f"2 * ln({' * '.join(f'root_{i}_{i}' for i in range(num_features))}) AS log_determinant"
    return moments.selectExpr(
        "peers", "start", "previous", *means, *cholesky_exprs, log_determinant
    )


def _starts(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return two initial fits per group: the classical estimate, and an identity covariance at the medians."""
    sums = [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_exprs(columns).items()
    ]
    # Quantise the values to bound the memory used by the exact median.
    medians = [
        F.expr(f"median(rint(4 * {name})) / 4 AS median_{i}")
        for i, name in enumerate(columns)
    ]
    group_stats = points.groupBy("peers").agg(*sums, *medians)
    median_moments = _moment_exprs([f"median_{i}" for i in range(len(columns))])
    starts = group_stats.selectExpr(
        "*", "explode(array('mean', 'median')) AS start", "double('inf') AS previous"
    )
    moment_cols = {
        name: F.expr(f"if(start = 'mean', {name}, {expr})")
        for name, expr in median_moments.items()
    }
    return _fit_from_moments(
        starts.withColumns(moment_cols), len(columns), 1.0
    ).withColumn("log_determinant", F.col("previous"))


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Run one concentration step. The bin at the ``support`` cutoff gets a fractional weight, which also handles ties."""
    moments = _moment_exprs(columns)
    num_features = len(columns)
    bins = (
        with_mahalanobis_distance(points.join(fits, "peers"), columns)
        .withColumn("bin", F.expr(f"floor({_BINS_PER_E} * ln(distance + 1e-3))"))
        .groupBy("peers", "start", F.col("log_determinant").alias("previous"), "bin")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()))
    )
    support_size = f"ceil({support}D * sum(n) OVER (PARTITION BY peers, start))"
    preceding_count = "sum(n) OVER (PARTITION BY peers, start ORDER BY bin) - n"
    inlier_moments = (
        bins.withColumn(
            "share",
            F.expr(
                f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n))"
            ),
        )
        .groupBy("peers", "start", "previous")
        .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in moments))
    )
    # Apply a consistency correction, since truncating a normal distribution shrinks its covariance by this factor.
    return _fit_from_moments(
        inlier_moments,
        num_features,
        support
        / chi_square_cdf(chi_square_quantile(support, num_features), num_features + 2),
    )


def fit_robust_covariance(
    points: DataFrame, columns: Sequence[str], support: float, materialize: Materializer
) -> DataFrame:
    """Fit a mean and covariance per ``peers`` group to the most compact ``support`` fraction of its points.

    Converges when no determinant decreases by more than 1%. The result has a broadcast hint if it is small.
    """
    fits = materialize(_starts(points, columns))
    num_fits = fits.count()
    for _ in range(_MAX_ITERATIONS):
        refitted = _run_concentration_step(
            points, broadcast_if_small(fits, num_fits), columns, support
        )
        fits = materialize(refitted.coalesce(num_fits // _FITS_PER_TASK + 1))
        if fits.filter(
            F.col("previous") - F.col("log_determinant") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best_fits = fits.groupBy("peers").agg(
        F.min_by(F.struct("*"), F.struct("log_determinant", "start")).alias("fit")
    )
    return broadcast_if_small(best_fits.select("fit.*"), num_fits)
