"""Linear regression without an intercept, from a Gram matrix that Spark aggregates in one pass."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gram matrix singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-12
# Ridge strength toward a blend's first predictor, as a fraction of one average sample's weight.
_PRIOR_CASES = 0.1


def summed_products(columns: Sequence[str], weight: Column | float = 1.0) -> Column:
    """Aggregate the upper triangle of the weighted Gram matrix of ``columns``, in row-major order."""
    pairs = ((a, b) for index, a in enumerate(columns) for b in columns[index:])
    return F.array(
        [F.zeroifnull(F.sum(F.col(a) * weight * F.col(b))) for a, b in pairs]
    )


def solve(products: Sequence[float], num_features: int) -> tuple[list[float], float]:
    """Regress the last column of ``summed_products`` on the preceding ``num_features`` columns.

    Returns the minimum-norm least-squares weights and their sum of squared errors.
    """
    gram = _to_symmetric_matrix(products, num_features + 1)
    weights = (
        np.linalg.pinv(gram[:-1, :-1], _RANK_TOLERANCE, hermitian=True) @ gram[:-1, -1]
    )
    residual_coeffs = np.append(weights, -1.0)
    return weights.tolist(), max(float(residual_coeffs @ gram @ residual_coeffs), 0.0)


def weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return a linear model's prediction: the weighted sum of the feature columns."""
    return sum(
        F.col(name) * weight for name, weight in zip(features, weights, strict=True)
    )


def fit_blend(
    samples: DataFrame, predictors: Sequence[str], target: str, num_iterations: int = 4
) -> Column:
    """Fit the weighted sum of ``predictors`` that minimises absolute error.

    Squared error would let a few outliers dominate the weights. The fit uses iteratively reweighted
    least squares, weighting each sample by the inverse of its current error. A ridge penalty shrinks
    the weights toward using only the first predictor, which matters only with few samples.
    ``samples`` is scanned once per iteration.
    """
    identity = np.eye(len(predictors))
    weights = identity[0].tolist()
    magnitude = F.greatest(*[F.abs(name) for name in (*predictors, target)])
    for _ in range(num_iterations):
        error = F.abs(F.col(target) - weighted_sum(predictors, weights))
        weighted = samples.withColumn(
            "influence", 1 / F.greatest(error, magnitude / 100, F.lit(1e-9))
        )
        count, products = weighted.agg(
            F.count("*"), summed_products([*predictors, target], F.col("influence"))
        ).first()
        gram = _to_symmetric_matrix(products, len(predictors) + 1)
        penalty = _PRIOR_CASES * gram.diagonal().mean() / max(count, 1) or 1.0
        normal_equations = (
            gram[:-1, :-1] + penalty * identity,
            gram[:-1, -1] + penalty * identity[0],
        )
        # Round so that floating-point summation order across tasks does not affect the result.
        weights = np.linalg.solve(*normal_equations).round(6).tolist()
    return weighted_sum(predictors, weights)


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = upper_triangle
    return upper + np.triu(upper, 1).T
