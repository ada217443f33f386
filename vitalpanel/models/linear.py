"""Single-pass least squares: Spark aggregates the moments and NumPy solves the normal equations."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    zeroifnull,
)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        terms = (col(name) * coef for name, coef in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.coefficients.items()]


def moment_matrix(
    columns: Sequence[Column], moment: Callable[[Column, Column], Column]
) -> Column:
    """Build an aggregate for the symmetric matrix of ``moment`` over every pair of columns."""
    indices = range(len(columns))
    upper_triangle = {
        (i, j): moment(columns[i], columns[j]) for i in indices for j in indices[i:]
    }
    return array(
        [
            array([upper_triangle[min(i, j), max(i, j)] for j in indices])
            for i in indices
        ]
    )


def standardise_features(rows: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the non-constant features scaled to mean 0 and variance 1, with nulls mean-imputed."""
    means, stddevs = rows.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    return [
        coalesce((col(feature) - mean) / stddev, lit(0.0))
        for feature, mean, stddev in zip(features, means, stddevs)
        if mean is not None and _has_variance(stddev, mean)
    ]


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept, or return ``None`` if there is no unique solution.

    MLlib's regression would silently return one of the many solutions in that case.
    """
    columns = [col(name).cast("double") for name in (*features, target)]
    count, means, covariance = rows.agg(
        F.count("*"),
        array([avg(c) for c in columns]),
        moment_matrix(columns, covar_pop),
    ).first()
    if count <= len(features):
        return None
    means = np.array(means)
    covariance = np.array(covariance)
    stddevs = np.sqrt(np.diag(covariance))[:-1]
    if not all(map(_has_variance, stddevs, means)):
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    coefs = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    return LinearModel(
        float(means[-1] - means[:-1] @ coefs), dict(zip(features, coefs.tolist()))
    )


class NoInterceptRegression:
    """Weighted least squares without an intercept, fitting any feature subset from a single pass.

    A ridge penalty shrinks the coefficients towards equal weights that sum to 1. Its strength is
    fixed, so it only matters where the data leaves the coefficients underdetermined.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        weight: Column,
        prior_weight: float,
    ):
        columns = [col(name).cast("double") for name in (*features, target)]
        cross_products = moment_matrix(
            columns, lambda a, b: zeroifnull(F.sum(weight * a * b))
        )
        self._sums = np.array(rows.agg(cross_products).first()[0])
        self._features = features
        self._prior_weight = prior_weight

    def model(self, features: Sequence[str]) -> LinearModel:
        indices = [self._features.index(feature) for feature in features]
        coefs = np.linalg.lstsq(
            self._sums[np.ix_(indices, indices)]
            + self._prior_weight * np.eye(len(indices)),
            self._sums[indices, -1] + self._prior_weight / len(indices),
        )[0]
        return LinearModel(0.0, dict(zip(features, coefs.tolist())))


def _has_variance(spread: float, mean: float) -> bool:
    """Return whether the standard deviation exceeds the floating-point noise of a constant column."""
    return math.isfinite(spread) and spread > 1e-12 * abs(mean)
