"""Simple linear regression with Huber loss and a fixed threshold in the units of the target.

MLlib's Huber regression estimates a scale jointly with the coefficients, so it cannot fix the
threshold at an absolute value such as three years.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    regr_slope,
    stddev_pop,
)

from vitalpanel.models.linear import moment_matrix
from vitalpanel.sources.folders import materialize

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-11


class HuberFit(NamedTuple):
    """Fit result. Only ``count`` is set if x has fewer than two distinct values."""

    count: int
    intercept: float | None = None
    slope: float | None = None
    mean_loss: float | None = None


class _StepResult(NamedTuple):
    """Optimiser state after a step: coefficients, mean loss, negative gradient and two Hessians.

    ``gain`` is the loss reduction achieved by the step. ``curvature`` is the exact Hessian, to
    which only inliers contribute. ``safe_curvature`` is the iteratively reweighted least squares
    (IRLS) approximation, whose step is shorter but never increases the loss.
    """

    line: np.ndarray
    loss: float
    gain: float
    descent: np.ndarray
    curvature: np.ndarray
    safe_curvature: np.ndarray

    def step(self, caution: float) -> np.ndarray:
        damped_hessian = (1 - caution) * self.curvature + caution * self.safe_curvature
        return np.linalg.lstsq(damped_hessian, self.descent)[0]


def fit_huber_line(df: DataFrame, x: str, y: str, threshold: float) -> HuberFit:
    """Regress ``y`` on ``x`` using damped Newton steps, with one scan per step.

    The loss is piecewise quadratic, so the steps become exact once the set of outliers stops
    changing. This usually takes four or five scans.
    """
    points_df = materialize(df.select(col(x).alias("x"), col(y).alias("y")))
    count, x_varies, x_mean, x_stddev, y_mean, slope, y_median = points_df.agg(
        F.count("*"),
        F.min("x") < F.max("x"),
        avg("x"),
        stddev_pop("x"),
        avg("y"),
        regr_slope("y", "x"),
        percentile_approx("y", 0.5, 100),
    ).first()
    if not x_varies:
        return HuberFit(count)

    scaled_df = points_df.withColumn("x", (col("x") - x_mean) / x_stddev)
    # Least squares is the better initial guess, unless extreme outliers have skewed it.
    initial_coefs = (
        [y_mean, slope * x_stddev]
        if abs(y_mean - y_median) <= threshold
        else [y_median, 0.0]
    )
    best = _evaluate_step(scaled_df, np.array(initial_coefs), np.zeros(2), threshold)
    damping = 1e-4
    for _ in range(_MAX_ITERATIONS):
        if np.abs(best.step(caution=1)).max() <= _TOLERANCE * (
            1 + np.abs(best.line).max()
        ):
            centred_intercept, slope = (best.line / [1, x_stddev]).tolist()
            return HuberFit(count, centred_intercept - slope * x_mean, slope, best.loss)
        candidate = _evaluate_step(scaled_df, best.line, best.step(damping), threshold)
        if candidate.gain > 0 or damping == 1:
            best, damping = candidate, max(damping / 10, 1e-9)
        else:
            damping = min(max(damping * 4, 1e-3), 1)
    raise ArithmeticError(f"The Huber fit did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_step(
    points_df: DataFrame, start_coefs: np.ndarray, step: np.ndarray, threshold: float
) -> _StepResult:
    def predict(coefs: np.ndarray) -> Column:
        return float(coefs[0]) + float(coefs[1]) * col("x")

    def clip(value: Column) -> Column:
        return greatest(least(value, lit(threshold)), lit(-threshold))

    residual, prediction_delta, clipped, prev_clipped = map(
        col, ("residual", "rise", "pull", "old_pull")
    )
    residuals_df = points_df.withColumns(
        {"residual": col("y") - predict(start_coefs + step), "rise": predict(step)}
    ).withColumns(
        {"pull": clip(residual), "old_pull": clip(residual + prediction_delta)}
    )
    # Old loss minus new loss, rearranged so that a huge residual cannot cause catastrophic cancellation.
    loss_reduction = prev_clipped * prediction_delta + (prev_clipped - clipped) * (
        residual - (prev_clipped + clipped) / 2
    )
    terms = [lit(1.0), col("x")]
    abs_residual = F.abs(residual)
    is_inlier = (abs_residual <= threshold).cast("double")
    weight = threshold / greatest(abs_residual, lit(threshold))
    mean_loss, mean_loss_reduction, *moments = residuals_df.agg(
        avg(clipped * (residual - clipped / 2)),
        avg(loss_reduction),
        array([avg(clipped * term) for term in terms]),
        moment_matrix(terms, lambda a, b: avg(is_inlier * a * b)),
        moment_matrix(terms, lambda a, b: avg(weight * a * b)),
    ).first()
    return _StepResult(
        start_coefs + step, mean_loss, mean_loss_reduction, *map(np.array, moments)
    )
