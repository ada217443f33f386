"""Least-squares logistic curve fitting per entity: ``plateau / (1 + exp((midpoint - t) / width))``.

The values are proportions, so the plateau is bounded to (0, 1].
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct

from vitalpanel.functions.python import self_contained_pandas_udf

_CURVE_SCHEMA = "plateau double, midpoint double, width double, rmse double"

# The parameter vector is (plateau, midpoint, log width). Time is scaled so that 90% of the points
# lie between 0 and 1, which prevents a mistyped date from stretching the search grid.
_LOWER_BOUNDS = np.array([1e-12, -1e6, -12.0])
_UPPER_BOUNDS = np.array([1.0, 1e6, 12.0])
_INITIAL_MIDPOINTS = np.concatenate(
    [[-2, -1, -0.5], np.linspace(-0.2, 1.2, 22), [1.5, 2, 3]]
)
_INITIAL_WIDTHS = np.geomspace(0.01, 2, 8)
_MAX_STEPS = 200_000


def fit_curves(
    points_df: DataFrame,
    entity_col: str,
    time_col: str,
    value_col: str,
    min_points: int,
) -> DataFrame:
    """Fit each entity with enough points and return its ``point_count``, parameters and ``rmse``.

    ``points_df`` has one row per entity and period, so the number of periods bounds the series
    length. Each series is passed to Python as arrays, with many series per Arrow batch.
    """
    series_df = (
        points_df.groupBy(entity_col)
        .agg(sort_array(collect_list(struct(time_col, value_col))).alias("series"))
        .withColumn("point_count", size("series").cast("bigint"))
        .where(col("point_count") >= min_points)
    )
    curve = self_contained_pandas_udf(_fit_batch, _CURVE_SCHEMA)(
        col("series")[time_col], col("series")[value_col]
    )
    return series_df.withColumn("curve", curve).select(
        entity_col, "point_count", "curve.*"
    )


def fit_curve(
    times: np.ndarray, values: np.ndarray
) -> tuple[float, float, float, float]:
    """Fit one time-ordered series and return its plateau, midpoint, width and RMSE.

    The loss can have several local minima. The optimiser starts from the best curve on a coarse
    grid, and restarts from the best step function if its error is comparable.
    """
    origin, end = np.quantile(times, [0.05, 0.95])
    span = max(end - origin, 1)
    t = (times - origin) / span
    fits = [_refine_fit(t, values, _initial_guess_from_grid(t, values))]
    step_guess = _initial_guess_from_step(t, values)
    step_residuals, _ = _compute_residuals_and_jacobian(t, values, step_guess)
    if step_residuals @ step_residuals < 4 * fits[0][0]:
        fits.append(_refine_fit(t, values, step_guess))
    sse, (plateau, midpoint, log_width) = min(fits, key=lambda fit: fit[0])
    return (
        plateau,
        origin + midpoint * span,
        np.exp(log_width) * span,
        np.sqrt(sse / len(t)),
    )


def _fit_batch(times: pd.Series, values: pd.Series) -> pd.DataFrame:
    curves = [fit_curve(t.astype(float), y) for t, y in zip(times, values)]
    return pd.DataFrame(
        curves, columns=["plateau", "midpoint", "width", "rmse"], dtype=float
    )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-z, 300)))


def _initial_guess_from_grid(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Grid-search midpoints and widths, using the optimal plateau for each combination."""
    midpoints, widths = (
        axis.ravel() for axis in np.meshgrid(_INITIAL_MIDPOINTS, _INITIAL_WIDTHS)
    )
    shapes = _sigmoid((t - midpoints[:, None]) / widths[:, None])
    best_index, plateau = _select_best_shape(
        shapes @ y, np.einsum("ij,ij->i", shapes, shapes)
    )
    return np.array([plateau, midpoints[best_index], np.log(widths[best_index])])


def _initial_guess_from_step(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return parameters approximating the best step from 0 to a plateau just before a data point."""
    best_index, plateau = _select_best_shape(
        np.cumsum(y[::-1])[::-1], np.arange(len(y), 0, -1)
    )
    gap = t[best_index] - t[best_index - 1] if best_index else 1.0
    return np.array([plateau, t[best_index] - gap / 2, np.log(gap / 8)])


def _select_best_shape(
    cross_products: np.ndarray, sums_of_squares: np.ndarray
) -> tuple[int, float]:
    """Return the best shape's index and plateau, given each shape's sums of shape * y and shape^2."""
    plateaus = np.clip(
        cross_products / sums_of_squares, _LOWER_BOUNDS[0], _UPPER_BOUNDS[0]
    )
    best_index = np.argmin(plateaus * (plateaus * sums_of_squares - 2 * cross_products))
    return best_index, plateaus[best_index]


def _refine_fit(
    t: np.ndarray, y: np.ndarray, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run bounded Levenberg-Marquardt to convergence; return the sum of squared errors and parameters."""
    residuals, jacobian = _compute_residuals_and_jacobian(t, y, params)
    sse, damping = residuals @ residuals, 1e-3
    for _ in range(_MAX_STEPS):
        neg_gradient = jacobian @ residuals
        is_free = np.where(
            neg_gradient > 0, params < _UPPER_BOUNDS, params > _LOWER_BOUNDS
        )
        normal_matrix = jacobian @ jacobian.T * np.outer(is_free, is_free)
        damped_matrix = normal_matrix + np.diag(
            damping * np.diag(normal_matrix) + 1e-30
        )
        trial_params = np.clip(
            params + np.linalg.solve(damped_matrix, neg_gradient * is_free),
            _LOWER_BOUNDS,
            _UPPER_BOUNDS,
        )
        trial_residuals, trial_jacobian = _compute_residuals_and_jacobian(
            t, y, trial_params
        )
        sse_reduction = sse - trial_residuals @ trial_residuals
        if sse_reduction > 0:
            params = trial_params
            residuals = trial_residuals
            jacobian = trial_jacobian
            sse = residuals @ residuals
        if abs(sse_reduction) <= 1e-8 * sse + 1e-20:
            return sse, params
        damping = max(damping / 5, 1e-9) if sse_reduction > 0 else damping * 10
    raise ArithmeticError(
        f"A curve through {len(t)} points did not converge in {_MAX_STEPS} steps"
    )


def _compute_residuals_and_jacobian(
    t: np.ndarray, y: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals and the curve's partial derivatives, one row per parameter."""
    plateau = params[0]
    midpoint = params[1]
    width = np.exp(params[2])
    z = (t - midpoint) / width
    shape = _sigmoid(z)
    neg_dy_dz = plateau * shape * (shape - 1)
    return y - plateau * shape, np.array([shape, neg_dy_dz / width, neg_dy_dz * z])
