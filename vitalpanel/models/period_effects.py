"""Least-squares period effects in an unbalanced panel: ``value = entity effect + period effect``.

Demeaning by entity removes the entity fixed effects, however many entities there are, and leaves
one equation per period. The coefficients come from the *overlap matrix*: for any two periods, the
count of entities observed in both, each weighted by the inverse of its number of periods.
"""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from vitalpanel.sources.folders import materialize
from vitalpanel.sources.literals import create_literal_df

MatVec = Callable[[np.ndarray], np.ndarray]

# Up to this many periods, the overlap matrix is collected to the driver (8 MB at most).
# Above that, each matrix-vector product runs in Spark.
MAX_COLLECTED_PERIODS = 1000
_TOLERANCE = 1e-13


def compute_adjusted_period_means(
    panel_df: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    base_period: int,
) -> DataFrame:
    """Return ``observation_count``, ``mean`` and ``adjusted_mean`` for each period.

    The adjusted mean is the base period's mean plus the period effect. It is null unless the period
    is connected to the base through shared entities. Expects one row per entity and period.
    """
    history = collect_list(struct(period_col, value_col)).alias("history")
    histories_df = materialize(
        panel_df.groupBy(entity_col)
        .agg(history, avg(value_col).alias("level"))
        .drop(entity_col)
    )
    period_stats = sorted(
        histories_df.select("level", inline("history"))
        .groupBy(period_col)
        .agg(count("*"), avg(value_col), F.sum(col(value_col) - col("level")))
        .collect()
    )
    periods, sizes, means, demeaned_sums = (
        [row[i] for row in period_stats] for i in range(4)
    )
    adjusted_means = [None] * len(periods)
    if base_period in periods:
        base_index = periods.index(base_period)
        # Most entities report in the same periods, so aggregate by distinct set of periods.
        patterns = (
            histories_df.groupBy(
                sort_array(col("history")[period_col]).alias("periods")
            )
            .count()
            .select("periods", (col("count") / size("periods")).alias("share"))
        )
        build_matvec = (
            _build_local_matvec
            if len(periods) <= MAX_COLLECTED_PERIODS
            else _build_distributed_matvec
        )
        effects = _estimate_period_effects(
            build_matvec(patterns, periods),
            np.array(sizes),
            np.array(demeaned_sums),
            base_index,
        )
        for index, effect in effects.items():
            adjusted_means[index] = means[base_index] + effect
    schema = (
        f"{period_col} int, observation_count bigint, mean double, adjusted_mean double"
    )
    return create_literal_df(
        panel_df.sparkSession, list(zip(periods, sizes, means, adjusted_means)), schema
    )


def _build_local_matvec(patterns: DataFrame, periods: list[int]) -> MatVec:
    """Collect the overlap matrix in one job and return a function that multiplies by it."""
    weights = transform(
        lit(periods),
        lambda p: array_contains("periods", p).cast("double") * col("share"),
    )
    overlap_df = (
        patterns.withColumn("shares", array_to_vector(weights))
        .select(explode("periods").alias("period"), "shares")
        .groupBy("period")
        .agg(Summarizer.sum(col("shares")))
    )
    overlap_by_period = dict(overlap_df.collect())
    return np.array([overlap_by_period[period].toArray() for period in periods]).dot


def _build_distributed_matvec(patterns: DataFrame, periods: list[int]) -> MatVec:
    """Return a matrix-free overlap product that aggregates by pattern and then by period."""
    indexed_df = patterns.withColumn("pattern", monotonically_increasing_id())
    exploded_df = materialize(
        indexed_df.select("pattern", "share", explode("periods").alias("period"))
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        entries = list(zip(periods, vector.tolist()))
        vector_df = create_literal_df(
            exploded_df.sparkSession, entries, "period int, factor double"
        )
        weighted_sum = F.sum(col("share") * col("factor")).alias("weighted")
        pattern_sums_df = (
            exploded_df.join(vector_df, "period", "left")
            .groupBy("pattern")
            .agg(weighted_sum)
        )
        period_sums_df = (
            exploded_df.join(pattern_sums_df, "pattern")
            .groupBy("period")
            .sum("weighted")
        )
        return np.array([total for _, total in sorted(period_sums_df.collect())])

    return matvec


def _estimate_period_effects(
    overlap_matvec: MatVec,
    sizes: np.ndarray,
    demeaned_sums: np.ndarray,
    base_index: int,
) -> dict[int, float]:
    """Estimate the effects of the periods connected to the base period, whose effect is 0."""
    is_base = np.arange(len(sizes)) == base_index
    is_connected = is_base
    while (frontier := (overlap_matvec(is_connected * 1.0) > 0) & ~is_connected).any():
        is_connected = is_connected | frontier
    is_free = is_connected & ~is_base
    effects = _solve_conjugate_gradient(
        lambda x: (sizes * x - overlap_matvec(x)) * is_free,
        demeaned_sums * is_free,
        sizes,
    )
    return dict(
        zip(np.flatnonzero(is_connected).tolist(), effects[is_connected].tolist())
    )


def _solve_conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients with a diagonal ``preconditioner``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / preconditioner
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError("The period effects did not converge")
