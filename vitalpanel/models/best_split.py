"""Exact search for the best split threshold over all values of a feature.

This fits one depth-one regression tree per group. MLlib's trees only evaluate a sample of the
candidate thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from vitalpanel.operators.duplicates import keep_first
from vitalpanel.operators.running import (
    integer_range_bucket,
    compute_bucketed_running_sums,
)


def find_best_splits(
    df: DataFrame, keys: Sequence[str], feature: str, target: str, typical: float = 0.0
) -> DataFrame:
    """Find, per key, the threshold on a 32-bit integer feature that minimises the squared error.

    Each group is predicted by its mean target, and rows at or above the threshold form the high
    group. Running sums over the distinct values give both groups' errors for all candidates at
    once. Keys with only one distinct value cannot be split and are omitted.

    Centring the target on a ``typical`` value improves numerical precision without otherwise
    changing the result.
    """
    y = col(target) - typical
    moments = {"rows": count("*"), "sum": F.sum(y), "squares": F.sum(y * y)}
    histogram_df = df.groupBy(*keys, feature).agg(
        *(v.alias(name) for name, v in moments.items())
    )
    running_sums_df = compute_bucketed_running_sums(
        histogram_df,
        keys,
        feature,
        integer_range_bucket(feature),
        {name: col(name) for name in moments},
    )
    low_count = col("rows_so_far") - col("rows")
    low_sum = col("sum_so_far") - col("sum")
    high_count = col("rows_in_all") - low_count
    high_sum = col("sum_in_all") - low_sum
    squared_error = (
        col("squares_in_all") - low_sum**2 / low_count - high_sum**2 / high_count
    )
    output_columns = {
        "observation_count": col("rows_in_all"),
        "threshold": col(feature),
        "high_count": high_count,
        "high_mean": typical + high_sum / high_count,
        "low_mean": typical + low_sum / low_count,
        "squared_error": greatest(squared_error, lit(0.0)),
    }
    candidates_df = running_sums_df.filter(low_count > 0).select(
        *keys, *(column.alias(name) for name, column in output_columns.items())
    )
    return keep_first(candidates_df, keys, ["squared_error", "threshold"])
