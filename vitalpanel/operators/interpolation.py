"""Interpolate null values in a numeric series.

These operators expect one row per entity and integer period, which bounds each window partition by
the number of periods. Rows with a null entity or period are neither filled nor used to fill others,
and interpolated values are never used to fill another gap.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    struct,
    when,
)

from vitalpanel.functions.arithmetic import rounded_weighted_mean, rounded_midpoint
from vitalpanel.functions.columns import all_not_null


class Neighbour(NamedTuple):
    """Whether the entity has a row in the adjacent period, and that row's value."""

    exists: Column
    value: Column


def get_neighbour(
    entity_col: str, period_col: str, value_col: str, offset: int
) -> Neighbour:
    """Look up the entity's row exactly one period earlier (``offset=-1``) or later (``offset=1``)."""
    window = Window.partitionBy(entity_col).orderBy(period_col)
    period_diff = lead(period_col, offset).over(window).cast("bigint") - col(period_col)
    exists = col(entity_col).isNotNull() & period_diff.eqNullSafe(offset)
    return Neighbour(exists, when(exists, lead(value_col, offset).over(window)))


def neighbour_mean(
    entity_col: str, period_col: str, value_col: str, digits: int
) -> Column:
    """Return the rounded mean of the two adjacent periods' values, or null if either is missing."""
    window = Window.partitionBy(entity_col).orderBy(period_col)
    span = lead(period_col).over(window).cast("bigint") - lag(period_col).over(window)
    mean = rounded_midpoint(
        lag(value_col).over(window), lead(value_col).over(window), digits
    )
    return when(col(entity_col).isNotNull() & (span == 2), mean)


def fill_isolated_gaps(
    panel_df: DataFrame, entity_col: str, period_col: str, value_col: str, digits: int
) -> DataFrame:
    """Fill each null with the rounded mean of the two adjacent periods, if both have a value."""
    mean = neighbour_mean(entity_col, period_col, value_col, digits)
    return panel_df.withColumn(value_col, coalesce(value_col, mean))


def fill_gaps_linearly(
    panel_df: DataFrame, entity_col: str, period_col: str, value_col: str, digits: int
) -> DataFrame:
    """Linearly interpolate nulls between the nearest non-null values, for gaps of any length."""
    current_period = col(period_col).cast("bigint")
    known_point = when(
        all_not_null(entity_col, period_col, value_col),
        struct(current_period.alias("at"), col(value_col).alias("value")),
    )
    # Spark rescans an unbounded-following frame for every row, so look ahead with a descending sort.
    window = Window.partitionBy(entity_col)
    with_bounds_df = panel_df.withColumns(
        {
            "_before": last(known_point, ignorenulls=True).over(
                window.orderBy(asc(period_col))
            ),
            "_after": last(known_point, ignorenulls=True).over(
                window.orderBy(desc(period_col))
            ),
        }
    )
    before, after = col("_before"), col("_after")
    interpolated = rounded_weighted_mean(
        before["value"],
        after["at"] - current_period,
        after["value"],
        current_period - before["at"],
        digits,
    )
    return with_bounds_df.withColumn(value_col, coalesce(value_col, interpolated)).drop(
        "_before", "_after"
    )
