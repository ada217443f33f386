"""Running totals over small and very large window partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright

from vitalpanel.functions.columns import ColumnOrName
from vitalpanel.operators.joins import join_null_safe


def running_total(entity_col: str, period_col: str, value: ColumnOrName) -> Column:
    """Return the cumulative sum of ``value`` per entity, up to and including each row's period.

    Rows in the same period share a total, and null periods sort first. Null values are ignored, and
    the total is null until the first non-null value. Each entity is processed by a single task, so
    pre-aggregate skewed entities to one row per period.
    """
    return F.sum(value).over(Window.partitionBy(entity_col).orderBy(period_col))


def compute_bucketed_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums for keys with too many rows for a single task.

    ``bucket`` splits each key's rows and must be non-decreasing in ``order_col``. Each bucket is
    summed independently, then offset by the total of the preceding buckets. Measures must be
    non-null. For each one, this adds ``<name>_so_far`` and the per-key total ``<name>_in_all``.
    """
    bucketed_df = df.withColumn("_slice", bucket)
    bucket_keys = [*keys, "_slice"]
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_in_all")
                for name in measures
            ),
        )
    )
    running_sums = {
        f"{name}_so_far": coalesce(f"{name}_so_far", lit(0))
        + F.sum(value).over(bucket_window)
        for name, value in measures.items()
    }
    return (
        join_null_safe(bucketed_df, offsets_df, bucket_keys, "left")
        .withColumns(running_sums)
        .drop("_slice")
    )


def integer_range_bucket(column: str) -> Column:
    """Assign 32-bit integers to about a million buckets of at most 4,096 distinct values each."""
    return shiftright(column, 12)
