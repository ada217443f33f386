"""Find, rank and remove rows with duplicate keys.

Keys are compared column by column, never as a concatenated string, and nulls are grouped together.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vitalpanel.functions.columns import ColumnOrName
from vitalpanel.operators.running import compute_bucketed_running_sums
from vitalpanel.operators.skew import crowded_keys, get_shuffle_partitions

_SLICES_PER_PARTITION = 4


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts in ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col)).filter(col(count_col) > 1)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark pushes the row number limit into each map task, so at most one row per key and input
    partition is shuffled, however many duplicates there are. Unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def with_duplicate_rank(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, ordered by a numeric, non-null id.

    No rows can be dropped before the shuffle, so skewed keys are split into id ranges of roughly
    equal size, which are numbered in parallel.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(id_col)).cast("bigint")
    )
    is_skewed = crowded_keys(df, keys)
    if is_skewed is None:
        return df.withColumn(output_col, row_number)
    unskewed_df = df.filter(~is_skewed).withColumn(output_col, row_number)
    bucketed_df = _with_id_bucket(df.filter(is_skewed), id_col, "_range")
    skewed_df = compute_bucketed_running_sums(
        bucketed_df, keys, id_col, col("_range"), {"_rows": lit(1)}
    )
    return unskewed_df.unionByName(
        skewed_df.select(*df.columns, col("_rows_so_far").alias(output_col))
    )


def _with_id_bucket(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add each id's quantile bucket, so that buckets are balanced for any id distribution."""
    num_buckets = get_shuffle_partitions(df) * _SLICES_PER_PARTITION
    quantiles = df.approxQuantile(
        id_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    return Bucketizer(splits=splits, inputCol=id_col, outputCol=output_col).transform(
        df
    )
