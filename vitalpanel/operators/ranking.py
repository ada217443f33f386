"""Exact global ranks and medians that avoid shuffling a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from vitalpanel.functions.columns import ColumnOrName
from vitalpanel.operators.running import (
    integer_range_bucket,
    compute_bucketed_running_sums,
)
from vitalpanel.sources.folders import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number over the whole table in the given order.

    Rows are range-partitioned and numbered within each partition, then offset using the partition
    row counts. They are materialized first, because recomputing could change the range boundaries.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(lit(offsets), col("_range"))
    return numbered_df.withColumn(output_col, col(output_col) + offset).drop("_range")


def pair_top_and_bottom(
    df: DataFrame, metric_col: str, tiebreak_col: str, top_n: int | None = None
) -> DataFrame:
    """Join the row with the n-th highest metric to the row with the n-th lowest.

    Returns ``rank`` and every column twice, prefixed with ``highest_`` and ``lowest_``. Both sides
    break ties by ``tiebreak_col`` ascending. If ``top_n`` is set, only that many ranks are returned.
    """
    asc_order = [asc(metric_col), asc(tiebreak_col)]
    desc_order = [desc(metric_col), asc(tiebreak_col)]
    if top_n is None:
        lowest_df = with_global_row_number(df, asc_order, "rank")
        highest_df = with_global_row_number(lowest_df.drop("rank"), desc_order, "rank")
    else:
        lowest_df = _rank_top_n(df, asc_order, top_n)
        highest_df = _rank_top_n(df, desc_order, top_n)
    return _prefix_columns(highest_df, "highest").join(
        _prefix_columns(lowest_df, "lowest"), "rank"
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a 32-bit integer column per key.

    For an even count, this is the mean of the two middle values. Spark's built-in ``median`` holds
    all distinct values of a key in one task's memory, so this uses a cumulative histogram instead.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_df = compute_bucketed_running_sums(
        histogram_df,
        keys,
        value_col,
        integer_range_bucket(value_col),
        {"rows": col("count")},
    )
    twice_cumulative = col("rows_so_far") * 2
    total = col("rows_in_all")
    value = col(value_col).cast("double")
    lower = F.min(when(twice_cumulative >= total, value))
    upper = F.min(when(twice_cumulative > total, value))
    return cumulative_df.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))


def _rank_top_n(df: DataFrame, order_by: Sequence[Column], top_n: int) -> DataFrame:
    """Rank the first ``top_n`` rows. The limit is applied before the unpartitioned window."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(top_n).withColumn("rank", rank)


def _prefix_columns(ranked_df: DataFrame, prefix: str) -> DataFrame:
    renames = {name: f"{prefix}_{name}" for name in ranked_df.columns if name != "rank"}
    return ranked_df.withColumnsRenamed(renames)
