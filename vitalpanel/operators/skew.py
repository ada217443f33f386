"""Detect and mitigate data skew, so that a hot key does not overload a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, spark_partition_id, xxhash64

from vitalpanel.functions.columns import ColumnOrName

# Below this many rows, skew handling is not worth a second query plan.
MIN_CROWD = 10_000
_BUCKETS_PER_PARTITION = 16
# This many narrow rows take about 100 MB to sort or group.
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(row_count: int) -> int:
    """Return a partition count that keeps per-task memory constant as the row count grows.

    Adaptive query execution sizes partitions by compressed bytes, and for an aggregation it only
    coalesces them, never splits them.
    """
    return max(1, math.ceil(row_count / ROWS_PER_TASK))


def find_skewed_groups(groups_df: DataFrame, size_col: str) -> list[Row]:
    """Collect the groups whose size exceeds both half a shuffle partition and ``MIN_CROWD``.

    Expects one row per group and triggers a Spark job. By construction, the result has fewer than
    two groups per shuffle partition.
    """
    half_partition_size = groups_df.agg(F.sum(size_col)).scalar() / (
        2 * get_shuffle_partitions(groups_df)
    )
    return groups_df.filter(
        col(size_col) > greatest(lit(MIN_CROWD), half_partition_size)
    ).collect()


def crowded_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches every skewed key, or ``None`` if there is no skew.

    Suited to high-cardinality keys, because counting rows per hash bucket shuffles very little
    data. Keys that share a bucket with a skewed key also match the predicate.
    """
    bucket = pmod(
        xxhash64(*keys), lit(get_shuffle_partitions(rows) * _BUCKETS_PER_PARTITION)
    )
    skewed_buckets = find_skewed_groups(
        rows.groupBy(bucket.alias("bucket")).count(), "count"
    )
    return (
        bucket.isin([row.bucket for row in skewed_buckets]) if skewed_buckets else None
    )


def sort_with_salt(
    rows: DataFrame, *order_by: ColumnOrName, partitions: int | None = None
) -> DataFrame:
    """Sort globally with a salt, so that rows with the same sort key can span several partitions.

    A plain sort sends all rows with the same sort key to one task. The salt is the input partition
    id, which can separate even identical rows and is deterministic across retries.
    """
    salted_df = rows.withColumn("_origin", spark_partition_id())
    if partitions is None:
        return salted_df.orderBy(*order_by, "_origin").drop("_origin")
    partitioned_df = salted_df.repartitionByRange(partitions, *order_by, "_origin")
    return partitioned_df.sortWithinPartitions(*order_by, "_origin").drop("_origin")
