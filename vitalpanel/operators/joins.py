"""Joins between two panels, and between a panel and a group-level table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from vitalpanel.sources.folders import materialize

MAX_BROADCAST_ROWS = 50_000


def join_panels(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables. Null join keys never match.

    Hints a sort-merge join, which can spill to disk and whose skewed partitions Spark can split.
    Panels compress so well that Spark's file size estimate would make it broadcast millions of rows.
    """
    return left_df.hint("merge").join(right_df, list(keys), how)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key. Null keys match each other, as in ``groupBy``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The null-safe condition also helps with skew. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle, whereas a plain equi-join would reuse
    the aggregated side's partitioning. Spark decides whether to broadcast from its size statistics.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is within the limit.

    AQE would switch to a broadcast join only after shuffling the other side of the join.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )
