"""Skewed many-to-many joins, in which a few input rows produce a very large output.

Adaptive query execution cannot split such keys, since it sees only their small input size. Here
each side of a skewed key is salted into blocks, and each pair of blocks is joined as a separate
*tile*. The steps are written in Spark SQL so that persistent views can use them too.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from vitalpanel.operators.skew import get_shuffle_partitions

# Unique even for identical rows, and deterministic across retries if the rows are read from files.
SCAN_POSITION = "monotonically_increasing_id()"

_BLOCK_ROWS = 256
_MAX_BLOCKS = 4096
# Caps the size of the broadcast. Any key beyond the limit produces less than 1/10,000 of the output
# pairs and is joined without salting.
_MAX_SKEWED_KEYS = 10_000


@dataclass(frozen=True)
class TiledJoinPlan:
    """Builder for the SQL queries that partition two tables into tiles by their join ``keys``."""

    keys: Sequence[str]
    partitions: int

    @property
    def tile(self) -> str:
        """The comma-separated join columns of the salted tables."""
        return ", ".join([*self.keys, "left_block", "right_block"])

    def crowded_keys(self, counts_table: str, *extra_cols: str) -> str:
        """Build the query that selects skewed keys from per-key ``left_rows`` and ``right_rows``.

        The other queries expect the result to be named ``crowded``. If the table is an aggregate
        that is also read elsewhere, pass its remaining columns as ``extra_cols``: Spark reuses a
        shuffle only between readers of the same columns.
        """
        block_count_exprs = (
            f"int(least(ceil({side}_rows / {_BLOCK_ROWS}), {_MAX_BLOCKS})) AS {side}_blocks"
            for side in ("left", "right")
        )
        return f"""
        SELECT {", ".join([*self.keys, *block_count_exprs])} FROM {counts_table}
        WHERE greatest(left_rows, right_rows) > {_BLOCK_ROWS} AND least(left_rows, right_rows) > 0
        ORDER BY double(left_rows) * right_rows DESC, {", ".join([*self.keys, *extra_cols])}
        LIMIT {_MAX_SKEWED_KEYS}
        """

    def dealt(self, table: str, side: str | None) -> str:
        """Build the query that repartitions the output of ``in_tiles`` by tile.

        The partition count is explicit, or Spark would coalesce the seemingly small partitions.
        """
        hint = f"/*+ REPARTITION({self.partitions}, {self.tile}) */"
        return f"SELECT {hint} * FROM ({self.in_tiles(table, side)})"

    def in_tiles(self, table: str, side: str | None) -> str:
        """Build the query that assigns a table's rows to tiles.

        With ``side`` set to ``left`` or ``right``, rows are hashed into blocks by their ``position``
        column. With no ``side``, each row is replicated to every tile of its key.
        """
        block_exprs = (
            (
                f"array(pmod(hash(position), nvl({side}_blocks, 1)))"
                if block_side == side
                else f"sequence(0, nvl({block_side}_blocks, 1) - 1)"
            )
            for block_side in ("left", "right")
        )
        return f"""
        SELECT /*+ BROADCAST(crowded) */ {table}.*, left_block, right_block
        FROM {table} LEFT JOIN crowded USING ({", ".join(self.keys)})
        LATERAL VIEW explode({next(block_exprs)}) AS left_block
        LATERAL VIEW explode({next(block_exprs)}) AS right_block
        """


def tiled_inner_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that are read from files and share no columns except the join keys."""
    plan = TiledJoinPlan(keys, get_shuffle_partitions(left_df))
    tagged_keys_df = left_df.select(*keys, lit(True).alias("is_left")).union(
        right_df.select(*keys, lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    query = f"""
    WITH crowded AS ({plan.crowded_keys("{sizes}")}),
    lefts AS (SELECT *, {SCAN_POSITION} AS position FROM {{left}}),
    rights AS (SELECT *, {SCAN_POSITION} AS position FROM {{right}})
    SELECT /*+ MERGE(rights) */ {", ".join(dict.fromkeys([*left_df.columns, *right_df.columns]))}
    FROM ({plan.dealt("lefts", "left")})
    JOIN ({plan.dealt("rights", "right")}) AS rights USING ({plan.tile})
    """
    return left_df.sparkSession.sql(
        query, left=left_df, right=right_df, sizes=key_counts_df
    )
