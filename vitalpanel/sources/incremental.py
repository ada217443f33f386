"""Incremental Parquet tables, where each feed or streaming batch writes only its own rows.

Each change is committed as one *part*, tagged with its batch or feed. Writes are idempotent: the
last change is replayed after a restart, and a table that has already committed it skips the write.

A table can be split into *buckets* by a low-cardinality integer expression, such as a date or a
hash. Buckets are stored as Parquet partitions, so key lookups benefit from partition pruning.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from vitalpanel.operators.joins import join_null_safe
from vitalpanel.operators.skew import estimate_partition_count
from vitalpanel.sources import folders
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.tables import Version, VersionedFolder

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"
_BUCKET_COL = "slice"
_NUM_BUCKETS = 32


def hash_bucket(column: str) -> Column:
    """Return a hash expression that assigns rows with the same value to the same bucket."""
    return pmod(F.hash(column), lit(_NUM_BUCKETS))


def get_bucket_aligned_partition_count(row_count: int) -> int:
    """Estimate a partition count, rounded up to a multiple of the ``hash_bucket`` bucket count.

    Repartitioning by the bucketed column with this count puts only one bucket in each partition.
    """
    return _NUM_BUCKETS * math.ceil(estimate_partition_count(row_count) / _NUM_BUCKETS)


class _MultipartTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket_expr: Column | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.max_parts = max_parts
        self._slices = bucket_expr
        self._parts = VersionedFolder(spark, folder)

    def _commit(self, tag: str, df: DataFrame, rebalance: bool = True) -> Version:
        write_fn = partial(self._write, df.select(self.schema.names), rebalance)
        return self._parts.ensure(tag, write_fn)

    def _write(self, df: DataFrame, rebalance: bool, path: str) -> None:
        if self._slices is None:
            df.write.parquet(path)
        else:
            bucketed_df = df.withColumn(_BUCKET_COL, self._slices)
            output_df = (
                bucketed_df.hint("rebalance", _BUCKET_COL) if rebalance else bucketed_df
            )
            output_df.write.partitionBy(_BUCKET_COL).parquet(path)

    def _read_each(
        self, parts: Sequence[Version], among: DataFrame | None
    ) -> list[DataFrame]:
        """Return one DataFrame per part, pruned to the buckets present in ``among`` if given."""
        if self._slices is None or not parts:
            return [
                self.spark.read.schema(self.schema).parquet(part.path) for part in parts
            ]
        bucket_filter = lit(True)
        if among is not None:
            bucket_filter = col(_BUCKET_COL).isin(
                among.agg(collect_set(self._slices)).first()[0]
            )
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(_BUCKET_COL, "integer")
        )
        return [
            reader.parquet(part.path).filter(bucket_filter).drop(_BUCKET_COL)
            for part in parts
        ]

    def _read_all(
        self, parts: Sequence[Version], among: DataFrame | None = None
    ) -> DataFrame:
        part_dfs = self._read_each(parts, among) or [
            create_literal_df(self.spark, [], self.schema)
        ]
        return reduce(DataFrame.union, part_dfs)


class AppendTable(_MultipartTable):
    """An append-only table with tiered compaction.

    Whenever ``max_parts`` parts each span the same number of batches, they are compacted into one.
    The part count and write amplification therefore grow logarithmically with the batch count.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows unless the batch is already committed."""
        parts = self._current_parts()
        if parts and batch_id in _get_batch_range(parts[0]):
            return
        while len(parts) >= self.max_parts:
            newest_range = _get_batch_range(parts[0])
            oldest_range = _get_batch_range(parts[self.max_parts - 1])
            if len(newest_range) < len(oldest_range):
                break
            self._commit(
                f"{oldest_range[0]}_{newest_range[-1]}",
                self._read_all(parts[: self.max_parts]),
            )
            parts = self._current_parts()
        self._commit(str(batch_id), df)

    def read(
        self, before_batch: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to earlier batches or the buckets present in ``among``."""
        parts = self._current_parts()
        if before_batch is not None:
            parts = [part for part in parts if _get_batch_range(part)[0] < before_batch]
        return self._read_all(parts, among)

    def _current_parts(self) -> list[Version]:
        """Return the parts that have not been superseded by compaction, newest first."""
        parts = []
        for part in self._parts.newest_first():
            if not parts or _get_batch_range(part)[-1] < _get_batch_range(parts[-1])[0]:
                parts.append(part)
        return parts


class UpsertTable(_MultipartTable):
    """A merge-on-read table in which each upsert replaces all rows for the keys it contains.

    Reads merge the deltas into the latest snapshot. Once there are ``max_parts`` deltas, they are
    compacted into one. The snapshot is rewritten only when the deltas reach half of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_expr: Column | None = None,
        max_parts: int = 16,
    ):
        super().__init__(spark, folder, schema, bucket_expr, max_parts)
        self.keys = keys

    @property
    def tag(self) -> str | None:
        """The tag of the latest change, or None before the first write."""
        latest_part = self._parts.newest()
        return latest_part.tag.partition("_")[2] if latest_part else None

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the table with a new snapshot."""
        self._commit(f"{_SNAPSHOT}_{tag}", df)

    def upsert(self, df: DataFrame, tag: int | str, *, rebalance: bool = True) -> None:
        """Upsert the rows of a batch or feed unless they have already been applied.

        Input that is already partitioned by bucket does not need ``rebalance`` to avoid small files.
        """
        if self.tag == str(tag):
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        parts = self._current_parts()
        if len(parts) > self.max_parts:
            snapshot_size, *delta_sizes = (
                folders.size(self.spark, part.path) for part in parts
            )
            should_rewrite_snapshot = 2 * sum(delta_sizes) >= snapshot_size
            part_type, parts_to_compact = (
                (_SNAPSHOT, parts) if should_rewrite_snapshot else (_FOLDED, parts[1:])
            )
            self._commit(
                f"{part_type}_{self.tag}",
                self._overlay(self._read_each(parts_to_compact, None)),
            )
        self._commit(f"{_CHANGES if parts else _SNAPSHOT}_{tag}", df, rebalance)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching ``among``, which has a subset of the key columns."""
        part_dfs = self._read_each(self._current_parts(), among) or [self._read_all([])]
        if among is not None:
            keys_df = among.distinct()
            part_dfs = [
                join_null_safe(df, keys_df, among.columns, "left_semi")
                for df in part_dfs
            ]
        return self._overlay(part_dfs)

    def last_change(self) -> DataFrame | None:
        """Return the rows of the latest change, or None if it replaced the whole table."""
        parts = self._current_parts()
        return self._read_all(parts[-1:]) if len(parts) > 1 else None

    def query(self, before_last_change: bool = False) -> str:
        """Return a Spark SQL query that reads an unbucketed table, unaffected by later writes."""
        snapshot, *deltas = self._current_parts()
        parts = [snapshot, *(deltas[:-1] if before_last_change else deltas)]
        return self._overlay_query(
            [f"parquet.`{part.path.replace('`', '``')}`" for part in parts]
        )

    def _overlay(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        dfs_by_name = {f"layer_{i}": df for i, df in enumerate(part_dfs)}
        return self.spark.sql(
            self._overlay_query([f"{{{name}}}" for name in dfs_by_name]), **dfs_by_name
        )

    def _overlay_query(self, relations: Sequence[str]) -> str:
        """Build SQL that selects each key's rows from the last relation containing that key.

        The large base relation is excluded from the window to avoid sorting it.
        """
        columns, (base, *deltas) = ", ".join(self.schema.names), relations
        if not deltas:
            return f"SELECT {columns} FROM {base}"
        delta_queries = (
            f"SELECT {columns}, {i} AS layer FROM {name}"
            for i, name in enumerate(deltas)
        )
        return f"""
        WITH changes AS ({" UNION ALL ".join(delta_queries)})
        SELECT {columns} FROM {base} AS old
        LEFT ANTI JOIN changes ON {" AND ".join(f"old.{k} <=> changes.{k}" for k in self.keys)}
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, rank() OVER (PARTITION BY {", ".join(self.keys)} ORDER BY layer DESC) AS age
            FROM changes
        ) WHERE age = 1
        """

    def _current_parts(self) -> list[Version]:
        """Return the latest snapshot and subsequent deltas not superseded by compaction, oldest first."""
        parts = []
        for part in self._parts.newest_first():
            if part.tag.startswith(_SNAPSHOT):
                return [part, *parts]
            if not parts or not parts[0].tag.startswith(_FOLDED):
                parts.insert(0, part)
        return parts


def _get_batch_range(part: Version) -> range:
    bounds = part.tag.split("_")
    return range(int(bounds[0]), int(bounds[-1]) + 1)
