"""Helpers for materializing intermediate tables and joining on skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vitalpanel.operators.skew import get_shuffle_partitions
from vitalpanel.session import unless_configured
from vitalpanel.sources.folders import new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT_BUCKET = 64


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it survives executor loss.

    Upstream shuffle files are not needed after the write, so Spark is set to clean them up eagerly.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with unless_configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's columns, salting hot keys to spread them across tasks.

    ``groups`` must be materialized, with one row per key and the key's row count in ``size``. Each
    group is salted into buckets of at most a quarter of a partition's rows. Fewer than four groups
    per partition therefore need multiple buckets, and only the hashes of the hottest keys are
    broadcast. The hash only determines the salt; rows still match on the join keys. The plan is the
    same with and without skew, so a small test run exercises the same plan as a large one.
    """
    total_rows, max_size = groups.agg(F.sum("size"), F.max("size")).fillna(0).first()
    n_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    bucket_size = max(_MIN_ROWS_PER_SALT_BUCKET, total_rows // n_buckets + 1)
    key_hash = xxhash64(*keys)
    n_salts = coalesce("shares", lit(1))
    hot_keys = (
        groups.filter(col("size") >= min(bucket_size, max_size))
        .limit(n_buckets)
        .groupBy(key_hash.alias("route"))
        .agg(ceil(F.max("size") / bucket_size).cast("int").alias("shares"))
    )

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        joined = table.join(broadcast(hot_keys), key_hash == col("route"), "left")
        return joined.select(*table.columns, salt.alias("salt"))

    salted = with_salt(
        df, when(n_salts > 1, pmod(F.hash(*df.columns), n_salts)).otherwise(0)
    )
    replicated = with_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def replicate_into_tiles(
    df: DataFrame, in_core: Column, row_hash: Column, block_rows: int
) -> DataFrame:
    """Replicate rows into bounded tiles for pairwise comparison within groups of any size.

    Rows in a group's *core* need not be compared with each other. ``core_size`` and ``size`` hold
    the core and total row counts. Rows are bucketed by ``row_hash`` into blocks of about
    ``block_rows``, and each non-core block is paired with every block once. Adds ``block`` and the
    tile's block pair, ``low`` and ``high``. A group with only core rows produces no tiles.
    """
    n_core = ceil(col("core_size") / block_rows)
    n_outer = ceil((col("size") - col("core_size")) / block_rows)
    block = when(in_core, n_outer + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_outer)
    )
    n_replicas = when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        df.filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``df`` and add or replace the columns derived from them.

    ``keys`` maps the unique key columns of ``results`` to expressions on ``df``. ``build_columns``
    receives each row's result as a struct (null if unmatched), which avoids column name collisions.
    """
    temp_name = unused_column_prefix(df)
    result = col(temp_name)
    packed = results.select(F.struct("*").alias(temp_name)).hint("merge")
    joined = df.join(
        packed, [value == result[key] for key, value in keys.items()], "left"
    )
    return joined.withColumns(build_columns(result)).drop(temp_name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it only once per row."""
    temp_name = unused_column_prefix(df)
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def select_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected_ids``, deduplicated by id.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    temp_name = unused_column_prefix(docs)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = docs.filter(col("doc_id").isNotNull()).withColumn(temp_name, row_number)
    selected = ranked.filter(col(temp_name) == 1).join(
        selected_ids.select(col("doc_id").alias(f"{temp_name}_id")).hint("merge"),
        col("doc_id") == col(f"{temp_name}_id"),
        "left_semi",
    )
    return selected.drop(temp_name).union(docs.filter(col("doc_id").isNull()))


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_work"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
