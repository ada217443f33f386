"""Steps shared by several jobs."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vitalpanel.sources import folders
from vitalpanel.sources.inputs import InputTable
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 6


class AuditError(RuntimeError):
    """Raised when staged data fails its audit and is not published."""


def validate_and_tag_inputs(
    spark: SparkSession, data_dir: str, *inputs: InputTable
) -> str:
    """Validate the input schemas and return a file fingerprint used to tag derived outputs."""
    for source in inputs:
        source.require_schema(spark, data_dir)
    return folders.fingerprint(spark, *(source.path(data_dir) for source in inputs))


def store_tables_concurrently(
    warehouse: Warehouse, tag: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, so that small writes do not leave the cluster idle.

    If one write fails, the others still complete and are reused on retry.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(warehouse.spark)(
                    warehouse.table(name).ensure
                ),
                tag,
                build,
            )
            for name, build in builders.items()
        }
    return {name: future.result() for name, future in futures.items()}


def record_metrics(
    warehouse: Warehouse, name: str, metrics_df: DataFrame
) -> dict[str, object]:
    """Write a single row of metrics to a table, log them and return them as a dict."""
    metrics = warehouse.table(name).replace(metrics_df).first().asDict()
    log.info("%s: %s", name, metrics)
    return metrics


def count_output_rows(
    spark: SparkSession, outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count of each named output, including empty outputs."""
    zero_counts_df = create_literal_df(
        spark, [(name, 0) for name in outputs], "output_name string, rows int"
    )
    row_marker_dfs = (df.select(lit(name), lit(1)) for name, df in outputs.items())
    unioned_df = reduce(DataFrame.union, row_marker_dfs, zero_counts_df)
    return unioned_df.groupBy("output_name").agg(F.sum("rows").alias("row_count"))
