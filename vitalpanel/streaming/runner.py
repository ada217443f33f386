"""Run streaming queries over all available files, resuming from their checkpoints."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalpanel.session import unless_configured
from vitalpanel.sources import folders

FILES_PER_BATCH = 1000

# Without watermarks, streaming state grows without bound, so keep it on disk in RocksDB.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the folder for a job's tables and checkpoints, defaulting to a new scratch path."""
    return (
        f"{output_dir}/{job_name}"
        if output_dir
        else folders.new_scratch_path(spark, job_name)
    )


def run_available_streams(
    spark: SparkSession, folder: str, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the streams concurrently until all available files are processed. Stop all on failure."""
    queries = []
    try:
        with unless_configured(spark, _ROCKSDB_STATE_STORE_CONFIG):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{folder}/checkpoints/{name}"
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
