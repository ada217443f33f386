"""Streaming jobs for the revision feed. Every ID is kept in state to deduplicate redeliveries."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.epidemic import revisions
from vitalpanel.epidemic.panels import DAY_KEY
from vitalpanel.sources.incremental import UpsertTable
from vitalpanel.sources.inputs import REVISIONS
from vitalpanel.streaming.runner import (
    FILES_PER_BATCH,
    run_available_streams,
    get_job_folder,
)


def stream_latest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest metrics per location and day, and quarantine revisions with null keys."""
    folder = get_job_folder(spark, output_dir, "latest_revisions")
    revisions_df = REVISIONS.stream(spark, data_dir, files_per_batch)
    latest_df = revisions.get_latest_revised_metrics(revisions_df)
    null_key_df = revisions.find_null_key_revisions(revisions_df)
    table = UpsertTable(spark, f"{folder}/latest", latest_df.schema, DAY_KEY)
    writers = {
        "latest": latest_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        "quarantine": null_key_df.writeStream.format("parquet").option(
            "path", f"{folder}/quarantine"
        ),
    }
    run_available_streams(spark, folder, writers)
    return table.read()


def stream_revision_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_days: int = revisions.LATE_AFTER_DAYS,
) -> DataFrame:
    """Incrementally update weekly revision counts and delay statistics per continent."""
    # The counts in state depend on the lateness threshold, so each threshold needs its own checkpoint.
    folder = get_job_folder(
        spark, output_dir, f"revision_delays_over_{late_after_days}"
    )
    revisions_df = REVISIONS.stream(spark, data_dir, files_per_batch)
    weekly_df = revisions.weekly_delays(revisions_df, late_after_days)
    table = UpsertTable(
        spark, f"{folder}/weeks", weekly_df.schema, ["week_start", "continent"]
    )
    writer = weekly_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_streams(spark, folder, {"weeks": writer})
    return table.read()
