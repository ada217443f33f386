"""Streaming jobs that ingest and clean the yearly panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalpanel.longevity import cleaning
from vitalpanel.longevity.exports import parse_exports
from vitalpanel.operators.caching import cached
from vitalpanel.plans.life_loading import unpack_exports
from vitalpanel.sources import csv_files, folders
from vitalpanel.sources.incremental import AppendTable, UpsertTable, hash_bucket
from vitalpanel.sources.inputs import LIFE_PANEL
from vitalpanel.sources.warehouse import Warehouse
from vitalpanel.streaming.runner import (
    FILES_PER_BATCH,
    run_available_streams,
    get_job_folder,
)

# Store the reported values alongside the cleaned ones so imputed values can be recomputed.
_AS_REPORTED = {
    "status": "reported_status",
    cleaning.LIFE_EXPECTANCY_COL: "reported_life_expectancy",
}


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    csv_dir: str | None = None,
) -> DataFrame:
    """Incrementally ingest each CSV export exactly once and quarantine invalid records.

    Files must be placed in ``csv_dir`` atomically, for example with a move. If ``csv_dir`` is not
    given, the archived exports in ``data_dir`` are first extracted to files.
    """
    job_dir = get_job_folder(spark, output_dir, "csv_ingest")
    if csv_dir is None:
        csv_dir = unpack_exports(Warehouse(spark, job_dir), data_dir)
        # A changed archive is re-extracted, so each extraction gets its own tables and checkpoint.
        job_dir = f"{job_dir}/{folders.short_digest(csv_dir)}"
    parsed_df = parse_exports(csv_files.stream_lines(spark, csv_dir, files_per_batch))
    valid_table = AppendTable(
        spark, f"{job_dir}/rows", csv_files.get_valid_records(parsed_df).schema
    )
    quarantine_table = AppendTable(
        spark, f"{job_dir}/quarantine", csv_files.get_rejected_records(parsed_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_table.append(csv_files.get_valid_records(batch_df), batch_id)
            quarantine_table.append(csv_files.get_rejected_records(batch_df), batch_id)

    run_available_streams(
        spark, job_dir, {"rows": parsed_df.writeStream.foreachBatch(process_batch)}
    )
    return valid_table.read()


def stream_clean_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the cleaned panel from streamed raw rows, recomputing imputed values.

    The target table holds the state and is hash-partitioned by country. Each micro-batch is unioned
    with the existing rows for its countries, deduplicated and upserted. Cleaning is rerun from the
    reported values, so superseded rows do not affect the result.
    """
    job_dir = get_job_folder(spark, output_dir, "clean_panel")
    raw_df = LIFE_PANEL.stream(spark, data_dir, files_per_batch)
    schema = cleaning.cast_life_expectancy(_snapshot_reported_values(raw_df)).schema
    cleaned_table = UpsertTable(
        spark,
        f"{job_dir}/cleaned",
        schema,
        cleaning.KEY_COLUMNS,
        hash_bucket("country"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = cleaned_table.read(among=batch_df.select("country"))
            deduplicated_df = cleaning.deduplicate(
                batch_df.union(_restore_reported_values(existing_df))
            )
            cleaned_table.upsert(
                cleaning.fill(_snapshot_reported_values(deduplicated_df)), batch_id
            )

    run_available_streams(
        spark, job_dir, {"cleaned": raw_df.writeStream.foreachBatch(process_batch)}
    )
    return cleaned_table.read().select(raw_df.columns)


def _snapshot_reported_values(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {
            snapshot_col: col(source_col)
            for source_col, snapshot_col in _AS_REPORTED.items()
        }
    )


def _restore_reported_values(stored_df: DataFrame) -> DataFrame:
    return stored_df.select(
        [col(_AS_REPORTED.get(c, c)).alias(c) for c in LIFE_PANEL.columns]
    )
