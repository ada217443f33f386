"""Streaming jobs for daily case and vaccination reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import StructType

from vitalpanel.epidemic import cases
from vitalpanel.epidemic.layout import Layout
from vitalpanel.epidemic.panels import DAY_KEY, filter_countries, drop_null_keys
from vitalpanel.functions.parsing import parse_count
from vitalpanel.operators.caching import cached
from vitalpanel.operators.pairing import tiled_inner_join
from vitalpanel.operators.running import running_total
from vitalpanel.sources.incremental import (
    AppendTable,
    UpsertTable,
    hash_bucket,
    get_bucket_aligned_partition_count,
)
from vitalpanel.sources.inputs import DEATHS, VACCINATIONS
from vitalpanel.streaming.runner import (
    FILES_PER_BATCH,
    run_available_streams,
    get_job_folder,
)

_RUNNING_DOSES = "location string, date date, daily_doses bigint, running_doses bigint"
_CASE_COLUMNS = ("continent", *DAY_KEY, "population", "new_cases", "new_deaths")


def stream_global_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update global daily cases and deaths. The state holds one row per date."""
    folder = get_job_folder(spark, output_dir, "global_daily")
    totals_df = cases.global_totals_per_date(
        DEATHS.stream(spark, data_dir, files_per_batch)
    )
    table = UpsertTable(spark, f"{folder}/totals", totals_df.schema, ["date"])
    writer = totals_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_streams(spark, folder, {"totals": writer})
    return table.read()


def stream_running_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each country's running dose total. A late report corrects all subsequent days.

    The stored table, bucketed by country, serves as the state. Each batch is aggregated by day,
    added to its countries' stored rows, and upserted from each country's earliest changed day on.
    """
    folder = get_job_folder(spark, output_dir, "running_doses")
    schema = StructType.fromDDL(_RUNNING_DOSES)
    table = UpsertTable(
        spark, f"{folder}/totals", schema, DAY_KEY, hash_bucket("location")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            table.read(among=batch_df.select("location"))
        ) as stored_df:
            table.upsert(
                recompute_running_totals(stored_df, batch_df), batch_id, rebalance=False
            )

    reports_df = drop_null_keys(
        filter_countries(VACCINATIONS.stream(spark, data_dir, files_per_batch))
    )
    doses_df = reports_df.select(
        *DAY_KEY, parse_count("new_vaccinations").alias("daily_doses")
    )
    run_available_streams(
        spark, folder, {"totals": doses_df.writeStream.foreachBatch(process_batch)}
    )
    return table.read()


def recompute_running_totals(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add a batch of doses to the stored running totals and return only the affected rows.

    Both inputs are counted first, so that the partition count scales with the data volume and
    task size stays bounded.
    """
    layout = Layout.of(batch_df)
    daily_doses = F.sum("daily_doses").alias("daily_doses")
    preaggregated_df = layout.crowded(batch_df).groupBy(*DAY_KEY).agg(daily_doses)
    # Each input now has few rows per day, so the sum and window can share one shuffle by location.
    daily_df = (
        layout.ordinary(batch_df)
        .unionByName(preaggregated_df)
        .withColumn("changed", lit(True))
        .unionByName(
            stored_df.select(batch_df.columns).withColumn("changed", lit(False))
        )
        .repartition(
            get_bucket_aligned_partition_count(layout.row_count + stored_df.count()),
            "location",
        )
        .groupBy(*DAY_KEY)
        .agg(daily_doses, F.max("changed").alias("changed"))
    )
    is_affected = F.max("changed").over(Window.partitionBy("location").orderBy("date"))
    window_cols = {
        "running_doses": running_total(*DAY_KEY, "daily_doses"),
        "changed": is_affected,
    }
    return daily_df.withColumns(window_cols).filter("changed").drop("changed")


def stream_panel_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the case and vaccination report streams, regardless of arrival order.

    A match can arrive at any time, so every report must be retained. Spark's stream-stream join
    would keep them all in the executors' state stores, where a skewed key cannot be split. They
    are stored in a table partitioned by date instead, and each batch reads only its own dates.
    """
    folder = get_job_folder(spark, output_dir, "panel_join")
    deaths_df = filter_countries(
        DEATHS.stream(spark, data_dir, files_per_batch)
    ).select(*_CASE_COLUMNS)
    doses_df = VACCINATIONS.stream(spark, data_dir, files_per_batch).select(
        *DAY_KEY, parse_count("new_vaccinations").alias("new_doses")
    )
    reports_df = drop_null_keys(
        deaths_df.unionByName(doses_df, allowMissingColumns=True)
    )
    joined_table = AppendTable(spark, f"{folder}/pairs", reports_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark runs the batch in a separate session, and both join inputs must share a session.
        batch_session = batch_df.sparkSession
        history_table = AppendTable(
            batch_session, f"{folder}/reports", batch_df.schema, unix_date("date")
        )
        with cached(batch_df):
            history_table.append(batch_df, batch_id)
            history_df = history_table.read(before_batch=batch_id, among=batch_df)
            joined_table.append(_join_new_reports(batch_df, history_df), batch_id)

    run_available_streams(
        spark, folder, {"pairs": reports_df.writeStream.foreachBatch(process_batch)}
    )
    return joined_table.read()


def _join_new_reports(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the joined rows for which at least one side comes from the current batch."""
    (new_cases_df, new_doses_df), (old_cases_df, old_doses_df) = (
        _split_case_and_dose_reports(batch_df),
        _split_case_and_dose_reports(history_df),
    )
    joined_new_cases_df = tiled_inner_join(
        new_cases_df, new_doses_df.union(old_doses_df), DAY_KEY
    )
    return joined_new_cases_df.union(
        tiled_inner_join(old_cases_df, new_doses_df, DAY_KEY)
    )


def _split_case_and_dose_reports(reports_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into case reports (non-null continent) and dose reports."""
    is_case = col("continent").isNotNull()
    doses_df = reports_df.filter(~is_case).select(*DAY_KEY, "new_doses")
    return reports_df.filter(is_case).select(*_CASE_COLUMNS), doses_df
