"""Apply a revision feed to the case panel.

Each revision is a full-row upsert keyed by location and date. Conflicts resolve to the latest
``issued_at``, then the highest ``revision_id``, so arrival order and redelivery have no effect.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from vitalpanel.epidemic.cases import is_in_global_totals
from vitalpanel.epidemic.panels import DAY_KEY, drop_null_keys
from vitalpanel.functions.arithmetic import percent
from vitalpanel.functions.calendar import month_start, week_start
from vitalpanel.functions.columns import all_not_null
from vitalpanel.operators.duplicates import keep_first
from vitalpanel.operators.joins import join_null_safe

LATE_AFTER_DAYS = 7
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")


def find_null_key_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions that cannot be applied because their location or date is null."""
    return revisions.filter(~all_not_null(*DAY_KEY))


def compute_merge_impact(deaths: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the days replaced or added and the case and death deltas per revised location.

    Deltas apply to the sums over all of a location's rows, treating nulls as 0. Existing rows are
    negated and aggregated with the revisions by location and date, which avoids a join.
    """
    metric_cols = ("new_cases", "new_deaths")
    is_revision = col("revision_id").isNotNull()
    sign = when(is_revision, 1).otherwise(-1)
    combined_df = _get_latest_revisions(drop_null_keys(revisions)).unionByName(
        drop_null_keys(deaths), allowMissingColumns=True
    )
    daily_df = combined_df.groupBy(*DAY_KEY).agg(
        F.max(is_revision).alias("is_revised"),
        F.min(is_revision).alias("is_new"),
        *(F.sum(zeroifnull(name) * sign).alias(name) for name in metric_cols),
    )
    return (
        daily_df.filter("is_revised")
        .groupBy("location")
        .agg(
            count_if(~col("is_new")).alias("replaced_days"),
            count_if("is_new").alias("added_days"),
            F.sum("new_cases").alias("case_change"),
            F.sum("new_deaths").alias("death_change"),
        )
    )


def totals_as_of_month_end(deaths: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute global totals as of the end of each month in which revisions were issued.

    To avoid rebuilding the panel for each month, every added or retracted row becomes a signed
    delta in its month, and the totals are the running sum of those deltas.
    """
    month_col = "as_of_month"
    latest_df = _get_latest_revisions(
        drop_null_keys(revisions).withColumn(month_col, month_start("issued_at")),
        month_col,
    )
    next_month = lead(month_col).over(Window.partitionBy(*DAY_KEY).orderBy(month_col))
    superseded_df = latest_df.withColumn(month_col, next_month).filter(
        col(month_col).isNotNull()
    )
    first_revised_df = (
        drop_null_keys(revisions)
        .groupBy(*DAY_KEY)
        .agg(month_start(F.min("issued_at")).alias(month_col))
    )
    replaced_df = join_null_safe(
        drop_null_keys(deaths).filter(is_in_global_totals()), first_revised_df, DAY_KEY
    )
    deltas_df = (
        _signed_deltas(deaths, lit(None).cast("date"), 1)
        .union(_signed_deltas(replaced_df, col(month_col), -1))
        .union(_signed_deltas(latest_df, col(month_col), 1))
        .union(_signed_deltas(superseded_df, col(month_col), -1))
    )
    # This unpartitioned window has one row per month; the null month (unrevised panel) sorts first.
    cumulative_window = Window.orderBy(month_col)
    delta_cols = [name for name in deltas_df.columns if name != month_col]
    return (
        deltas_df.groupBy(month_col)
        .agg(
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in delta_cols
            )
        )
        .filter(col(month_col).isNotNull())
        .select(
            month_col,
            when(col("case_rows") > 0, col("cases")).alias("total_cases"),
            when(col("death_rows") > 0, col("deaths")).alias("total_deaths"),
        )
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
    )


def get_latest_revised_metrics(revisions: DataFrame) -> DataFrame:
    """Return the latest metrics and revision count per location and date. Supports streaming."""
    metric_cols = ("total_cases", "new_cases", "total_deaths", "new_deaths")
    daily_df = (
        _deduplicate_messages(
            revisions.select(*DAY_KEY, *PRECEDENCE_COLUMNS, *metric_cols)
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS, *metric_cols)).alias("winner"),
            count("*").alias("revision_count"),
        )
    )
    latest_cols = [
        f"winner.{name}" for name in ("revision_id", "issued_at", *metric_cols)
    ]
    return daily_df.select(*DAY_KEY, *latest_cols, "revision_count")


def weekly_delays(
    revisions: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize revision delays by issue week and continent. Supports streaming input."""
    delay_days = datediff(col("issued_at").cast("date"), "date")
    return (
        _deduplicate_messages(
            revisions.select(*DAY_KEY, *PRECEDENCE_COLUMNS, "continent")
        )
        .groupBy(week_start("issued_at").alias("week_start"), "continent")
        .agg(
            count("*").alias("revision_count"),
            count_if(delay_days > late_after_days).alias("late_count"),
            avg(delay_days).alias("avg_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def _deduplicate_messages(revisions: DataFrame) -> DataFrame:
    """Deduplicate messages by ``revision_id``.

    Streaming ``dropDuplicates`` shuffles every duplicate of an ID to a single task, so each Arrow
    batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["revision_id"], return_index=True)
            yield batch.take(first_indices)

    batch_deduplicated_df = drop_null_keys(revisions).mapInArrow(
        deduplicate_batches, revisions.schema
    )
    return batch_deduplicated_df.dropDuplicates(["revision_id"])


def _get_latest_revisions(revisions: DataFrame, *extra_keys: str) -> DataFrame:
    return keep_first(
        revisions, [*DAY_KEY, *extra_keys], [desc(name) for name in PRECEDENCE_COLUMNS]
    )


def _signed_deltas(df: DataFrame, month: Column, sign: int) -> DataFrame:
    """Convert rows to signed deltas, with row counts to distinguish a zero sum from no data.

    Rows excluded from the totals still emit null deltas, so their month appears in the output.
    """
    weight = when(is_in_global_totals(), sign)
    return df.select(
        month.alias("as_of_month"),
        weight.alias("case_rows"),
        (col("new_cases") * weight).alias("cases"),
        when(col("new_deaths").isNotNull(), weight).alias("death_rows"),
        (col("new_deaths") * weight).alias("deaths"),
    )
