"""Skew-aware partitioning of the daily panels, so that most rows are shuffled only once.

Most locations have about one row per day. Pre-aggregating those saves nothing and holds a whole
input split in memory, so they are repartitioned by location directly, and later steps keyed by
location or by location and date need no further shuffle. Only skewed (``crowded``) locations are
pre-aggregated and split by date.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, trunc, when, zeroifnull

from vitalpanel.epidemic.panels import DAY_KEY, drop_null_keys
from vitalpanel.operators.skew import estimate_partition_count, get_shuffle_partitions

_MAX_ROWS_PER_MONTH = 256
# Identify skewed locations by hash bucket to bound the size of the IN list.
_BUCKET_EXPR = "pmod(xxhash64(location), 4096)"


@dataclass(frozen=True)
class Layout:
    """Size and skew statistics for a set of panels. They affect partitioning, never results.

    ``is_crowded`` is a Spark SQL predicate on ``location`` that matches skewed locations.
    """

    row_count: int
    partitions: int
    is_crowded: str

    @classmethod
    def of(cls, *panels: DataFrame) -> "Layout":
        """Profile the rows with a non-null location and date. This triggers a Spark job."""
        keys_df = reduce(
            DataFrame.union, (drop_null_keys(df).select(*DAY_KEY) for df in panels)
        )
        monthly_counts_df = keys_df.groupBy("location", trunc("date", "month")).count()
        skewed_bucket = when(col("count") > _MAX_ROWS_PER_MONTH, expr(_BUCKET_EXPR))
        row_count, buckets = monthly_counts_df.agg(
            zeroifnull(F.sum("count")), collect_set(skewed_bucket)
        ).first()
        partitions = max(
            get_shuffle_partitions(keys_df), estimate_partition_count(row_count)
        )
        buckets_sql = ", ".join(map(str, sorted(buckets)))
        return cls(
            row_count,
            partitions,
            f"{_BUCKET_EXPR} IN ({buckets_sql})" if buckets else "false",
        )

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed locations, excluding null keys."""
        return drop_null_keys(df).filter(self.is_crowded)

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows of non-skewed locations, excluding null keys."""
        return drop_null_keys(df).filter(~expr(self.is_crowded))

    def together(self, locations_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        """Union two panels' non-skewed rows, flagged by ``is_report`` and partitioned by location."""
        combined_df = locations_df.withColumn("is_report", lit(False)).unionByName(
            reports_df.withColumn("is_report", lit(True)), allowMissingColumns=True
        )
        return self.ordinary(combined_df).repartition(self.partitions, "location")
