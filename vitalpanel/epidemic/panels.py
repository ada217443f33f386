"""Shared keys and helpers for the two daily panels.

A row with a null continent is a *rollup*: a published total for a continent, the world or another
group. All other rows are *country* rows. Aggregating both together causes double counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitalpanel.functions.columns import all_not_null

DAY_KEY = ("location", "date")


def filter_countries(df: DataFrame) -> DataFrame:
    return df.filter(col("continent").isNotNull())


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null location or date."""
    return df.filter(all_not_null(*DAY_KEY))


def deduplicate_daily_reports(df: DataFrame, *metric_cols: str) -> DataFrame:
    """Deduplicate by location and date, keeping the maximum of each metric column."""
    return (
        drop_null_keys(df)
        .groupBy(*DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
