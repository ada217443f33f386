"""Column-level data quality profiling."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import NumericType

from vitalpanel.functions.parsing import is_blank, parse_number
from vitalpanel.sources.literals import create_literal_df


def profile_columns(df: DataFrame, numbers_as_text: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its null, blank, zero and distinct value counts.

    Columns in ``numbers_as_text`` should hold plain decimals; other text counts as unreadable.
    The table is scanned once and aggregated to a count per distinct value, so each value is checked
    only once and frequent values are partially aggregated before the shuffle.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    # Adding 0 normalizes -0.0 to 0.0; otherwise the two would differ once cast to string.
    strings_df = df.select(
        [
            (col(c) + 0 if c in numeric_cols else col(c)).cast("string").alias(c)
            for c in df.columns
        ]
    )
    counts_df = strings_df.unpivot([], df.columns, "column_name", "value")
    counts_df = counts_df.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    placeholders_df = create_literal_df(
        df.sparkSession, [(c, None, 0) for c in df.columns], counts_df.schema
    )

    column_name = col("column_name")
    value = col("value")
    is_numeric_text = column_name.isin(list(numbers_as_text))
    numeric_value = when(is_numeric_text, parse_number(value)).when(
        column_name.isin(numeric_cols), value.try_cast("double")
    )
    return (
        counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_where(value.isNull()).alias("null_count"),
            _count_where(value == "").alias("blank_count"),
            _count_where(numeric_value == 0).alias("zero_count"),
            _count_where(
                is_numeric_text & ~is_blank(value) & numeric_value.isNull()
            ).alias("unreadable_count"),
            count(value).alias("distinct_count"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
