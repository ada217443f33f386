"""Usage statistics per place name, used as evidence for or against linking two names."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    log,
    lower,
    struct,
    trim,
    try_divide,
    unix_date,
    upper,
    when,
)

from vitalpanel.functions.names import fold_name, name_key, normalize_name_words
from vitalpanel.longevity.audits import is_malformed_key


def compute_name_usage(
    life_df: DataFrame, dated_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per distinct name in the yearly panel and the given dated population tables.

    Each row has the name's ``words`` and ``key`` and, per table, ``<table>_rows`` and the first and
    last period. ``years`` is a bitmask with one bit per year of the yearly panel, modulo 64.
    """
    year_bit = call_function("shiftleft", lit(1).cast("bigint"), col("year"))
    yearly_usage_df = life_df.groupBy(col("country").alias("name")).agg(
        *_coverage_aggregates("life", col("year")),
        count_if(is_malformed_key()).alias("miscut_rows"),
        bit_or(year_bit).alias("years"),
    )
    dated_usage_dfs = [
        _compute_dated_usage(table, df) for table, df in dated_dfs.items()
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        dated_usage_dfs,
        yearly_usage_df,
    )
    metrics = [column for column in unioned_df.columns if column != "name"]
    century_suffix_length = when(col("is_miscut"), 2).otherwise(0)
    words = col("words")
    return (
        unioned_df.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .fillna(0, [metric for metric in metrics if metric.endswith("_rows")])
        .withColumn("rows", sum(col(f"{table}_rows") for table in ("life", *dated_dfs)))
        .withColumn("is_miscut", col("miscut_rows") == col("rows"))
        .withColumn(
            "words",
            normalize_name_words(
                fold_name(left("name", length("name") - century_suffix_length))
            ),
        )
        # Names with no words keep their punctuation, so "-" and "?" get different keys.
        .withColumn("key", when(words != "", name_key(words)).otherwise(trim("name")))
    )


def aggregate_places(usage_df: DataFrame) -> DataFrame:
    """Aggregate ``compute_name_usage`` output by key, with the preferred ``spelling`` and stats."""
    name = col("name")
    is_well_formatted = (
        (name == trim(name)) & (name != upper(name)) & (name != lower(name))
    )
    preferred = F.max(
        struct(~col("is_miscut"), "rows", is_well_formatted, "name", "words")
    )
    tables = [
        c.removesuffix("_first") for c in usage_df.columns if c.endswith("_first")
    ]
    extents = [
        struct(
            F.sum(f"{table}_rows").alias("rows"),
            F.min(f"{table}_first").alias("first"),
            F.max(f"{table}_last").alias("last"),
        )
        for table in tables
    ]
    return usage_df.groupBy("key").agg(
        preferred["name"].alias("spelling"),
        preferred["words"].alias("words"),
        F.sum("rows").alias("rows"),
        (F.sum("rollup_rows") * 2 < F.sum("rows")).alias("is_country"),
        try_divide(F.sum("log_populations"), F.sum("populated_rows")).alias(
            "log_population"
        ),
        bit_or("years").alias("years"),
        struct(*(extent.alias(table) for extent, table in zip(extents, tables))).alias(
            "extents"
        ),
    )


def _compute_dated_usage(table: str, df: DataFrame) -> DataFrame:
    is_rollup = col("continent").isNull() if "continent" in df.columns else lit(False)
    log_population = log("population")
    return df.groupBy(col("location").alias("name")).agg(
        *_coverage_aggregates(table, unix_date("date")),
        count_if(is_rollup).alias("rollup_rows"),
        count(log_population).alias("populated_rows"),
        F.sum(log_population).alias("log_populations"),
    )


def _coverage_aggregates(table: str, period: Column) -> list[Column]:
    return [
        count("*").alias(f"{table}_rows"),
        F.min(period).alias(f"{table}_first"),
        F.max(period).alias(f"{table}_last"),
    ]
