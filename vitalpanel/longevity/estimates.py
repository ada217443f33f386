"""Approximate aggregations on the yearly panel, using sketches that merge before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from vitalpanel.functions.columns import all_not_null, all_positive
from vitalpanel.functions.sketches import distinct_sketch, approx_quantiles
from vitalpanel.longevity.cleaning import KEY_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90)


def estimate_country_counts_by_status(raw: DataFrame) -> DataFrame:
    """Estimate distinct countries per status and year. A null year marks the all-years rollup.

    The rollup merges the yearly HLL sketches, so each input row is sketched only once.
    """
    yearly_sketches = (
        raw.filter(all_not_null(*KEY_COLUMNS) & (col("status") != ""))
        .groupBy("status", "year")
        .agg(count("*").alias("rows"), distinct_sketch("country").alias("sketch"))
    )
    return yearly_sketches.groupingSets(
        [["status", "year"], ["status"]], "status", "year"
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_countries"),
    )


def estimate_gdp_quantiles(panel: DataFrame) -> DataFrame:
    """Estimate quantiles of positive GDP in a deduplicated panel, one row per year and percentile."""
    quantiles = approx_quantiles(
        "gdp", [percentile / 100 for percentile in PERCENTILES]
    )
    return (
        panel.filter(all_not_null("year") & all_positive("gdp"))
        .groupBy("year")
        .agg(count("*").alias("value_count"), quantiles.alias("gdp"))
        .withColumn("percentile", lit(list(PERCENTILES)))
        .select("year", "value_count", inline(arrays_zip("percentile", "gdp")))
        .select("year", "percentile", "value_count", "gdp")
    )
