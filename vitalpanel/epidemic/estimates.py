"""Approximate aggregates per continent and month, using sketches that merge before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from vitalpanel.epidemic.panels import filter_countries, drop_null_keys
from vitalpanel.functions.arithmetic import rate
from vitalpanel.functions.calendar import month_start
from vitalpanel.functions.columns import all_not_null
from vitalpanel.functions.parsing import parse_count
from vitalpanel.functions.sketches import distinct_sketch, approx_quantiles

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def incidence_percentiles(deaths: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of daily cases per million, excluding negative corrections."""
    is_valid = (
        all_not_null("continent", "date")
        & (col("population") > 0)
        & (col("new_cases") >= 0)
    )
    rate_quantiles = approx_quantiles(
        rate("new_cases", "population", 1_000_000), _QUANTILES.values()
    )
    return (
        deaths.filter(is_valid)
        .groupBy("continent", month_start("date").alias("month_start"))
        .agg(count("*").alias("value_count"), rate_quantiles.alias("rates"))
        .withColumns({name: col("rates")[i] for i, name in enumerate(_QUANTILES)})
        .drop("rates")
    )


def count_reporting_locations(vaccinations: DataFrame) -> DataFrame:
    """Estimate the number of distinct countries administering doses, monthly and cumulatively."""
    monthly_df = (
        drop_null_keys(filter_countries(vaccinations))
        .filter(parse_count("new_vaccinations") > 0)
        .groupBy("continent", month_start("date").alias("month_start"))
        .agg(count("*").alias("row_count"), distinct_sketch("location").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("continent").orderBy("month_start")
    )
    return monthly_df.withColumns(
        {
            "approx_locations": hll_sketch_estimate("sketch"),
            "approx_locations_to_date": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")
