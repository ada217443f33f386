"""Epidemic outcomes by development status and GDP group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from vitalpanel.functions.arithmetic import rate
from vitalpanel.longevity.cleaning import DEVELOPED, DEVELOPING
from vitalpanel.operators.joins import join_panels
from vitalpanel.sources.literals import create_literal_df

# The only country that the daily and yearly panels name differently by convention.
_DAILY_NAME = "United States"
_YEARLY_NAME = "United States of America"


def summarize_outcomes_by_development(
    latest_df: DataFrame, cleaned_df: DataFrame, year: int, gdp_threshold: int
) -> DataFrame:
    """Compute per-capita case, death and vaccination rates for five country groups, even if empty.

    ``latest_df`` is the output of ``get_latest_metrics``, and the cleaned yearly panel provides each
    country's status and GDP for ``year``. A country is counted in every group it qualifies for.
    Each rate's denominator is the population of the countries that report that metric.
    """
    location = col("location")
    status = col("status")
    gdp = col("gdp")
    group_conditions = {
        DEVELOPED: status == DEVELOPED,
        DEVELOPING: status == DEVELOPING,
        "high_gdp": gdp >= gdp_threshold,
        "low_gdp": gdp.between(1, gdp_threshold),
        "unmatched": col("year").isNull(),
    }
    daily_df = latest_df.filter(col("population") > 0).withColumn(
        "country", when(location == _DAILY_NAME, _YEARLY_NAME).otherwise(location)
    )
    matching_groups = array_compact(
        array([when(condition, name) for name, condition in group_conditions.items()])
    )
    countries_df = join_panels(
        daily_df, cleaned_df.filter(col("year") == year), ["country"], "left"
    )
    placeholders_df = create_literal_df(
        latest_df.sparkSession,
        [(name,) for name in group_conditions],
        "country_group string",
    )
    return (
        countries_df.withColumn("country_group", explode(matching_groups))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("country_group")
        .agg(
            count(location).alias("country_count"),
            F.sum("population").alias("population"),
            _per_capita("total_cases", 100_000).alias("cases_per_100k"),
            _per_capita("total_deaths", 100_000).alias("deaths_per_100k"),
            _per_capita("people_vaccinated", 100).alias("vaccinated_percentage"),
        )
    )


def _per_capita(metric_col: str, scale: int) -> Column:
    return rate(
        F.sum(metric_col),
        F.sum(when(col(metric_col).isNotNull(), col("population"))),
        scale,
    )
