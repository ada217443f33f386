"""Compare country metrics between the yearly panel and the vaccination panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, try_divide, when

from vitalpanel.epidemic.indicators import country_indicators
from vitalpanel.longevity.cleaning import clean_life_expectancy_for_year
from vitalpanel.longevity.reports import get_life_expectancy_and_gdp


def compare_sources(
    life_df: DataFrame, vaccinations_df: DataFrame, year: int
) -> DataFrame:
    """Return one row per country name in either raw panel, with each panel's life expectancy and GDP.

    Yearly values come from the cleaned data for ``year``; daily values are averaged over all of a
    country's rows. The panels are joined on exact country name.
    """
    yearly_df = get_life_expectancy_and_gdp(
        clean_life_expectancy_for_year(life_df, year), year
    )
    daily_df = country_indicators(vaccinations_df)
    yearly_metrics_df = yearly_df.filter(col("country").isNotNull()).withColumnsRenamed(
        {"life_expectancy": "yearly_life", "gdp": "yearly_gdp"}
    )
    daily_metrics_df = daily_df.groupBy(col("location").alias("country")).agg(
        avg("life_expectancy").alias("daily_life"),
        avg("gdp_per_capita").alias("daily_gdp"),
    )
    found_in = (
        when(col("daily_life").isNull(), "yearly")
        .when(col("yearly_life").isNull(), "daily")
        .otherwise("both")
    )
    return yearly_metrics_df.join(daily_metrics_df, "country", "full").select(
        "country",
        found_in.alias("found_in"),
        "yearly_life",
        "yearly_gdp",
        "daily_life",
        "daily_gdp",
        try_divide("daily_life", "yearly_life").alias("life_ratio"),
    )
