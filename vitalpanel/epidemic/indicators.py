"""Reports on the country indicators denormalized onto every row of the vaccination panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitalpanel.functions.arithmetic import rounded_mean
from vitalpanel.functions.columns import all_not_null


def country_indicators(vaccinations: DataFrame) -> DataFrame:
    """Select rows where both indicators are non-null and the location differs from the continent.

    A comparison with null is never true, so this also excludes rollup rows.
    """
    is_country = col("location") != col("continent")
    valid_df = vaccinations.filter(
        is_country & all_not_null("gdp_per_capita", "life_expectancy")
    )
    return valid_df.select("location", "gdp_per_capita", "life_expectancy")


def life_by_gdp(vaccinations: DataFrame) -> DataFrame:
    """Return mean life expectancy per country and GDP per capita, sorted by ascending GDP."""
    return _mean_life_expectancy(vaccinations).orderBy("gdp_per_capita", "location")


def gdp_by_life(vaccinations: DataFrame) -> DataFrame:
    """Return the rows of ``life_by_gdp``, sorted by ascending life expectancy."""
    return _mean_life_expectancy(vaccinations).orderBy(
        "avg_life_expectancy", "location"
    )


def _mean_life_expectancy(vaccinations: DataFrame) -> DataFrame:
    grouped = country_indicators(vaccinations).groupBy("location", "gdp_per_capita")
    return grouped.agg(rounded_mean("life_expectancy", 2).alias("avg_life_expectancy"))
