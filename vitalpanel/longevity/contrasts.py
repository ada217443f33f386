"""Compare countries with their status group, the global mean and their own history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    nullifzero,
    percentile,
    try_divide,
    when,
)

from vitalpanel.functions.arithmetic import rounded_mean
from vitalpanel.functions.columns import all_not_null, all_positive
from vitalpanel.longevity.cleaning import LIFE_EXPECTANCY_COL
from vitalpanel.longevity.reports import DEFAULT_YEAR
from vitalpanel.sources.folders import materialize

# Default report parameters.
HIGH_LIFE_EXPECTANCY_THRESHOLD = 70.0
FIRST_PANDEMIC_YEAR = 2020
LAST_PANDEMIC_YEAR = 2022


def compute_quartiles_by_status(
    cleaned: DataFrame, threshold: float = HIGH_LIFE_EXPECTANCY_THRESHOLD
) -> DataFrame:
    """Compute quartiles of per-country mean life expectancy, and mean GDP, for each status.

    Zeros are excluded. The means are rounded to one decimal, so the exact percentile aggregation
    stores only one count per 0.1 years, regardless of the number of countries.
    """
    gdp = when(all_positive("gdp"), col("gdp"))
    avg_life = col("life")
    valid_rows = cleaned.filter(
        all_not_null("country") & all_positive(LIFE_EXPECTANCY_COL)
    )
    per_country = valid_rows.groupBy("status", "country").agg(
        rounded_mean(LIFE_EXPECTANCY_COL, 1).alias("life"),
        F.sum(gdp).alias("gdp"),
        count(gdp).alias("years"),
    )
    quartiles = percentile(avg_life, [0.25, 0.5, 0.75])
    return per_country.groupBy("status").agg(
        count("*").alias("country_count"),
        count_if(avg_life >= threshold).alias("long_lived_count"),
        F.min(avg_life).alias("min_life"),
        *(
            quartiles[i].alias(f"{name}_life")
            for i, name in enumerate(("q1", "median", "q3"))
        ),
        F.max(avg_life).alias("max_life"),
        try_divide(F.sum("gdp"), F.sum("years")).alias("avg_gdp"),
    )


def compare_to_global_mean(cleaned: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compare each country's life expectancy in ``year`` with the mean of all known values.

    ``drop_reason`` explains why a country is excluded from that year's GDP snapshot, if it is.
    """
    life_expectancy = col(LIFE_EXPECTANCY_COL)
    gdp = col("gdp")
    in_year = col("year") == year
    aggregated = cleaned.groupBy("country").agg(
        count_if(in_year).alias("rows_in_year"),
        F.max(when(in_year, life_expectancy)).alias(LIFE_EXPECTANCY_COL),
        F.max(when(in_year, gdp)).alias("gdp"),
        count_if(gdp == 0).alias("zero_gdp_rows"),
        collect_list(nullifzero(life_expectancy)).alias("known_lives"),
    )
    # The lists are small (one value per year), and materializing them avoids cleaning the panel twice.
    per_country = materialize(aggregated)
    life_expectancies = per_country.select(
        explode("known_lives").alias(LIFE_EXPECTANCY_COL)
    )
    global_mean = life_expectancies.agg(rounded_mean(LIFE_EXPECTANCY_COL, 2)).scalar()
    drop_reason = (
        when(col("rows_in_year") == 0, "no_row")
        .when(nullifzero(life_expectancy).isNull(), "life_unknown")
        .when(nullifzero(gdp).isNull(), "gdp_unknown")
    )
    return (
        per_country.filter(all_not_null("country"))
        .withColumn("world_mean", global_mean)
        .withColumn("below_mean", nullifzero(life_expectancy) < col("world_mean"))
        .withColumn("drop_reason", drop_reason)
        .select(
            "country",
            life_expectancy,
            gdp,
            "world_mean",
            "below_mean",
            "drop_reason",
            "zero_gdp_rows",
        )
    )


def compare_period_mortality(
    reported: DataFrame,
    first_year: int = FIRST_PANDEMIC_YEAR,
    last_year: int = LAST_PANDEMIC_YEAR,
) -> DataFrame:
    """Compare each country's adult mortality in a period with all earlier years and the prior year."""
    year = col("year")
    mortality = col("adult_mortality")
    mortality_before = when(year < first_year, mortality)
    mortality_during = when(year >= first_year, mortality)
    prior_year_mortality = F.max(when(year == first_year - 1, mortality))
    return (
        reported.filter(mortality.isNotNull() & (year <= last_year))
        .groupBy("country")
        .agg(
            count(mortality_before).alias("years_before"),
            avg(mortality_before).alias("avg_before"),
            count(mortality_during).alias("years_during"),
            avg(mortality_during).alias("avg_during"),
            try_divide(avg(mortality_during), avg(mortality_before)).alias(
                "mortality_ratio"
            ),
            prior_year_mortality.alias("prior_year_mortality"),
            (avg(mortality_during) > prior_year_mortality).alias("has_risen"),
        )
    )
