"""Case and death reports computed from the raw case panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lag,
    struct,
    unix_date,
    when,
)

from vitalpanel.epidemic.panels import (
    DAY_KEY,
    filter_countries,
    deduplicate_daily_reports,
)
from vitalpanel.functions.arithmetic import percent, rate, rounded_percent
from vitalpanel.functions.columns import all_not_null
from vitalpanel.operators.skew import sort_with_salt

# Default location filter for the case fatality report, intended to match the United States.
LOCATION_PATTERN = "%states%"
# Minimum seven-day cases per 100,000 population for a country to be considered in a wave.
WAVE_INCIDENCE_THRESHOLD = 50.0


def sort_by_location_and_date(
    df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Sort by location and date, nulls first."""
    return sort_with_salt(df, *DAY_KEY, partitions=partitions)


def daily_counts(deaths: DataFrame) -> DataFrame:
    """Select the case and death counts for each row."""
    return deaths.select(*DAY_KEY, "total_cases", "new_cases", "total_deaths")


def cumulative_counts(deaths: DataFrame) -> DataFrame:
    """Select cumulative cases and deaths without filling nulls or correcting values."""
    return deaths.select(*DAY_KEY, "total_cases", "total_deaths")


def case_fatality(deaths: DataFrame, pattern: str = LOCATION_PATTERN) -> DataFrame:
    """Compute cumulative deaths per 100 cases for locations matching an ILIKE pattern."""
    filtered_df = cumulative_counts(deaths).filter(col("location").ilike(pattern))
    death_percentage = rounded_percent("total_deaths", "total_cases", 2)
    return sort_by_location_and_date(filtered_df).withColumn(
        "death_percentage", death_percentage
    )


def infection_rate(deaths: DataFrame) -> DataFrame:
    """Compute cumulative cases as a percentage of population for each row."""
    counts_df = deaths.select(*DAY_KEY, "population", "total_cases")
    return counts_df.withColumn(
        "covid_percentage", percent("total_cases", "population")
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Return peak cases and infection rate per location and population, highest rate first."""
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percent("total_cases", "population")).alias(
                "percent_population_infected"
            ),
        )
        .orderBy(desc("percent_population_infected"), "location")
    )


def highest_death_count(deaths: DataFrame, by: str) -> DataFrame:
    """Return the maximum cumulative death count among each group's country rows, descending.

    Grouping by continent gives its highest country count; use ``continent_death_rates`` for totals.
    """
    return (
        filter_countries(deaths)
        .groupBy(by)
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(desc("total_death_count"), by)
    )


def is_in_global_totals() -> Column:
    """Return the row filter for global totals. It excludes deaths on days without new cases."""
    return col("continent").isNotNull() & (col("new_cases") > 0)


def case_and_death_sums() -> list[Column]:
    """Return aggregates that sum the daily counts into ``total_cases`` and ``total_deaths``."""
    return [
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    ]


def global_totals(deaths: DataFrame) -> DataFrame:
    """Return a single row with global cases, deaths and deaths per 100 cases."""
    totals_df = deaths.filter(is_in_global_totals()).agg(*case_and_death_sums())
    return totals_df.withColumn(
        "death_percentage", percent("total_deaths", "total_cases")
    )


def global_totals_per_date(deaths: DataFrame) -> DataFrame:
    """Compute ``global_totals`` per date, with a rounded percentage. Supports streaming input."""
    totals_df = (
        deaths.filter(is_in_global_totals()).groupBy("date").agg(*case_and_death_sums())
    )
    return totals_df.withColumn(
        "death_percentage", rounded_percent("total_deaths", "total_cases", 2)
    )


def global_daily(deaths: DataFrame) -> DataFrame:
    """Return ``global_totals_per_date`` sorted by date."""
    return global_totals_per_date(deaths).orderBy("date")


def continent_death_rates(deaths: DataFrame) -> DataFrame:
    """Compute deaths per 100,000 by continent, using countries with both deaths and population."""
    country_totals_df = (
        deaths.filter(all_not_null("continent", "location"))
        .groupBy("continent", "location")
        .agg(
            F.max("total_deaths").alias("total_deaths"),
            F.max("population").alias("population"),
        )
        .filter(col("total_deaths").isNotNull() & (col("population") > 0))
    )
    return (
        country_totals_df.groupBy("continent")
        .agg(
            count("*").alias("country_count"),
            F.sum("total_deaths").alias("total_deaths"),
            F.sum("population").alias("population"),
        )
        .withColumn("deaths_per_100k", rate("total_deaths", "population", 100_000))
    )


def seven_day_incidence(deaths: DataFrame) -> DataFrame:
    """Sum cases and deaths over the trailing seven calendar days per country and reported date."""
    daily_df = deduplicate_daily_reports(
        filter_countries(deaths), "population", "new_cases", "new_deaths"
    )
    window_7d = Window.partitionBy("location").orderBy("day_number").rangeBetween(-6, 0)
    return (
        daily_df.withColumn("day_number", unix_date("date"))
        .select(
            *DAY_KEY,
            count("new_cases").over(window_7d).alias("reported_days"),
            F.sum("new_cases").over(window_7d).alias("cases_7d"),
            F.sum("new_deaths").over(window_7d).alias("deaths_7d"),
            "population",
        )
        .withColumn("cases_per_100k", rate("cases_7d", "population", 100_000))
        .drop("population")
    )


def detect_waves(
    deaths: DataFrame, threshold: float = WAVE_INCIDENCE_THRESHOLD
) -> DataFrame:
    """Detect each country's waves, numbered from 1, with their start, peak and end dates.

    A day is in a wave if its ``seven_day_incidence`` is at least ``threshold``. A wave ends only
    after seven consecutive non-qualifying days, so short dips and weekly reporting do not split it.
    """
    date_window = Window.partitionBy("location").orderBy("date")
    per_100k = col("cases_per_100k")
    is_same_wave = datediff("date", lag("date").over(date_window)) <= 7
    return (
        seven_day_incidence(deaths)
        .filter((col("cases_7d") > 0) & (per_100k >= threshold))
        .withColumn("begins", when(is_same_wave, 0).otherwise(1))
        .withColumn("wave", F.sum("begins").over(date_window))
        .groupBy("location", "wave")
        .agg(
            F.min("date").alias("first_date"),
            F.min(struct(-per_100k, "date"))["date"].alias("peak_date"),
            F.max("date").alias("last_date"),
            F.max(per_100k).alias("peak_cases_per_100k"),
        )
    )
