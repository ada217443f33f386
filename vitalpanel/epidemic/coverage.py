"""Reports on each country's vaccination coverage over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    struct,
    when,
)

from vitalpanel.epidemic.cases import case_and_death_sums
from vitalpanel.epidemic.panels import (
    DAY_KEY,
    filter_countries,
    drop_null_keys,
    deduplicate_daily_reports,
)
from vitalpanel.functions.arithmetic import percent
from vitalpanel.functions.parsing import parse_count

# Coverage thresholds, as percentages of the population.
COVERAGE_MILESTONES = (10, 25, 50, 70)


def fatality_by_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Compute deaths per 100 cases for each 10-percentage-point band of vaccination coverage.

    Each date uses its location's latest vaccinated count, regardless of age. This as-of join is
    implemented as a union and forward fill, which avoids comparing rows pairwise.
    """
    metric_cols = ("population", "new_cases", "new_deaths")
    vaccinated_df = vaccinations.select(
        *DAY_KEY, parse_count("people_vaccinated").alias("people")
    )
    combined_df = (
        filter_countries(deaths)
        .select(*DAY_KEY, *metric_cols)
        .unionByName(vaccinated_df, allowMissingColumns=True)
    )
    date_window = Window.partitionBy("location").orderBy("date")
    return (
        deduplicate_daily_reports(combined_df, *metric_cols, "people")
        .withColumn("people", last("people", ignorenulls=True).over(date_window))
        .filter((col("new_cases") > 0) & col("new_deaths").isNotNull())
        .withColumn("coverage", _floor_coverage_percent())
        .groupBy((col("coverage") - col("coverage") % 10).alias("coverage_band"))
        .agg(count("*").alias("day_count"), *case_and_death_sums())
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
    )


def find_milestone_dates(vaccinations: DataFrame) -> DataFrame:
    """Return the first date each country reached each of ``COVERAGE_MILESTONES``; null if never."""
    milestone_aggs = [
        F.min(when(col("coverage") >= milestone, col("date"))).alias(
            f"reached_{milestone}"
        )
        for milestone in COVERAGE_MILESTONES
    ]
    start_date = F.min(when(col("people") > 0, col("date")))
    return (
        drop_null_keys(filter_countries(vaccinations))
        .filter(col("population") > 0)
        .withColumn("people", parse_count("people_vaccinated"))
        .withColumn("coverage", _floor_coverage_percent())
        .groupBy("location")
        .agg(start_date.alias("started"), *milestone_aggs)
        .filter(col("started").isNotNull())
    )


def get_latest_metrics(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metric for each country in the case panel."""
    cases_df = (
        drop_null_keys(filter_countries(deaths))
        .groupBy("location")
        .agg(
            F.max("date").alias("last_date"),
            *map(_latest_non_null, ("population", "total_cases", "total_deaths")),
        )
    )
    vaccinated_df = (
        drop_null_keys(filter_countries(vaccinations))
        .withColumn("people_vaccinated", parse_count("people_vaccinated"))
        .groupBy("location")
        .agg(_latest_non_null("people_vaccinated"))
    )
    return cases_df.join(vaccinated_df, "location", "left").withColumns(
        {
            "infected_percentage": percent("total_cases", "population"),
            "death_percentage": percent("total_deaths", "total_cases"),
            "vaccinated_percentage": percent("people_vaccinated", "population"),
        }
    )


def _floor_coverage_percent() -> Column:
    """Return ``people`` as a percentage of ``population``, floored and clamped to [0, 100].

    Integer arithmetic avoids floating-point error pushing an exact threshold value just below it.
    """
    people = col("people")
    population = col("population")
    clamped_people = greatest(lit(0), least(people, population)).cast("decimal(19,0)")
    coverage_percent = call_function("div", clamped_people * 100, population)
    return when(people.isNotNull() & (population > 0), coverage_percent).cast("int")


def _latest_non_null(figure: str) -> Column:
    """Aggregate a column to its latest non-null value, breaking date ties by the largest value."""
    dated_value = when(col(figure).isNotNull(), struct("date", figure))
    return F.max(dated_value)[figure].alias(figure)
