"""Reports on the cleaned yearly panel.

Life expectancy, BMI and GDP use 0 as a sentinel for "unknown". The reports intentionally handle it
differently: some exclude the country, some exclude the row, and some include the zero. Each
docstring states which applies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vitalpanel.functions.arithmetic import (
    correlation,
    rounded_difference,
    rounded_mean,
)
from vitalpanel.functions.columns import all_not_null, all_positive
from vitalpanel.longevity.cleaning import (
    DEVELOPING,
    KEY_COLUMNS,
    LIFE_EXPECTANCY_COL,
    fill_statuses,
)
from vitalpanel.operators.joins import broadcast_if_small, join_null_safe
from vitalpanel.operators.ranking import compute_exact_medians, pair_top_and_bottom
from vitalpanel.operators.running import running_total
from vitalpanel.sources.folders import materialize

# Default report parameters.
HISTORY_COUNTRIES = ("Afghanistan", "Albania")
COUNTRY_PATTERN = "United States of America"
DEFAULT_YEAR = 2022
GDP_THRESHOLD = 1800
TOP_N = 10

FACTORS = ("gdp", "bmi", "adult_mortality")


def status_values(panel: DataFrame) -> DataFrame:
    """Return the distinct non-blank statuses, without normalising their spelling."""
    return panel.filter(col("status") != "").select("status").distinct()


def countries_with_status(panel: DataFrame, status: str = DEVELOPING) -> DataFrame:
    """Return the countries that have the given status in any year."""
    return panel.filter(col("status") == status).select("country").distinct()


def country_history(
    panel: DataFrame, countries: Sequence[str] = HISTORY_COUNTRIES
) -> DataFrame:
    """Filter a deduplicated panel to the given countries and fill statuses, without interpolating."""
    return fill_statuses(panel.filter(col("country").isin(list(countries))))


def min_max(cleaned: DataFrame) -> DataFrame:
    """Return each country's minimum and maximum life expectancy, including zeros."""
    return cleaned.groupBy("country").agg(
        F.min(LIFE_EXPECTANCY_COL).alias("min_life_expec"),
        F.max(LIFE_EXPECTANCY_COL).alias("max_life_expec"),
    )


def min_max_valid(cleaned: DataFrame) -> DataFrame:
    """Return ``min_max``, excluding countries whose minimum or maximum is 0 or null."""
    return min_max(cleaned).filter(
        (col("min_life_expec") != 0) & (col("max_life_expec") != 0)
    )


def increase(cleaned: DataFrame) -> DataFrame:
    """Return ``min_max_valid`` with the range (maximum minus minimum), largest first.

    The range is also positive for a decline; use ``compute_first_last_change`` for a signed change.
    """
    return _with_life_expectancy_increase(cleaned).orderBy(
        desc("life_increase"), "country"
    )


def increase_extremes(cleaned: DataFrame) -> DataFrame:
    """Pair the countries with the n-th largest and n-th smallest increase, for every rank n."""
    increases_df = _with_life_expectancy_increase(cleaned).select(
        "country", "life_increase"
    )
    return pair_top_and_bottom(increases_df, "life_increase", "country")


def compute_first_last_change(cleaned: DataFrame) -> DataFrame:
    """Return each country's first and last positive life expectancy, the change and the range."""
    first_value = min_by(LIFE_EXPECTANCY_COL, "year")
    last_value = max_by(LIFE_EXPECTANCY_COL, "year")
    return (
        cleaned.filter(all_not_null(*KEY_COLUMNS) & all_positive(LIFE_EXPECTANCY_COL))
        .groupBy("country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            first_value.alias("first_life"),
            last_value.alias("last_life"),
            rounded_difference(last_value, first_value, 1).alias("life_change"),
            rounded_difference(
                F.max(LIFE_EXPECTANCY_COL), F.min(LIFE_EXPECTANCY_COL), 1
            ).alias("life_range"),
        )
    )


def by_year(cleaned: DataFrame) -> DataFrame:
    """Return the unweighted mean life expectancy per year, excluding zeros, sorted by year."""
    valid_df = cleaned.filter(col(LIFE_EXPECTANCY_COL) != 0)
    means_df = valid_df.groupBy("year").agg(
        rounded_mean(LIFE_EXPECTANCY_COL, 2).alias("avg_life_expectancy")
    )
    return means_df.orderBy("year")


def versus_bmi(cleaned: DataFrame) -> DataFrame:
    """Return each country's mean life expectancy and BMI, sorted by ascending BMI.

    Rows with a life expectancy of 0 are excluded; rows with a BMI of 0 are included.
    """
    return _average_life_expectancy_and_bmi(
        cleaned, col(LIFE_EXPECTANCY_COL) != 0
    ).orderBy("avg_bmi", "country")


def versus_bmi_valid(cleaned: DataFrame) -> DataFrame:
    """Return ``versus_bmi``, excluding countries whose rounded mean BMI is 0 or null."""
    return versus_bmi(cleaned).filter(col("avg_bmi") != 0)


def bmi_extremes(cleaned: DataFrame, top: int = TOP_N) -> DataFrame:
    """Pair the countries with the highest and lowest mean BMI, sorted by rank."""
    means_df = _average_life_expectancy_and_bmi(
        cleaned, all_positive(LIFE_EXPECTANCY_COL)
    ).filter(all_positive("avg_bmi"))
    return pair_top_and_bottom(means_df, "avg_bmi", "country", top).orderBy("rank")


def versus_gdp(cleaned: DataFrame) -> DataFrame:
    """Return each country's mean life expectancy and GDP, including zeros in both."""
    return cleaned.groupBy("country").agg(
        rounded_mean(LIFE_EXPECTANCY_COL, 1).alias("avg_life_expectancy"),
        rounded_mean("gdp", 1).alias("avg_gdp"),
    )


def get_life_expectancy_and_gdp(
    cleaned: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return one year's life expectancy and GDP, excluding countries where either is 0 or null."""
    is_valid = (col(LIFE_EXPECTANCY_COL) != 0) & (col("gdp") != 0)
    return cleaned.filter((col("year") == year) & is_valid).select(
        "country", LIFE_EXPECTANCY_COL, "gdp"
    )


def gdp_snapshot(cleaned: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return ``get_life_expectancy_and_gdp`` sorted by ascending GDP."""
    return get_life_expectancy_and_gdp(cleaned, year).orderBy("gdp", "country")


def gdp_split(
    cleaned: DataFrame, year: int = DEFAULT_YEAR, threshold: int = GDP_THRESHOLD
) -> DataFrame:
    """Return one year's country count and mean life expectancy above and below a GDP threshold.

    A country exactly at the threshold is in both groups. Zeros are included, so an unknown GDP
    stored as 0 falls in the low group.
    """
    return cleaned.filter(col("year") == year).agg(
        *_gdp_split_aggregates(lit(threshold))
    )


def split_by_median_gdp(cleaned: DataFrame) -> DataFrame:
    """Compute ``gdp_split`` for every year at that year's exact median GDP, excluding zeros.

    The three input columns are materialized because they are read both to compute the medians and
    to join against them.
    """
    valid_df = cleaned.filter(
        all_not_null("year") & all_positive(LIFE_EXPECTANCY_COL, "gdp")
    )
    materialized_df = materialize(valid_df.select("year", LIFE_EXPECTANCY_COL, "gdp"))
    medians_df = broadcast_if_small(
        compute_exact_medians(materialized_df, ["year"], "gdp", "median_gdp")
    )
    return (
        join_null_safe(materialized_df, medians_df, ["year"], "left")
        .groupBy("year", "median_gdp")
        .agg(*_gdp_split_aggregates(col("median_gdp")))
    )


def by_status(cleaned: DataFrame) -> DataFrame:
    """Return the mean life expectancy over all rows of each status, including zeros."""
    return cleaned.groupBy("status").agg(
        rounded_mean(LIFE_EXPECTANCY_COL, 1).alias("avg_life_expec")
    )


def by_status_with_counts(cleaned: DataFrame) -> DataFrame:
    """Return ``by_status`` with the distinct country count for each status."""
    return cleaned.groupBy("status").agg(
        count_distinct("country").alias("num_of_countries"),
        rounded_mean(LIFE_EXPECTANCY_COL, 1).alias("avg_life_expec"),
    )


def rolling_mortality(panel: DataFrame, pattern: str = COUNTRY_PATTERN) -> DataFrame:
    """Return cumulative adult mortality for countries matching a case-insensitive LIKE pattern."""
    matched_df = panel.filter(col("country").ilike(pattern)).select(
        *KEY_COLUMNS, "adult_mortality"
    )
    return matched_df.withColumn(
        "rolling_total", running_total(*KEY_COLUMNS, "adult_mortality")
    )


def compute_factor_correlations(cleaned: DataFrame) -> DataFrame:
    """Return each factor's yearly Pearson correlation with life expectancy where both are positive."""
    correlations = array([_correlation_aggregate(factor) for factor in FACTORS])
    yearly_df = (
        cleaned.filter(all_not_null("year"))
        .groupBy("year")
        .agg(correlations.alias("factors"))
    )
    return yearly_df.select("year", inline("factors"))


def _with_life_expectancy_increase(cleaned: DataFrame) -> DataFrame:
    life_expectancy_range = rounded_difference("max_life_expec", "min_life_expec", 1)
    return min_max_valid(cleaned).withColumn("life_increase", life_expectancy_range)


def _average_life_expectancy_and_bmi(
    cleaned: DataFrame, condition: Column
) -> DataFrame:
    aggregates = rounded_mean(LIFE_EXPECTANCY_COL, 1).alias(
        "avg_life_expec"
    ), rounded_mean("bmi", 1).alias("avg_bmi")
    return cleaned.filter(condition).groupBy("country").agg(*aggregates)


def _gdp_split_aggregates(threshold: Column) -> list[Column]:
    """Build row count and mean life expectancy aggregates for the high-GDP, then low-GDP group."""
    group_conditions = {"high": col("gdp") >= threshold, "low": col("gdp") <= threshold}
    return [
        aggregate
        for group, condition in group_conditions.items()
        for aggregate in (
            F.sum(when(condition, 1).otherwise(0)).alias(f"{group}_gdp_count"),
            rounded_mean(when(condition, col(LIFE_EXPECTANCY_COL)), 2).alias(
                f"{group}_gdp_life_expectancy"
            ),
        )
    ]


def _correlation_aggregate(factor: str) -> Column:
    """Build an aggregate struct of the factor's name, valid pair count and correlation."""
    is_valid_pair = all_positive(LIFE_EXPECTANCY_COL, factor)
    x = when(is_valid_pair, col(factor).cast("double"))
    y = when(is_valid_pair, col(LIFE_EXPECTANCY_COL))
    return struct(
        lit(factor).alias("factor"),
        count(x).alias("pair_count"),
        correlation(x, y).alias("correlation"),
    )
