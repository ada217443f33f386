"""Data quality audits for the daily panels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lit,
    replace,
    struct,
    trim,
    when,
)

from vitalpanel.epidemic.panels import (
    DAY_KEY,
    drop_null_keys,
    deduplicate_daily_reports,
)
from vitalpanel.functions.columns import all_not_null
from vitalpanel.functions.parsing import parse_count

_MEASURES = ("cases", "deaths")
_THOUSANDS_SEPARATED_PATTERN = r"\A *[+-]?[0-9]{1,3}(?:,[0-9]{3})++ *\z"


def audit_join_cardinality(
    deaths_df: DataFrame, vaccinations_df: DataFrame
) -> DataFrame:
    """Count the rows that an inner join of the two panels would drop and produce, per location.

    Both counts are derived from each side's row count per join key, so the join is never executed.
    """
    tagged_df = deaths_df.select(*DAY_KEY, lit(True).alias("is_death")).union(
        vaccinations_df.select(*DAY_KEY, lit(False))
    )
    key_counts_df = tagged_df.groupBy(*DAY_KEY).agg(
        count_if("is_death").alias("left"), count_if(~col("is_death")).alias("right")
    )
    left_count = col("left")
    right_count = col("right")
    joined_count = when(all_not_null(*DAY_KEY), left_count * right_count).otherwise(0)
    return key_counts_df.groupBy("location").agg(
        F.sum(left_count).alias("death_rows"),
        F.sum(right_count).alias("vaccination_rows"),
        F.sum(when(joined_count == 0, left_count).otherwise(0)).alias(
            "unmatched_death_rows"
        ),
        F.sum(when(joined_count == 0, right_count).otherwise(0)).alias(
            "unmatched_vaccination_rows"
        ),
        F.sum(joined_count).alias("paired_rows"),
        count_if(joined_count > 1).alias("multiplied_dates"),
    )


def find_duplicate_days(deaths_df: DataFrame) -> DataFrame:
    """Return duplicated (location, date) keys with their row and distinct version counts.

    ``overcounted_cases`` is the sum of ``new_cases`` over the key's rows minus their maximum.
    """
    metric_columns = ("total_cases", "new_cases", "total_deaths", "new_deaths")
    versions_df = drop_null_keys(deaths_df).groupBy(*DAY_KEY, *metric_columns).count()
    new_cases_sum = F.sum(col("new_cases") * col("count"))
    daily_df = versions_df.groupBy(*DAY_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        (new_cases_sum - F.max("new_cases")).alias("overcounted_cases"),
    )
    return daily_df.filter(col("row_count") > 1)


def find_unparseable_doses(vaccinations_df: DataFrame) -> DataFrame:
    """Count the unparseable dose values that the totals skip, for each affected location.

    ``recoverable_doses`` sums the values that fail to parse only because of thousands separators.
    """
    raw_doses = col("new_vaccinations")
    recoverable_doses = when(
        raw_doses.rlike(_THOUSANDS_SEPARATED_PATTERN),
        replace(raw_doses, lit(",")).try_cast("bigint"),
    )
    location_stats_df = (
        vaccinations_df.filter(trim(raw_doses) != "")
        .groupBy("location")
        .agg(
            count("*").alias("report_count"),
            count_if(parse_count("new_vaccinations").isNull()).alias(
                "unreadable_count"
            ),
            count(recoverable_doses).alias("recoverable_count"),
            F.sum(recoverable_doses).alias("recoverable_doses"),
        )
    )
    return location_stats_df.filter(col("unreadable_count") > 0)


def find_cumulative_mismatches(deaths_df: DataFrame) -> DataFrame:
    """Return the days where a cumulative total's day-over-day change differs from the increment."""
    daily_df = deduplicate_daily_reports(
        deaths_df, "total_cases", "new_cases", "total_deaths", "new_deaths"
    )
    counter_structs = [
        struct(
            lit(measure).alias("measure"),
            _previous_value(f"total_{measure}").alias("prev_total"),
            col(f"total_{measure}").alias("total"),
            col(f"new_{measure}").alias("increment"),
        )
        for measure in _MEASURES
    ]
    return (
        daily_df.select(
            *DAY_KEY,
            _previous_value("date").alias("prev_date"),
            array(counter_structs).alias("counters"),
        )
        .filter(datediff("date", "prev_date") == 1)
        .select(*DAY_KEY, inline("counters"))
        .withColumn("difference", col("total") - col("prev_total") - col("increment"))
        .filter(col("difference") != 0)
    )


def find_reporting_gaps(deaths_df: DataFrame) -> DataFrame:
    """Return each range of missing dates between consecutive reports for a location."""
    dates_df = (
        drop_null_keys(deaths_df)
        .select(*DAY_KEY)
        .distinct()
        .withColumn("prev_date", _previous_value("date"))
    )
    return dates_df.select(
        "location",
        date_add("prev_date", 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", "prev_date") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def reconcile_rollups(deaths_df: DataFrame) -> DataFrame:
    """Compare each continent's published daily cases with the sum over its countries.

    A rollup row has the continent name as its location, so it can be grouped with the
    continent's countries without a join.
    """
    daily_cases_df = (
        drop_null_keys(deaths_df)
        .groupBy("continent", *DAY_KEY)
        .agg(F.max("new_cases").alias("cases"))
    )
    is_country = col("is_country")
    return (
        daily_cases_df.withColumn("is_country", col("continent").isNotNull())
        .groupBy(coalesce("continent", "location").alias("continent"), "date")
        .agg(
            count_if(is_country).alias("country_count"),
            F.sum(when(is_country, col("cases"))).alias("country_cases"),
            F.max(when(~is_country, col("cases"))).alias("rollup_cases"),
        )
        .filter(col("country_count") > 0)
        .withColumn("difference", col("rollup_cases") - col("country_cases"))
    )


def _previous_value(column: str) -> Column:
    """Return ``column`` from the location's previous report. Assumes one row per location and date."""
    return lag(column).over(Window.partitionBy("location").orderBy("date"))
