"""Cleaning and imputation for the raw daily panels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from vitalpanel.epidemic.panels import (
    DAY_KEY,
    filter_countries,
    drop_null_keys,
    deduplicate_daily_reports,
)
from vitalpanel.functions.columns import all_not_null
from vitalpanel.functions.parsing import parse_count
from vitalpanel.operators.joins import join_null_safe

# Level columns are forward-filled; increment columns apply only to the date they were reported.
_LEVELS = (
    "continent",
    "population",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
)
_INCREMENTS = ("new_cases", "new_deaths", "new_doses")
_CLEAN_COLUMNS = (
    "continent location date reported population total_cases new_cases total_deaths new_deaths "
    "people_vaccinated new_doses"
).split()


def daily_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Build one row per country and calendar day, from its first to last report in either panel.

    Duplicate reports resolve to the maximum of each column, but doses are summed across districts.
    Level columns are forward-filled, and ``reported`` is false on dates with no source row.
    """
    source_cols = {
        "people_vaccinated": "people_vaccinated",
        "new_doses": "new_vaccinations",
    }
    doses_df = vaccinations.withColumns(
        {name: parse_count(source) for name, source in source_cols.items()}
    )
    reports_df = drop_null_keys(
        filter_countries(deaths.unionByName(doses_df, allowMissingColumns=True))
    )
    max_aggs = {name: F.max(name).alias(name) for name in (*_LEVELS, *_INCREMENTS)}
    daily_df = (
        reports_df.withColumn("population", _valid_population())
        .groupBy(*DAY_KEY, "area_code")
        .agg(*max_aggs.values())
        .groupBy(*DAY_KEY)
        .agg(
            *(max_aggs | {"new_doses": F.sum("new_doses").alias("new_doses")}).values()
        )
    )
    date_window = Window.partitionBy("location").orderBy("date")
    forward_filled = {
        name: last(name, ignorenulls=True).over(date_window) for name in _LEVELS
    }
    gap_days = coalesce(datediff(lead("date").over(date_window), "date") - 1, lit(0))
    is_reported = col("days_later") == 0
    return (
        daily_df.withColumns({**forward_filled, "gap": gap_days})
        .withColumn("days_later", explode(sequence(lit(0), "gap")))
        .withColumns({name: when(is_reported, col(name)) for name in _INCREMENTS})
        .withColumns({"date": date_add("date", "days_later"), "reported": is_reported})
        .select(_CLEAN_COLUMNS)
    )


def repair_population(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``repaired_population``, imputing null or non-positive values from the nearest date.

    Donor values come from the same location in ``rows`` or ``estimates``, with equal priority. Ties
    resolve to the earlier date, then the largest value, and ``donor_date`` records the source date.
    The lookup runs on one row per location and date, and only rows needing imputation are shuffled.
    """
    needs_imputation = _valid_population().isNull() & all_not_null(*DAY_KEY)
    population_dfs = [df.select(*DAY_KEY, "population") for df in (rows, estimates)]
    daily_df = (
        drop_null_keys(population_dfs[0].union(population_dfs[1]))
        .groupBy(*DAY_KEY)
        .agg(
            F.max(_valid_population()).alias("known"),
            F.max(needs_imputation).alias("is_needed"),
        )
    )
    donor = when(col("known").isNotNull(), struct("date", "known"))
    location_window = Window.partitionBy("location")
    before = col("before")
    after = col("after")
    neighbor_cols = {
        "before": last(donor, ignorenulls=True).over(
            location_window.orderBy(asc("date"))
        ),
        "after": last(donor, ignorenulls=True).over(
            location_window.orderBy(desc("date"))
        ),
    }
    after_is_nearer = datediff(after["date"], "date") < datediff("date", before["date"])
    nearest = when(before.isNull() | after_is_nearer, after).otherwise(before)
    imputed_cols = nearest["known"].alias("repaired_population"), nearest["date"].alias(
        "donor_date"
    )
    lookup_df = (
        daily_df.withColumns(neighbor_cols)
        .filter("is_needed")
        .select(*DAY_KEY, *imputed_cols)
    )
    imputed_df = join_null_safe(
        rows.filter(needs_imputation), lookup_df, DAY_KEY, "left"
    )
    remaining_df = rows.filter(~needs_imputation).withColumn(
        "repaired_population", _valid_population()
    )
    return imputed_df.unionByName(remaining_df, allowMissingColumns=True)


def enforce_monotonic_totals(deaths: DataFrame) -> DataFrame:
    """Return each reported date's cumulative counts alongside non-decreasing versions of them.

    A total decreases when a location retracts earlier counts, so the later value takes precedence:
    each non-null total is capped at the minimum reported on or after its date.
    """
    total_cols = ("total_cases", "total_deaths")
    reverse_date_window = Window.partitionBy("location").orderBy(desc("date"))
    monotonic_cols = {
        f"repaired_{name}": when(
            all_not_null(name), F.min(name).over(reverse_date_window)
        )
        for name in total_cols
    }
    return deduplicate_daily_reports(deaths, *total_cols).withColumns(monotonic_cols)


def _valid_population() -> Column:
    return when(col("population") > 0, col("population"))
