"""Vaccination reports, most of which join the deaths and vaccinations panels.

The join key is (location, date). Null keys never match and duplicate keys fan out, so a country
that reports one row per district has all of its districts counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct, when

from vitalpanel.epidemic.layout import Layout
from vitalpanel.epidemic.panels import DAY_KEY, filter_countries
from vitalpanel.epidemic.views import rolling_doses_query
from vitalpanel.functions.arithmetic import percent
from vitalpanel.functions.parsing import parse_count
from vitalpanel.operators.joins import join_panels
from vitalpanel.operators.pairing import SCAN_POSITION
from vitalpanel.operators.skew import sort_with_salt
from vitalpanel.sources.warehouse import Warehouse

# Default location for single-location reports.
LOCATION = "United States"

STAGING_TABLE = "staged_daily_doses"
STAGING_SCHEMA = (
    "continent string, location string, date timestamp_ntz, population decimal(19,0), "
    "new_vaccinations decimal(19,0), total_vaccines bigint"
)

_JOINED_COLUMNS = ("continent", *DAY_KEY, "population", "new_vaccinations")
_ROLLING_COLUMN = "rolling_people_vaccinated"


def daily_doses(vaccinations: DataFrame, location: str = LOCATION) -> DataFrame:
    """Return the non-null daily dose counts for one location as raw, unparsed strings."""
    condition = (col("location") == location) & col("new_vaccinations").isNotNull()
    return vaccinations.filter(condition).select(*DAY_KEY, "new_vaccinations")


def rolling_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join the panels and add each country's running dose total, including the current date.

    Despite its name, ``rolling_people_vaccinated`` counts doses, so it can exceed the population.
    """
    layout = Layout.of(deaths, vaccinations)
    query = rolling_doses_query("{deaths}", "{vaccinations}", SCAN_POSITION, layout)
    return deaths.sparkSession.sql(query, deaths=deaths, vaccinations=vaccinations)


def rolling_doses_of(
    deaths: DataFrame, vaccinations: DataFrame, location: str = LOCATION
) -> DataFrame:
    """Return ``rolling_doses`` for one location, sorted by date."""
    panels = [
        panel.filter(col("location") == location) for panel in (deaths, vaccinations)
    ]
    return sort_with_salt(rolling_doses(*panels), "date")


def with_dose_rate(rolling: DataFrame) -> DataFrame:
    """Add cumulative doses per 100 people to the output of ``rolling_doses``."""
    return rolling.withColumn(
        "vaccine_percentage", percent(_ROLLING_COLUMN, "population")
    )


def daily_dose_sums(
    deaths: DataFrame, vaccinations: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Sum doses over the joined panels per day and reported value, including rollup locations.

    Duplicate rows are counted on each side and the counts multiplied, which avoids materialising
    the join fan-out.
    """
    layout = layout or Layout.of(deaths, vaccinations)
    population_df = deaths.select(*DAY_KEY, "continent", "population")
    reports_df = vaccinations.select(*DAY_KEY, "new_vaccinations")
    payload = struct("continent", "population", col("copies").alias("place_copies"))
    matches = collect_list(when(~col("is_report"), payload)).over(
        Window.partitionBy(*DAY_KEY)
    )
    non_skewed_df = (
        _count_duplicates(layout.together(population_df, reports_df), "copies")
        .withColumn("partners", matches)
        .filter("is_report")
        .select(*reports_df.columns, "copies", inline("partners"))
    )
    skewed_df = join_panels(
        _count_duplicates(layout.crowded(population_df), "place_copies"),
        _count_duplicates(layout.crowded(reports_df), "copies"),
        DAY_KEY,
    )
    pair_count = col("place_copies") * col("copies")
    return (
        non_skewed_df.unionByName(skewed_df)
        .withColumn("new_vaccinations", parse_count("new_vaccinations"))
        .select(
            *_JOINED_COLUMNS,
            (col("new_vaccinations") * pair_count).alias("total_vaccines"),
        )
    )


def staged_dose_totals(
    deaths: DataFrame,
    vaccinations: DataFrame,
    warehouse: Warehouse,
    layout: Layout | None = None,
) -> DataFrame:
    """Write ``daily_dose_sums`` to a typed staging table, then sum its doses by country."""
    daily_sums_df = daily_dose_sums(deaths, vaccinations, layout)
    staged_df = warehouse.stage(STAGING_TABLE, STAGING_SCHEMA, daily_sums_df)
    return (
        filter_countries(staged_df)
        .groupBy("location", col("population").cast("bigint").alias("population"))
        .agg(F.sum("total_vaccines").alias("total_vaccines"))
        .orderBy(desc("total_vaccines"), "location")
    )


def vaccinated_by_country(
    deaths: DataFrame, vaccinations: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return each country's maximum number of people vaccinated over dates present in both panels.

    The population comes from the deaths panel. Only maxima are needed, so reports are
    pre-aggregated per day to keep duplicate keys from fanning out in the join.
    """
    layout = layout or Layout.of(deaths, vaccinations)
    population_df = deaths.select(*DAY_KEY, "population")
    reports_df = filter_countries(vaccinations).select(*DAY_KEY, "people_vaccinated")
    people_count = parse_count("people_vaccinated")
    untruncated = when(
        people_count.isNotNull(), col("people_vaccinated").try_cast("double")
    )
    max_exprs = {"people": F.max(people_count), "untruncated": F.max(untruncated)}
    day_window = Window.partitionBy(*DAY_KEY)
    non_skewed_df = (
        layout.together(population_df, reports_df)
        .select(
            "*",
            F.max("is_report").over(day_window).alias("has_report"),
            *(expr.over(day_window).alias(name) for name, expr in max_exprs.items()),
        )
        .filter(col("has_report") & ~col("is_report"))
        .select(*population_df.columns, *max_exprs)
    )
    skewed_max_df = (
        layout.crowded(reports_df)
        .groupBy(*DAY_KEY)
        .agg(*(expr.alias(name) for name, expr in max_exprs.items()))
    )
    return (
        non_skewed_df.unionByName(
            join_panels(
                skewed_max_df, layout.crowded(population_df).distinct(), DAY_KEY
            )
        )
        .groupBy("location", "population")
        .agg(
            F.max("people").alias("total_vaccinated"),
            percent(F.max("untruncated"), "population").alias("vaccine_percentage"),
        )
        .orderBy(desc("vaccine_percentage"), "location")
    )


def _count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))
