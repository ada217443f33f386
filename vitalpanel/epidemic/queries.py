"""Entry points for the epidemic queries. Each reads its inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalpanel.epidemic import (
    audits,
    cases,
    cleaning,
    coverage,
    estimates,
    indicators,
    lags,
    revisions,
    uptake,
    vaccination,
)
from vitalpanel.sources.inputs import (
    DEATHS,
    POPULATION_ESTIMATES,
    REVISIONS,
    VACCINATIONS,
)


def covid_deaths_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full case panel sorted by location and date."""
    return cases.sort_by_location_and_date(DEATHS.read(spark, data_dir))


def covid_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case and death counts sorted by location and date."""
    return cases.sort_by_location_and_date(
        cases.daily_counts(DEATHS.read(spark, data_dir))
    )


def covid_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's cumulative cases and deaths, as published."""
    return cases.cumulative_counts(DEATHS.read(spark, data_dir))


def covid_case_fatality(
    spark: SparkSession, data_dir: str, pattern: str = cases.LOCATION_PATTERN
) -> DataFrame:
    """Compute the case fatality rate by date for locations matching a pattern."""
    return cases.case_fatality(DEATHS.read(spark, data_dir), pattern)


def covid_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative percentage of the population infected, by location and date."""
    return cases.sort_by_location_and_date(
        cases.infection_rate(DEATHS.read(spark, data_dir))
    )


def covid_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the peak percentage of their population reported infected."""
    return cases.peak_infection(DEATHS.read(spark, data_dir))


def covid_deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by death count."""
    return cases.highest_death_count(DEATHS.read(spark, data_dir), by="location")


def covid_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by their highest single-country death count."""
    return cases.highest_death_count(DEATHS.read(spark, data_dir), by="continent")


def covid_continent_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total deaths and deaths per 100,000 population for each continent."""
    return cases.continent_death_rates(DEATHS.read(spark, data_dir))


def covid_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global cases, deaths and case fatality rate."""
    return cases.global_totals(DEATHS.read(spark, data_dir))


def covid_global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global cases, deaths and deaths per 100 cases for each date."""
    return cases.global_daily(DEATHS.read(spark, data_dir))


def covid_seven_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day cases and deaths per country to smooth day-of-week effects."""
    return cases.seven_day_incidence(DEATHS.read(spark, data_dir))


def covid_vaccination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the vaccination panel's schema and return all rows as published."""
    VACCINATIONS.require_schema(spark, data_dir)
    return VACCINATIONS.read(spark, data_dir)


def covid_daily_doses(
    spark: SparkSession, data_dir: str, location: str = vaccination.LOCATION
) -> DataFrame:
    """Return the daily dose counts reported by one location."""
    return vaccination.daily_doses(VACCINATIONS.read(spark, data_dir), location)


def covid_rolling_dose_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's running dose total, as a count and as a percentage of population."""
    return vaccination.with_dose_rate(
        vaccination.rolling_doses(*_read_panels(spark, data_dir))
    )


def covid_rolling_doses_location(
    spark: SparkSession, data_dir: str, location: str = vaccination.LOCATION
) -> DataFrame:
    """Compute one country's running dose total, sorted by date."""
    return vaccination.rolling_doses_of(*_read_panels(spark, data_dir), location)


def covid_vaccinated_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the percentage of their population vaccinated."""
    return vaccination.vaccinated_by_country(*_read_panels(spark, data_dir))


def covid_fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case fatality rate for each vaccination coverage band."""
    return coverage.fatality_by_coverage(*_read_panels(spark, data_dir))


def covid_coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each country started vaccinating and reached 10, 25, 50 and 70 percent coverage."""
    return coverage.find_milestone_dates(VACCINATIONS.read(spark, data_dir))


def covid_life_by_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return life expectancy per country, sorted by ascending GDP per capita."""
    return indicators.life_by_gdp(VACCINATIONS.read(spark, data_dir))


def covid_gdp_by_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP per capita for each country, sorted by ascending life expectancy."""
    return indicators.gdp_by_life(VACCINATIONS.read(spark, data_dir))


def covid_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per location that are dropped or duplicated by joining the two panels."""
    return audits.audit_join_cardinality(*_read_panels(spark, data_dir))


def covid_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (location, date) keys, which are counted more than once in the totals."""
    return audits.find_duplicate_days(DEATHS.read(spark, data_dir))


def covid_unreadable_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's unparseable dose reports, which totals skip, and the recoverable ones."""
    return audits.find_unparseable_doses(VACCINATIONS.read(spark, data_dir))


def covid_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the cumulative count is inconsistent with the daily increment."""
    return audits.find_cumulative_mismatches(DEATHS.read(spark, data_dir))


def covid_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a location has no reports."""
    return audits.find_reporting_gaps(DEATHS.read(spark, data_dir))


def covid_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each continent's published daily cases with the sum of its countries."""
    return audits.reconcile_rollups(DEATHS.read(spark, data_dir))


def approx_incidence_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily case rates per continent and month."""
    return estimates.incidence_percentiles(DEATHS.read(spark, data_dir))


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries administering doses, monthly and cumulatively."""
    return estimates.count_reporting_locations(VACCINATIONS.read(spark, data_dir))


def covid_uptake_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an uptake curve for each country to estimate where its coverage will plateau."""
    return uptake.fit_uptake_curves(VACCINATIONS.read(spark, data_dir))


def covid_case_death_lag(
    spark: SparkSession, data_dir: str, max_lag_days: int = lags.MAX_LAG_DAYS
) -> DataFrame:
    """Estimate each country's case-to-death lag in days and its lag-adjusted fatality rate."""
    return lags.estimate_case_death_lags(DEATHS.read(spark, data_dir), max_lag_days)


def covid_population_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily rows, imputing invalid populations from the location's nearest valid date."""
    deaths, vaccinations = (
        source.read(spark, data_dir).select(
            lit(source.name).alias("source_table"),
            "area_code",
            "location",
            "date",
            "population",
        )
        for source in (DEATHS, VACCINATIONS)
    )
    estimates_df = POPULATION_ESTIMATES.read(spark, data_dir)
    return cleaning.repair_population(deaths.union(vaccinations), estimates_df)


def covid_monotone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative counts per date, capped by later corrections so they never decrease."""
    return cleaning.enforce_monotonic_totals(DEATHS.read(spark, data_dir))


def covid_waves(
    spark: SparkSession,
    data_dir: str,
    incidence: float = cases.WAVE_INCIDENCE_THRESHOLD,
) -> DataFrame:
    """Find the start, peak and end dates of each country's infection waves."""
    return cases.detect_waves(DEATHS.read(spark, data_dir), incidence)


def covid_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-location impact of merging the revision feed, without applying it."""
    return revisions.compute_merge_impact(
        DEATHS.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )


def _read_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return DEATHS.read(spark, data_dir), VACCINATIONS.read(spark, data_dir)
