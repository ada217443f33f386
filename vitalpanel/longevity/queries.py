"""Standalone life-expectancy queries that read the raw yearly panel from a data directory.

Each query runs only the cleaning steps it needs. To run many queries, use the study, which cleans
the panel once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.longevity import (
    audits,
    cleaning,
    contrasts,
    estimates,
    fits,
    peers,
    reports,
)
from vitalpanel.operators import labels
from vitalpanel.operators.profile import profile_columns
from vitalpanel.sources.inputs import LIFE_PANEL
from vitalpanel.sources.warehouse import Warehouse


def life_raw_rows(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the raw panel in a database, so SQL can query it by qualified name, and return it."""
    return Warehouse(spark, database=database).mount(LIFE_PANEL, data_dir)


def life_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, zeros, unparseable numbers and distinct values in each raw column."""
    return profile_columns(
        LIFE_PANEL.read(spark, data_dir), numbers_as_text=[cleaning.LIFE_EXPECTANCY_COL]
    )


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (country, year) keys that have more than one raw row."""
    return audits.duplicate_keys(LIFE_PANEL.read(spark, data_dir))


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the raw rows within each (country, year) to identify individual duplicates."""
    return audits.numbered_rows(LIFE_PANEL.read(spark, data_dir))


def surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that deduplication would remove."""
    return audits.surplus_rows(number_duplicates(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blank statuses and life expectancies, and whether cleaning can fill each one."""
    return audits.blank_values(_load_deduplicated_panel(spark, data_dir))


def preview_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing life expectancy with its adjacent years and interpolated value."""
    return audits.interpolation_preview(_load_deduplicated_panel(spark, data_dir))


def life_bmi_jumps(
    spark: SparkSession, data_dir: str, factor: float = audits.BMI_JUMP_FACTOR
) -> DataFrame:
    """Find large year-over-year BMI changes, which are likely data entry errors."""
    return audits.find_bmi_jumps(_load_deduplicated_panel(spark, data_dir), factor)


def life_bmi_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly low BMIs and suggest corrections for misplaced decimal points."""
    return audits.suggest_bmi_repairs(_load_deduplicated_panel(spark, data_dir))


def life_outlier_years(
    spark: SparkSession, data_dir: str, distance: float = audits.OUTLIER_THRESHOLD
) -> DataFrame:
    """Find life expectancies far from their country's median (data entry errors or disasters)."""
    return audits.find_outlier_years(_load_reported_panel(spark, data_dir), distance)


def life_miscut_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with the century digits appended to the country name, and their repaired keys."""
    return audits.find_malformed_keys(LIFE_PANEL.read(spark, data_dir))


def propagate_label(
    spark: SparkSession, data_dir: str, label: str = cleaning.DEVELOPING
) -> DataFrame:
    """Set the status to ``label`` on all rows of each country that has that status in any year."""
    return labels.propagate_label(
        _load_deduplicated_panel(spark, data_dir), "country", "status", label
    )


def fill_label_from_entity(
    spark: SparkSession,
    data_dir: str,
    priority: Sequence[str] = cleaning.STATUS_PRIORITY,
) -> DataFrame:
    """Fill blank statuses from the same country's other years."""
    return cleaning.fill_statuses(_load_deduplicated_panel(spark, data_dir), priority)


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each isolated missing life expectancy with the mean of the adjacent years."""
    return cleaning.interpolate_life(_load_deduplicated_panel(spark, data_dir))


def interpolate_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate life expectancy across consecutive missing years."""
    return cleaning.interpolate_life_expectancy(
        _load_deduplicated_panel(spark, data_dir)
    )


def life_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statuses, which are the candidate fill values for blanks."""
    return reports.status_values(_load_deduplicated_panel(spark, data_dir))


def life_countries_with_status(
    spark: SparkSession, data_dir: str, status: str = cleaning.DEVELOPING
) -> DataFrame:
    """Return the countries that have the given status in any year."""
    return reports.countries_with_status(
        _load_deduplicated_panel(spark, data_dir), status
    )


def life_country_history(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = reports.HISTORY_COUNTRIES,
) -> DataFrame:
    """Return the given countries' history before interpolation, to check if gaps can be filled."""
    return reports.country_history(_load_deduplicated_panel(spark, data_dir), countries)


def life_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's minimum and maximum life expectancy."""
    return reports.min_max(_load_cleaned_panel(spark, data_dir))


def life_min_max_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's min and max life expectancy, unless either is the sentinel 0 (unknown)."""
    return reports.min_max_valid(_load_cleaned_panel(spark, data_dir))


def life_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their life expectancy range (maximum minus minimum)."""
    return reports.increase(_load_cleaned_panel(spark, data_dir))


def life_increase_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the largest and smallest increases, paired by rank."""
    return reports.increase_extremes(_load_cleaned_panel(spark, data_dir))


def life_first_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's first and last life expectancy, to show gains, declines and fluctuations."""
    return reports.compute_first_last_change(_load_cleaned_panel(spark, data_dir))


def life_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean life expectancy by year."""
    return reports.by_year(_load_cleaned_panel(spark, data_dir))


def life_vs_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean life expectancy and mean BMI."""
    return reports.versus_bmi(_load_cleaned_panel(spark, data_dir))


def life_vs_bmi_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy and mean BMI for the countries with a known BMI."""
    return reports.versus_bmi_valid(_load_cleaned_panel(spark, data_dir))


def life_bmi_extremes(
    spark: SparkSession, data_dir: str, top: int = reports.TOP_N
) -> DataFrame:
    """Return the countries with the highest and lowest mean BMI, side by side."""
    return reports.bmi_extremes(_load_cleaned_panel(spark, data_dir), top)


def life_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean life expectancy and mean GDP."""
    return reports.versus_gdp(_load_cleaned_panel(spark, data_dir))


def life_gdp_snapshot(
    spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Return each country's GDP and life expectancy in ``year``, ordered by ascending GDP."""
    cleaned = cleaning.clean_life_expectancy_for_year(
        LIFE_PANEL.read(spark, data_dir), year
    )
    return reports.gdp_snapshot(cleaned, year)


def life_gdp_split(
    spark: SparkSession,
    data_dir: str,
    year: int = reports.DEFAULT_YEAR,
    threshold: int = reports.GDP_THRESHOLD,
) -> DataFrame:
    """Compare country counts and life expectancy above and below a GDP threshold in ``year``."""
    cleaned = cleaning.clean_life_expectancy_for_year(
        LIFE_PANEL.read(spark, data_dir), year
    )
    return reports.gdp_split(cleaned, year, threshold)


def life_gdp_median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare life expectancy in countries above and below each year's median GDP."""
    return reports.split_by_median_gdp(_load_cleaned_panel(spark, data_dir))


def life_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy for developing and developed countries."""
    return reports.by_status(_load_cleaned_panel(spark, data_dir))


def life_by_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy and country count by status."""
    return reports.by_status_with_counts(_load_cleaned_panel(spark, data_dir))


def life_rolling_mortality(
    spark: SparkSession, data_dir: str, pattern: str = reports.COUNTRY_PATTERN
) -> DataFrame:
    """Compute the running total of adult mortality by year for countries matching ``pattern``."""
    return reports.rolling_mortality(_load_deduplicated_panel(spark, data_dir), pattern)


def life_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation of life expectancy with GDP, BMI and adult mortality."""
    return reports.compute_factor_correlations(_load_cleaned_panel(spark, data_dir))


def approx_countries_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries per status in the raw panel, by year and across all years."""
    return estimates.estimate_country_counts_by_status(LIFE_PANEL.read(spark, data_dir))


def approx_gdp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GDP quantiles by year, to help choose a threshold between high and low GDP."""
    return estimates.estimate_gdp_quantiles(_load_deduplicated_panel(spark, data_dir))


def life_country_trends(
    spark: SparkSession, data_dir: str, target_year: int = fits.TARGET_YEAR
) -> DataFrame:
    """Fit each country's linear life expectancy trend and project it to ``target_year``."""
    return fits.fit_country_trends(_load_reported_panel(spark, data_dir), target_year)


def life_adjusted_year_trend(
    spark: SparkSession, data_dir: str, base_year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Compute the yearly life expectancy trend, adjusted for changes in the reporting countries."""
    return fits.compute_adjusted_year_trend(
        _load_reported_panel(spark, data_dir), base_year
    )


def life_robust_gdp_fit(
    spark: SparkSession,
    data_dir: str,
    outlier_years: float = fits.HUBER_THRESHOLD_YEARS,
) -> DataFrame:
    """Fit a Huber regression of life expectancy on log GDP, robust to data errors and disaster years."""
    return fits.fit_robust_gdp_regression(
        _load_reported_panel(spark, data_dir), outlier_years
    )


def life_gdp_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's GDP threshold that best separates high from low life expectancy."""
    return fits.find_best_gdp_thresholds(_load_reported_panel(spark, data_dir))


def life_country_clusters(
    spark: SparkSession, data_dir: str, groups: int = peers.NUM_CLUSTERS
) -> DataFrame:
    """Cluster countries into peer groups by life expectancy, GDP and BMI."""
    return peers.assign_peer_groups(_load_reported_panel(spark, data_dir), groups)


def life_status_spread(
    spark: SparkSession,
    data_dir: str,
    long_life: float = contrasts.HIGH_LIFE_EXPECTANCY_THRESHOLD,
) -> DataFrame:
    """Summarize the distribution of country life expectancies, and mean GDP, for each status."""
    return contrasts.compute_quartiles_by_status(
        _load_cleaned_panel(spark, data_dir), long_life
    )


def life_below_world_mean(
    spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Flag countries below the global mean life expectancy and those excluded from the GDP snapshot."""
    return contrasts.compare_to_global_mean(_load_cleaned_panel(spark, data_dir), year)


def life_pandemic_mortality(
    spark: SparkSession,
    data_dir: str,
    first_year: int = contrasts.FIRST_PANDEMIC_YEAR,
    last_year: int = contrasts.LAST_PANDEMIC_YEAR,
) -> DataFrame:
    """Report whether each country's adult mortality rose during the pandemic years."""
    return contrasts.compare_period_mortality(
        _load_reported_panel(spark, data_dir), first_year, last_year
    )


def _load_deduplicated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate(LIFE_PANEL.read(spark, data_dir))


def _load_cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(LIFE_PANEL.read(spark, data_dir))


def _load_reported_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_reported_records(LIFE_PANEL.read(spark, data_dir))
