"""Trend and regression models for life expectancy.

All functions take the output of ``cleaning.get_reported_records`` and fit only on observations:
rows where life expectancy and every factor used are positive. Interpolated values are excluded
because they would double-count the adjacent years.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log, regr_slope, try_divide

from vitalpanel.functions.columns import all_positive
from vitalpanel.longevity.cleaning import KEY_COLUMNS, LIFE_EXPECTANCY_COL
from vitalpanel.longevity.reports import FACTORS, DEFAULT_YEAR
from vitalpanel.models.best_split import find_best_splits
from vitalpanel.models.huber import fit_huber_line
from vitalpanel.models.linear import LinearModel, fit_least_squares
from vitalpanel.models.period_effects import compute_adjusted_period_means
from vitalpanel.sources.literals import create_literal_df

TARGET_YEAR = 2030
HUBER_THRESHOLD_YEARS = 3.0

_REGRESSORS = ("log_gdp", "bmi", "adult_mortality")


def fit_country_trends(
    reported: DataFrame, target_year: int = TARGET_YEAR
) -> DataFrame:
    """Fit a least-squares linear trend for each country with at least two observations."""
    slope = regr_slope(LIFE_EXPECTANCY_COL, "year")
    return (
        _prepare_observations(reported)
        .groupBy("country")
        .agg(
            count("*").alias("observation_count"),
            slope.alias("yearly_gain"),
            (avg(LIFE_EXPECTANCY_COL) + slope * (target_year - avg("year"))).alias(
                "projected_life"
            ),
        )
        .filter(col("observation_count") >= 2)
    )


def compute_adjusted_year_trend(
    reported: DataFrame, base_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute yearly mean life expectancy, both unadjusted and adjusted to the base year's countries."""
    means = compute_adjusted_period_means(
        _prepare_observations(reported), *KEY_COLUMNS, LIFE_EXPECTANCY_COL, base_year
    )
    return means.withColumnsRenamed(
        {"mean": "avg_life", "adjusted_mean": "adjusted_life"}
    )


def fit_robust_gdp_regression(
    reported: DataFrame, huber_threshold: float = HUBER_THRESHOLD_YEARS
) -> DataFrame:
    """Return a one-row Huber fit on log GDP. The loss is linear beyond ``huber_threshold`` years."""
    fit = fit_huber_line(
        _prepare_observations(reported, "gdp"),
        "log_gdp",
        LIFE_EXPECTANCY_COL,
        huber_threshold,
    )
    schema = (
        "observation_count bigint, intercept double, slope double, mean_loss double"
    )
    return create_literal_df(reported.sparkSession, [fit], schema)


def find_best_gdp_thresholds(reported: DataFrame) -> DataFrame:
    """Find each year's GDP split point that minimizes the squared error in life expectancy."""
    splits = find_best_splits(
        _prepare_observations(reported, "gdp"),
        ["year"],
        "gdp",
        LIFE_EXPECTANCY_COL,
        typical=70.0,
    )
    return splits.withColumnsRenamed(
        {"threshold": "gdp_threshold", "high_mean": "high_life", "low_mean": "low_life"}
    )


def fit_factor_regression(
    reported: DataFrame, year: int = DEFAULT_YEAR
) -> LinearModel | None:
    """Regress life expectancy on log GDP, BMI and adult mortality in the years before ``year``."""
    training_data = _prepare_observations(reported, *FACTORS).filter(col("year") < year)
    return fit_least_squares(training_data, _REGRESSORS, LIFE_EXPECTANCY_COL)


def compare_to_predictions(
    reported: DataFrame, model: LinearModel | None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare each country's life expectancy in ``year`` with the ``fit_factor_regression`` prediction."""
    predicted = model.prediction() if model else lit(None).cast("double")
    return (
        _prepare_observations(reported, *FACTORS)
        .filter(col("year") == year)
        .select("country", LIFE_EXPECTANCY_COL, predicted.alias("predicted_life"))
        .withColumn("life_ratio", try_divide(LIFE_EXPECTANCY_COL, "predicted_life"))
    )


def _prepare_observations(reported: DataFrame, *factors: str) -> DataFrame:
    return reported.filter(all_positive(LIFE_EXPECTANCY_COL, *factors)).withColumn(
        "log_gdp", log("gdp")
    )
