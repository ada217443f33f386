"""One-week-ahead death forecasts for each country.

Deaths lag cases, so the previous week's deaths are extrapolated using case growth rates from the
preceding weeks. The forecast is a linear model with these projections as features. The selected
features and their coefficients are shared by all countries and learned from weeks that end before
the forecast period.
"""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from vitalpanel.epidemic.panels import filter_countries, deduplicate_daily_reports
from vitalpanel.functions.calendar import week_start
from vitalpanel.functions.columns import all_not_null
from vitalpanel.models.linear import LinearModel, NoInterceptRegression

FORECAST_START_DATE = date(2021, 6, 7)

_HISTORY_WEEKS = 3
_MAX_WEEKLY_GROWTH = 3.0
_VALIDATION_WEEKS = 6
# The (weekly metric, lag in weeks) pairs whose growth rates are extrapolated.
_GROWTH_RATES = (("cases", 1), ("cases", 2), ("deaths", 1))
_PROJECTIONS = (
    "unchanged",
    "at_case_growth",
    "at_earlier_case_growth",
    "at_death_growth",
    "at_median_growth",
)


def build_weekly_features(deaths: DataFrame) -> DataFrame:
    """Build projection features for each complete week from the three complete weeks before it.

    Weeks start on Monday and are complete if all seven days have non-null cases and deaths.
    """
    daily_df = deduplicate_daily_reports(
        filter_countries(deaths), "new_cases", "new_deaths"
    )
    # Exclude negative counts: they correct earlier reports and do not reflect this week's cases.
    weekly_cases = 7 * avg(when(col("new_cases") >= 0, col("new_cases")))
    weekly_df = (
        daily_df.filter(all_not_null("new_cases", "new_deaths"))
        .groupBy("location", week_start("date").alias("week_start"))
        .agg(
            count("*").alias("days"),
            F.sum("new_deaths").alias("deaths"),
            weekly_cases.alias("cases"),
        )
        .filter(col("days") == 7)
    )
    week_window = Window.partitionBy("location").orderBy("week_start")
    lag_cols = {
        f"{column}_{lag}": F.lag(column, lag).over(week_window)
        for column in ("week_start", "cases", "deaths")
        for lag in range(1, _HISTORY_WEEKS + 1)
    }
    has_full_history = (
        datediff("week_start", f"week_start_{_HISTORY_WEEKS}") == 7 * _HISTORY_WEEKS
    )
    growth_rates = [
        _growth_ratio(f"{name}_{lag}", f"{name}_{lag + 1}")
        for name, lag in _GROWTH_RATES
    ]
    baseline = greatest("deaths_1", lit(0.0))
    projections = [
        baseline * rate
        for rate in (1, *growth_rates, sort_array(array(growth_rates))[1])
    ]
    return (
        weekly_df.withColumns(lag_cols)
        .filter(has_full_history)
        .select(
            "location",
            "week_start",
            col("deaths").alias("actual_deaths"),
            col("deaths_1").alias("previous_deaths"),
            *(
                value.alias(name)
                for name, value in zip(_PROJECTIONS, projections, strict=True)
            ),
        )
    )


def fit(
    features_df: DataFrame, forecast_from: date = FORECAST_START_DATE
) -> LinearModel:
    """Select features and fit their coefficients using weeks before ``forecast_from``.

    The most recent training weeks are held out for validation. The feature subset with the lowest
    validation MAE is refit on all training weeks. Without validation data, all features are used.
    """
    validation_from = forecast_from - timedelta(weeks=_VALIDATION_WEEKS)
    training_df = features_df.filter(_week_ends_before(forecast_from))
    subset_sizes = range(len(_PROJECTIONS), 0, -1)
    subsets = [
        subset for size in subset_sizes for subset in combinations(_PROJECTIONS, size)
    ]
    candidate_fits = _build_weighted_fits(
        training_df.filter(_week_ends_before(validation_from))
    )
    abs_errors = [
        F.abs(
            _non_negative_prediction(candidate_fits.model(subset))
            - col("actual_deaths")
        )
        for subset in subsets
    ]
    validation_df = training_df.filter(~_week_ends_before(validation_from))
    mae_by_subset = validation_df.agg(
        *(zeroifnull(avg(error)) for error in abs_errors)
    ).first()
    return _build_weighted_fits(training_df).model(
        subsets[mae_by_subset.index(min(mae_by_subset))]
    )


def predict(
    features_df: DataFrame,
    model: LinearModel,
    forecast_from: date = FORECAST_START_DATE,
) -> DataFrame:
    """Return predicted and actual deaths for weeks starting on or after ``forecast_from``."""
    return (
        features_df.filter(col("week_start") >= lit(forecast_from))
        .withColumn("predicted_deaths", _non_negative_prediction(model))
        .drop(*_PROJECTIONS)
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a naive previous-week baseline."""
    actual = col("actual_deaths")
    return predictions_df.agg(
        count("*").alias("week_count"),
        avg(F.abs(col("predicted_deaths") - actual)).alias("model_error"),
        avg(F.abs(col("previous_deaths") - actual)).alias("previous_week_error"),
    )


def _build_weighted_fits(features_df: DataFrame) -> NoInterceptRegression:
    """Build a regression weighted by inverse baseline deaths, as variance grows with the count."""
    weight = 1 / (col("unchanged") + 10)
    return NoInterceptRegression(
        features_df, _PROJECTIONS, "actual_deaths", weight, prior_weight=100
    )


def _non_negative_prediction(model: LinearModel) -> Column:
    return greatest(model.prediction(), lit(0.0))


def _week_ends_before(cutoff_date: date) -> Column:
    return date_add("week_start", 7) <= lit(cutoff_date)


def _growth_ratio(current_col: str, previous_col: str) -> Column:
    """Return the week-over-week ratio, smoothed for small counts and clamped to a plausible range."""
    ratio = (greatest(current_col, lit(0.0)) + 1) / (
        greatest(previous_col, lit(0.0)) + 1
    )
    return least(greatest(ratio, lit(1 / _MAX_WEEKLY_GROWTH)), lit(_MAX_WEEKLY_GROWTH))
