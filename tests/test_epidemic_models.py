"""Test the death forecast on held-out weeks and the uptake curves against a grid search."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, make_input_df, run_sql, collect_tuples
from vitalpanel.epidemic import forecast, queries, uptake
from vitalpanel.epidemic.sql import COUNTRY_DAYS, HAS_KEY, PEOPLE
from vitalpanel.models.logistic_curve import fit_curve
from vitalpanel.plans import training
from vitalpanel.sources.inputs import DEATHS, VACCINATIONS
from vitalpanel.sources.warehouse import Warehouse


def fit_and_predict(deaths_df):
    features_df = forecast.build_weekly_features(deaths_df)
    return forecast.predict(features_df, forecast.fit(features_df))


def test_forecast_beats_previous_week_baseline(spark, medium_dir, output_dir):
    rows = collect_tuples(training.covid_death_forecast(spark, medium_dir, output_dir))
    weeks_sql = f"""
        WITH weeks AS (
            SELECT location, date_trunc('week', date)::DATE AS monday, sum(new_deaths) AS deaths
            FROM ({COUNTRY_DAYS}) GROUP BY ALL HAVING count(new_cases + new_deaths) = 7
        )
        SELECT w.location, w.monday, w.deaths, arg_max(e.deaths, e.monday)
        FROM weeks w JOIN weeks e
          ON e.location = w.location AND e.monday BETWEEN w.monday - 21 AND w.monday - 7
        WHERE w.monday >= DATE '2021-06-07' GROUP BY ALL HAVING count(*) = 3
    """
    assert_same_rows([row[:4] for row in rows], run_sql(weeks_sql, medium_dir)[1])

    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    mean_abs_errors = (
        np.abs(predicted - actual).mean(),
        np.abs(baseline - actual).mean(),
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert mean_abs_errors[0] <= 0.8 * mean_abs_errors[1]
    reported_metrics = (
        Warehouse(spark, output_dir).table(training.FORECAST_ERROR_TABLE).read().first()
    )
    assert reported_metrics == pytest.approx((len(rows), *mean_abs_errors))


def test_forecast_has_no_leakage_from_target_week_or_later(spark, small_dir):
    deaths_df = DEATHS.read(spark, small_dir)
    start_date = lit(forecast.FORECAST_START_DATE)
    factor = when(col("date") >= start_date, 9).otherwise(1)
    perturbed_df = deaths_df.withColumns(
        {c: col(c) * factor for c in ("new_cases", "new_deaths")}
    )
    original_predictions, perturbed_predictions = (
        collect_tuples(
            fit_and_predict(df).filter(col("week_start") == start_date),
            "location",
            "predicted_deaths",
        )
        for df in (deaths_df, perturbed_df)
    )
    assert original_predictions
    assert_same_rows(perturbed_predictions, original_predictions)


def test_forecast_without_training_data_handles_zero_and_negative_counts(spark):
    days = [forecast.FORECAST_START_DATE + timedelta(offset) for offset in range(28)]
    daily_counts = {"steady": 3, "quiet": 0, "corrected": -2}
    rows = [
        ("North", location, day, n, n)
        for location, n in daily_counts.items()
        for day in days
    ]
    rows += [("North", "patchy", day, 1, 1) for day in days[1:]] + [
        ("North", None, None, 1, 1)
    ]
    deaths_df = make_input_df(
        spark, DEATHS, "continent location date new_cases new_deaths", rows
    )
    predicted = dict(
        collect_tuples(fit_and_predict(deaths_df), "location", "predicted_deaths")
    )
    assert predicted == pytest.approx({"steady": 21, "quiet": 0, "corrected": 0})


def logistic_curve(t, plateau, midpoint, width):
    return plateau / (1 + np.exp(np.clip((midpoint - t) / width, -300, 300)))


def assert_is_best_fit(fit: tuple, t: np.ndarray, y: np.ndarray) -> None:
    plateau, midpoint, width, rmse = fit
    assert np.isfinite(fit).all() and 0 < plateau <= 1 and width > 0
    assert rmse == pytest.approx(
        np.sqrt(np.mean((y - logistic_curve(t, *fit[:3])) ** 2)), abs=1e-9
    )
    midpoints = np.linspace(t.min() - 300, t.max() + 300, 500)[:, None]
    for candidate_width in np.geomspace(0.05, 2000, 50):
        unit_curves = logistic_curve(t, 1, midpoints, candidate_width)
        plateaus = np.clip(unit_curves @ y / (unit_curves**2).sum(axis=1), 0, 1)[
            :, None
        ]
        assert (
            rmse
            <= np.sqrt(((y - plateaus * unit_curves) ** 2).mean(axis=1)).min() + 1e-4
        )


def test_uptake_curves_fit_at_least_as_well_as_grid_search(spark, small_dir):
    series_sql = f"""
        SELECT location, list(day ORDER BY day), list(share ORDER BY day) FROM (
            SELECT location, date - DATE '2021-01-01' AS day, max({PEOPLE} / population) AS share
            FROM covid_vaccinations
            WHERE continent IS NOT NULL AND {HAS_KEY} AND population > 0 AND {PEOPLE} > 0
            GROUP BY ALL
        ) GROUP BY location HAVING count(*) >= 30
    """
    series = {
        location: (np.array(t), np.array(y))
        for location, t, y in run_sql(series_sql, small_dir)[1]
    }
    fits = {
        row[0]: row[1:]
        for row in collect_tuples(queries.covid_uptake_curves(spark, small_dir))
    }
    assert fits.keys() == series.keys()
    for location, (t, y) in series.items():
        assert fits[location][0] == len(t)
        assert_is_best_fit(fits[location][1:], t, y)


DAYS = np.arange(-20.0, 100.0, 2)
EDGE_CASE_SERIES = {
    "flat": np.full(len(DAYS), 0.3),
    "falling": np.linspace(0.8, 0.1, len(DAYS)),
    "jump": np.where(DAYS > 61, 0.6, 1e-6),
    "above the population": logistic_curve(DAYS, 1.7, 40, 12),
    "barely started": logistic_curve(DAYS, 0.9, 220, 25),
    "outlier at the end": np.append(logistic_curve(DAYS[:-1], 0.05, 20, 10), 3.0),
}


@pytest.mark.parametrize("shape", EDGE_CASE_SERIES)
def test_fit_curve_finds_best_fit_within_bounds_for_edge_cases(shape):
    assert_is_best_fit(
        fit_curve(DAYS, EDGE_CASE_SERIES[shape]), DAYS, EDGE_CASE_SERIES[shape]
    )


def test_fit_curve_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("vitalpanel.models.logistic_curve._MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_curve(DAYS, EDGE_CASE_SERIES["barely started"])


def test_fit_curve_is_robust_to_outlier_date():
    days = np.append(DAYS, 365_000)
    assert fit_curve(days, logistic_curve(days, 0.6, 150, 40)) == pytest.approx(
        (0.6, 150, 40, 0), abs=1e-4
    )


def test_recovers_known_curve_from_dirty_data(spark):
    rows = [
        (
            "North",
            "A",
            date(2021, 1, 1) + timedelta(t),
            10**9,
            str(logistic_curve(t, 0.7e9, 45, 9)),
        )
        for t in range(0, 90, 3)
    ]
    rows += [("North", "too short", *row[2:]) for row in rows[1:]]
    rows += [(*rows[9][:4], "1"), (*rows[9][:3], 0, "5")]
    rows += [("North", "A", date(2022, 1, 1), 9, "n/a")]
    vaccinations_df = make_input_df(
        spark,
        VACCINATIONS,
        "continent location date population people_vaccinated",
        rows,
    )
    ((location, *fit),) = collect_tuples(uptake.fit_uptake_curves(vaccinations_df))
    assert (location, fit) == ("A", pytest.approx([30, 0.7, 45, 9, 0], abs=1e-5))
