"""Test the life-expectancy models against brute-force NumPy references and on degenerate inputs."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, make_input_df, run_sql, collect_tuples
from vitalpanel.longevity import cleaning, fits, peers, queries
from vitalpanel.longevity.sql import STEPS
from vitalpanel.models import period_effects
from vitalpanel.models.huber import fit_huber_line
from vitalpanel.models.kmeans import assign_clusters
from vitalpanel.models.linear import fit_least_squares
from vitalpanel.plans import training
from vitalpanel.sources.inputs import LIFE_PANEL
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.warehouse import Warehouse


@pytest.fixture(params=["small_dir", "awkward_dir"])
def inputs(request) -> str:
    return request.getfixturevalue(request.param)


def query_observed(data_dir: str, columns: str, condition: str = "true") -> list[tuple]:
    return run_sql(
        f"{STEPS} SELECT {columns} FROM observed WHERE {condition}", data_dir
    )[1]


def test_adjusted_trend_matches_dummy_variable_regression(spark, inputs):
    countries, years, life_values = map(
        np.array, zip(*query_observed(inputs, "country, year, life"))
    )
    connected_years = np.array([2022])
    for _ in np.unique(years):
        connected_years = np.unique(
            years[np.isin(countries, countries[np.isin(years, connected_years)])]
        )
    other_years = connected_years[connected_years != 2022]
    dummies = np.hstack(
        [years[:, None] == other_years, countries[:, None] == np.unique(countries)]
    )
    effects = dict(
        zip(other_years, np.linalg.lstsq(dummies.astype(float), life_values)[0])
    ) | {2022: 0.0}
    base_year_mean = life_values[years == 2022].mean()
    expected = [
        (
            year,
            int((years == year).sum()),
            life_values[years == year].mean(),
            base_year_mean + effects[year] if year in effects else None,
        )
        for year in np.unique(years).tolist()
    ]
    assert_same_rows(
        collect_tuples(queries.life_adjusted_year_trend(spark, inputs)), expected
    )


@pytest.mark.parametrize("collected_periods", [1000, 0])
def test_adjusted_trend_covers_transitively_connected_years(
    spark, monkeypatch, collected_periods
):
    monkeypatch.setattr(period_effects, "MAX_COLLECTED_PERIODS", collected_periods)
    rows = [("A", 2022, "80"), ("A", 2021, "79"), ("B", 2021, "50"), ("B", 2020, "48")]
    rows += [("C", 2000, "60"), ("C", 2001, "61"), ("D", 2020, "90")]
    reported_df = cleaning.get_reported_records(
        make_input_df(spark, LIFE_PANEL, "country year life_expectancy", rows)
    )
    trend = dict(
        collect_tuples(
            fits.compute_adjusted_year_trend(reported_df), "year", "adjusted_life"
        )
    )
    assert trend == pytest.approx(
        {2022: 80, 2021: 79, 2020: 77, 2001: None, 2000: None}
    )
    assert set(
        collect_tuples(
            fits.compute_adjusted_year_trend(reported_df, 1990), "adjusted_life"
        )
    ) == {(None,)}


def assert_minimises_huber_loss(fit: tuple, x: np.ndarray, y: np.ndarray) -> None:
    """Assert that the gradient is zero, which implies a global minimum as the loss is convex."""
    count, intercept, slope, mean_loss = fit
    residuals = y - intercept - slope * x
    clipped_residuals = np.clip(residuals, -3, 3)
    abs_error = np.abs(residuals)
    assert count == len(x)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )
    assert mean_loss == pytest.approx(
        np.where(abs_error <= 3, abs_error**2 / 2, 3 * (abs_error - 1.5)).mean()
    )


def test_robust_fit_minimises_huber_loss(spark, inputs):
    x, y = np.array(query_observed(inputs, "ln(gdp), life", "gdp > 0")).T
    assert_minimises_huber_loss(
        queries.life_robust_gdp_fit(spark, inputs).first(), x, y
    )


def test_robust_fit_converges_when_all_points_start_as_outliers(spark):
    points = [
        (1.0, 50.0),
        (2.0, 9000.0),
        (3.0, 70.0),
        (4.0, 1.0),
        (5.0, 80.0),
        (9.0, 400.0),
    ]
    fit = fit_huber_line(
        create_literal_df(spark, points, "a double, b double"), "a", "b", 3
    )
    assert_minimises_huber_loss(fit, *np.array(points).T)


def test_robust_fit_is_insensitive_to_outlier_magnitude(spark):
    points = [(float(n), 50.0 + 2 * n + n % 3) for n in range(20)]
    mild_outlier_fit, extreme_outlier_fit = (
        fit_huber_line(
            create_literal_df(spark, [*points, (3.0, y)], "a double, b double"),
            "a",
            "b",
            3,
        )
        for y in (99.0, 1e200)
    )
    assert extreme_outlier_fit[:3] == pytest.approx(mild_outlier_fit[:3], rel=1e-9)


def test_robust_fit_requires_two_distinct_x_values(spark):
    points_df = create_literal_df(
        spark, [(1.0, 50.0), (1.0, 60.0)], "a double, b double"
    )
    assert fit_huber_line(points_df, "a", "b", 3) == (2, None, None, None)


def test_best_threshold_minimises_squared_error(spark, inputs):
    points_by_year = defaultdict(list)
    for year, *point in query_observed(inputs, "year, gdp, life", "gdp > 0"):
        points_by_year[year].append(point)
    best_splits = {
        row.year: row
        for row in queries.life_gdp_best_threshold(spark, inputs).collect()
    }
    assert best_splits.keys() == {
        year for year, points in points_by_year.items() if len(dict(points)) > 1
    }
    for year, row in best_splits.items():
        gdp, life = np.array(points_by_year[year]).T
        errors = {
            threshold: sum(
                group.var() * len(group)
                for group in (life[gdp >= threshold], life[gdp < threshold])
            )
            for threshold in np.unique(gdp)[1:]
        }
        is_high = gdp >= row.gdp_threshold
        assert errors[row.gdp_threshold] == pytest.approx(
            min(errors.values()), abs=1e-7
        )
        assert row.squared_error == pytest.approx(errors[row.gdp_threshold], abs=1e-7)
        assert (row.observation_count, row.high_count) == (len(gdp), is_high.sum())
        assert row.high_life == pytest.approx(life[is_high].mean())
        assert row.low_life == pytest.approx(life[~is_high].mean())


def test_regression_trains_on_earlier_years_and_saves_coefficients(
    spark, inputs, output_dir
):
    valid_filter = "gdp > 0 AND bmi > 0 AND adult_mortality > 0"
    terms = "life, 1.0::DOUBLE, ln(gdp), bmi, adult_mortality"
    train_data = np.array(
        query_observed(inputs, terms, f"{valid_filter} AND year < 2022")
    )
    scale = train_data[:, 1:].max(axis=0)
    coefficients = (
        np.linalg.lstsq(train_data[:, 1:] / scale, train_data[:, 0])[0] / scale
    )
    expected = [
        (country, life, coefficients @ features, life / (coefficients @ features))
        for country, life, *features in query_observed(
            inputs, f"country, {terms}", f"{valid_filter} AND year = 2022"
        )
    ]
    assert_same_rows(
        collect_tuples(training.life_factor_regression(spark, inputs, output_dir)),
        expected,
    )
    saved_model = dict(
        collect_tuples(
            Warehouse(spark, output_dir).table(training.FACTOR_MODEL_TABLE).read()
        )
    )
    term_names = ["intercept", "log_gdp", "bmi", "adult_mortality"]
    assert saved_model == pytest.approx(dict(zip(term_names, coefficients)))


@pytest.mark.parametrize("second", ["0.1", "2 * a + 0.3"])
def test_rank_deficient_regression_returns_none(spark, second):
    df = spark.range(1, 30).selectExpr("ln(id) AS a", f"{second} AS b", "id % 7 AS y")
    assert fit_least_squares(df, ["a", "b"], "y") is None


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_converge_and_beat_quartile_baseline(spark, inputs):
    rows = sorted(
        collect_tuples(queries.life_country_clusters(spark, inputs)),
        key=lambda row: row[1],
    )
    select_list = "country, avg(life), avg(ln(gdp)), avg(bmi)"
    expected = query_observed(
        inputs, select_list, "gdp > 0 AND bmi > 0 GROUP BY country"
    )
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] - 1 for row in rows])
    points = features / features.std(axis=0)
    indices = np.arange(len(rows))
    distances = squared_distances(points, labels)
    quartiles = indices * 4 // len(rows)
    baseline_inertia = squared_distances(points, quartiles)[indices, quartiles].sum()
    assert np.all(
        np.diff([features[labels == label, 0].mean() for label in range(4)]) > 0
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[indices, labels].sum() <= baseline_inertia


@pytest.mark.parametrize(
    "values",
    [[0.1] * 3, [5.0, 1.0], [1.0] * 9 + [2.0] * 9, [1.0] * 20 + [2.0, 3.0, 50.0]],
)
def test_at_most_k_distinct_points_get_one_cluster_each(spark, values):
    points = [(i, value, 0.1) for i, value in enumerate(values)]
    df = create_literal_df(spark, points, "i int, a double, b double")
    clusters = set(
        collect_tuples(
            assign_clusters(df, ["a", "b"], "i", 4, "cluster"), "cluster", "a"
        )
    )
    assert clusters == set(enumerate(sorted(set(values)), start=1))


def test_classifier_beats_base_rate_on_held_out_countries(
    spark, medium_dir, output_dir
):
    rows = training.life_status_classifier(spark, medium_dir, output_dir).collect()
    statuses_sql = f"""{STEPS}
        SELECT country, max(status) FILTER (status IN ('Developing', 'Developed')) FROM kept
        WHERE year IS NOT NULL
          AND country IN (SELECT country FROM observed WHERE gdp > 0 AND bmi > 0)
        GROUP BY country
    """
    assert_same_rows([row[:2] for row in rows], run_sql(statuses_sql, medium_dir)[1])
    for row in rows:
        assert 0 <= row.developed_probability <= 1
        assert (row.predicted_status == "Developed") == (
            row.developed_probability >= 0.5
        )

    labelled_rows = [row for row in rows if row.known_status]
    y_true = np.array([row.known_status == "Developed" for row in labelled_rows])
    brier_score = np.mean(
        (np.array([row.developed_probability for row in labelled_rows]) - y_true) ** 2
    )
    assert len(labelled_rows) < len(rows)
    assert brier_score <= 0.6 * y_true.var()
    saved_metrics = (
        Warehouse(spark, output_dir).table(training.STATUS_ERROR_TABLE).read().first()
    )
    assert saved_metrics[:3] == pytest.approx(
        (len(labelled_rows), brier_score, y_true.var())
    )


def test_country_label_does_not_leak_into_its_own_prediction(spark, awkward_dir):
    reported_df = cleaning.get_reported_records(LIFE_PANEL.read(spark, awkward_dir))

    def predict_with_albania_status(status: str) -> dict[str, float]:
        status_col = when(col("country") == "Albania", status).otherwise(col("status"))
        predictions_df = peers.predict_statuses(
            reported_df.withColumn("status", status_col)
        )
        return dict(collect_tuples(predictions_df, "country", "developed_probability"))

    as_developed = predict_with_albania_status("Developed")
    as_developing = predict_with_albania_status("Developing")
    assert as_developed["Albania"] == pytest.approx(as_developing["Albania"], abs=1e-12)
    assert as_developed != pytest.approx(as_developing, abs=1e-3)


def test_predictions_are_null_with_too_few_training_examples(spark, awkward_dir):
    reported_df = cleaning.get_reported_records(LIFE_PANEL.read(spark, awkward_dir))
    predictions_df = peers.predict_statuses(
        reported_df.withColumn("status", lit("Developing"))
    )
    assert set(
        collect_tuples(predictions_df, "developed_probability", "predicted_status")
    ) == {(None, None)}


@pytest.mark.parametrize(
    "query",
    [
        queries.life_adjusted_year_trend,
        queries.life_country_clusters,
        queries.life_increase_extremes,
        training.life_factor_regression,
        training.life_status_classifier,
    ],
)
def test_empty_panel_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
