"""Jobs that fit a model, persist its coefficients or error metrics, and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.epidemic import forecast
from vitalpanel.longevity import cleaning, fits, peers, reports
from vitalpanel.models.linear import LinearModel
from vitalpanel.plans.steps import validate_and_tag_inputs, record_metrics
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL
from vitalpanel.sources.literals import create_literal_df
from vitalpanel.sources.warehouse import Warehouse

FACTOR_MODEL_TABLE = "life_factor_coefficients"
STATUS_ERROR_TABLE = "status_classifier_error"
WEEKS_TABLE = "death_forecast_weeks"
FORECAST_MODEL_TABLE = "death_forecast_coefficients"
FORECAST_ERROR_TABLE = "death_forecast_error"


def life_factor_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """Regress life expectancy on GDP, BMI and mortality, and compare with a later year's values."""
    reported_df = cleaning.get_reported_records(
        LIFE_PANEL.read_checked(spark, data_dir)
    )
    model = fits.fit_factor_regression(reported_df, year)
    _store_model(Warehouse(spark, output_dir, database), FACTOR_MODEL_TABLE, model)
    return fits.compare_to_predictions(reported_df, model, year)


def life_status_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Predict a status for every country, including unlabelled ones, and record error metrics."""
    reported_df = cleaning.get_reported_records(
        LIFE_PANEL.read_checked(spark, data_dir)
    )
    predictions_df = peers.predict_statuses(reported_df)
    warehouse = Warehouse(spark, output_dir, database)
    record_metrics(
        warehouse, STATUS_ERROR_TABLE, peers.evaluate_status_predictions(predictions_df)
    )
    return predictions_df


def covid_death_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    forecast_from: date = forecast.FORECAST_START_DATE,
) -> DataFrame:
    """Forecast each country's deaths a week ahead and compare with a naive last-week baseline."""
    tag = validate_and_tag_inputs(spark, data_dir, DEATHS)
    deaths_df = DEATHS.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, database)
    features_df = warehouse.table(WEEKS_TABLE).ensure(
        tag, lambda: forecast.build_weekly_features(deaths_df)
    )
    model = forecast.fit(features_df, forecast_from)
    _store_model(warehouse, FORECAST_MODEL_TABLE, model)
    predictions_df = forecast.predict(features_df, model, forecast_from)
    record_metrics(
        warehouse, FORECAST_ERROR_TABLE, forecast.evaluate_predictions(predictions_df)
    )
    return predictions_df


def _store_model(warehouse: Warehouse, name: str, model: LinearModel | None) -> None:
    """Write one row per model term, or an empty table if there is no model."""
    terms = model.terms() if model else []
    schema = "term string, coefficient double"
    warehouse.table(name).replace(create_literal_df(warehouse.spark, terms, schema))
