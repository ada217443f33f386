"""Logistic curve fits that estimate the plateau of each country's vaccination coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, try_divide

from vitalpanel.epidemic.panels import filter_countries, deduplicate_daily_reports
from vitalpanel.functions.parsing import parse_count
from vitalpanel.models.logistic_curve import fit_curves

REFERENCE_DATE = date(2021, 1, 1)
MIN_POINTS = 30


def daily_coverage(vaccinations: DataFrame) -> DataFrame:
    """Return the vaccinated fraction of each country's population on days when it is positive."""
    coverage_df = (
        filter_countries(vaccinations)
        .filter(col("people_vaccinated").isNotNull() & (col("population") > 0))
        .withColumn(
            "coverage", try_divide(parse_count("people_vaccinated"), "population")
        )
    )
    return deduplicate_daily_reports(coverage_df, "coverage").filter(
        col("coverage") > 0
    )


def fit_uptake_curves(
    vaccinations: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Fit a logistic curve to each country's coverage, over days since ``REFERENCE_DATE``."""
    points = daily_coverage(vaccinations).withColumn(
        "day", datediff("date", lit(REFERENCE_DATE))
    )
    curves = fit_curves(points, "location", "day", "coverage", min_points)
    return curves.withColumnsRenamed(
        {"midpoint": "midpoint_day", "width": "width_days"}
    )
