"""Cluster countries into peer groups and predict missing development statuses.

Both models take the output of ``cleaning.get_reported_records``. Their features are per-country
means over the years in which life expectancy, GDP and BMI are all positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, log, var_pop, when

from vitalpanel.functions.columns import all_not_null, all_positive
from vitalpanel.longevity.cleaning import (
    DEVELOPED,
    DEVELOPING,
    LIFE_EXPECTANCY_COL,
    STATUS_PRIORITY,
)
from vitalpanel.models.discriminant import predict_out_of_fold_probability
from vitalpanel.models.kmeans import assign_clusters
from vitalpanel.sources.folders import materialize

NUM_CLUSTERS = 4

_FEATURE_COLUMNS = ("avg_life", "avg_log_gdp", "avg_bmi")


def assign_peer_groups(
    reported: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each country to a k-means cluster. Clusters are numbered by ascending life expectancy."""
    profiles = _build_country_profiles(reported).select("country", *_FEATURE_COLUMNS)
    return assign_clusters(
        profiles, _FEATURE_COLUMNS, "country", num_clusters, "cluster"
    )


def predict_statuses(reported: DataFrame) -> DataFrame:
    """Predict each country's status from its out-of-fold probability of being developed."""
    profiles = materialize(_build_country_profiles(reported))
    is_developed = col("known_status") == DEVELOPED
    oof_probability = predict_out_of_fold_probability(
        profiles, [*_FEATURE_COLUMNS, "avg_mortality"], is_developed, "country"
    )
    probability = col("developed_probability")
    predicted = when(probability >= 0.5, DEVELOPED).when(probability < 0.5, DEVELOPING)
    scored = profiles.select(
        "country", "known_status", oof_probability.alias("developed_probability")
    )
    return scored.withColumn("predicted_status", predicted)


def evaluate_status_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the held-out Brier score and error rate of ``predict_statuses``, with a base-rate baseline."""
    label = (col("known_status") == DEVELOPED).cast("double")
    is_misclassified = col("predicted_status") != col("known_status")
    return predictions.filter(
        all_not_null("known_status", "developed_probability")
    ).agg(
        count("*").alias("country_count"),
        avg((col("developed_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("base_rate_squared_error"),
        avg(is_misclassified.cast("double")).alias("misclassified_share"),
    )


def _build_country_profiles(reported: DataFrame) -> DataFrame:
    is_observed = all_positive(LIFE_EXPECTANCY_COL, "gdp", "bmi")
    mortality = when(
        is_observed & all_positive("adult_mortality"), col("adult_mortality")
    )
    statuses = [
        when(bool_or(col("status") == label), label) for label in STATUS_PRIORITY
    ]
    profiles = reported.groupBy("country").agg(
        avg(when(is_observed, col(LIFE_EXPECTANCY_COL))).alias("avg_life"),
        avg(when(is_observed, log("gdp"))).alias("avg_log_gdp"),
        avg(when(is_observed, col("bmi"))).alias("avg_bmi"),
        avg(mortality).alias("avg_mortality"),
        coalesce(*statuses).alias("known_status"),
    )
    return profiles.filter(all_not_null("avg_life"))
