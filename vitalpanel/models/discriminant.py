"""Cross-fitted linear discriminant analysis (LDA) that produces out-of-fold predictions.

Rows are assigned to folds by a hash of their key, and each fold is scored by a model trained on
the other folds. LDA only needs per-class sums, which are additive across folds, so a single
aggregation trains all the models.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, lit, pmod, xxhash64

from vitalpanel.models.linear import moment_matrix, standardise_features

NUM_FOLDS = 10
MIN_SAMPLES_PER_CLASS = 5
# Keeps the covariance matrix of the standardised features invertible.
_RIDGE_PENALTY = 1e-4


def predict_out_of_fold_probability(
    df: DataFrame, features: Sequence[str], label: Column, key: str
) -> Column:
    """Train on ``df`` and return a column with each row's probability that ``label`` is true.

    Rows with a null label are scored but excluded from training. Null features are imputed with
    the mean. The probability is null if either class has fewer than ``MIN_SAMPLES_PER_CLASS`` rows.
    """
    terms = [lit(1.0), *standardise_features(df, features)]
    fold = pmod(xxhash64(key), lit(NUM_FOLDS)).cast("int")
    moments_df = (
        df.filter(label.isNotNull())
        .groupBy(fold, label.cast("int"))
        .agg(moment_matrix(terms, lambda a, b: F.sum(a * b)))
    )
    moment_sums = np.zeros((NUM_FOLDS, 2, len(terms), len(terms)))
    for fold_index, class_index, moments in moments_df.collect():
        moment_sums[fold_index, class_index] = moments
    if moment_sums[:, :, 0, 0].sum(axis=0).min() < MIN_SAMPLES_PER_CLASS:
        return lit(None).cast("double")

    models = [
        _fit_lda_coefficients(np.delete(moment_sums, held_out, axis=0).sum(axis=0))
        for held_out in range(NUM_FOLDS)
    ]
    coefs_by_term = np.transpose(models).tolist()
    log_odds = sum(
        get(lit(fold_coefs), fold) * term
        for fold_coefs, term in zip(coefs_by_term, terms)
    )
    return 1 / (1 + exp(-log_odds))


def _fit_lda_coefficients(moment_sums: np.ndarray) -> np.ndarray:
    """Return the intercept and weights, given each class's cross-product sums of (1, features)."""
    counts = moment_sums[:, 0, 0]
    feature_sums = moment_sums[:, 0, 1:]
    cross_products = moment_sums[:, 1:, 1:]
    means = feature_sums / np.maximum(counts, 1)[:, None]
    pooled_cov = (cross_products.sum(axis=0) - feature_sums.T @ means) / max(
        counts.sum() - 2, 1
    )
    weights = np.linalg.solve(
        pooled_cov + _RIDGE_PENALTY * np.eye(len(pooled_cov)), means[1] - means[0]
    )
    prior_log_odds = np.log((counts[1] + 0.5) / (counts[0] + 0.5))
    return np.concatenate([[prior_log_odds - weights @ means.mean(axis=0)], weights])
