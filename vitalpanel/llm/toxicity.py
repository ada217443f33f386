"""Toxicity scoring with a conditional random field (CRF) that tags toxic words.

Labels are document-level, so token labels are derived first: a token is labelled toxic if it has a
toxicity cue and occurs in a toxic document. The CRF is trained on these weak labels. Its marginals
identify the toxic spans in a text, and a small logistic regression aggregates them into a document
score. There is no built-in word list, and the text is the only model input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from vitalpanel.llm.common.arrays import list_array, run_start_mask
from vitalpanel.llm.common.tables import (
    materialize,
    unused_column_prefix,
    with_struct_fields,
)
from vitalpanel.llm.common.workers import (
    WorkerSingleton,
    map_text_batches,
    iter_row_slices,
    utf8_text,
)
from vitalpanel.llm.crf import LinearChainCRF, fit_crf, compute_marginals
from vitalpanel.llm.word_features import find_cue_words, build_letter_table, split_words

THRESHOLD = 0.5

_SCORED = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
_STRETCH_WORDS, _PLAIN_STRETCHES = 8, 10_000
_MAX_PROBABILITY = 0.999


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights for the summary of its marginals."""

    chain: LinearChainCRF
    summary_weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 10_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Whole documents are sampled by a hash of their id. The model is fitted on the driver, so the
    sample is capped by ``max_documents`` and ``max_bytes``. Other label values and labels with no
    matching document are ignored. A duplicate id counts once, and is toxic if any of its labels
    is. With no labels, the model classifies every text as non-toxic.
    """
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    eligible_docs = labeled_docs.withColumn("text", utf8_text()).filter(
        length("text") <= max_bytes
    )
    sample = materialize(
        eligible_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    sizes = sorted(sample.select(*sample_order, length("text")).collect())
    cumulative_sizes = accumulate(size for _, _, size in sizes)
    n_within_budget = sum(total <= max_bytes for total in cumulative_sizes)
    within_budget = (
        sample_order[0] < sizes[n_within_budget][0]
        if n_within_budget < len(sizes)
        else lit(True)
    )
    rows = sample.filter(within_budget).toArrow().sort_by("doc_id")
    return fit_toxicity(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the ``toxic_spans`` for each row's full text.

    A span is a run of words whose marginal probability of being toxic is at least 0.5. It is
    reported as half-open ``[start, end)`` code point offsets, along with its highest marginal. Null
    or empty text gets no spans and the baseline score. Rows are scored independently, regardless
    of id, and without a shuffle.
    """
    return with_struct_fields(docs, _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    temp_column = unused_column_prefix(docs)
    scored = docs.withColumn(temp_column, _build_score_column(docs.sparkSession, model))
    return scored.filter(col(temp_column)["score"] < threshold).drop(temp_column)


def fit_toxicity(texts: Sequence[bytes], is_toxic: np.ndarray) -> ToxicityModel:
    """Fit a model to an in-memory sample of UTF-8 texts."""
    letter_table = build_letter_table()
    crf = fit_crf(*_build_training_tokens(texts, is_toxic, letter_table))
    tagger = _Tagger(crf, letter_table)
    # Two synthetic examples, one empty and non-toxic and one fully toxic, stabilize small fits.
    synthetic_summaries = _summarize_marginals(
        np.ones(2, np.int64), np.ones(2), n_texts=2
    )
    summaries = [
        tagger.tag(texts[rows])[0]
        for rows in iter_row_slices(pa.array(texts, pa.binary()))
    ]
    weights = _fit_logistic(
        np.vstack([synthetic_summaries, *summaries]), np.append([False, True], is_toxic)
    )
    return ToxicityModel(crf, weights)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    tagger = WorkerSingleton(spark, _Tagger, model.chain, build_letter_table())
    weights = model.summary_weights

    def score(texts: list[bytes]) -> pa.StructArray:
        summaries, spans = tagger.get().tag(texts)
        return pa.StructArray.from_arrays(
            [pa.array(_sigmoid(summaries @ weights)), spans], ["score", "toxic_spans"]
        )

    return map_text_batches(score, _SCORED)


class _Tagger:
    def __init__(self, crf: LinearChainCRF, letter_table: np.ndarray):
        self._score_words = crf.scorer()
        self._coupling = crf.coupling
        self._letters = letter_table

    def tag(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return the summary features and toxic spans of each text."""
        scored_blocks = [
            (words.rows, words.starts, words.ends, self._score_words(words.features))
            for words in split_words(texts, self._letters)
        ]
        rows, starts, ends, scores = map(np.concatenate, zip(*scored_blocks))
        marginals, _ = compute_marginals(scores, run_start_mask(rows), self._coupling)
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        run_starts = np.flatnonzero(
            run_start_mask(
                rows[toxic_indices], toxic_indices - np.arange(len(toxic_indices))
            )
        )
        spans = {
            "start": starts[toxic_indices[run_starts]],
            "end": np.maximum.reduceat(ends[toxic_indices], run_starts),
            "probability": np.maximum.reduceat(marginals[toxic_indices], run_starts),
        }
        n_spans = np.bincount(rows[toxic_indices[run_starts]], minlength=len(texts))
        spans_per_text = list_array(n_spans, pa.record_batch(spans).to_struct_array())
        return _summarize_marginals(rows, marginals, len(texts)), spans_per_text


def _build_training_tokens(
    texts: Sequence[bytes], is_toxic: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the features, tags, sequence starts and sample weights of the training tokens.

    Texts are split into short segments. Every segment with a cue is kept, including those from
    non-toxic documents. The far more numerous segments without a cue are downsampled at a fixed
    stride and upweighted to compensate.
    """
    # The upper 32 hash bits suffice to find cues; full hashes are recomputed for selected tokens.
    truncated_blocks = (
        (np.int32(w.rows), np.int32(w.features >> 32))
        for w in split_words(texts, letter_table)
    )
    rows, truncated_features = map(np.hstack, zip(*truncated_blocks))
    has_cue = find_cue_words(rows, truncated_features, is_toxic)
    is_segment_start = run_start_mask(rows, np.arange(len(rows)) // _STRETCH_WORDS)
    segment_ids = np.cumsum(is_segment_start)
    in_cue_segment = np.isin(segment_ids, segment_ids[has_cue])
    stride = np.count_nonzero(is_segment_start) // _PLAIN_STRETCHES + 1
    is_selected = in_cue_segment | (segment_ids % stride == 0)
    features, offset = [], 0
    for words in split_words(texts, letter_table):
        features.append(
            words.features[:, is_selected[offset : offset + len(words.rows)]]
        )
        offset += len(words.rows)
    tags = has_cue & is_toxic[rows]
    sample_weights = np.where(in_cue_segment[is_selected], 1.0, stride)
    return (
        np.hstack(features),
        tags[is_selected],
        is_segment_start[is_selected],
        sample_weights,
    )


def _summarize_marginals(
    rows: np.ndarray, marginals: np.ndarray, n_texts: int
) -> np.ndarray:
    """Aggregate word marginals into four features per text.

    The features are an intercept, ``-log(1 - p)`` for each of the two highest marginals, and the
    scaled square root of the mean marginal.
    """
    n_words = np.bincount(rows, minlength=n_texts)
    features = np.zeros((4, n_texts))
    features[0] = 1
    features[3] = 10 * np.sqrt(
        np.bincount(rows, marginals, n_texts) / np.maximum(n_words, 1)
    )
    text_starts = np.flatnonzero(run_start_mask(rows))
    remaining = np.minimum(marginals, _MAX_PROBABILITY)
    for feature in features[1:3]:
        feature[n_words > 0] = np.maximum.reduceat(remaining, text_starts)
        max_indices = np.flatnonzero(remaining == feature[rows])
        remaining[max_indices[run_start_mask(rows[max_indices])]] = 0
    features[1:3] = -np.log1p(-features[1:3])
    return features.T


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.3
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - penalty * weights
        )
        weights += step / max(1.0, np.abs(features @ step).max() / 2)
        if np.abs(step).max() < 1e-9:
            return weights
    raise ArithmeticError("The document score did not converge")
