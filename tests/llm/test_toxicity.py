"""Tests for toxicity scoring. Made-up nonsense words stand in for real insults."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)
from tests.support import get_final_plan, collect_tuples
from vitalpanel.llm import crf, toxicity
from vitalpanel.llm.inputs import DOCUMENTS, LABELS
from vitalpanel.llm.queries import toxicity_scores
from vitalpanel.sources.literals import create_literal_df


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for n in range(600):
        words = random_words(rng, rng.randint(5, 120))
        for _ in range(rng.randint(1, 4) if n % 5 == 0 else 0):
            insult = rng.choice(["blorg", "Zwump", "grük" + rng.choice(words)])
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return toxicity.train_toxicity(
        make_documents(spark, texts), make_labels(spark, label_rows * 2)
    )


def test_crf_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(1).normal(0, 2, 9)
    coupling = 1.7
    is_first = np.isin(np.arange(9), [0, 5, 6])
    tags = np.array(list(product([0, 1], repeat=9)))
    pairs = tags * np.roll(tags, 1, axis=1) * ~is_first
    weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = crf.compute_marginals(
        scores, is_first, coupling
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_crf_learns_toxicity_that_depends_on_adjacent_word():
    words = np.array([[3, 1, 2, 3, 3, 2, 3, 3] * 50])
    tags = np.isin(np.arange(400) % 8, [1, 2])
    is_first = np.arange(400) % 8 == 0
    crf_model = crf.fit_crf(words, tags, is_first, np.ones(400), steps=200)
    marginals, _ = crf.compute_marginals(
        crf_model.scorer()(words), is_first, crf_model.coupling
    )
    assert crf_model.coupling > 1 and ((marginals > 0.5) == tags).all()


def test_spans_locate_toxic_words_even_at_end_of_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(2), 300_000))
    texts = [
        "\N{GRINNING FACE} été, BLORG zwump! oder Grüknew.",
        f"{long_text} blorg, a zwump",
    ]
    scored_rows = collect_sorted_by_id(
        toxicity.score_toxicity(make_documents(spark, texts), model),
        "score",
        "toxic_spans",
    )
    span_texts = [
        [t[s["start"] : s["end"]] for s in spans]
        for t, (_, spans) in zip(texts, scored_rows)
    ]
    assert span_texts == [["BLORG zwump", "Grüknew"], ["blorg", "zwump"]]
    assert all(0.5 < score <= 1 for score, _ in scored_rows)


def test_keeps_non_toxic_edge_case_and_long_texts(spark, model):
    non_toxic_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(2), 300_000)),
    ]
    filtered_df = toxicity.drop_toxic(
        make_documents(spark, [*non_toxic_texts, "you blorg zwump"]), model
    )
    assert collect_sorted_by_id(filtered_df, "text") == [
        (text,) for text in non_toxic_texts
    ]


def test_learns_from_small_repetitive_training_set(spark):
    docs_df = make_documents(
        spark, ["what a nice day it is", "what a blorg it is"] * 12
    )
    trained_model = toxicity.train_toxicity(
        docs_df, make_labels(spark, [(n, n % 2) for n in range(24)])
    )
    filtered_df = toxicity.drop_toxic(
        make_documents(spark, ["such a blorg", "such a day", ""]), trained_model
    )
    assert collect_sorted_by_id(filtered_df, "text") == [("such a day",), ("",)]


@pytest.mark.parametrize("rows", [[], [(0, 0), (1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, rows):
    docs_df = make_documents(spark, [None, "blorg", "some more words", "word " * 5000])
    untrained_model = toxicity.train_toxicity(docs_df, make_labels(spark, rows))
    assert toxicity.drop_toxic(docs_df, untrained_model).count() == 4


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, _: texts)
    docs_df = make_documents(spark, ["ten bytes."] * 50 + ["x" * 100])
    labels_df = make_labels(spark, [(n, 0) for n in range(51)])
    assert len(toxicity.train_toxicity(docs_df, labels_df, max_documents=20)) == 20
    assert (
        toxicity.train_toxicity(docs_df, labels_df, max_bytes=75) == [b"ten bytes."] * 7
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, data_dir):
    labels_df = LABELS.read(spark, medium_dir)
    scores_df = toxicity_scores(spark, medium_dir)
    eval_rows = collect_tuples(
        scores_df.filter("held_out").join(labels_df, "doc_id"),
        "doc_id",
        "predicted",
        "toxic",
    )
    held_out_ids, predicted, actual = map(np.array, zip(*eval_rows))
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out_ids)
    assert (predicted != actual).sum() < 0.5 * actual.sum()
    assert "Exchange" not in get_final_plan(scores_df)

    flip_mask = col("doc_id").isin(held_out_ids.tolist()).cast("int")
    labels_df.withColumn("toxic", col("toxic").bitwiseXOR(flip_mask)).write.parquet(
        LABELS.path(data_dir)
    )
    DOCUMENTS.read(spark, medium_dir).drop("lang", "source").write.parquet(
        DOCUMENTS.path(data_dir)
    )
    assert np.allclose(
        collect_sorted_by_id(toxicity_scores(spark, data_dir), "score"),
        collect_sorted_by_id(scores_df, "score"),
    )
