import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)
from tests.support import get_final_plan
from vitalpanel.llm import merge_dropout
from vitalpanel.llm.common import workers
from vitalpanel.llm.defaults import PIECE_MODEL
from vitalpanel.llm.inputs import tokenizer_path
from vitalpanel.llm.queries import sentencepiece_round_trip
from vitalpanel.llm.sentence_pieces import decode_pieces, encode_pieces
from vitalpanel.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    random_texts = [
        rng.choice([" ", "  ", ", ", ""]).join(random_words(rng, 40))
        for _ in range(100)
    ]
    return [
        *random_texts,
        *EDGE_CASE_TEXTS,
        *(" " * n + "a" * n + "-" * n for n in (3, 17, 63, 64, 65, 300)),
    ]


def test_ids_match_sentencepiece_without_dropout(spark, model_file, library, texts):
    texts = [*texts, "Several million\ncharacters. " * 80_000]
    encoded_df = encode_pieces(make_documents(spark, texts), model_file, dropout=0)
    assert collect_sorted_by_id(encoded_df, "piece_ids") == [
        (library.encode(text or ""),) for text in texts
    ]


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_any_segmentation_decodes_to_original_text(
    spark, model_file, library, texts, dropout
):
    texts = [
        *texts,
        "\N{LOWER ONE EIGHTH BLOCK}marks\N{LOWER ONE EIGHTH BLOCK} <s> <0x41>",
    ]
    encoded_df = encode_pieces(make_documents(spark, texts), model_file, dropout).drop(
        "text"
    )
    actual = collect_sorted_by_id(
        decode_pieces(encoded_df, model_file), "text", "piece_ids"
    )
    for text, (decoded, ids) in zip(texts, actual, strict=True):
        assert decoded == library.decode(ids) == (text or "")


def test_ids_are_deterministic_per_seed_and_differ_across_seeds(
    spark, model_file, texts
):
    docs = make_documents(spark, texts[:100])
    baseline, same_seed, other_seed = (
        collect_sorted_by_id(encode_pieces(df, model_file, seed=seed), "piece_ids")
        for df, seed in ((docs, 1), (docs.coalesce(1), 1), (docs, 2))
    )
    assert baseline == same_seed
    assert all(ids != other_ids for ids, other_ids in zip(baseline, other_seed))


def test_token_count_with_dropout_is_close_to_sentencepiece_sampling(
    model_file, library
):
    text = "the international organization announced something interesting " * 2000
    model = merge_dropout.PieceModel(model_file.read_bytes())
    (ids,) = model.encode([text.encode()], np.ones(1, np.uint64), 0.1).to_pylist()
    sampled = library.encode(text, enable_sampling=True, alpha=0.1)
    assert len(ids) == pytest.approx(len(sampled), rel=0.04)


def test_ids_are_independent_of_block_size_and_merge_queue_implementation(
    monkeypatch, model_file, texts
):
    model = merge_dropout.PieceModel(model_file.read_bytes())
    data = [(text or "").encode() for text in texts]
    keys = np.arange(len(texts), dtype=np.uint64)
    vectorized_ids = model.encode(data, keys, 0.3)
    monkeypatch.setattr(merge_dropout, "_RUN_WIDTHS", (1,))
    monkeypatch.setattr(workers, "BLOCK_BYTES", 50)
    assert model.encode(data, keys, 0.3) == vectorized_ids


def test_decodes_invalid_ids_without_error(spark, model_file, library):
    # Synthetic, deliberately corrupted token IDs.
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = list(
        enumerate(
            [None, [], [1, *word_ids, 2], [*word_ids, None, -1, 10**6], [lead_byte_id]]
        )
    )
    decoded_df = decode_pieces(
        create_literal_df(spark, rows, "id int, piece_ids array<int>"), model_file
    )
    assert collect_sorted_by_id(decoded_df, "text") == [
        ("",),
        ("",),
        ("word",),
        ("word" + "�" * 3,),
        ("�",),
    ]


def test_round_trip_is_lossless_without_shuffle(spark, small_dir):
    result = sentencepiece_round_trip(spark, small_dir)
    assert set(collect_sorted_by_id(result, "lossless")) == {(True,)}
    assert "Exchange" not in get_final_plan(result)
