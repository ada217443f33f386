import math
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    make_documents_with_ids,
)
from tests.support import get_final_plan, collect_tuples
from vitalpanel.llm import word_encoder
from vitalpanel.llm.defaults import COUNTING_TOKENIZER, PACKING_TOKENIZER
from vitalpanel.llm.inputs import tokenizer_path
from vitalpanel.llm.packing import OpenBins, assemble_sequences, pack_documents
from vitalpanel.llm.queries import best_fit_packing


def unpack_token_ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_places_piece_in_best_fit_bin():
    bins = OpenBins(capacity=10, limit=3)
    placements = [bins.place(length) for length in (5, 7, 6, 3, 4, 10, 1)]
    assert placements == [(0, 0), (1, 0), (2, 0), (1, 7), (2, 6), (3, 0), (0, 5)]


def test_closes_fullest_bin_when_open_bin_limit_is_exceeded():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 9, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_documents_can_be_reconstructed_from_sequences(spark, name):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 62,
        "a " * 63,
        "a " * 64,
        "long " * 3000,
        "z" * 500,
    ]
    pieces_df = pack_documents(
        make_documents(spark, texts), tokenizer_path(name), capacity=64
    )
    sequences = {
        n: unpack_token_ids(ids)
        for n, ids, _, _ in collect_tuples(assemble_sequences(pieces_df))
    }
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for doc_id, piece, start, length, _, sequence_id, offset in sorted(
        collect_tuples(pieces_df)
    ):
        assert start == piece * 64 == len(tokens_by_doc[doc_id]) and length > 0
        tokens_by_doc[doc_id] += sequences[sequence_id][offset : offset + length]
        sequence_lengths[sequence_id] += length
    assert all(len(ids) == sequence_lengths[n] <= 64 for n, ids in sequences.items())
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_word_encoder_matches_tokenizer_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(word_encoder, "_MAX_WORDS", 100)
    rng = random.Random(2)
    path = tokenizer_path(PACKING_TOKENIZER)
    text = "".join(rng.choices([*map(chr, range(0x180)), *"aest.,!' " * 40], k=200_000))
    encoder = word_encoder.WordEncoder(path.read_bytes())
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(encoder.encode(text.encode())) == expected
    assert len(encoder) <= 100


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = make_documents_with_ids(spark, [(1, "one"), (1, "one"), (None, None)])
    pieces_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    assert sorted(collect_tuples(pieces_df, "length", "doc_id")) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]


def test_sequence_ids_do_not_collide_across_coalesced_partitions(spark):
    pieces_df = pack_documents(
        make_documents(spark, ["word"] * 30), tokenizer_path(PACKING_TOKENIZER)
    )
    assert (
        len(set(collect_tuples(pieces_df.coalesce(1), "sequence_id", "offset"))) == 30
    )


def test_packing_is_near_optimal_without_shuffle(spark, medium_dir):
    pieces_df = best_fit_packing(spark, medium_dir)
    lengths, sequence_ids = zip(*collect_tuples(pieces_df, "length", "sequence_id"))
    assert len(set(sequence_ids)) <= 1.01 * math.ceil(sum(lengths) / 2048)
    assert "Exchange" not in get_final_plan(pieces_df)
