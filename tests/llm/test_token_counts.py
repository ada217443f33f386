import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents
from tests.support import get_final_plan
from vitalpanel.llm.defaults import COUNTING_TOKENIZER, PACKING_TOKENIZER
from vitalpanel.llm.inputs import DOCUMENTS, tokenizer_path
from vitalpanel.llm.queries import token_counts
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.llm.transducers import WordTokenCounter


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(COUNTING_TOKENIZER)))
    non_null_texts = [text or "" for text in texts]
    return [
        (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False)))
        for t in non_null_texts
    ]


def test_counts_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"  ''\n\tsdtm.1é\xa0\0",
        "re",
        "ll",
        "ve",
        "the",
        "ing",
        "00",
        "--",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts += ["a".join(map(chr, rng.choices(code_points, k=40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "b" + "a" * 500_001, "=" * 999, " " * 777]
    texts += [
        "It's  long.\n" * 200_000,
        "".join(rng.choices("abcdeinorst日本", k=20_000)),
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted_by_id(
        counts_df, "n_bytes", "n_tokens"
    ) == reference_token_counts(texts)


def test_counts_corpus_tokens_without_shuffle(spark, small_dir):
    texts = [
        text
        for (text,) in collect_sorted_by_id(DOCUMENTS.read(spark, small_dir), "text")
    ]
    counts_df = token_counts(spark, small_dir)
    expected = [
        (n_bytes, n_tokens, n_tokens > 512)
        for n_bytes, n_tokens in reference_token_counts(texts)
    ]
    assert (
        collect_sorted_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
    )
    assert "Exchange" not in get_final_plan(counts_df)


@pytest.mark.parametrize(
    ("chunk_bytes", "table_size"),
    [(1, 10**5), (5, 10**5), (17, 10**5), (99, 400), (100, 400)],
)
def test_random_merges_match_reference_with_small_chunks_or_table(
    chunk_bytes, table_size
):
    rng = random.Random(chunk_bytes)
    tokens, merges = list("abc"), []
    while len(merges) < 40:
        if "".join(pair := tuple(rng.choices(tokens[:20], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = ["".join(rng.choices(tokens, k=rng.randint(1, 14))) for _ in range(300)]
    byte_merges = [(left.encode(), right.encode()) for left, right in merges]
    counter = WordTokenCounter(byte_merges, table_size, chunk_bytes)
    offsets = np.cumsum([0, *map(len, words)])
    counts = counter.count(offsets, np.frombuffer("".join(words).encode(), np.uint8))
    reference_bpe = models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    assert counts.tolist() == [len(reference_bpe.tokenize(word)) for word in words]


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(make_documents(spark, []), tokenizer_path(PACKING_TOKENIZER))
