import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    words_of,
)
from vitalpanel.llm.exact_dedup import drop_equal_texts, group_exact_duplicates

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def brute_force_dedup(texts):
    dedup_keys = ["".join(words_of(text)) for text in texts]
    groups = [
        [doc_id for doc_id, other_key in enumerate(dedup_keys) if other_key == key]
        for key in dedup_keys
    ]
    keep_ids = [min(group, key=lambda n: (-len(texts[n] or ""), n)) for group in groups]
    return [
        (keep_id, len(group), keep_id == n)
        for n, (keep_id, group) in enumerate(zip(keep_ids, groups))
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab c", "a\tb\nc", "a b c", "ABC", None, " ", "abc\N{NO-BREAK SPACE}"]
    assert collect_sorted_by_id(
        group_exact_duplicates(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        (1, 3, False),
        (1, 3, True),
        (1, 3, False),
        (3, 1, True),
        (5, 2, False),
        (5, 2, True),
        (6, 1, True),
    ]


def test_handles_texts_that_end_or_differ_at_radix_digit_boundary(spark):
    rng = random.Random(1)
    lengths = [1, 2, 3, 33, 34, 35, 545, 546, 547, 20_000]
    texts = [
        rng.choice("xy")
        + "é" * (length // 2 - 1)
        + rng.choice(["", " ", "a", "b", "aa", "\0"])
        for length in lengths * 20
    ]
    result = group_exact_duplicates(
        make_documents(spark, texts + EDGE_CASE_TEXTS), first_digit_bytes=2
    )
    assert collect_sorted_by_id(result, *RESULT_COLUMNS) == brute_force_dedup(
        texts + EDGE_CASE_TEXTS
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_with_ids(
        spark, [(1, "same"), (1, "same"), (2, "same"), (None, "s a m e")]
    )
    assert collect_sorted_by_id(group_exact_duplicates(docs), *RESULT_COLUMNS) == [
        (1, 3, True),
        (1, 3, True),
        (1, 3, False),
        (None, 1, True),
    ]
    assert collect_sorted_by_id(drop_equal_texts(docs), "doc_id") == [(1,), (None,)]
