import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    make_documents_with_ids,
    words_of,
)
from vitalpanel.llm.substring_dedup import drop_repeated_passages


def brute_force_dedup(texts, window):
    seen_ngrams, results = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for k in range(window)
        }
        seen_ngrams.update(ngrams)
        results.append(
            (
                [w for n, w in enumerate(words) if n not in removed_indices],
                len(words),
                len(removed_indices),
            )
        )
    return results


def generate_overlapping_texts(window):
    """Generate texts with shared passages near the window length, near-duplicates and repeating patterns."""
    rng = random.Random(window)
    source_words = random_words(rng, 12 * window)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ha ho " * n for n in range(window // 2 - 1, window)),
    ]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(source_words))
            words += source_words[start : start + rng.randint(window - 2, window + 9)]
            words += random_words(rng, rng.choice([0, 1, window]))
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    texts += [
        " ".join(rng.choices(["a", "b"], [window, 1], k=3 * window)) for _ in range(20)
    ]
    texts += rng.choices(texts, k=25)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("window", "levels"), [(50, 3), (7, 9), (2, 1)])
def test_matches_brute_force_dedup(spark, window, levels):
    texts = generate_overlapping_texts(window)
    result_df = drop_repeated_passages(make_documents(spark, texts), window, levels)
    rows = collect_sorted_by_id(result_df, "text", "n_words", "n_removed")
    actual = [(words_of(text), *counts) for text, *counts in rows]
    assert actual == brute_force_dedup(texts, window)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed in actual) > 10


def test_preserves_whitespace_around_removed_passages(spark):
    rows = [
        (5, "x\n\na b\tc d\ny  z a b c"),
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "y z a"),
    ]
    result_df = drop_repeated_passages(make_documents_with_ids(spark, rows), window=3)
    assert collect_sorted_by_id(result_df, "text", "removed_spans") == [
        ("a b c d", []),
        ("a b c d", []),
        ("x\n\ny  z ", [{"start": 1, "end": 5}, {"start": 7, "end": 10}]),
        ("y z a", []),
    ]


def test_removes_spans_per_text_when_doc_ids_collide(spark):
    rows = [(1, "a b c"), (2, "a b c x"), (2, "p q r x"), (2, "p q r a b c")]
    result_df = drop_repeated_passages(make_documents_with_ids(spark, rows), window=3)
    assert collect_sorted_by_id(result_df, "text") == [
        ("a b c",),
        ("p q r ",),
        ("p q r x",),
        ("x",),
    ]


def test_long_near_duplicate_keeps_only_changed_word(spark):
    words = [f"w{n}" for n in range(200_000)]
    texts = [" ".join(words), " ".join([*words[:150_000], "changed", *words[150_001:]])]
    result_df = drop_repeated_passages(make_documents(spark, texts))
    assert collect_sorted_by_id(result_df, "text", "n_removed") == [
        (texts[0], 0),
        ("changed ", 199_999),
    ]
