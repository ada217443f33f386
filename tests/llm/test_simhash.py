import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    make_documents_with_ids,
    reference_connected_components,
    words_of,
)
from vitalpanel.llm.golay import fuzzy_keys
from vitalpanel.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from vitalpanel.sources.literals import create_literal_df


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if (a ^ b).bit_count() <= max_distance]
    components = reference_connected_components(range(len(fingerprints)), edges)
    return [components[n] for n in range(len(fingerprints))]


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    centre = random.Random(seed).getrandbits(64) if seed else 0
    flip_masks = [
        sum(1 << n for n in bits)
        for k in range(4)
        for bits in combinations(range(64), k)
    ]
    row_indices, keys = fuzzy_keys(
        to_signed_int64([centre ^ mask for mask in flip_masks])
    )
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


def test_random_fingerprints_have_few_key_collisions():
    _, keys = fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 10_000))
    assert len(keys) < 60 * 10_000
    assert len(keys) - len(set(keys.tolist())) < 50


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "two words", "a b c " * 30]
    for words in (random_words(rng, 300) for _ in range(8)):
        for _ in range(8):
            words[rng.randrange(300)] = "EDIT"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    actual = collect_sorted_by_id(
        group_near_duplicates(make_documents(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert actual == list(
        zip(to_signed_int64(fingerprints).tolist(), reference_components(fingerprints))
    )
    assert len({component for _, component in actual}) < len(set(fingerprints)) - 10


@pytest.mark.parametrize("max_distance", [3, 1])
def test_tiled_comparison_of_dense_clusters_matches_brute_force(spark, max_distance):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        rng.choice(centres)
        ^ sum(1 << n for n in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(900)
    ]
    rows = list(enumerate(to_signed_int64(fingerprints).tolist()))
    fingerprints_df = create_literal_df(
        spark, rows, "doc_id bigint, fingerprint bigint"
    )
    actual = collect_sorted_by_id(
        group_fingerprints(fingerprints_df, max_distance, block_rows=8), "component_id"
    )
    assert [component for (component,) in actual] == reference_components(
        fingerprints, max_distance
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [*[(3, "The same text")] * 2, (9, "the same\ntext"), (None, "the same text")]
    assert collect_sorted_by_id(
        drop_near_duplicates(make_documents_with_ids(spark, rows)), "doc_id"
    ) == [(3,), (None,)]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances from 0 to 3"):
        group_fingerprints(spark.range(0), max_distance=4)
