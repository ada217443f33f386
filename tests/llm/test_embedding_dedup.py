import math

import numpy as np

from tests.llm.support import collect_sorted_by_id, reference_connected_components
from vitalpanel.llm.embedding_dedup import group_near_vectors, required_num_passes
from vitalpanel.sources.literals import create_literal_df

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def table(spark, rows):
    return create_literal_df(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (int(row.sum()) - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_link_counts_are_exact_for_groups_much_larger_than_window(spark):
    rng = np.random.default_rng(1)
    background = rng.standard_normal((300, 32))
    tight_cluster = background[0] + 0.05 * rng.standard_normal((300, 32))
    loose_cluster = background[1] + rng.uniform(
        0.05, 0.45, (200, 1)
    ) * rng.standard_normal((200, 32))
    arc = [
        math.cos(n / 4) * background[2] + math.sin(n / 4) * background[3]
        for n in range(12)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                background,
                tight_cluster,
                loose_cluster,
                arc,
                loose_cluster[:40],
                3 * loose_cluster[:9],
            ]
        )
    )
    result = group_near_vectors(
        table(spark, enumerate(vectors.tolist())), window=32, block_rows=40
    )
    assert collect_sorted_by_id(result, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_matches_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(2)
    anchors = rng.standard_normal((2000, 64))
    neighbours = [
        make_vectors_at_cosine(rng, anchors[:1000], 0.9001),
        make_vectors_at_cosine(rng, anchors[1000:], 0.8999),
    ]
    vectors_df = table(spark, enumerate(np.vstack([anchors, *neighbours]).tolist()))
    link_counts = np.array(
        collect_sorted_by_id(group_near_vectors(vectors_df), "n_links")
    )
    assert link_counts[:1000].mean() > 0.99
    assert not link_counts[1000:2000].any()


def test_finds_pairs_in_cluster_containing_one_third_of_rows(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((1, 64))
    cluster = make_vectors_at_cosine(rng, centre.repeat(700, axis=0), math.sqrt(0.8))
    neighbours = make_vectors_at_cosine(rng, cluster[:250], 0.905)
    near_duplicates = make_vectors_at_cosine(rng, cluster[:1].repeat(50, axis=0), 0.999)
    background = rng.standard_normal((2000, 64))
    vectors = rng.permutation(
        np.vstack([cluster, neighbours, near_duplicates, background])
    )
    result = group_near_vectors(
        table(spark, enumerate(vectors.tolist())), window=4, block_rows=100
    )
    assert collect_sorted_by_id(result, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    assert collect_sorted_by_id(
        group_near_vectors(table(spark, rows)), *RESULT_COLUMNS
    ) == [
        *((0, n, True) for n in range(12)),
        *[(2, 12, True)] * 2,
        *[(2, 12, False)] * 2,
        (0, 15, True),
        (0, 16, True),
        (0, None, True),
    ]


def test_required_num_passes_grows_with_vector_count():
    passes = [
        required_num_passes(n, threshold=0.9, window=256)
        for n in (0, 257, 10**4, 10**9)
    ]
    assert passes[0] == passes[1] == 1 < passes[2] < passes[3] < 300
