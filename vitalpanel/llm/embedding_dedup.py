"""Near-duplicate detection for embeddings by cosine similarity, using sorted random projections.

Each pass sorts all vectors by the sign bits of 64 random projections, which places similar vectors
close together, and compares each vector with a fixed window of successors. Verified pairs from all
passes are merged into connected components. In dense regions, a *run* of vectors with the same
sign prefix can exceed the window, and is then compared exhaustively across components. Recall for
a pair therefore depends on its angle, not on the local density. A window covers only part of a
large cluster, so the edges in each component are then counted exactly, without materializing them.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    hypot,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from vitalpanel.functions.columns import let
from vitalpanel.llm.common.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
)
from vitalpanel.llm.common.tables import (
    replicate_into_tiles,
    salted_join,
    materialize,
    join_results,
)
from vitalpanel.operators.ranking import with_global_row_number

_PASSES_PER_SORT = 12
_WINDOWS_PER_CHUNK = 8
_RUN_KEY = ("pass", "n_values", "prefix")
# Well above the floating-point error of a cosine, so the triangle inequality is safe to apply.
_MARGIN = 1e-9


def group_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    passes: int | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, in doubles, is at least ``threshold``.

    Returns every input row with ``n_links`` (the number of other ids directly linked to it),
    ``component_id`` (the minimum reachable ``vec_id``) and ``kept`` (true for that minimum id).
    Pairs below the threshold are never linked. A pair above it is missed only if no pass connects
    it, directly or transitively. By default, ``required_num_passes`` chooses the number of passes
    so that a pair at the threshold is missed with probability at most 0.001.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor
    are vectors of different dimensions. Rows with the same id count as one, using the vector that
    sorts first. Rows with a null id are kept, with no links and a null component.
    """
    valid = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).filter(col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding")))
    deduped = materialize(
        valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    nodes = materialize(
        deduped.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("size")
        )
    )
    n_vectors = nodes.count()
    passes = passes or required_num_passes(n_vectors, threshold, window)
    key_dfs = [
        _build_ranked_keys(nodes, pass_ids)
        for pass_ids in batched(range(passes), _PASSES_PER_SORT)
    ]
    edge_dfs = [
        materialize(_find_window_edges(nodes, keys, threshold, window))
        for keys in key_dfs
    ]
    components = connected_components(reduce(DataFrame.union, edge_dfs))
    for keys in key_dfs:
        oversized = _find_oversized_runs(
            keys, _prefix_length(n_vectors, window), window
        )
        if not oversized.isEmpty():
            components = _merge_components_within_runs(
                nodes, oversized, components, threshold, block_rows
            )
    neighbour_counts = _count_neighbours(nodes, components, threshold, block_rows)
    node_results = nodes.join(neighbour_counts.hint("merge"), "node", "left").select(
        "embedding",
        "size",
        (coalesce("n_near", "size") - 1).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    linked = salted_join(
        deduped, materialize(node_results.filter(col("n_links") > 0)), ["embedding"]
    )
    results = linked.select("vec_id", "n_links", "component_id")
    return join_results(vectors, results, {"vec_id": col("vec_id")}, _result_columns)


def required_num_passes(
    n_vectors: int, threshold: float, window: int, miss_rate: float = 1e-3
) -> int:
    """Return the pass count that misses an isolated pair at the threshold at most at ``miss_rate``.

    A pass connects every similar pair in the same run, regardless of run length. The collision
    probability of each sign bit depends only on the pair's angle, so the bound holds for any
    distribution of vectors.
    """
    if n_vectors <= window + 1 or threshold >= 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_length(
        n_vectors, window
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _prefix_length(n_vectors: int, window: int) -> int:
    """Return how many sign bits split uniform vectors into runs of at most half a window."""
    return math.ceil(math.log2(2 * max(n_vectors, window) / window))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _result_columns(found: Column) -> dict[str, Column]:
    component_id = coalesce(found["component_id"], col("vec_id"))
    return {
        "n_links": coalesce(found["n_links"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("vec_id")),
    }


def _build_ranked_keys(nodes: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Materialize each node's ``signs`` and ``rank`` for the given pass numbers."""
    keys = nodes.select("node", "embedding").mapInArrow(
        partial(_compute_sort_keys, numbers=numbers),
        "pass int, n_values int, signs bigint, node bigint",
    )
    order_by = ["pass", "n_values", "signs", xxhash64("pass", "node"), "node"]
    return with_global_row_number(keys, order_by, "rank")


def _find_window_edges(
    nodes: DataFrame, keys: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return a spanning forest of the similar pairs in a sliding window over the ranked keys.

    Only the keys are sorted. The ranking is then split into equal chunks that overlap the next by
    one window, so tasks are balanced and no pair is lost at a chunk boundary.
    """
    vectors = nodes.select("node", "embedding")
    ranked = keys.select("node", "rank")
    chunk_ids = [
        floor((col("rank") - n) / (window * _WINDOWS_PER_CHUNK)) for n in (0, window)
    ]
    chunks = ranked.join(vectors.hint("merge"), "node").withColumn(
        "chunk", explode(array_distinct(array(*chunk_ids)))
    )

    def find_chunk_edges(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("rank")
        union_find = UnionFind(chunk["node"].to_numpy())
        for rows, matrix in _iter_scaled_matrices(chunk["embedding"]):
            for start in range(0, len(rows), window):
                candidates = matrix[start : start + 2 * window]
                is_similar = (
                    _cosine_similarities(candidates[:window], candidates) >= threshold
                )
                left, right = np.nonzero(np.tril(np.triu(is_similar, 1), window))
                union_find.link(rows[start + left], rows[start + right])
        return pa.Table.from_batches([union_find.links()])

    return chunks.groupBy("chunk").applyInArrow(find_chunk_edges, EDGE_SCHEMA)


def _find_oversized_runs(keys: DataFrame, prefix_length: int, window: int) -> DataFrame:
    """Materialize the nodes of every run that spans more than one window."""
    prefix = shiftright("signs", 64 - prefix_length)
    members = keys.withColumn("prefix", prefix).select(*_RUN_KEY, "node")
    run_sizes = members.groupBy(*_RUN_KEY).agg(count("*").alias("size"))
    oversized = materialize(run_sizes.filter(col("size") > window + 1))
    return materialize(salted_join(members, oversized, _RUN_KEY).drop("size"))


def _merge_components_within_runs(
    nodes: DataFrame,
    runs: DataFrame,
    components: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Merge the components that are connected by a similar pair within any of the runs.

    A run's *core* is the component with the most nodes in that run. Those are already connected, so
    a large cluster of near-duplicates is compared with the rest of its run but not with itself.
    """
    labelled = runs.join(components.hint("merge"), "node", "left")
    members = materialize(
        labelled.withColumn("component_id", coalesce("component_id", "node"))
    )
    component_sizes = members.groupBy(*_RUN_KEY, "component_id").count()
    run_stats = component_sizes.groupBy(*_RUN_KEY).agg(
        F.sum("count").alias("size"),
        F.max("count").alias("core_size"),
        F.max(struct("count", "component_id"))["component_id"].alias("core_id"),
    )
    vectors = nodes.select("node", "embedding")
    with_stats = salted_join(members, materialize(run_stats), _RUN_KEY).join(
        vectors.hint("merge"), "node"
    )
    in_core = col("component_id") == col("core_id")
    tiles = replicate_into_tiles(with_stats, in_core, xxhash64("node"), block_rows)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ((_, matrix),) = _iter_scaled_matrices(tile["embedding"])
        block = tile["block"].to_numpy()
        low, high = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        left, right = np.nonzero(
            _cosine_similarities(matrix[low], matrix[high]) >= threshold
        )
        union_find = UnionFind(tile["component_id"].to_numpy())
        union_find.link(low[left], high[right])
        return pa.Table.from_batches([union_find.links()])

    new_edges = materialize(
        tiles.groupBy(*_RUN_KEY, "low", "high").applyInArrow(
            find_tile_edges, EDGE_SCHEMA
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _count_neighbours(
    nodes: DataFrame, components: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked node's ``component_id`` and ``n_near`` (similar ids, including its own).

    A component's *core* is the vectors within half the threshold angle of its centroid, which are
    all similar to each other. Only pairs with a non-core vector are compared, in bounded tiles.
    """
    roots = components.select(
        col("component_id").alias("node"), "component_id"
    ).distinct()
    linked = materialize(nodes.join(components.union(roots).hint("merge"), "node"))
    members = materialize(
        _with_core_flag(linked.withColumnRenamed("size", "copies"), threshold)
    )
    in_core = col("in_core")
    component_stats = members.groupBy("component_id").agg(
        count("*").alias("size"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        count_if(in_core).alias("core_size"),
    )
    with_stats = salted_join(members, materialize(component_stats), ["component_id"])
    tiles = replicate_into_tiles(with_stats, in_core, xxhash64("node"), block_rows)

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        ((_, matrix),) = _iter_scaled_matrices(tile["embedding"])
        copies = tile["copies"].to_numpy()
        block = tile["block"].to_numpy()
        low = block == tile["low"][0].as_py()
        high = block == tile["high"][0].as_py()
        is_similar = _cosine_similarities(matrix[low], matrix[high]) >= threshold
        n_near = np.zeros(len(tile), np.int64)
        n_near[high] = copies[low] @ is_similar
        n_near[low] = is_similar @ copies[high]
        return tile.select(["node", "component_id"]).append_column(
            "n_near", pa.array(n_near)
        )

    tile_counts = tiles.groupBy("component_id", "low", "high").applyInArrow(
        count_tile_neighbours, "node bigint, component_id bigint, n_near bigint"
    )
    core_counts = with_stats.filter(in_core).select(
        "node", "component_id", "core_copies"
    )
    counts = tile_counts.union(core_counts).groupBy("node", "component_id")
    return counts.agg(F.sum("n_near").alias("n_near"))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    unit_vector = _l2_normalize(col("embedding"))
    axis_sums = (
        members.select("component_id", posexplode(unit_vector).alias("axis", "value"))
        .groupBy("component_id", "axis")
        .agg(F.sum("value").alias("total"), count("*").alias("size"))
    )
    centroids = axis_sums.groupBy("component_id").agg(
        _l2_normalize(sort_array(collect_list(struct("axis", "total")))["total"]).alias(
            "mean"
        ),
        F.max("size").alias("size"),
    )
    in_core = (
        _dot(unit_vector, col("mean")) >= math.cos(math.acos(threshold) / 2) + _MARGIN
    )
    with_centroid = salted_join(members, materialize(centroids), ["component_id"])
    return with_centroid.select(
        *members.columns, coalesce(in_core, lit(False)).alias("in_core")
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    l2_norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return let(
        l2_norm, lambda norm: transform(vector, lambda value: try_divide(value, norm))
    )


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], numbers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in _iter_scaled_matrices(batch["embedding"]):
            n_dims = matrix.shape[1]
            for pass_id in numbers:
                hyperplanes = np.random.default_rng(pass_id).standard_normal(
                    (n_dims, 64)
                )
                signs = (
                    np.packbits(matrix @ hyperplanes > 0).view(">i8").astype(np.int64)
                )
                yield pa.record_batch(
                    {
                        "pass": np.full(len(rows), pass_id, np.int32),
                        "n_values": np.full(len(rows), n_dims, np.int32),
                        "signs": signs,
                        "node": batch["node"].take(rows),
                    }
                )


def _iter_scaled_matrices(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow in squares.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = pc.list_flatten(vectors.take(rows)).to_numpy().reshape(-1, length)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
