"""SimHash near-duplicate detection, with Golay-code bucketing and exact Hamming distance checks."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from vitalpanel.llm.common.arrays import run_start_mask
from vitalpanel.llm.common.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
)
from vitalpanel.llm.common.tables import (
    replicate_into_tiles,
    salted_join,
    select_documents_by_id,
    materialize,
)
from vitalpanel.llm.common.workers import map_text_batches
from vitalpanel.llm.golay import MAX_DISTANCE, fuzzy_keys
from vitalpanel.operators.skew import get_shuffle_partitions

_SEED = 42
_TILE_KEY = ("key", "low", "high")


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column as a signed integer.

    Text is split into words on ASCII whitespace, and ASCII letters are lowercased. A bit is set if
    it is set in more than half of the shingles' XXH64 hashes. A text with too few words forms a
    single shingle, and a null or blank text has fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts are
    linked like any others. Rows with duplicate ids are each grouped by their own text. Rows with a
    null id get a fingerprint and a null component.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long"),
        simhash_fingerprint(shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one full row for the lowest id in each group, plus all rows with a null id."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return select_documents_by_id(
        docs, groups.filter(col("doc_id") == col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = 512
) -> DataFrame:
    """Add ``component_id`` to a table of ``doc_id`` and ``fingerprint``, with no false negatives.

    Fingerprints are deduplicated before the search. Those that share a bucket key are compared in
    blocks of about ``block_rows``, and each block emits a spanning forest instead of all matching
    pairs. This first pass connects most of a large cluster. Only fingerprints left outside a
    bucket's largest component are then compared with the bucket's other blocks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    by_fingerprint = rows_with_id.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    components = _find_components(
        _generate_candidates(distinct), max_distance, block_rows
    )
    grouped = salted_join(
        rows_with_id, _with_component_ids(distinct, components), ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id").unionByName(
        fingerprints.filter(col("doc_id").isNull()), allowMissingColumns=True
    )


def _generate_candidates(distinct: DataFrame) -> DataFrame:
    """Return ``key``, ``fingerprint`` and bucket ``size`` for buckets with multiple members."""
    # The input has few files and is about to grow about 50x, so repartition across all tasks first.
    repartitioned = distinct.select("fingerprint").repartition(
        get_shuffle_partitions(distinct), "fingerprint"
    )
    keyed = repartitioned.mapInArrow(
        _explode_fuzzy_keys, "key bigint, fingerprint bigint"
    )
    buckets = keyed.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    return materialize(salted_join(keyed, materialize(buckets), ["key"]))


def _find_components(
    candidates: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    row_hash = xxhash64("key", "fingerprint")
    size = col("size")
    block_id = pmod(row_hash, ceil(size / block_rows))
    blocks = candidates.withColumns({"low": block_id, "high": block_id})
    components = connected_components(_find_edges(blocks, max_distance))
    oversized = candidates.filter(size > block_rows).drop("size")
    if oversized.isEmpty():
        return components
    with_roots = _with_roots(oversized, components)
    largest = F.max(struct("count", "root"))
    component_sizes = with_roots.groupBy("key", "root").count().groupBy("key")
    bucket_stats = component_sizes.agg(
        largest["root"].alias("core_root"),
        largest["count"].alias("core_size"),
        F.sum("count").alias("size"),
    )
    with_stats = salted_join(with_roots, materialize(bucket_stats), ["key"])
    tiles = replicate_into_tiles(
        with_stats, col("root") == col("core_root"), row_hash, block_rows
    )
    return connected_components(_find_edges(tiles, max_distance).union(components))


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    return (
        tiles.select(*_TILE_KEY, "fingerprint")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(
            partial(_compare_within_tiles, max_distance=max_distance), EDGE_SCHEMA
        )
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component."""
    roots = components.toDF("fingerprint", "root").hint("merge")
    joined = df.join(roots, "fingerprint", "left")
    return materialize(joined.withColumn("root", coalesce("root", "fingerprint")))


def _with_component_ids(distinct: DataFrame, components: DataFrame) -> DataFrame:
    """Return each fingerprint with its component's smallest id and its row count as ``size``."""
    with_roots = _with_roots(distinct, components)
    min_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    labeled = salted_join(
        with_roots, materialize(min_ids.filter(col("size") > 1)), ["root"], "left"
    )
    component_id = coalesce("component_id", "first_id").alias("component_id")
    return materialize(
        labeled.select("fingerprint", col("copies").alias("size"), component_id)
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = (
            islice(words, n, None) for n in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, keys = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield batch.take(row_indices).add_column(0, "key", pa.array(keys))


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile, using one vectorized pass per row offset."""
    for batch in _rebatch_by_tile(batches):
        tile_ids = np.append(np.cumsum(_tile_start_mask(batch)), -1)
        bits = batch["fingerprint"].to_numpy().view(np.uint64)
        union_find = UnionFind(bits.view(np.int64))
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[tile_ids[rows] == tile_ids[rows + offset]]):
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            union_find.link(matches, matches + offset)
            offset += 1
        yield union_find.links()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        last_tile_start = np.flatnonzero(_tile_start_mask(rows))[-1]
        yield rows[:last_tile_start]
        carryover = [rows[last_tile_start:]]
    yield from carryover


def _tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(*(batch[name].to_numpy() for name in _TILE_KEY))
