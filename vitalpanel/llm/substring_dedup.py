"""Substring deduplication across documents, using level-wise window doubling.

A 50-word window can only be a duplicate if its sub-windows are. The search therefore starts with
short sub-windows and doubles the length (13, 25, 50) only for those that also occur in another
document. It stops early when no candidates remain.

Not every sub-window needs a lookup. Each full window is represented by its *seed* (its minimizer,
the sub-window with the smallest hash) and by the extensions of that seed. Equal windows have equal
seeds, so no duplicate is missed, and adjacent windows usually share a seed. As a result, the only
level that scans the whole corpus shuffles about one row per twenty words. For exact duplicates of
an earlier document, every span found at that level is removed and the remaining levels are skipped.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from vitalpanel.llm.common.arrays import (
    ODD_MULTIPLIER,
    mix64,
    concat_ranges,
    run_start_mask,
)
from vitalpanel.llm.common.tables import (
    salted_join,
    materialize,
    with_struct_fields,
    join_results,
)
from vitalpanel.llm.common.workers import map_text_batches, iter_row_slices, utf8_text

_WINDOW_KEY = ("hash", "seed")
_WINDOW_SCHEMA = (
    "hash bigint, seed int, doc_id bigint, version int, first int, n_more int"
)
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are delimited by ASCII whitespace. Windows are always compared on the original input, and
    are considered equal if 96 bits of their hashes match. ``levels`` is the number of window
    lengths to check, up to and including ``window``; it affects performance but never the result.

    Returns every input row with the deduplicated ``text``, the original ``n_words``, ``n_removed``,
    and ``removed_spans`` as half-open ``[start, end)`` word offsets. Each word is removed along
    with its trailing whitespace, and null text is returned as an empty string. Rows that share an
    id count as one document, but each is edited based on its own text. Rows with a null id are not
    deduplicated and do not affect other rows.
    """
    lengths = _get_doubling_lengths(window)[-levels:]
    row_key = _row_key_columns()
    keyed_docs = docs.where(col("doc_id").isNotNull()).withColumns(row_key)
    texts = keyed_docs.select(*row_key, utf8_text().alias("text"))
    full_span = array(struct(lit(0).alias("start"), F.length("text").alias("end")))
    spans = _find_repeated_spans(
        texts.withColumn("spans", full_span), lengths[:1], window
    )
    duplicate_keys = _find_exact_duplicate_keys(texts).hint("merge")
    exact_duplicate_spans = spans.join(duplicate_keys, list(row_key), "left_semi")
    spans = materialize(spans.join(duplicate_keys, list(row_key), "left_anti"))
    for level in range(2, len(lengths) + 1):
        if spans.isEmpty():
            break
        candidates = texts.join(spans.hint("merge"), list(row_key))
        if level == 2:
            candidates = materialize(candidates)
            texts = candidates.drop("spans")
        spans = _find_repeated_spans(candidates, lengths[:level], window)
    docs_with_spans = join_results(
        docs,
        spans.union(exact_duplicate_spans),
        row_key,
        lambda result: {"removed_spans": result["spans"]},
    )
    return with_struct_fields(
        docs_with_spans,
        map_text_batches(
            _remove_spans, from_arrow_type(_RESULT_TYPE), col("removed_spans")
        ),
    )


def _row_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def _find_exact_duplicate_keys(texts: DataFrame) -> DataFrame:
    """Return the keys of rows whose full text also occurs under a smaller ``doc_id``."""
    digests = materialize(
        texts.select(*_row_key_columns(), unhex(md5("text")).alias("digest"))
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), count("*").alias("size")
    )
    duplicates = salted_join(
        digests, materialize(digest_stats.where(col("size") > 1)), ["digest"]
    )
    return materialize(
        duplicates.where(col("doc_id") > col("owner")).select(*_row_key_columns())
    )


def _get_doubling_lengths(window: int) -> list[int]:
    """Return lengths from 1 to ``window``, where each length ``n`` is followed by 2n or 2n - 1."""
    return [1] if window == 1 else [*_get_doubling_lengths((window + 1) // 2), window]


def _find_repeated_spans(
    candidates: DataFrame, lengths: Sequence[int], window: int
) -> DataFrame:
    """Return each document's spans of full windows whose current sub-window is in another document.

    The first document to contain a sub-window is needed for comparisons at the next level, so it
    is only filtered out at the final level.
    """
    subwindows = materialize(
        candidates.mapInArrow(
            partial(_parts, lengths=lengths, window=window), _WINDOW_SCHEMA
        )
    )
    subwindow_stats = subwindows.groupBy(*_WINDOW_KEY).agg(
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("latest"),
        count("*").alias("size"),
    )
    repeated = materialize(
        subwindow_stats.where(col("owner") < col("latest")).drop("latest")
    )
    matches = salted_join(subwindows, repeated, _WINDOW_KEY)
    if lengths[-1] == window:
        matches = matches.where(col("doc_id") > col("owner"))
    # Windows that start fewer than `window` words apart overlap, so each bucket forms one span.
    start = F.min("first")
    end = F.max(col("first") + col("n_more")) + window
    spans = matches.groupBy(*_row_key_columns(), floor(col("first") / window)).agg(
        struct(start.alias("start"), end.alias("end")).alias("span")
    )
    sorted_spans = sort_array(collect_list("span"))
    return materialize(
        spans.groupBy(*_row_key_columns()).agg(sorted_spans.alias("spans"))
    )


def _parts(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per sub-window to look up.

    ``first`` is the position of the first full window that the sub-window represents, and
    ``n_more`` is the number of following windows that share it.
    """
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            passages = list(_iter_passages(batch[row_slice], window))
            if not passages:
                continue
            doc_ids, versions, offsets, word_hashes = zip(*passages)
            sizes = np.fromiter(map(len, word_hashes), np.int64)
            n_windows = sizes - window + 1
            starts = concat_ranges(np.cumsum(sizes) - sizes, n_windows)
            subwindow_starts, hashes, seeds = _extend_seeds(
                np.concatenate(word_hashes), starts, lengths, window
            )
            run_starts = np.flatnonzero(run_start_mask(subwindow_starts, seeds))
            positions = concat_ranges(np.array(offsets), n_windows).astype(np.int32)
            yield pa.record_batch(
                {
                    "hash": hashes[run_starts].view(np.int64),
                    "seed": seeds[run_starts].astype(np.int32),
                    "doc_id": np.repeat(doc_ids, n_windows)[run_starts],
                    "version": np.repeat(np.int32(versions), n_windows)[run_starts],
                    "first": positions[run_starts],
                    "n_more": (
                        np.diff(run_starts, append=len(subwindow_starts)) - 1
                    ).astype(np.int32),
                }
            )


def _iter_passages(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield the id, version, start offset and word hashes of each candidate passage."""
    for row in batch.to_pylist():
        words = row["text"].split()
        for start, end in _merge_spans(row["spans"], len(words)):
            if end - start >= window:
                hashes = np.fromiter(
                    map(xxh3_64_intdigest, words[start:end]), np.uint64
                )
                yield row["doc_id"], row["version"], start, hashes


def _extend_seeds(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each full window's seed to ``lengths[-1]`` words.

    Returns the position and hash of each extended sub-window, and the hash of its seed. A
    sub-window is extended to the right if it still fits in the window, and to the left otherwise.
    """
    hashes = _compute_window_hashes(word_hashes, lengths[0])
    positions = _sliding_argmin(hashes, window - lengths[0] + 1)[starts]
    seeds = hashes[positions]
    for shorter, longer in zip(lengths, lengths[1:]):
        hashes = _extend_hashes(hashes, longer - shorter)
        left_positions = np.maximum(starts, positions + shorter - longer)
        positions = np.where(
            positions + longer <= starts + window, positions, left_positions
        )
    return positions, hashes[positions], seeds


def _compute_window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    for step in np.diff(_get_doubling_lengths(length)):
        hashes = _extend_hashes(hashes, step)
    return hashes


def _extend_hashes(hashes: np.ndarray, step: int) -> np.ndarray:
    """Hash windows ``step`` words longer by combining the two shorter windows that cover each."""
    return mix64(hashes[:-step] * ODD_MULTIPLIER + hashes[step:])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of every ``width`` consecutive hashes, leftmost on ties."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in np.diff(_get_doubling_lengths(width)):
        packed = np.minimum(packed[:-step], packed[step:])
    return (packed & 0xFFFFFFFF).view(np.int64)


def _merge_spans(spans: list[dict] | None, n_words: int) -> list[tuple[int, int]]:
    """Clip sorted spans to ``n_words`` and merge those that overlap or are adjacent."""
    merged = []
    for span in spans or ():
        start = span["start"]
        end = min(span["end"], n_words)
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        elif start < end:
            merged.append((start, end))
    return merged


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> pa.StructArray:
    results = []
    for text, text_spans in zip(texts, spans.to_pylist()):
        word_starts = _find_word_starts(text)
        removed = _merge_spans(text_spans, len(word_starts))
        if removed:
            boundaries = [
                0,
                *np.append(word_starts, len(text))[np.ravel(removed)],
                len(text),
            ]
            text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        results.append(
            (
                text,
                len(word_starts),
                sum(end - start for start, end in removed),
                removed,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _find_word_starts(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.flatnonzero(is_space[:-1] > is_space[1:])
