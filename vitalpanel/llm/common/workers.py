"""Helpers for running NumPy code on text batches in Spark's Python workers."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType

from vitalpanel.llm.common.expressions import text_or_empty

# Bounds worker memory: intermediate arrays use tens of bytes per byte of text.
BLOCK_BYTES = 1 << 18

_WORD_END = re.compile(r"(?<=\S)[ \n]")

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules["vitalpanel.llm"])


class WorkerSingleton:
    """An object built lazily from broadcast inputs once per Python worker and reused by its tasks."""

    def __init__(self, spark: SparkSession, build: Callable, *inputs: object):
        self._box = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((build, inputs))}
        )

    def get(self):
        cache = self._box.value
        if "built" not in cache:
            build, inputs = cloudpickle.loads(cache["recipe"])
            cache["built"] = build(*inputs)
        return cache["built"]


def utf8_text() -> Column:
    """Return the text as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def map_text_batches(
    func: Callable[..., pa.Array], return_type: DataType | str, *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to a list of UTF-8 texts and one array per extra column.

    Each call receives about ``BLOCK_BYTES`` of text, or a single longer text.
    """

    def run(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        return pa.concat_arrays(
            [
                func(
                    texts[row_slice].to_pylist(),
                    *(array[row_slice] for array in extra_arrays)
                )
                for row_slice in iter_row_slices(texts)
            ]
        )

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()(utf8_text(), *extra_columns)


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``BLOCK_BYTES``, or of a single longer text."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right"))
            - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


class TextBlock:
    """Concatenated text segments, each followed by a NUL separator.

    ``data`` holds the UTF-8 bytes and ``codes`` the code points. For each segment, ``rows`` is the
    index of its source text, ``offsets`` its code point offset in that text, and ``starts`` and
    ``ends`` the positions of the segment and its separator in ``codes``.
    """

    def __init__(self, segments: list[tuple[int, int, str]]):
        rows, offsets, texts = zip(*segments)
        joined = "\0".join(texts) + "\0"
        lengths = np.fromiter(map(len, texts), np.int64)
        self.rows = np.array(rows)
        self.offsets = np.array(offsets)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.data = np.frombuffer(joined.encode(), np.uint8)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    def first_bytes(self) -> np.ndarray:
        """Return the byte offset of each code point in ``data``."""
        return np.flatnonzero(self.data & 0xC0 != 0x80)


def iter_text_blocks(texts: Iterable[bytes]) -> Iterator[TextBlock]:
    """Yield all texts in blocks of bounded size, splitting long texts at word boundaries."""
    segments, size = [], 0
    for row, text in enumerate(map(bytes.decode, texts)):
        start = 0
        while start < len(text):
            boundary = _WORD_END.search(text, start + BLOCK_BYTES)
            stop = boundary.start() if boundary else len(text)
            segments.append((row, start, text[start:stop]))
            size += stop - start
            start = stop
            if size >= BLOCK_BYTES:
                yield TextBlock(segments)
                segments, size = [], 0
    if segments:
        yield TextBlock(segments)
