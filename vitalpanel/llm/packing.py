"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each partition is tokenized and packed as it is read, so tokens are never shuffled. Sequences never
span partitions, so a retried task replaces all of its own sequences without affecting any others.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vitalpanel.llm.common.workers import WorkerSingleton, utf8_text
from vitalpanel.llm.word_encoder import WordEncoder

_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 1 << 33
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 1024,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than a sequence
    are split, into full-length pieces and a remainder. Returns one row per piece with ``doc_id``,
    the zero-based ``piece`` index, its ``start`` in the document, ``length``, ``token_ids`` as
    little-endian unsigned 32-bit integers, ``sequence_id`` and its ``offset`` in that sequence.

    A null or empty text yields only the end token. Each row is packed as a separate document, even
    if its id is null or duplicated.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, WordEncoder, Path(tokenizer_file).read_bytes()
    )
    pack = partial(
        _pack_partition,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        open_bins=open_bins,
    )
    first_id = spark_partition_id().cast("long") * _SEQUENCES_PER_PARTITION
    texts = docs.select(
        col("doc_id").cast("long"),
        utf8_text().alias("text"),
        first_id.alias("first_id"),
    )
    return texts.mapInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class OpenBins:
    """Best-fit allocator that keeps at most ``limit`` sequences open.

    A bitset indexes free space: bit *n* is set if an open sequence has exactly *n* free tokens.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._rooms = 0
        self._n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or a new one, and return its id and offset."""
        if self._rooms >> length:
            sequence_id, free_space = self._take_tightest(length)
        else:
            sequence_id = self._next_id
            free_space = self._capacity
            self._next_id += 1
        if free_space > length:
            if self._n_open == self._limit:
                self._close_fullest()
            self._with_room[free_space - length].append(sequence_id)
            self._rooms |= 1 << free_space - length
            self._n_open += 1
        return sequence_id, self._capacity - free_space

    def _close_fullest(self) -> None:
        self._take_tightest(0)

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._rooms >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        sequence_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._rooms ^= 1 << free_space
        self._n_open -= 1
        return sequence_id, free_space


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerSingleton,
    capacity: int,
    end_id: int,
    open_bins: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(filter(len, batches), None)) is None:
        return
    encode = encoder.get().encode
    end_token = struct.pack("<I", end_id)
    bins = OpenBins(capacity, open_bins, first_batch["first_id"][0].as_py())
    pieces = (
        piece
        for batch in chain([first_batch], batches)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
        for piece in _split_into_pieces(
            doc_id, encode(text.as_py()) + end_token, capacity
        )
    )
    for piece_batch in batched(pieces, open_bins):
        # Place the longest pieces of each batch first so that shorter ones fill the gaps.
        for piece in sorted(piece_batch, key=lambda piece: -piece["length"]):
            piece["sequence_id"], piece["offset"] = bins.place(piece["length"])
        yield pa.RecordBatch.from_pylist(piece_batch, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[dict]:
    for index, start in enumerate(range(0, len(token_ids) // _ID_BYTES, capacity)):
        chunk = token_ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
        yield {
            "doc_id": doc_id,
            "piece": index,
            "start": start,
            "length": len(chunk) // _ID_BYTES,
            "token_ids": chunk,
        }
