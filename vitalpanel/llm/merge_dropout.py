"""SentencePiece BPE encoding with seeded dropout (Provilkov et al., BPE-Dropout, 2020).

Adjacent pairs that form a piece go into a priority queue, ordered by highest score and then by
leftmost position. A keyed hash of its position and piece decides whether a popped merge is dropped;
otherwise it is applied and the resulting pairs are enqueued. No merge can cross two characters that
are never adjacent in a piece, so a text splits into short, independent *runs* whose queues are
processed together with vectorized operations.
"""

import heapq
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vitalpanel.llm.common.arrays import ODD_MULTIPLIER, IntMap, list_array, mix64
from vitalpanel.llm.common.workers import TextBlock, iter_text_blocks

# A queue entry packs the score rank, the offset within the run and the piece id into one integer.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
# Sentinels for a pair that does not form a piece yet, and for a boundary no merge can cross.
_NO_MERGE, _BORDER = 1 << 61, 1 << 62
_RUN_WIDTHS = (1, 3, 5, 7, 9, 12, 16, 24, 40, 64)


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, built from the serialized model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(
                "\N{LOWER ONE EIGHTH BLOCK}", " "
            ): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32
        )
        self.character_ids = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        piece_bytes = [b""] * len(all_ids)
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes((byte,))
        for piece, piece_id in vocab.items():
            piece_bytes[piece_id] = piece.encode()
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
        piece_bytes[self.unknown] = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(piece_bytes, pa.binary())
        _, ranks = np.unique(
            [-processor.get_score(i) for i in all_ids], return_inverse=True
        )
        self.merges = self._agenda_entries(vocab, ranks.tolist())
        self._merge_table = IntMap(4 * len(self.merges), _BORDER)
        self._merge_table.put(
            np.array([*self.merges]), np.array([*self.merges.values()])
        )

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merge_table.get(left << _FIELD_BITS | right)

    def encode(
        self, texts: list[bytes], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids, seeding dropout with the text's unsigned 64-bit key."""
        lengths = np.zeros(len(texts), np.int64)
        ids = [np.empty(0, np.int32)]
        for block in iter_text_blocks(b" " + text if text else text for text in texts):
            segmentation = _Segmentation(self, block, keys[block.rows], dropout)
            segmentation.merge()
            part_lengths, part_ids = segmentation.ids()
            np.add.at(lengths, block.rows, part_lengths)
            ids.append(part_ids)
        return list_array(lengths, np.concatenate(ids))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self.unknown
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(
            list_array(lengths, self._spellings.take(valid_ids)), b""
        )
        return pa.array(
            [text.removeprefix(b" ") for text in decoded.to_pylist()], pa.binary()
        )

    @staticmethod
    def _agenda_entries(vocab: dict[str, int], ranks: list[int]) -> dict[int, int]:
        entries = {pair: _NO_MERGE for piece in vocab for pair in pairwise(piece)}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                entries[piece[:split], piece[split:]] = (
                    ranks[piece_id] << 2 * _FIELD_BITS | piece_id
                )
        return {
            vocab[left] << _FIELD_BITS | vocab[right]: entry
            for (left, right), entry in entries.items()
            if left in vocab and right in vocab
        }


class _Segmentation:
    """Merge state of a text block.

    Each piece's id, its length and the previous piece's length are stored at its first character.
    """

    def __init__(
        self, model: PieceModel, block: TextBlock, keys: np.ndarray, dropout: float
    ):
        self._model, self._block = model, block
        self._pieces = model.character_ids.take(block.codes).astype(np.int64)
        self._pieces[block.ends] = model.unknown
        self._sizes, self._sizes_before = np.ones((2, len(block.codes)), np.int64)
        # A position's key depends only on the text's key and the offset in it, not on batching.
        base_keys = mix64(keys) + (block.offsets - block.starts).astype(np.uint64)
        positions = np.arange(len(block.codes), dtype=np.uint64)
        self._keys = (
            np.repeat(base_keys, block.ends - block.starts + 1) + positions
        ) * ODD_MULTIPLIER
        self._skip_below = round(dropout * 2**32)

    def merge(self) -> None:
        entries = np.append(
            self._model.merges_of(self._pieces[:-1], self._pieces[1:]), _BORDER
        )
        ends = np.flatnonzero(entries == _BORDER)
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts + 1
        for prev_width, width in pairwise(_RUN_WIDTHS):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            offsets = np.arange(width)[:, None]
            queues = entries.take(np.minimum(starts[runs] + offsets, ends[runs]))
            self._merge_side_by_side(starts[runs], queues | offsets << _FIELD_BITS)
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            self._merge_alone(slice(starts[run], ends[run] + 1))

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the id count per text part and all ids. Unknown characters fall back to bytes."""
        block = self._block
        first_bytes = self._block.first_bytes()
        is_unknown = self._pieces == self._model.unknown
        piece_starts = np.flatnonzero((self._sizes > 0) & ~is_unknown)
        is_unknown[block.ends] = False
        emit_mask = np.repeat(is_unknown, np.diff(first_bytes, append=len(block.data)))
        emit_mask[first_bytes[piece_starts]] = True
        ids = self._model.byte_ids.take(block.data)
        ids[first_bytes[piece_starts]] = self._pieces[piece_starts]
        return (
            np.add.reduceat(emit_mask, first_bytes[block.starts], dtype=np.int64),
            ids[emit_mask],
        )

    def _is_made(
        self, keys: np.ndarray | int, merged: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(keys ^ merged) >> 32 >= self._skip_below

    def _merge_side_by_side(self, starts: np.ndarray, queues: np.ndarray) -> None:
        """Pop the best entry of all runs in lockstep until none remain. Each column is one run."""
        pieces = self._pieces
        sizes = self._sizes
        prev_sizes = self._sizes_before
        cells, n_runs = queues.reshape(-1), len(starts)
        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            best = best[runs]
            offset = best >> _FIELD_BITS & _FIELD_MASK
            merged = best & _FIELD_MASK
            cell = offset * n_runs + runs
            pos = starts[runs] + offset
            cells[cell] = _NO_MERGE
            accepted = np.flatnonzero(
                self._is_made(self._keys[pos], merged.view(np.uint64))
            )
            offset = offset[accepted]
            merged = merged[accepted]
            cell = cell[accepted]
            pos = pos[accepted]

            left_size = sizes[pos]
            size = left_size + sizes[pos + left_size]
            sizes[pos + left_size] = 0
            pieces[pos], sizes[pos], prev_sizes[pos + size] = merged, size, size
            cells[cell + left_size * n_runs] = _NO_MERGE
            cells[cell] = (
                self._model.merges_of(merged, pieces[pos + size])
                | offset << _FIELD_BITS
            )

            with_prev = np.flatnonzero(offset)
            prev_size = prev_sizes[pos[with_prev]]
            prev_entry = self._model.merges_of(
                pieces[pos[with_prev] - prev_size], merged[with_prev]
            )
            cells[cell[with_prev] - prev_size * n_runs] = (
                prev_entry | offset[with_prev] - prev_size << _FIELD_BITS
            )

    def _merge_alone(self, run: slice) -> None:
        """Apply merges to a single long run, using a heap as the priority queue."""
        pieces = [*self._pieces[run].tolist(), self._model.unknown]
        keys = self._keys[run]
        sizes = [1] * len(pieces)
        prev_sizes = [1] * len(pieces)
        heap = []

        def get_entry(pos: int) -> int:
            pair = pieces[pos] << _FIELD_BITS | pieces[pos + sizes[pos]]
            return self._model.merges.get(pair, _NO_MERGE)

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (entry := get_entry(pos)) < _NO_MERGE:
                heapq.heappush(heap, (entry >> _FIELD_BITS, pos, entry))

        for pos in range(len(pieces) - 1):
            push_candidate(pos)
        while heap:
            _, pos, entry = heapq.heappop(heap)
            merged = entry & _FIELD_MASK
            is_current = sizes[pos] and get_entry(pos) == entry
            if is_current and self._is_made(int(keys[pos]), merged):
                right = pos + sizes[pos]
                pieces[pos], sizes[pos], sizes[right] = (
                    merged,
                    sizes[pos] + sizes[right],
                    0,
                )
                prev_sizes[pos + sizes[pos]] = sizes[pos]
                push_candidate(pos)
                push_candidate(pos - prev_sizes[pos])
        self._pieces[run], self._sizes[run] = pieces[:-1], sizes[:-1]
