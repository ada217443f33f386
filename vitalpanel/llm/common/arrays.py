"""NumPy and Arrow array utilities."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_UINT64_MASK = 2**64 - 1


def mix64[Values: (np.ndarray, int)](values: Values) -> Values:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ (values >> 31)


def prefix_scan(
    elements: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive scan along the last axis with an associative ``combine(left, right)``.

    Adjacent pairs are combined recursively (up-sweep) and the partial results propagated back
    (down-sweep). This takes O(n) work in O(log n) vectorised steps.
    """
    length = elements.shape[-1]
    if length < 2:
        return elements
    pair_prefixes = prefix_scan(
        combine(elements[..., : length - 1 : 2], elements[..., 1::2]), combine
    )
    result = np.empty_like(elements)
    result[..., 0] = elements[..., 0]
    result[..., 1::2] = pair_prefixes
    result[..., 2::2] = combine(
        pair_prefixes[..., : (length - 1) // 2], elements[..., 2::2]
    )
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the offsets and data of an unsliced ``large_binary`` array."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), np.frombuffer(
        data, np.uint8
    )


class IntMap:
    """A hash map with non-negative 64-bit integer keys and vectorised lookups and inserts."""

    _FREE = -1

    def __init__(self, capacity: int, missing: int | float):
        self._bits = (3 * max(capacity, 1 << 12)).bit_length()
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._values = np.full(1 << self._bits, missing)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._slots(keys))

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert or update entries. Keys must be distinct, and the map must not exceed capacity."""
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        slots = (keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )
        stored_keys = self._keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys.take(slots[collisions])
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != self._FREE)
            ]
        return slots
