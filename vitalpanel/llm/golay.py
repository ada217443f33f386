"""Fuzzy blocking keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. A word's *indices* are that codeword's index plus every smaller index that a
one-bit neighbour decodes to, about three in total. Two words that differ by one bit therefore
share the smaller of their two codeword indices.

A fingerprint is split into three segments. Three bit errors either fall one per segment, or leave
one segment exact and another with at most one error. The keys are therefore each segment's exact
bits paired with each index of another segment, plus all index triples: about 50 keys of more than
30 bits each.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Golay generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, bit width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word and its one-bit neighbours decode to either one or six distinct codewords.
_MAX_INDICES = 6
_NO_INDEX = 1 << _INDEX_BITS
_KEY_BITS = 3 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_bits = [
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_indices(words: np.ndarray, n_bits: int) -> np.ndarray:
    """Return each word's sorted indices as a row of six, padded with ``_NO_INDEX``."""
    flip_masks = np.append(0, 1 << np.arange(n_bits))
    errors = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    indices = (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS
    indices = np.sort(np.where(indices <= indices[:, :1], indices, _NO_INDEX))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _NO_INDEX
    return np.sort(indices)[:, :_MAX_INDICES]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and blocking keys for signed 64-bit fingerprints."""
    segments = [
        fingerprints >> offset & (1 << n_bits) - 1 for offset, n_bits in _SEGMENTS
    ]
    indices = [
        nearby_indices(words, n_bits).T
        for words, (_, n_bits) in zip(segments, _SEGMENTS)
    ]
    key_rows, keys = [], []
    for first, second, third in product(*indices):
        rows = np.flatnonzero(first | second | third < _NO_INDEX)
        key_rows.append(rows)
        keys.append(
            (first[rows] << _INDEX_BITS | second[rows]) << _INDEX_BITS | third[rows]
        )
    for table_id, (exact, fuzzy) in enumerate(
        permutations(range(len(_SEGMENTS)), 2), start=1
    ):
        for index in indices[fuzzy]:
            rows = np.flatnonzero(index < _NO_INDEX)
            key_rows.append(rows)
            keys.append(
                table_id << _KEY_BITS
                | segments[exact][rows] << _INDEX_BITS
                | index[rows]
            )
    return np.concatenate(key_rows), np.concatenate(keys)
