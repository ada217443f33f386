"""Hashed word features, and weak word-level labels derived from document-level labels."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from vitalpanel.llm.common.arrays import ODD_MULTIPLIER, mix64, run_start_mask
from vitalpanel.llm.common.workers import iter_text_blocks
from vitalpanel.llm.crf import NO_FEATURE

# Prefixes approximate stemming: they match regardless of suffixes or compounding.
_PREFIX_LENGTHS = range(3, 9)
_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))

_MIN_CUE_DOCUMENTS, _MAX_USES_PER_DOCUMENT = 3, 3
# Expected number of false-positive cues allowed per feature type.
_CUE_SIGNIFICANCE_LEVEL = 0.02


class WordBatch(NamedTuple):
    """A batch of words, each with its document row and code point span ``[starts, ends)``.

    ``features`` has one column per word: the word hash followed by its prefix hashes.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters, marks and digits to lowercase code points, others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(codes, np.uint32)


def split_words(
    texts: Iterable[bytes], letter_table: np.ndarray
) -> Iterator[WordBatch]:
    """Tokenize the full texts into word batches, block by block. Always yields at least one batch."""
    empty = np.empty(0, np.int64)
    yield WordBatch(
        empty, empty, empty, np.empty((1 + len(_PREFIX_LENGTHS), 0), np.int64)
    )
    for block in iter_text_blocks(texts):
        codes = letter_table.take(block.codes)
        starts, ends = (
            np.flatnonzero(np.diff(codes != 0, prepend=False)).reshape(-1, 2).T.copy()
        )
        n_words = np.diff(np.searchsorted(starts, block.ends), prepend=0)
        offsets = np.repeat(block.offsets - block.starts, n_words)
        features = _compute_feature_hashes(codes, starts, ends)
        yield WordBatch(
            np.repeat(block.rows, n_words), starts + offsets, ends + offsets, features
        )


def find_cue_words(
    rows: np.ndarray, features: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return a mask of words with a *cue*: a feature overrepresented in positive documents.

    Duplicated text is not independent evidence, so only the first occurrence of each trigram
    counts, and documents made up mostly of repeated trigrams are excluded. If most positive
    documents then have no cue, as with short boilerplate phrases, the search is rerun on all words.
    """
    has_cue = np.zeros(len(rows), bool)
    is_covered = np.zeros(len(is_positive), bool)

    def mark_cues(candidates: np.ndarray) -> None:
        """Mark cues until convergence, dropping covered documents each pass to expose rarer cues."""
        prev_count = None
        while (
            len(candidates := candidates[~is_covered[rows[candidates]]]) != prev_count
        ):
            for feature in features:
                indices = candidates[feature[candidates] != NO_FEATURE]
                has_cue[
                    np.isin(
                        feature,
                        _find_overrepresented_features(
                            feature[indices], rows[indices], is_positive
                        ),
                    )
                ] = True
            is_covered[rows[has_cue]] = is_positive[rows[has_cue]]
            prev_count = len(candidates)

    mark_cues(_find_novel_word_indices(rows, features[0].astype(np.uint64)))
    if 2 * is_covered.sum() < is_positive.sum():
        mark_cues(np.arange(len(rows)))
    return has_cue


def _find_novel_word_indices(rows: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of words centred in a first-seen trigram, in mostly novel documents only."""
    trigram_hashes = mix64(mix64(np.roll(word_hashes, 1)) + word_hashes) + np.roll(
        word_hashes, -1
    )
    is_novel = np.zeros(len(word_hashes), bool)
    is_novel[np.unique(trigram_hashes, return_index=True)[1]] = True
    is_mostly_novel = 2 * np.bincount(rows, is_novel) > np.bincount(rows)
    return np.flatnonzero(is_novel & is_mostly_novel[rows]).astype(np.int32)


def _compute_feature_hashes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of words and their prefixes from prefix sums over the block."""
    powers = np.cumprod(np.broadcast_to(ODD_MULTIPLIER, len(codes)))
    inverse_powers = np.cumprod(np.broadcast_to(_INVERSE_MULTIPLIER, len(codes)))
    prefix_sums = np.append(np.uint64(0), np.cumsum(codes * powers))
    start_sums = prefix_sums[starts]
    scale = inverse_powers[starts] * ODD_MULTIPLIER
    features = np.empty((1 + len(_PREFIX_LENGTHS), len(starts)), np.uint64)
    features[0] = ~((prefix_sums[ends] - start_sums) * scale)
    for row, length in enumerate(_PREFIX_LENGTHS, start=1):
        stops = starts + length
        features[row] = (
            (prefix_sums.take(stops, mode="clip") - start_sums)
            * scale
            * (stops <= ends)
        )
    return np.right_shift(features, 1, out=features).view(np.int64)


def _find_overrepresented_features(
    features: np.ndarray, rows: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return the features that pass a likelihood-ratio test with multiple-testing correction."""
    if is_positive[rows].all() or not is_positive[rows].any():
        return features[:0]
    order = np.argsort(features, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(features[order], rows[order]))
    term_counts = np.minimum(
        np.diff(run_starts, append=len(order)), _MAX_USES_PER_DOCUMENT
    )
    labels = is_positive[rows[order[run_starts]]]
    unique_features, inverse = np.unique(
        features[order[run_starts]], return_inverse=True
    )
    total_counts = np.bincount(inverse, term_counts)
    base_rate = term_counts[labels].sum() / term_counts.sum()
    positive_rate = np.clip(
        np.bincount(inverse, term_counts * labels) / total_counts, 1e-9, 1 - 1e-9
    )
    kl_divergence = sum(
        p * np.log(p / q)
        for p, q in ((positive_rate, base_rate), (1 - positive_rate, 1 - base_rate))
    )
    n_tests = max(np.count_nonzero(np.bincount(inverse) >= _MIN_CUE_DOCUMENTS), 1)
    return unique_features[
        (np.bincount(inverse, labels) >= _MIN_CUE_DOCUMENTS)
        & (positive_rate > (1 + base_rate) / 2)
        & (total_counts * kl_divergence > np.log(n_tests / _CUE_SIGNIFICANCE_LEVEL))
    ]
