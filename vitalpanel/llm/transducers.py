"""A byte-level BPE tokenizer compiled into two deterministic transducers.

The *splitter* reads characters and marks where words begin. The *counter* reads a word's bytes,
and each of its transitions is annotated with the number of tokens that it emits. Neither has to
read from left to right: a chunk of input maps the state before it to the state after it, and a
prefix scan composes these maps.
"""

from functools import lru_cache
from itertools import pairwise, product, repeat
from os.path import commonprefix

import numpy as np

from vitalpanel.llm.common.arrays import IntMap, prefix_scan, concat_ranges
from vitalpanel.llm.common.workers import TextBlock

# Splitter input symbols. The first four are character classes; the rest refine them by lookahead:
# whitespace before a non-whitespace character, and the apostrophe in 's or 'll.
OTHER, LETTER, DIGIT, BLANK = range(4)
_LEADING_SPACE, _LAST_BLANK, _SHORT_APOSTROPHE, _LONG_APOSTROPHE, _END = range(4, 9)
_N_SYMBOLS = 9

# Splitter states. States 0-3 mean inside a run of that character class; the rest are named here.
_AFTER_SPACE, _BETWEEN_WORDS, _ONE_LETTER_LEFT, _TWO_LETTERS_LEFT = range(4, 8)
_N_STATES = 8

# English contractions that are split off as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A counter transition. Its eight bytes are packed into one integer in the transition table.
_TRANSITION_DTYPE = np.dtype(
    [("state", "i4"), ("length", "u2"), ("emitted", "u1"), ("pending", "u1")]
)


def _split_step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the splitter's next state and whether this character starts a word."""
    if state == _TWO_LETTERS_LEFT:
        return _ONE_LETTER_LEFT, False
    if state == _ONE_LETTER_LEFT:
        return _BETWEEN_WORDS, False
    char_class = OTHER if symbol in (_SHORT_APOSTROPHE, _LONG_APOSTROPHE) else symbol
    if char_class <= BLANK and state in (char_class, _AFTER_SPACE):
        return char_class, False
    word_start_states = {
        _LEADING_SPACE: _AFTER_SPACE,
        _LAST_BLANK: _BETWEEN_WORDS,
        _SHORT_APOSTROPHE: _ONE_LETTER_LEFT,
        _LONG_APOSTROPHE: _TWO_LETTERS_LEFT,
        _END: _BETWEEN_WORDS,
    }
    return word_start_states.get(symbol, symbol), True


class WordSplitter:
    """Finds the start position of each word.

    There are few distinct state maps, so each gets an id and their compositions are precomputed in
    a lookup table. A prefix scan over the maps gives the state at every character.
    """

    def __init__(self, character_classes: np.ndarray):
        self._classes = character_classes
        states = range(_N_STATES)
        transitions = [
            [_split_step(state, symbol) for state in states]
            for symbol in range(_N_SYMBOLS)
        ]
        symbol_maps = [tuple(state for state, _ in row) for row in transitions]
        state_maps = list(dict.fromkeys(symbol_maps))
        for prefix_map in state_maps:
            state_maps.extend(
                {
                    self._then(prefix_map, symbol_map) for symbol_map in symbol_maps
                }.difference(state_maps)
            )
        map_ids = {state_map: n for n, state_map in enumerate(state_maps)}
        self._n_maps = len(state_maps)
        self._map_of_symbol = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.int32
        )
        self._composed = np.array(
            [map_ids[self._then(*pair)] for pair in product(state_maps, state_maps)],
            np.int32,
        )
        self._begins_word = np.array(
            [
                row[state_map[_BETWEEN_WORDS]][1]
                for state_map in state_maps
                for row in transitions
            ]
        )

    def word_starts(self, block: TextBlock) -> np.ndarray:
        """Return the code point offsets where words start. Each separator counts as a word."""
        symbols = self._symbols(block)
        prefix_maps = prefix_scan(self._map_of_symbol.take(symbols), self._compose)
        is_word_start = self._begins_word.take(
            prefix_maps[:-1] * _N_SYMBOLS + symbols[1:]
        )
        return np.flatnonzero(np.append(True, is_word_start))

    @staticmethod
    def _then(earlier: tuple[int, ...], later: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(later[state] for state in earlier)

    def _compose(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        return self._composed.take(earlier * self._n_maps + later)

    def _symbols(self, block: TextBlock) -> np.ndarray:
        codes = block.codes
        symbols = self._classes.take(codes)
        symbols[block.ends] = _END
        last_blanks = np.flatnonzero((symbols[:-1] == BLANK) & (symbols[1:] < BLANK))
        symbols[last_blanks] = np.where(
            codes[last_blanks] == ord(" "), _LEADING_SPACE, _LAST_BLANK
        )
        apostrophes = np.flatnonzero(codes == ord("'"))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(contraction):
                matches = matches[codes[matches + offset] == ord(char)]
            symbols[matches] = (
                _SHORT_APOSTROPHE if len(contraction) == 2 else _LONG_APOSTROPHE
            )
        return symbols


class WordTokenCounter:
    """Counts the tokens in each word with one table lookup per byte.

    A state is the suffix of bytes whose tokenization could still change with more input. Each
    transition emits the tokens that its byte finalizes, and records how many are still pending in
    case the word ends there. The full transducer is finite but very large, so transitions are
    compiled lazily and the table is reset when it reaches ``max_transitions`` entries.
    """

    _UNCOMPILED = -1

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        max_transitions: int = 650_000,
        chunk_bytes: int = 64,
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._unfinished = {b""} | {
            (a + b)[:n] for a, b in merges for n in range(len(a + b))
        }
        self._max_transitions = max_transitions
        self._chunk_bytes = chunk_bytes
        self._tokens = lru_cache(1 << 16)(self._apply_merges)
        self._start_afresh()

    def count(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the token count of each word in ``data``, delimited by consecutive ``offsets``."""
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > self._chunk_bytes
        counts = np.zeros(len(starts), np.int64)
        _, emitted, pending = self._run(starts[~is_long], ends[~is_long], data)
        counts[~is_long] = emitted + pending
        counts[is_long] = self._count_chunked(starts[is_long], ends[is_long], data)
        return counts

    def _count_chunked(
        self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in long words by composing the state maps of their chunks.

        The state entering a chunk is a suffix of the preceding text, so its length identifies it.
        Every chunk is run once for each state length that any chunk can end with. A word's first
        chunk ignores the incoming state, so a single scan handles all words.
        """
        n_chunks = (ends - starts - 1) // self._chunk_bytes + 1
        word_starts = np.repeat(starts, n_chunks)
        chunk_starts = (
            word_starts
            + concat_ranges(np.zeros_like(starts), n_chunks) * self._chunk_bytes
        )
        chunk_ends = np.minimum(
            chunk_starts + self._chunk_bytes, np.repeat(ends, n_chunks)
        )
        runs, unvisited_lengths = {}, {0}
        while unvisited_lengths:
            length = unvisited_lengths.pop()
            runs[length] = self._run(
                np.maximum(chunk_starts - length, word_starts), chunk_ends, data
            )
            unvisited_lengths |= set(runs[length][0].tolist()).difference(runs)
        state_maps = np.stack([runs[length] for length in sorted(runs)], axis=1)
        state_maps[0] = np.searchsorted(sorted(runs), state_maps[0])
        _, emitted, pending = prefix_scan(state_maps, self._compose)[
            :, 0, np.cumsum(n_chunks) - 1
        ]
        return np.diff(emitted, prepend=0) + pending

    @staticmethod
    def _compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Compose the state maps of two consecutive chunks and sum their emitted token counts."""
        composed = np.take_along_axis(later, earlier[:1], axis=1)
        composed[1] += earlier[1]
        return composed

    def _run(
        self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        """Return each byte range's final state length and its emitted and pending token counts."""
        results = np.zeros((3, len(starts)), np.int64)
        lengths = ends - starts
        # Each byte can add a transition, so batch the input to stay within the table's capacity.
        batch_ids = np.cumsum(lengths) // (self._max_transitions // 4)
        for indices in np.split(
            np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            if self._n_transitions + lengths[indices].sum() > self._max_transitions:
                self._start_afresh()
            results[:, indices] = self._run_side_by_side(
                starts[indices], ends[indices], data
            )
        return results

    def _run_side_by_side(
        self, positions: np.ndarray, ends: np.ndarray, data: np.ndarray
    ) -> tuple:
        emitted, last_transitions, states = np.zeros((3, len(positions)), np.int64)
        active = np.arange(len(positions))
        while len(active):
            last_transitions[active] = transitions = self._transitions(
                states << 8 | data[positions]
            )
            emitted[active] += transitions.view(_TRANSITION_DTYPE)["emitted"]
            remaining = np.flatnonzero(positions + 1 < ends)
            active = active[remaining]
            positions = positions[remaining] + 1
            ends = ends[remaining]
            states = (
                transitions[remaining].view(_TRANSITION_DTYPE)["state"].astype(np.int64)
            )
        return (
            last_transitions.view(_TRANSITION_DTYPE)["length"],
            emitted,
            last_transitions.view(_TRANSITION_DTYPE)["pending"],
        )

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transition for each packed (state, byte) key, compiling any missing ones."""
        transitions = self._table.get(keys)
        missing = np.flatnonzero(transitions == self._UNCOMPILED)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.fromiter(
                map(self._compile, new_keys.tolist()), _TRANSITION_DTYPE
            ).view(np.int64)
            self._table.put(new_keys, compiled)
            self._n_transitions += len(new_keys)
            transitions[missing] = compiled[inverse]
        return transitions

    def _compile(self, key: int) -> tuple[int, int, int, int]:
        state, emitted, pending = self._step(self._states[key >> 8], key & 0xFF)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id, len(state), emitted, pending

    def _step(self, state: bytes, byte: int) -> tuple[bytes, int, int]:
        """Return the next state and the emitted and pending token counts.

        However the word continues, one of its tokens starts at a position where the remaining
        bytes are a proper prefix of a token, and merges never cross that boundary. The leading
        tokens that are the same for all such candidate boundaries are therefore final.
        """
        text = state + bytes((byte,))
        boundaries = [n for n in range(len(text) + 1) if text[n:] in self._unfinished]
        finalized = (
            commonprefix([self._tokens(text[:n]) for n in boundaries])
            if boundaries[0]
            else []
        )
        return (
            text[sum(map(len, finalized)) :],
            len(finalized),
            len(self._tokens(text)) - len(finalized),
        )

    def _apply_merges(self, text: bytes) -> list[bytes]:
        tokens = [text[n : n + 1] for n in range(len(text))]
        no_merge_rank = len(self._ranks)
        while len(tokens) > 1:
            ranks = list(map(self._ranks.get, pairwise(tokens), repeat(no_merge_rank)))
            if (best_rank := min(ranks)) == no_merge_rank:
                break
            index = ranks.index(best_rank)
            tokens[index] += tokens.pop(index + 1)
        return tokens

    def _start_afresh(self) -> None:
        self._table = IntMap(self._max_transitions, self._UNCOMPILED)
        self._states, self._numbers, self._n_transitions = [b""], {b"": 0}, 0
