"""Encode text to token ids with a ``tokenizers`` tokenizer, caching the ids of each distinct word.

The two fast paths in this module are not valid for every tokenizer. Each is checked against the
library on a probe string and is enabled only if it produces the same ids.
"""

import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
SYMBOL_OF_BYTE = {
    byte: symbol for symbol, byte in enumerate(_INVISIBLE_BYTES, start=0x100)
}

_MAX_WORDS, _MAX_WORD_BYTES = 690_000, 40
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PROBE = " One two,  3\tFOUR!?\n\nÉté\x0b6\x0cgrößer. plain día\r\n".encode()


class WordEncoder(dict):
    """Encodes UTF-8 text as little-endian uint32 token ids. The dict itself is the word cache.

    If the tokenizer treats whitespace purely as a word separator, text is encoded word by word. If
    its only preprocessing of a plain alphabetic word is lowercasing, such words are passed directly
    to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._word_ids = self._library_ids
        self._by_word = self._passes_probe(self._library_ids)
        if self._passes_probe(self._model_ids):
            self._word_ids = self._model_ids

    def encode(self, text: bytes) -> bytes:
        if self._by_word:
            return b"".join(map(self.__getitem__, text.split()))
        return self._library_ids(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word_ids(word)
        if len(self) >= _MAX_WORDS:
            # Frequent words tend to be cached early, so evict the most recently added entries.
            for _ in range(_MAX_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids

    def _passes_probe(self, encode_word: Callable[[bytes], bytes]) -> bool:
        return b"".join(map(encode_word, _PROBE.split())) == self._library_ids(_PROBE)

    def _model_ids(self, word: bytes) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word.decode())):
            return self._library_ids(word)
        letters = match[1].lower().encode()
        if letters != word:
            return self[letters] + self[match[2].encode()]
        symbols = letters.decode("latin-1").translate(SYMBOL_OF_BYTE)
        return _pack_ids([token.id for token in self._tokenize(symbols)])

    def _library_ids(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
