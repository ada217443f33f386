"""Exact token counts from a tokenizer compiled to transducers, without materializing tokens."""

import json
import re
import sys
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Regex, normalizers

from vitalpanel.llm.common.arrays import get_binary_buffers
from vitalpanel.llm.common.expressions import text_or_empty
from vitalpanel.llm.common.workers import (
    TextBlock,
    WorkerSingleton,
    iter_text_blocks,
    map_text_batches,
)
from vitalpanel.llm.transducers import (
    BLANK,
    DIGIT,
    LETTER,
    OTHER,
    WordTokenCounter,
    WordSplitter,
)
from vitalpanel.llm.word_encoder import SYMBOL_OF_BYTE

_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each row's full text, without a shuffle.

    ``tokenizer_file`` must contain a byte-level BPE tokenizer from the ``tokenizers`` library.
    Counts match that library's: no special tokens are added, and a special token that appears in
    the text counts as one token. Null text is treated as empty. Rows are counted independently,
    regardless of id.
    """
    merges, special_tokens = _read_tokenizer(Path(tokenizer_file))
    counter = WorkerSingleton(
        docs.sparkSession,
        _TokenCounter,
        _build_character_classes(),
        merges,
        special_tokens,
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": map_text_batches(
                lambda texts: counter.get().count(texts), "bigint"
            ),
        }
    )


class _TokenCounter:
    def __init__(
        self,
        character_classes: np.ndarray,
        merges: list[tuple],
        special_tokens: list[bytes],
    ):
        self._splitter = WordSplitter(character_classes)
        self._counter = WordTokenCounter(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: list[bytes]) -> pa.Array:
        segments = [self._special.split(text) for text in texts]
        n_segments = np.fromiter(map(len, segments), np.int64)
        segment_to_text = np.repeat(np.arange(len(texts)), n_segments)
        counts = n_segments - 1
        for block in iter_text_blocks(chain.from_iterable(segments)):
            np.add.at(counts, segment_to_text[block.rows], self._count_parts(block))
        return pa.array(counts)

    def _count_parts(self, block: TextBlock) -> np.ndarray:
        starts = self._splitter.word_starts(block)
        offsets = np.append(block.first_bytes()[starts], len(block.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = self._counter.count(*get_binary_buffers(words.dictionary))[
            words.indices.to_numpy()
        ]
        counts[np.searchsorted(starts, block.ends)] = 0
        return np.add.reduceat(counts, np.searchsorted(starts, block.starts))


def _read_tokenizer(path: Path) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Read the BPE merges and special tokens from a tokenizer file, as bytes."""
    config = json.loads(path.read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        ),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer")
    symbol_to_byte = {symbol: byte for byte, symbol in SYMBOL_OF_BYTE.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(token.translate(symbol_to_byte).encode("latin-1") for token in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in config["added_tokens"]]


@cache
def _build_character_classes() -> np.ndarray:
    """Map every code point to its character class, using the Unicode tables of ``tokenizers``."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.delete(
        np.arange(len(classes), dtype="<u4"), _SURROGATE_CODE_POINTS
    )
    for chunk in np.array_split(code_points, 64):
        characters = chunk.tobytes().decode("utf-32-le")
        for char_class, exclude_pattern in (
            (LETTER, r"\P{L}+"),
            (DIGIT, r"\P{N}+"),
            (BLANK, r"\S+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes
