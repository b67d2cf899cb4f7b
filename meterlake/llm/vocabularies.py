"""Vocabulary loading and per-word encoding cache shared by the two byte-level tokenizers."""

import os
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from meterlake.llm.batches import Texts
from meterlake.sources.files import Folder

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_START = np.arange(256) > 0x20
_IS_VISIBLE_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_SPACE = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file. Its size does not depend on the corpus."""
    folder, _, name = path.rpartition("/")
    return spark.sparkContext.broadcast(Folder(spark, folder or ".").read_text(name))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where ``SPLIT_PATTERN`` always splits, regardless of wider context.

    A space or newline before a visible character starts a pre-token, and such a newline is a
    pre-token by itself. A letter followed by punctuation is always a boundary.
    """
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(_IS_SPACE[data[:-1]])
    spaces = spaces[_IS_VISIBLE_START[data[spaces + 1]]]
    starts[spaces] = starts[spaces[data[spaces] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    starts[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return starts[:-1]


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    Above ``capacity`` words, the least frequently used are evicted until the cache is three quarters
    full. Eviction affects speed only, not results.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[list[int]]],
        capacity: int = 700_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: Texts) -> pa.ListArray:
        words, word_offsets = texts.cut(word_starts(texts.data))
        indices = self._learn(words)
        token_ids = self._ids.take(indices)
        if len(self._words) > self._capacity:
            most_used = np.argsort(-self._uses, kind="stable")[
                : self._capacity * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add uncached words to the cache and return each word's cache index."""
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_words = encoded.dictionary[n_cached:]
        indices = encoded.indices[n_cached:].to_numpy()
        new_ids = [
            pa.array(
                self._encode_words(new_words[start : start + 4096].to_pylist()),
                self._ids.type,
            )
            for start in range(0, len(new_words), 4096)
        ]
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        self._uses = np.pad(self._uses, (0, len(new_words))) + np.bincount(
            indices, minlength=len(self._words)
        )
        return indices
