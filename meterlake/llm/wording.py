"""Score how typical a text is by comparing its hashed words and byte trigrams with high-quality texts."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.batches import Texts, distribute_package, sorted_distinct

_SLOT_BITS = 17
_NUM_SLOTS = 1 << _SLOT_BITS
# Fibonacci hashing: an odd number near 2³² divided by the golden ratio spreads trigrams over the slots.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)
_TRAILING_BYTE_MASKS = np.uint32([0, 0xFF, 0xFFFF, 0xFFFFFF])
# An n-gram found in a smaller fraction of the reference texts than this is effectively unseen.
_RARE_THRESHOLD = 1e-3
# Small slices keep the arrays in the CPU cache.
_SLICE_BYTES = 64 << 10


def _hash_ngrams(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash slots and per-text offsets of the trigrams (one per byte) and of the words."""
    lower = _LOWERCASE_TABLE.take(texts.data)
    continues_text = ~texts.first_bytes()
    trigrams = lower.astype(np.uint32)
    for _ in range(2):
        trigrams = (np.roll(trigrams, 1) << 8) * continues_text | lower
    # A word's hash is the sum of its trigram hashes, with each trigram truncated at the start of the word.
    in_word = _IS_WORD_BYTE.take(lower)
    has_prev = in_word & np.roll(in_word, 1) & continues_text
    masked = trigrams & _TRAILING_BYTE_MASKS.take(
        in_word.astype(np.uint8) + has_prev + (has_prev & np.roll(has_prev, 1))
    )
    starts = np.flatnonzero(in_word & ~has_prev)
    hashes = masked * _HASH_MULTIPLIER
    words = np.add.reduceat(hashes ^ hashes >> 15, starts, dtype=np.uint32)
    trigram_slots, word_slots = (
        values * _HASH_MULTIPLIER >> (32 - _SLOT_BITS) for values in (trigrams, words)
    )
    return [
        (trigram_slots, texts.offsets),
        (_NUM_SLOTS + word_slots, np.searchsorted(starts, texts.offsets)),
    ]


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_SLOTS, np.int64)
    for batch in batches:
        for texts in Texts.of(batch["text"]).slices(_SLICE_BYTES):
            for slots, offsets in _hash_ngrams(texts):
                text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
                deduplicated_slots = sorted_distinct(
                    text_indices * len(counts) + slots
                ) % len(counts)
                np.add.at(counts, deduplicated_slots, 1)
    yield pa.record_batch({"slot": np.flatnonzero(counts), "texts": counts[counts > 0]})


@dataclass(frozen=True)
class Wording:
    """Document frequency of each hash slot in the reference texts, log-scaled to the range 0 to 1."""

    commonness: np.ndarray

    @classmethod
    def of(cls, reference_df: DataFrame) -> "Wording":
        """Fit on the ``text`` column, subtracting one from each count so that no text boosts its own score."""
        distribute_package(reference_df.sparkSession)
        partials = reference_df.select("text").mapInArrow(
            _count_document_frequencies, "slot bigint, texts bigint"
        )
        slots, doc_counts = (
            column.to_numpy()
            for column in partials.groupBy("slot").sum("texts").toArrow()
        )
        doc_freqs = np.zeros(2 * _NUM_SLOTS)
        doc_freqs[slots] = (doc_counts - 1) / max(1, reference_df.count())
        return cls(
            (
                np.log1p(doc_freqs / _RARE_THRESHOLD) / np.log1p(1 / _RARE_THRESHOLD)
            ).astype(np.float32)
        )

    def strangeness(self, texts: Texts, smoothing: int) -> np.ndarray:
        """Return the mean trigram rarity and mean word rarity of each text."""

        def mean_rarity(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            sizes = np.diff(offsets)
            sums = np.zeros(len(offsets) - 1)
            sums[sizes > 0] = np.add.reduceat(
                self.commonness.take(slots), offsets[:-1][sizes > 0]
            )
            return (sizes - sums) / (sizes + smoothing)

        chunks = texts.slices(_SLICE_BYTES)
        return np.vstack(
            [
                np.column_stack(
                    [mean_rarity(*ngrams) for ngrams in _hash_ngrams(chunk)]
                )
                for chunk in chunks
            ]
        )


def randomize_letters(texts: Texts) -> Texts:
    """Replace each letter from a to z with a random one, keeping the text's structure but not its words."""

    def randomize(text: bytes) -> bytes:
        data = np.frombuffer(text, np.uint8)
        letters = np.random.default_rng(zlib.crc32(text)).integers(
            ord("a"), ord("z") + 1, len(data), np.uint8
        )
        return np.where(
            (data >= ord("a")) & (data <= ord("z")), letters, data
        ).tobytes()

    return Texts.of(pa.array(map(randomize, texts), pa.large_binary()))
