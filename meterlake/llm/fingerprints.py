"""Document fingerprinting with locally consistent parsing.

Each text is parsed bottom-up. At every level, symbols are run-length encoded, deterministic coin
tossing (Cole and Vishkin, 1986) reduces them to six colours, and a phrase starts at each local
maximum of the colours. Each phrase is hashed, and its hash becomes a symbol at the next level.
Phrase boundaries depend only on a few neighbouring symbols, so two occurrences of a substring
produce the same hashes at every level regardless of position, except near their edges.

A fingerprint is the root hash of the text followed by a bottom-k sketch of its phrase hashes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    element_at,
    make_valid_utf8,
    sort_array,
    split,
    substring_index,
)

from meterlake.llm.batches import Texts, distribute_package, sorted_distinct
from meterlake.llm.columns import bind_once

SKETCH_SIZE = 128
MIN_PHRASE_BYTES = 6

# Small enough to keep a level's arrays in the CPU cache. Longer texts are parsed in blocks.
_SLICE_BYTES = 96 << 10
# Phrase boundaries are unaffected by anything more than this many phrases away.
_CONTEXT_MARGIN = 6
_HASH_BASE = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(32)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


_BYTE_HASHES = _mix64(np.arange(1, 257, dtype=np.uint64))


def _deterministic_coin_toss(symbols: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return ``2 * index + bit`` for the lowest bit where each symbol differs from its neighbour."""
    diff_bits = symbols ^ neighbours
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - np.uint64(1)) + (symbols & lowest_bit != 0)


_COLOURS = np.arange(256, dtype=np.uint64)
_COLOUR_REDUCTION_TABLE = _deterministic_coin_toss(
    _COLOURS[None, :], _COLOURS[:, None]
).ravel()


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase. Adjacent symbols within a text must differ."""
    colours = _deterministic_coin_toss(symbols, np.roll(symbols, 1))
    colours[text_starts] = symbols[text_starts] & np.uint64(1)
    for _ in range(3):
        pairs = np.roll(colours, 1).astype(np.uint16) << 8 | colours
        first_colours = colours[text_starts] & 1
        colours = _COLOUR_REDUCTION_TABLE.take(pairs)
        colours[text_starts] = first_colours
    is_start = np.zeros(len(symbols) + 1, bool)
    is_start[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    # Avoid single-symbol phrases at either end of a text, so each level at least halves its length.
    is_start[text_starts + 1] = is_start[text_starts[1:] - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start[:-1])


@cache
def _hash_base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _hash_phrases(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each phrase. A single-symbol phrase hashes to that symbol."""
    powers, inverses = _hash_base_powers(1 << len(symbols).bit_length())
    ends = np.append(starts[1:], len(symbols))
    sums = np.diff(
        np.cumsum(symbols * powers[: len(symbols)])[ends - 1], prepend=np.uint64(0)
    )
    sums *= inverses[starts]
    return np.where(ends - starts > 1, _mix64(sums), sums)


def _run_length_encode(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per run, derived from its value and length, and the run start indices."""
    is_run_start = np.append(True, symbols[1:] != symbols[:-1])
    is_run_start[text_starts] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(symbols))
    symbols = symbols[starts]
    runs = np.flatnonzero(lengths > 1)
    symbols[runs] = _mix64(symbols[runs] + lengths[runs].astype(np.uint64))
    return symbols, starts


def parse_levels(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's phrase hashes and byte offsets, until one phrase per text remains."""
    text_starts = np.flatnonzero(texts.first_bytes())
    symbols = _BYTE_HASHES.take(texts.data)
    positions = np.arange(len(texts.data))
    while True:
        symbols, starts = _run_length_encode(symbols, text_starts)
        positions = positions[starts]
        text_starts = np.searchsorted(starts, text_starts)
        starts = _find_phrase_starts(symbols, text_starts)
        symbols = _hash_phrases(symbols, starts)
        positions = positions[starts]
        text_starts = np.searchsorted(starts, text_starts)
        yield symbols, positions
        if len(symbols) == len(text_starts):
            return


class _StreamingLevelParser:
    """Incremental parser for one level of a long text, fed one block of symbols at a time.

    Phrases near the end of a block are buffered and reparsed with the next block, along with a few
    earlier phrases for context, so boundaries and hashes match those of a non-streaming parse.
    """

    def __init__(self):
        self.names = np.empty(0, np.uint64)
        self.positions = np.empty(0, int)
        self.counts = np.empty(0, int)
        self.done = 0

    def feed(
        self, symbols: np.ndarray, positions: np.ndarray, text_end: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the hashes and bounds of newly finalized phrases. Pass ``text_end`` to flush them all."""
        counts = np.append(self.counts, np.ones(len(symbols), int))
        symbols = np.append(self.names, symbols)
        positions = np.append(self.positions, positions)
        run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        symbols = symbols[run_starts]
        positions = positions[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        encoded = np.where(
            counts > 1, _mix64(symbols + counts.astype(np.uint64)), symbols
        )
        starts = _find_phrase_starts(encoded, np.zeros(1, int))
        bounds = np.append(positions[starts], text_end or 0)
        emit_start = np.searchsorted(bounds[:-1], self.done)
        emit_end = (
            len(starts) if text_end else max(emit_start, len(starts) - _CONTEXT_MARGIN)
        )
        keep_from, self.done = (
            starts[max(0, emit_end - _CONTEXT_MARGIN)],
            bounds[emit_end],
        )
        self.names, self.positions, self.counts = (
            symbols[keep_from:],
            positions[keep_from:],
            counts[keep_from:],
        )
        return (
            _hash_phrases(encoded, starts)[emit_start:emit_end],
            bounds[emit_start : emit_end + 1],
        )


def _format_fingerprint(root_hash: int, sketch: np.ndarray) -> str:
    return f"{root_hash:016x}:{sketch.astype('>u4').tobytes().hex('-', 4)}"


def fingerprint_in_blocks(
    text: np.ndarray, sketch_size: int, min_phrase_bytes: int, block_bytes: int
) -> str:
    """Fingerprint a text's bytes block by block, using bounded memory."""
    parsers = defaultdict(_StreamingLevelParser)
    sketch = np.empty(0, np.uint64)
    for start in range(0, len(text), block_bytes):
        block = text[start : start + block_bytes]
        depth = 0
        hashes = _BYTE_HASHES.take(block)
        bounds = start + np.arange(len(block) + 1)
        text_end = len(text) if bounds[-1] == len(text) else None
        while len(hashes) and bounds[1] - bounds[0] < len(text):
            (hashes, bounds), depth = (
                parsers[depth].feed(hashes, bounds[:-1], text_end),
                depth + 1,
            )
            eligible_hashes = hashes[np.diff(bounds) >= min_phrase_bytes]
            sketch = sorted_distinct(np.append(sketch, eligible_hashes >> _SHIFT))[
                :sketch_size
            ]
    return _format_fingerprint(
        int(hashes[0]),
        sorted_distinct(np.append(sketch, hashes >> _SHIFT))[:sketch_size],
    )


def _fingerprint_batch(
    texts: Texts, sketch_size: int, min_phrase_bytes: int
) -> pa.Array:
    if len(texts.data) > _SLICE_BYTES:
        return pa.array(
            [
                fingerprint_in_blocks(
                    texts.data, sketch_size, min_phrase_bytes, _SLICE_BYTES
                )
            ]
        )
    root_hashes = np.zeros(len(texts), np.uint64)
    keys = []

    def add_keys(text_indices: np.ndarray, hashes: np.ndarray) -> None:
        keys.append(text_indices.astype(np.uint64) << _SHIFT | hashes >> _SHIFT)

    if len(texts.data):
        for hashes, positions in parse_levels(texts):
            eligible = np.flatnonzero(
                np.diff(positions, append=len(texts.data)) >= min_phrase_bytes
            )
            add_keys(
                np.searchsorted(texts.offsets, positions[eligible], "right") - 1,
                hashes[eligible],
            )
        root_hashes[np.diff(texts.offsets) > 0] = hashes
    add_keys(np.arange(len(texts)), root_hashes)
    distinct_keys = sorted_distinct(np.concatenate(keys))
    bounds = np.searchsorted(
        distinct_keys >> _SHIFT, np.arange(len(texts) + 1, dtype=np.uint64)
    ).tolist()
    return pa.array(
        _format_fingerprint(
            root_hash, distinct_keys[start : min(end, start + sketch_size)]
        )
        for root_hash, start, end in zip(root_hashes.tolist(), bounds, bounds[1:])
    )


def fingerprint_texts(
    *texts: Column,
    sketch_size: int = SKETCH_SIZE,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return an array with the ``fingerprint`` of each text column, for comparison within a row.

    Texts are deduplicated across the rows and columns of a batch, so each is parsed only once.
    """

    def compute_fingerprints(*batches: pa.Array) -> pa.Array:
        text_to_code: dict[bytes, int] = {}
        rows = zip(*map(Texts.of, batches))
        codes = np.fromiter(
            (
                text_to_code.setdefault(text, len(text_to_code))
                for row in rows
                for text in row
            ),
            int,
        )
        slices = Texts.of(pa.array(list(text_to_code), pa.large_binary())).slices(
            _SLICE_BYTES
        )
        fingerprints = pa.concat_arrays(
            [_fingerprint_batch(part, sketch_size, min_phrase_bytes) for part in slices]
        )
        offsets = np.arange(0, len(codes) + 1, len(batches), np.int32)
        return pa.ListArray.from_arrays(offsets, fingerprints.take(codes))

    distribute_package(SparkSession.active())
    return arrow_udf(compute_fingerprints, "array<string>")(
        *map(make_valid_utf8, texts)
    )


def fingerprint(
    text: Column,
    sketch_size: int = SKETCH_SIZE,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return a text's hex fingerprint: its root hash, a colon and its smallest phrase hashes.

    Phrases shorter than ``min_phrase_bytes`` are excluded because unrelated texts often share
    them. Null and empty texts have the same fingerprint.
    """
    return fingerprint_texts(
        text, sketch_size=sketch_size, min_phrase_bytes=min_phrase_bytes
    )[0]


def estimate_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints."""

    def parse_sketch(fingerprint_col: Column) -> Column:
        return split(substring_index(fingerprint_col, ":", -1), "-")

    def estimate_jaccard(all_hashes: Column) -> Column:
        def shared_fraction(union_sketch: Column) -> Column:
            # A hash shared by both texts appears twice in the concatenated sketches.
            return (
                F.size(
                    F.filter(all_hashes, lambda h: h <= element_at(union_sketch, -1))
                )
                / F.size(union_sketch)
                - 1
            )

        return bind_once(
            F.slice(array_distinct(all_hashes), 1, sketch_size), shared_fraction
        )

    return bind_once(
        sort_array(concat(parse_sketch(left), parse_sketch(right))), estimate_jaccard
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text alone.

    No shuffle is required. Duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))
