"""Detect and collapse periodic runs: spans where a text repeats the same word sequence consecutively.

In a run of period q, at least q consecutive words equal the words q positions later. These cover an
aligned block of b words whenever q >= 2b - 1. So for b = 1, 2, 4, ..., convolution is used to search
for each block at offsets 2b - 1 to 4b - 2. Each matching offset is a candidate period, and extending
the match in both directions gives the run. Time complexity is O(n log^2 n) for n words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from meterlake.llm.batches import Texts, Words, apply_text_udf
from meterlake.llm.columns import with_struct_fields
from meterlake.llm.ntt import find_occurrences
from meterlake.schema import to_ddl

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_RUN_FIELDS = dict.fromkeys(("start", "length", "period"), "bigint")
_RESULT_FIELDS = {
    "runs": f"array<struct<{to_ddl(_RUN_FIELDS)}>>",
    "dropped_words": "bigint",
    "collapsed": "string",
}
# Maximum number of symbols per transform or comparison, unless a single window is larger.
_BATCH_SYMBOLS = 1 << 15
_SLICE_BYTES = 1 << 20


def _encode_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's id, unique per (text, word) pair, and the distance to its next occurrence."""
    num_words = len(words.codes)
    codes, positions = np.divmod(
        np.sort(words.codes.astype(np.int64) * num_words + np.arange(num_words)),
        num_words,
    )
    text_indices = words.owners[positions]
    is_first = np.ones(num_words, bool)
    is_first[1:] = (codes[1:] != codes[:-1]) | (text_indices[1:] != text_indices[:-1])
    symbols = np.empty(num_words, np.int32)
    gaps = np.full(num_words, np.iinfo(np.int32).max, np.int32)
    symbols[positions] = positions[is_first][np.cumsum(is_first) - 1]
    gaps[positions[:-1][~is_first[1:]]] = np.diff(positions)[~is_first[1:]]
    return symbols, gaps


def _iter_block_scales(
    max_text_words: int, min_words: int
) -> Iterator[tuple[int, range]]:
    """Yield each block size and the periods it detects, skipping sizes that ``min_words`` makes redundant."""
    block_size, min_period = 1, 1
    while 2 * min_period <= max_text_words:
        # For any period, at least half of a run's words equal the word one period later.
        if 2 * (4 * block_size - 1) > min_words:
            yield block_size, range(min_period, 4 * block_size - 1)
            min_period = 4 * block_size - 1
        block_size *= 2


def _find_block_matches(
    symbols: np.ndarray, gaps: np.ndarray, block_size: int, periods: range
) -> np.ndarray:
    """Return (first block, last block, offset) for each chain of adjacent blocks that recur at that offset."""
    # Prune blocks containing a word that does not recur within the largest period; they cannot match.
    max_gaps = (
        gaps[: len(gaps) // block_size * block_size].reshape(-1, block_size).max(axis=1)
    )
    block_starts = np.flatnonzero(max_gaps <= periods[-1]) * block_size
    block_offsets = np.arange(block_size)[:, None]
    window_offsets = np.arange(periods[0], periods[-1] + block_size)[:, None]
    matches = np.zeros((len(periods), len(block_starts)), bool)
    batch_size = max(1, _BATCH_SYMBOLS // len(window_offsets))
    for start in range(0, len(block_starts), batch_size):
        batch = block_starts[start : start + batch_size]
        windows = symbols.take(batch + window_offsets, mode="clip")
        matches[:, start : start + batch_size] = find_occurrences(
            symbols[batch + block_offsets], windows
        )
    is_chained = np.zeros((len(periods), len(block_starts) + 1), bool)
    is_chained[:, 1:-1] = (
        matches[:, 1:] & matches[:, :-1] & (np.diff(block_starts) == block_size)
    )
    shifts, first_indices = np.nonzero(matches & ~is_chained[:, :-1])
    last_indices = np.nonzero(matches & ~is_chained[:, 1:])[1]
    return np.column_stack(
        [block_starts[first_indices], block_starts[last_indices], periods[0] + shifts]
    )


def _compute_run_margins(
    runs: np.ndarray, block_starts: np.ndarray, block_size: int
) -> np.ndarray:
    """Return how far the enclosing run extends before and after each block.

    Both margins are 0 unless the block lies inside a run and spans at least two of its periods.
    """
    start, end, period = runs.T
    # Two such runs overlap by less than a block, so runs sorted by start are also sorted by end.
    start, end, _ = np.vstack(
        [[-1, -1, 0], runs[(2 * period <= block_size) & (end - start >= block_size)]]
    ).T
    run_indices = np.searchsorted(start, block_starts, "right") - 1
    left_margin = block_starts - start[run_indices]
    right_margin = end[run_indices] - block_starts - block_size
    return np.stack([left_margin, right_margin]) * (right_margin >= 0)


def _find_first_mismatch(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Scan from each position in ``direction`` for the first word that differs from the word one period later."""
    positions, active, stride = positions.copy(), np.arange(len(positions)), 1
    while len(active):
        stride = max(1, min(2 * stride, _BATCH_SYMBOLS // len(active)))
        indices = positions[active, None] + direction * np.arange(stride)
        mismatches = symbols.take(indices, mode="wrap") != symbols.take(
            indices + periods[active, None], mode="wrap"
        )
        has_mismatch = mismatches.any(axis=1)
        positions[active] += direction * np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        active = active[~has_mismatch]
    return positions


def find_runs(words: Words, min_words: int) -> np.ndarray:
    """Return a (start, end, smallest period) row for each run, with positions indexing all of ``words``."""
    runs = np.empty((0, 3), np.int64)
    if not len(words.codes):
        return runs
    symbols, gaps = _encode_words(words)
    # A unique sentinel terminates every scan, including backward scans that wrap around.
    symbols = np.append(symbols, np.int32(len(symbols)))
    for block_size, period_range in _iter_block_scales(
        np.diff(words.offsets).max(), min_words
    ):
        first_blocks, last_blocks, periods = _find_block_matches(
            symbols, gaps, block_size, period_range
        ).T
        # A periodic block matches at many offsets. Skip the span where both it and its match are still
        # inside their runs, since the words there are known to be equal.
        left_margin = np.minimum(
            _compute_run_margins(runs, first_blocks, block_size),
            _compute_run_margins(runs, first_blocks + periods, block_size),
        )[0]
        right_margin = np.minimum(
            _compute_run_margins(runs, last_blocks, block_size),
            _compute_run_margins(runs, last_blocks + periods, block_size),
        )[1]
        starts = (
            _find_first_mismatch(symbols, first_blocks - left_margin - 1, periods, -1)
            + 1
        )
        ends = (
            _find_first_mismatch(
                symbols, last_blocks + block_size + right_margin, periods, 1
            )
            + periods
        )
        is_run = ends - starts >= np.maximum(min_words, 2 * periods)
        runs = np.vstack([runs, np.column_stack([starts, ends, periods])[is_run]])
        # Deduplicate by span. A run also matches at multiples of its period, but the smallest comes first.
        runs = runs[
            np.unique(runs[:, 0] * len(symbols) + runs[:, 1], return_index=True)[1]
        ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _range_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the given ``length`` that is true inside any [start, end) range."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth, out=depth)[:-1] > 0


def _collapse_batch(texts: Texts, min_words: int) -> pa.Array:
    words = texts.words(_IS_WORD_BYTE)
    starts, ends, periods = find_runs(words, min_words).T
    run_offsets = np.searchsorted(starts, words.offsets)
    fields = [
        starts - np.repeat(words.offsets[:-1], np.diff(run_offsets)),
        ends - starts,
        periods,
    ]
    runs = pa.ListArray.from_arrays(
        run_offsets.astype(np.int32),
        pa.StructArray.from_arrays(fields, list(_RUN_FIELDS)),
    )

    # Each word is dropped along with its preceding whitespace. A text's first word is never dropped.
    dropped = np.flatnonzero(_range_mask(len(words.codes), starts + periods, ends))
    dropped_offsets = np.searchsorted(dropped, words.offsets)
    dropped_bytes = np.append(
        0, np.cumsum(words.ends[dropped] - words.ends[dropped - 1])
    )[dropped_offsets]
    retained_data = texts.data[
        ~_range_mask(
            len(texts.data), words.ends[starts + periods - 1], words.ends[ends - 1]
        )
    ]
    buffers = [
        None,
        pa.py_buffer(texts.offsets - dropped_bytes),
        pa.py_buffer(retained_data),
    ]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )
    return pa.StructArray.from_arrays(
        [runs, np.diff(dropped_offsets), collapsed], list(_RESULT_FIELDS)
    )


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each text's ``runs``, its ``dropped_words`` count and the ``collapsed`` text.

    Words are split on ASCII whitespace. A run is a maximal periodic span at least two periods and
    ``min_words`` long, reported with its smallest ``period``. Its zero-based ``start`` and its
    ``length`` are measured in words. Runs are sorted by start, then period, and may overlap.
    ``collapsed`` omits every word after the first period of any run and preserves other formatting.

    Each row is processed independently, without a shuffle, so duplicate rows and rows without an id
    are handled like any other, and empty input gives empty output. Null and empty texts have no runs
    and collapse to an empty string. There is no upper limit on the period length.
    """
    result = apply_text_udf(
        lambda texts: _collapse_batch(texts, min_words),
        to_ddl(_RESULT_FIELDS),
        col("text"),
        _SLICE_BYTES,
    )
    # explode() prevents Spark from inlining the UDF into every downstream field reference.
    return with_struct_fields(docs, explode(array(result)))
