"""Helpers for running vectorized NumPy code over a text column in slices of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterlake.sources.files import Folder
from meterlake.sources.scratch import scratch_path

SLICE_BYTES = 4 << 20

_PACKAGE = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE}-tasks.zip"


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (
            self.data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        )

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield slices of whole texts, up to ``max_bytes`` each; an oversized text gets its own slice."""
        start_idx = 0
        while start_idx < len(self):
            start_offset = self.offsets[start_idx]
            end_idx = max(
                start_idx + 1,
                np.searchsorted(self.offsets, start_offset + max_bytes, "right") - 1,
            )
            yield Texts(
                self.data[start_offset : self.offsets[end_idx]],
                self.offsets[start_idx : end_idx + 1] - start_offset,
            )
            start_idx = end_idx

    def first_bytes(self) -> np.ndarray:
        """Return a boolean mask marking the first byte of each text."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def cut(self, start_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split at ``start_mask`` and text boundaries; return the segments and each text's first segment index."""
        bounds = np.append(
            np.flatnonzero(start_mask | self.first_bytes()), len(self.data)
        )
        return self._strings(bounds), np.searchsorted(bounds, self.offsets)

    def words(self, is_word_byte: np.ndarray) -> "Words":
        """Tokenize into maximal runs of word bytes, as defined by a 256-entry boolean lookup table."""
        in_word = is_word_byte[self.data]
        is_boundary = self.first_bytes()
        is_boundary[1:] |= in_word[1:] != in_word[:-1]
        bounds = np.append(np.flatnonzero(is_boundary), len(self.data))
        word_indices = np.flatnonzero(in_word[bounds[:-1]])
        encoded = pc.dictionary_encode(self._strings(bounds).take(word_indices))
        starts = bounds[word_indices]
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            bounds[word_indices + 1],
            offsets,
        )

    def _strings(self, bounds: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words with their byte ranges; ``codes`` are indices into ``distinct``.

    The words of text i span ``offsets[i]`` to ``offsets[i + 1]``, exclusive.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. Hash-based ``np.unique`` is many times slower for millions of integers."""
    values = np.sort(values, axis=None)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = Folder(spark, scratch_path(spark, "library"))
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder.qualified_path}/{_ARCHIVE_NAME}")


def apply_text_udf(
    func: Callable[[Texts], pa.Array],
    return_type: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value per text. Invalid UTF-8 becomes U+FFFD."""

    def evaluate(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in Texts.of(batch).slices(slice_bytes)]
        )

    distribute_package(SparkSession.active())
    return arrow_udf(evaluate, return_type)(make_valid_utf8(text))
