"""Byte-level BPE by greedy longest match, backtracking when adjacent tokens are incompatible.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes, so the encoding can be found by a left-to-right search. The tokens
before a position are then the unique encoding of that prefix, so a dead-end position never
needs to be revisited and the search runs in linear time.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from meterlake.llm.batches import Texts, apply_text_udf, distribute_package
from meterlake.llm.vocabularies import SPLIT_PATTERN, WordCache, broadcast_vocabulary
from meterlake.schema import to_ddl

_NO_TOKEN = -1
_NO_RANK = float("inf")
_PAIR_CACHE_SIZE = 1 << 18
_DECODE_SLICE_IDS = 1 << 20
_ENCODED_FIELDS = {
    "token_ids": "array<int>",
    "n_tokens": "bigint",
    "round_trip": "boolean",
}


class BacktrackingEncoder:
    """BPE encoder over a table of merge ranks. Tokens are stored as Latin-1, one character per byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._shorter = {
            rank: self._longest_prefix(token) for rank, token in self._tokens.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_into_themselves)

    def encode(self, text: str) -> list[int]:
        ids = []
        for piece in self._pieces(text):
            ids += self._encode_piece(piece.encode().decode("latin-1"))
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens = self._tokens
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = {
            end - offset: rank for end, (offset, rank) in self._automaton.iter(piece)
        }
        ids = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while True:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                token = ids.pop()
                position -= len(tokens[token])
            else:
                end = position + len(tokens[token])
                if end not in dead_ends and is_compatible(
                    ids[-1] if ids else _NO_TOKEN, token
                ):
                    ids.append(token)
                    if end == len(piece):
                        return ids
                    position, token = end, longest_match[end]
                    continue
            token = longest_prefix[token]

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _merge_into_themselves(self, left: int, right: int) -> bool:
        """Return whether merging the bytes of two tokens, lowest rank first, reproduces the same pair.

        The first token of a piece has no left neighbour, but must still be reachable by merges.
        """
        left_token = self._tokens.get(left, "")
        get_rank = self._ranks.get
        boundary = len(left_token)
        parts = list(left_token + self._tokens[right])
        pair_ranks = [get_rank(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while (min_rank := min(pair_ranks, default=_NO_RANK)) != _NO_RANK:
            idx = pair_ranks.index(min_rank)
            if idx == boundary - 1:
                return False
            boundary -= idx < boundary
            parts[idx] += parts.pop(idx + 1)
            del pair_ranks[idx]
            if idx:
                pair_ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], _NO_RANK)
            if idx < len(pair_ranks):
                pair_ranks[idx] = get_rank(parts[idx] + parts[idx + 1], _NO_RANK)
        return len(parts) == (2 if left_token else 1)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = (line.rpartition(" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


@lru_cache(1)
def _build_word_cache(content: str) -> WordCache:
    encoder = BacktrackingEncoder(parse_ranks(content))
    return WordCache(lambda words: [encoder.encode(word) for word in words])


@lru_cache(1)
def _build_token_bytes(content: str) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _build_binary_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at ``end_offsets`` into an Arrow binary array."""
    return pa.array(Texts(data, np.append(0, end_offsets)), pa.binary())


def _id_end_offsets(ids: pa.ListArray) -> np.ndarray:
    return np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)


def _decode(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    tokens = token_bytes.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("The ids hold a null or a number that is no token")
    concatenated = Texts.of(tokens)
    return _build_binary_array(
        concatenated.data, concatenated.offsets[_id_end_offsets(ids)]
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return _build_binary_array(
        ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * _id_end_offsets(ids)
    )


def _iter_slices(ids: pa.ListArray) -> Iterator[pa.ListArray]:
    rows_per_slice = max(1, len(ids) * _DECODE_SLICE_IDS // max(1, len(ids.values)))
    return (
        ids[start : start + rows_per_slice]
        for start in range(0, len(ids), rows_per_slice)
    )


class BytePairCodec:
    """Encodes and decodes text using the merge ranks in a ``.tiktoken`` file."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        distribute_package(spark)
        self._ranks = broadcast_vocabulary(spark, ranks_path)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids; null gives an empty array. Special tokens are treated as plain text."""
        ranks = self._ranks
        return apply_text_udf(
            lambda texts: _build_word_cache(ranks.value).encode(texts),
            "array<int>",
            text,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes; null gives empty bytes. An unknown id fails the job."""
        ranks = self._ranks

        def decode_batch(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _decode(id_slice, _build_token_bytes(ranks.value))
                    for id_slice in _iter_slices(batch)
                ]
            )

        return arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode the text once and return a struct of its ``packed_ids`` and their ``decoded`` bytes.

        The ids are packed into one binary value as little-endian unsigned 32-bit integers.
        """
        ranks = self._ranks

        def encode_and_decode(texts: Texts) -> pa.Array:
            ids = _build_word_cache(ranks.value).encode(texts)
            fields = [_pack_ids(ids), _decode(ids, _build_token_bytes(ranks.value))]
            return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        return apply_text_udf(
            encode_and_decode, "packed_ids binary, decoded binary", text
        )

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

        Tasks stream their output one slice at a time, with no shuffle. Duplicate rows are preserved,
        null or empty text has no tokens, and empty input gives empty output.
        """
        ranks = self._ranks
        df = docs.drop(*_ENCODED_FIELDS).withColumn("text", make_valid_utf8("text"))
        text_idx = [name.lower() for name in df.columns].index("text")

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in Texts.of(batch.column(text_idx)).slices():
                    batch_slice = batch[: len(texts)]
                    batch = batch[len(texts) :]
                    ids = _build_word_cache(ranks.value).encode(texts)
                    is_lossless = pc.equal(
                        _decode(ids, _build_token_bytes(ranks.value)),
                        pa.array(texts, pa.binary()),
                    )
                    new_columns = [
                        ids,
                        ids.value_lengths().cast(pa.int64()),
                        is_lossless,
                    ]
                    yield pa.record_batch(
                        [*batch_slice.columns, *new_columns],
                        [*batch_slice.schema.names, *_ENCODED_FIELDS],
                    )

        # Use positional column names, since mapInArrow would parse a dot in a name as nested field access.
        positional_df = df.toDF(
            *(f"c{position}" for position in range(len(df.columns)))
        )
        schema = StructType(
            [*positional_df.schema, *StructType.fromDDL(to_ddl(_ENCODED_FIELDS))]
        )
        return positional_df.mapInArrow(encode_batches, schema).toDF(
            *df.columns, *_ENCODED_FIELDS
        )
