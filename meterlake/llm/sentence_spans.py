"""Remove repeated passages by hashing sliding spans of sentences and comparing them across the corpus.

Spans start and end at each sentence. The first occurrence of a span, ordered by ``doc_id`` and then by
position, is kept; sentences covered by later occurrences are removed. Only 128-bit hashes and ids are compared.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    make_valid_utf8,
    rank,
)
from xxhash import xxh3_128_digest

from meterlake.llm.batches import Texts, distribute_package
from meterlake.llm.columns import unique_column_name, with_struct_fields
from meterlake.operators.joins import lookup_join
from meterlake.schema import to_ddl

# A sentence ends at a line break, at a Chinese or Japanese sentence terminator, or at whitespace after
# one of .!? and any closing quotes or brackets. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(r"""([.!?]["')\]]{0,3}\s+|\n\s*|(?:。|！|？)\s*)""".encode())
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_CLAUSE_END = np.array([byte in b",;:" for byte in range(256)])
# Golden ratio constant (Fibonacci hashing), which spreads small integers over 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_ID = 2**63 - 1
# Approximate number of spans a task buffers and checks for duplicates before the shuffle.
_SPANS_PER_BLOCK = 1 << 19
_RESULT_SCHEMA = {"text": "string"} | dict.fromkeys(
    ("n_sentences", "removed_sentences", "removed_chars"), "bigint"
)


@dataclass(frozen=True)
class Spans:
    """The ordered spans of a batch of texts. Span i belongs to text ``owners[i]`` and has hash ``hashes[i]``.

    It covers sentences ``firsts[i]`` to ``ends[i]`` (exclusive); sentence n starts at byte ``bounds[n]``.
    """

    bounds: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def repeated(
        self, known_hashes: np.ndarray, known_owners: np.ndarray
    ) -> np.ndarray:
        """Return a mask of spans that occur earlier in the same text or are among its ``known_hashes``."""
        all_hashes = np.concatenate([known_hashes, self.hashes])
        keys = np.concatenate([known_owners, self.owners]) * len(
            all_hashes
        ) + _factorize_hashes(all_hashes)
        is_duplicate = np.ones(len(all_hashes), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate[len(known_hashes) :]


@dataclass(frozen=True)
class SpanRule:
    """Span size settings. Every run of ``sentences`` consecutive sentences is a span, however short they are.

    To also detect passages of fewer, longer sentences, a span ends one sentence early once it reaches
    ``early_words``, and after any sentence once it reaches ``enough_words``. Sentences longer than
    ``enough_words`` are split into clauses that each count as a sentence; otherwise passages that
    start mid-sentence or occur in unpunctuated text would be missed. Set ``min_words`` to extend spans
    to a minimum length and avoid removing short sentences that repeat by chance.
    """

    sentences: int = 4
    min_words: int = 0
    enough_words: int = 30
    early_words: int = 20

    def spans(self, texts: Texts) -> Spans:
        """Return the shortest span starting at each sentence and the shortest span ending at each.

        This covers the sentences at both ends of a passage. Whitespace is normalized before
        hashing.
        """
        lengths = np.fromiter(
            map(len, chain.from_iterable(map(split_sentences, texts))), np.int64
        )
        bounds = _lengths_to_offsets(lengths)
        in_word = _IS_WORD_BYTE[texts.data]
        edges = np.ones(len(in_word) + 1, bool)
        edges[1:-1], edges[bounds] = in_word[1:] != in_word[:-1], True
        edges = np.flatnonzero(edges)
        word_runs = np.flatnonzero(in_word[edges[:-1]])
        word_starts = edges[word_runs]
        word_ends = edges[word_runs + 1]

        n_words = np.diff(np.searchsorted(word_starts, bounds))
        is_split = np.repeat(n_words > self.enough_words, n_words) & _clause_starts(
            texts.data, word_starts, word_ends
        )
        is_split[_lengths_to_offsets(n_words)[:-1][n_words > 0]] = False
        bounds = np.sort(np.concatenate([bounds, word_starts[is_split]]))

        word_offsets = np.searchsorted(word_starts, bounds)
        owners, firsts, ends = self._ranges(
            word_offsets, np.searchsorted(bounds, texts.offsets)
        )
        byte_offsets = _lengths_to_offsets(word_ends - word_starts)
        normalized = np.insert(
            texts.data[in_word], byte_offsets[:-1], ord(" ")
        ).tobytes()
        positions = byte_offsets[word_offsets] + word_offsets
        span_texts = map(
            normalized.__getitem__,
            map(slice, positions[firsts].tolist(), positions[ends].tolist()),
        )
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, span_texts)), "<i8"
        ).reshape(-1, 2)
        return Spans(bounds, owners, firsts, ends, hashes)

    def _ranges(
        self, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index, first sentence and exclusive end, given each sentence's word offset."""
        indices = np.arange(len(word_offsets))

        def find_span_ends(n_sentences: int, n_words: int) -> np.ndarray:
            ends_by_words = np.searchsorted(
                word_offsets, word_offsets + max(n_words, self.min_words)
            )
            return np.maximum(indices + n_sentences, ends_by_words)

        thresholds = (
            (self.sentences, 0),
            (self.sentences - 1, self.early_words),
            (1, self.enough_words),
        )
        ends = np.min([find_span_ends(*threshold) for threshold in thresholds], axis=0)
        owners = np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_offsets))
        # Spans that end before the next sentence's shortest span does cannot start any later, so they start here.
        end_limits = np.minimum(
            np.maximum(ends[1:], ends[:-1] + 1), text_offsets[owners + 1] + 1
        )
        counts = np.maximum(end_limits - ends[:-1], 0) * (np.diff(word_offsets) > 0)
        firsts = np.repeat(indices[:-1], counts)
        return (
            owners[firsts],
            firsts,
            ends[firsts] + np.arange(len(firsts)) - _lengths_to_offsets(counts)[firsts],
        )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _factorize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Dictionary-encode hashes as small integer codes; equal hashes get the same code."""
    digests = pa.Array.from_buffers(
        pa.binary(16), len(hashes), [None, pa.py_buffer(hashes)]
    )
    return pc.dictionary_encode(digests).indices.to_numpy()


def _clause_starts(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of words that follow a comma, semicolon or colon, plus about one in eight other words.

    Boundaries are content-defined: each depends only on the length and the first and last bytes of the two
    adjacent words, so a passage splits the same way wherever it occurs. A run of identical words is not split.
    """
    last_bytes = data[ends - 1]
    signatures = (
        (ends - starts) << 16 | data[starts].astype(np.int64) << 8 | last_bytes
    ).view(np.uint64)
    is_sampled = (
        signatures[:-1] * _HASH_MULTIPLIER ^ signatures[1:]
    ) * _HASH_MULTIPLIER >> 61 == 0
    is_clause_start = np.zeros(len(starts), bool)
    is_clause_start[1:] = (signatures[:-1] != signatures[1:]) & (
        is_sampled | _IS_CLAUSE_END[last_bytes[:-1]]
    )
    return is_clause_start


def split_sentences(text: bytes) -> list[bytes]:
    """Split UTF-8 text into sentences. Concatenating them reproduces the input."""
    parts = _SENTENCE_END.split(text)
    sentences = list(map(bytes.__add__, parts[::2], parts[1::2]))
    return sentences + parts[-1:] if parts[-1] else sentences


def _salt_duplicate_spans(block: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Return span hashes and document ids, setting ``salt`` where a lower id in the block has the same span."""
    hashes, owners = map(np.concatenate, zip(*block))
    codes = _factorize_hashes(hashes)
    min_owners = np.full(len(owners), _MAX_ID)
    np.minimum.at(min_owners, codes, owners)
    salts = pa.array(owners, mask=owners == min_owners[codes])
    return pa.record_batch(
        {"high": hashes[:, 0], "low": hashes[:, 1], "owner": owners, "salt": salts}
    )


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    block, block_size = [], 0
    for batch in batches:
        doc_ids = batch["owner"].to_numpy()
        for texts in Texts.of(batch["text"]).slices():
            spans = rule.spans(texts)
            is_first = ~spans.repeated(spans.hashes[:0], spans.owners[:0])
            block.append((spans.hashes[is_first], doc_ids[spans.owners[is_first]]))
            doc_ids = doc_ids[len(texts) :]
            block_size = block_size + is_first.sum()
            if block_size >= _SPANS_PER_BLOCK:
                yield _salt_duplicate_spans(block)
                block, block_size = [], 0
    if block_size:
        yield _salt_duplicate_spans(block)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that also occur in an earlier document, using a single shuffle on the hash.

    Salted spans are already known duplicates, so they need not be co-located with the rest. This limits
    skew: a hash's window partition holds one document per block, however many documents share the span.
    """
    owner_rank = rank().over(Window.partitionBy("high", "low", "salt").orderBy("owner"))
    return spans.withColumn("place", owner_rank).filter("salt IS NOT NULL OR place > 1")


def _remove_spans(
    texts: Texts, known_hashes: pa.Array, rule: SpanRule
) -> list[pa.Array | np.ndarray]:
    """Remove spans that occur in an earlier document or earlier in the same text."""
    spans = rule.spans(texts)
    owners = np.repeat(
        np.arange(len(texts)), known_hashes.value_lengths().fill_null(0).to_numpy() // 2
    )
    is_duplicate = spans.repeated(
        known_hashes.flatten().to_numpy().reshape(-1, 2), owners
    )
    n_bounds = len(spans.bounds)
    n_starts, n_ends = (
        np.bincount(idx[is_duplicate], minlength=n_bounds)
        for idx in (spans.firsts, spans.ends)
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    lengths = np.diff(spans.bounds)
    offsets = np.searchsorted(spans.bounds, texts.offsets)
    byte_mask = np.repeat(is_removed, lengths)

    def build_strings(data: np.ndarray, sentence_mask: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(_lengths_to_offsets(lengths * sentence_mask)[offsets]),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)

    kept = build_strings(texts.data[~byte_mask], ~is_removed)
    removed = build_strings(texts.data[byte_mask], is_removed)
    counts = (
        np.diff(offsets),
        np.diff(_lengths_to_offsets(is_removed)[offsets]),
        pc.utf8_length(removed),
    )
    return [kept.cast(pa.string()), *counts]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove repeated passages from ``text``; add ``n_sentences``, ``removed_sentences``, ``removed_chars``.

    All rows are kept, even if their text becomes empty, and empty input gives empty output. Null texts
    and texts shorter than a span are unchanged. Rows that share an id are treated as one document and
    are not deduplicated against each other; rows with a null id form one document that sorts last.
    Hot spans, such as one shared by a third of the corpus, are detected within each task before the
    shuffle, and their duplicates are salted across all tasks to avoid skew.
    """
    distribute_package(docs.sparkSession)
    owner = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    text = make_valid_utf8("text")
    spans = docs.select(owner.alias("owner"), text.alias("text")).mapInArrow(
        lambda batches: _hash_spans(batches, rule),
        "high bigint, low bigint, owner bigint, salt bigint",
    )
    duplicate_spans = _find_duplicate_spans(spans)
    join_key = unique_column_name(docs, "owner")
    hashes_col = unique_column_name(docs, "earlier")
    duplicates_by_doc = duplicate_spans.groupBy(col("owner").alias(join_key)).agg(
        flatten(collect_set(array("high", "low"))).alias(hashes_col)
    )

    def cut(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in Texts.of(texts).slices():
            rows = slice(offset, offset := offset + len(chunk))
            kept, *counts = _remove_spans(chunk, hashes[rows], rule)
            kept = pc.if_else(
                texts[rows].is_valid(), kept, pa.scalar(None, pa.string())
            )
            results.append(
                pa.StructArray.from_arrays([kept, *counts], list(_RESULT_SCHEMA))
            )
        return pa.concat_arrays(results)

    joined = lookup_join(docs.withColumn(join_key, owner), duplicates_by_doc, join_key)
    return with_struct_fields(
        joined, arrow_udf(cut, to_ddl(_RESULT_SCHEMA))(text, col(hashes_col))
    ).drop(join_key, hashes_col)
