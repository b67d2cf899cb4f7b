"""Group near-duplicate documents by SimHash, using an inverted index over fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions. The index
has one posting list per (position, byte). A pair's match count is the number of posting lists that
contain both; pairs with at least 8 - d matches are candidates, verified by exact Hamming distance.

A single posting list holds 1/256 of the corpus, far too much for pairwise comparison, so the lists
are intersected first: a bucket holds the fingerprints that share the first few of the required bytes,
and only later positions are counted within the bucket. An oversized bucket is refined by one more
byte, and is split into tiles once no bytes remain. Every step is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterlake.llm.batches import Texts, apply_text_udf, distribute_package
from meterlake.llm.columns import unique_column_name
from meterlake.operators.graph import connected_components
from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import as_table

_SEED = 42
_FINGERPRINT_BYTES = 8
_BUCKET_SIZE = 1024
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 19
# Bucket key: a bitmask of the shared byte positions, and the fingerprint with all other bytes zeroed.
_BUCKET_KEYS = ["places", "shared"]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as a bigint; a bit is set if it is set in over half the word shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle, and a
    text with no words hashes to 0.
    """

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(doc, shingle_words) for doc in texts), "<i8"
            )
        )

    return apply_text_udf(compute_fingerprints, "bigint", text)


def _refine_postings(postings: DataFrame, max_distance: int) -> DataFrame:
    """Expand each posting to one row per possible position of a pair's next matching byte.

    At most ``max_distance`` bytes differ, so the k-th match occurs before position k + ``max_distance``.
    """
    max_position = bit_count("places") + max_distance
    postings = postings.withColumn(
        "last", explode(sequence(col("last") + 1, max_position))
    )
    position_mask = expr("places | shiftleft(1, last)")
    shared_bytes = expr("shared | (fingerprint & shiftleft(255L, 8 * last))")
    return postings.withColumns({"places": position_mask, "shared": shared_bytes})


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return buckets of ``members`` that match at ``places``. Every pair within ``max_distance`` shares a bucket."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    postings = fingerprints.selectExpr(
        "fingerprint", "0 AS places", "0L AS shared", "-1 AS last"
    )
    postings = _refine_postings(postings, max_distance)
    parts = []
    for depth in range(min(2, min_matches), min_matches + 1):
        postings = _refine_postings(postings, max_distance) if depth > 1 else postings
        oversized = as_table(
            postings.groupBy(*_BUCKET_KEYS).count().filter(col("count") > bucket_size)
        )
        if oversized.isEmpty():
            parts.append(postings.withColumn("tile", lit(0).cast("bigint")))
            break
        parts.append(
            lookup_join(postings, oversized, _BUCKET_KEYS, "left_anti").withColumn(
                "tile", lit(0)
            )
        )
        postings = lookup_join(postings, oversized, _BUCKET_KEYS, "inner")
        if depth == min_matches:
            parts.append(_split_into_tiles(postings, bucket_size))
        postings = postings.drop("count")
    grouped = reduce(DataFrame.unionByName, parts).groupBy(*_BUCKET_KEYS, "tile")
    buckets = grouped.agg(collect_list("fingerprint").alias("members"))
    return buckets.filter(size("members") > 1).select("places", "members")


def _split_into_tiles(postings: DataFrame, bucket_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks of about ``bucket_size / 2``, with one tile per pair of blocks."""
    n_blocks = ceil(2 * col("count") / bucket_size)
    block = pmod(xxhash64("fingerprint"), n_blocks)
    tiles = transform(
        array_remove(sequence(lit(0), n_blocks - 1), block),
        lambda other_block: least(block, other_block) * n_blocks
        + greatest(block, other_block),
    )
    return postings.withColumn("tile", explode(tiles)).drop("count")


def _encode_posting_pairs(
    list_ids: np.ndarray, entries: np.ndarray, base: int
) -> np.ndarray:
    """Encode each pair of entries a < b in the same posting list as ``a * base + b``."""
    order = np.argsort(list_ids, kind="stable")
    list_ids = list_ids[order]
    entries = entries[order]
    pair_counts = (
        np.searchsorted(list_ids, list_ids, "right") - np.arange(len(list_ids)) - 1
    )
    left = np.repeat(np.arange(len(list_ids)), pair_counts)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
    )
    return entries[left] * base + entries[right]


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs in each bucket by counting matching bytes, then verify their Hamming distance."""
    count = len(fingerprints)
    byte_matrix = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    # Index only positions after those in the bucket key. If the key already has enough matches, index its last one.
    is_full_key = np.bitwise_count(masks) == _FINGERPRINT_BYTES - max_distance
    pair_codes = []
    for pos in range(_FINGERPRINT_BYTES):
        entries = np.flatnonzero(
            np.where(is_full_key, masks >> pos == 1, masks >> pos == 0)
        )
        pair_codes.append(
            _encode_posting_pairs(
                bucket_ids[entries] * 256 + byte_matrix[entries, pos], entries, count
            )
        )
    pairs, match_counts = np.unique(np.concatenate(pair_codes), return_counts=True)
    a, b = np.divmod(pairs, count)
    is_candidate = (
        match_counts + np.bitwise_count(masks[a]) >= _FINGERPRINT_BYTES - max_distance
    )
    a, b = a[is_candidate], b[is_candidate]
    is_close = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    return a[is_close], b[is_close]


def _build_spanning_edges(
    fingerprints: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Reduce pairs to at most one edge per fingerprint with union-find, preserving connected components."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    a = node_indices[a]
    b = node_indices[b]
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes, has_parent = nodes.view(np.int64), root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[has_parent]], "b": nodes[has_parent]})


def _build_bucket_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_pairs = np.cumsum(
            batch["members"].value_lengths().to_numpy().astype(np.int64) ** 2 // 2
        )
        bounds = [
            0,
            *(np.flatnonzero(np.diff(cumulative_pairs // _PAIRS_PER_BATCH)) + 1),
            batch.num_rows,
        ]
        for chunk in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            sizes = chunk["members"].value_lengths().to_numpy()
            fingerprints = chunk["members"].flatten().to_numpy().view(np.uint64)
            bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
            masks = chunk["places"].to_numpy()[bucket_ids]
            yield _build_spanning_edges(
                fingerprints,
                *_find_close_pairs(fingerprints, bucket_ids, masks, max_distance),
            )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, bucket_size: int = _BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits.

    Each task emits only enough edges to keep its clusters connected. ``bucket_size`` limits how many
    fingerprints a task compares pairwise at once and does not affect connectivity.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or bucket_size < 2:
        raise ValueError(
            "The distance must be 0 to 7 bits, and a bucket must hold at least two"
        )
    distribute_package(fingerprints.sparkSession)
    to_edges = partial(_build_bucket_edges, max_distance=max_distance)
    return (
        _build_buckets(fingerprints, max_distance, bucket_size)
        .mapInArrow(to_edges, "a bigint, b bigint")
        .distinct()
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component`` and that component's lowest doc id, ``component_id``."""
    distinct = as_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, bucket_size)
    )
    connected = as_table(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids = connected.groupBy("component").agg(F.min("first_id").alias("leader"))
    labeled = lookup_join(connected, min_ids, "component", "inner").select(
        "fingerprint", "component", "leader"
    )
    return distinct.join(labeled, "fingerprint", "left").select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("leader", "first_id").alias("component_id"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Texts with no words share fingerprint 0 and therefore a group. Duplicate rows are preserved. Rows
    with a null id are clustered normally but never supply the group id. Exact duplicates share one
    index entry, and empty input gives empty output.
    """
    fingerprints = as_table(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    groups = _cluster_fingerprints(fingerprints, max_distance, bucket_size)
    return lookup_join(fingerprints, groups, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one copy of the lowest-id document in each near-duplicate group, plus all rows with a null id.

    An id with several texts is kept once per group in which it is the lowest id. Rows to drop are
    identified from ids and hashes alone, and the texts are only joined against that list. Only retained
    rows with exact duplicates are sorted, and each task shuffles just one copy of them. Empty input
    gives empty output.
    """
    digest_col = unique_column_name(docs, "digest")
    row_number_col = unique_column_name(docs, "place")
    hashed = docs.withColumn(digest_col, xxhash64("text"))
    keys = ["doc_id", digest_col]
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = as_table(
        hashed.select(*keys, fingerprint).groupBy(*keys, "fingerprint").count()
    )
    groups = _cluster_fingerprints(
        fingerprints, max_distance, _BUCKET_SIZE
    ).withColumnRenamed("component_id", "doc_id")
    candidates = fingerprints.join(groups, ["doc_id", "fingerprint"]).groupBy(
        "component", "doc_id"
    )
    representatives = candidates.agg(F.min(digest_col).alias(digest_col))
    labeled = fingerprints.filter("doc_id IS NOT NULL").join(
        representatives, keys, "left"
    )
    duplicates = as_table(
        labeled.filter("component IS NULL OR count > 1").select(*keys, "component")
    )
    result = lookup_join(hashed, duplicates, keys, "left_anti")
    repeated_keys = duplicates.filter("component IS NOT NULL")
    if not repeated_keys.isEmpty():
        row_number = F.row_number().over(Window.partitionBy(keys).orderBy(digest_col))
        ranked = lookup_join(hashed, repeated_keys, keys, "left_semi").withColumn(
            row_number_col, row_number
        )
        result = result.union(
            ranked.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return result.drop(digest_col)
