import random

import pytest
from xxhash import xxh64_intdigest

from meterlake.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force_pairwise_comparison(spark):
    near_duplicates = [
        generate_text(seed, 1500) + f" {'more ' * extra}"
        for seed in range(4)
        for extra in range(5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *(generate_text(seed, 80) for seed in range(10, 30)),
        near_duplicates[0].replace("a", "A"),
    ]
    fingerprints = list(map(plain_simhash, texts))
    ids = list(range(len(texts)))
    groups = reference_connected_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert len(set(groups.values())) < len(set(fingerprints))
    assert_rows_equal(
        simhash.near_duplicate_groups(make_documents_df(spark, texts)),
        zip(ids, fingerprints, groups.values()),
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 1024), (4, 16), (7, 64), (1, 1024)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(150):
        base_fingerprint = rng.getrandbits(64)
        flip_mask = sum(
            1 << 8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), rng.randint(1, 8))
        )
        fingerprints |= {base_fingerprint, base_fingerprint ^ flip_mask}
    # A skewed bucket of fingerprints sharing their first four bytes cannot be subdivided by key and must be tiled.
    fingerprints |= {
        0x12345678 | rng.getrandbits(32) << 32 & 0x1F1F1F1F00000000 for _ in range(120)
    }
    nodes = list(map(signed, fingerprints))
    expected_edges = [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    fingerprints_df = make_df(
        spark, {"fingerprint": "bigint"}, [(node,) for node in nodes]
    )
    edges = collect_rows(
        simhash.build_fingerprint_edges(fingerprints_df, max_distance, bucket_size)
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    deduplicated_df = simhash.drop_near_duplicates(make_edge_case_documents_df(spark))
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (None, 0, 3, 4, 5, 7, 8, 9, 10, 11)],
    )
    assert_input_columns_preserved(deduplicated_df)


def test_keeps_one_document_per_group_when_min_id_is_shared_with_other_texts(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    case_variant = third.replace("a", "A")
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (2, third),
        (2, case_variant),
        (3, second),
        (3, third),
    ]
    docs_df = make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows_equal(
        deduplicated_df, [(1, first.lower()), (2, second.lower()), (2, third.lower())]
    )


def test_deduplicates_map_side_and_passes_through_null_ids(spark):
    docs_df = spark.range(0, 900, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3) AS doc_id", "'same' AS text"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert_rows_equal(deduplicated_df.groupBy("doc_id").count(), [(None, 300), (1, 1)])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
