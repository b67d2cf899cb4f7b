"""Tests comparing distributed operators with brute-force Python on small and skewed inputs."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, floor, lit, spark_partition_id
from meterlake.operators import graph, ranking, versions
from meterlake.operators.joins import lookup_join
from meterlake.session import session_settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    curated,
    make_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(large, how):
    skewed_df = large.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = (
        large.range(0, 40_000).groupBy((col("id") % 20_000).alias("key")).count()
    )
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert_rows_equal(joined_df, collect_rows(expected_df.select(*joined_df.columns)))
    assert "skew=true" in get_physical_plan(joined_df)


def test_rank_in_slices_matches_rank_over_full_group(spark):
    choice = random.Random(1).choice
    rows = [(choice("aaab"), choice(range(-40, 40))) for _ in range(400)]
    df = make_df(spark, {"g": "string", "v": "int"}, rows)
    groups = {g: [v for key, v in rows if key == g] for g in "ab"}
    expected = [
        (g, v, len(groups[g]), 1 + sum(other > v for other in groups[g]))
        for g, v in rows
    ]
    rank_args = df, ["g"], [desc("v")], floor(-col("v") / 7)
    assert_rows_equal(ranking.rank_in_slices(*rank_args), expected)
    top_decile_df = ranking.rank_in_slices(*rank_args, up_to=col("group_size") / 10)
    assert_rows_equal(top_decile_df, [row for row in expected if row[3] <= row[2] / 10])


def test_running_total_accumulates_across_range_partitions_and_ties(large):
    rows = [(n, 5.0 if n % 3 else float(n)) for n in range(500)]
    df = make_df(large, {"id": "int", "v": "double"}, rows)
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    prefix_sums = list(accumulate((v for _, v in sorted_rows), initial=0.0))
    expected = [
        (*row, index + 1, prefix_sums[index], prefix_sums[-1])
        for index, row in enumerate(sorted_rows)
    ]
    assert_rows_equal(
        ranking.add_running_total(df, [desc("v"), asc("id")], "v"), expected
    )


@pytest.mark.parametrize("portion", [1, 7, 1_000])
def test_except_all_skew_safe_returns_multiset_difference(spark, portion):
    column_types = {"id": "bigint", "text": "string"}
    left_rows = (
        [(None, None)] * 100
        + [(1, "a")] * 14
        + [(1, None), (2, ""), (3, "c"), (3, "c")]
    )
    right_rows = [(None, None)] * 30 + [(2, "")] * 3 + [(3, "c"), (4, "d")]
    diff_df = versions.except_all_skew_safe(
        make_df(spark, column_types, left_rows),
        make_df(spark, column_types, right_rows),
        portion,
    )
    assert_rows_equal(diff_df, (Counter(left_rows) - Counter(right_rows)).elements())


def test_except_all_skew_safe_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(10_000).select(lit("same").alias("text"))
    diff_df = versions.except_all_skew_safe(
        duplicates_df, duplicates_df.limit(0), portion=100
    )
    partition_sizes = [
        size for _, size in collect_rows(diff_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 10_000
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )


def test_connected_components_finds_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(-(2**61), 2**61), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [tuple(pair), tuple(pair[::-1]), tuple(pair)]
    nodes_by_component = defaultdict(list)
    components_df = graph.connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    for node, component in collect_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )


GRAPHS = {
    "no edges": [],
    "chain into a closed pair": [(n, n + 1, 1) for n in range(29)] + [(29, 28, 2)],
    "long cycle with one feeder": [(n, (n + 1) % 29, 1) for n in range(29)]
    + [(29, 0, 1)],
    "random": [
        (rng.randrange(25), rng.randrange(30), rng.randint(1, 4))
        for rng in [random.Random(4)] * 50
    ],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_page_rank_matches_stationary_distribution(spark, name):
    num_nodes, edges = 31, GRAPHS[name]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[source, target] += weight
    transition_matrix = np.array(
        [
            (
                0.85 * row / row.sum() + 0.15 / num_nodes
                if row.any()
                else row + 1 / num_nodes
            )
            for row in transition_matrix
        ]
    )
    nodes_df = make_df(spark, {"node": "int"}, [(n,) for n in range(num_nodes)])
    edges_df = make_df(
        spark, {"source": "int", "target": "int", "weight": "bigint"}, edges
    )
    scores = [
        score for _, score in sorted(collect_rows(graph.page_rank(nodes_df, edges_df)))
    ]
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 4096)[0], rel=1e-6
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "⚡"])
            + text[index + rng.randint(0, 1) :]
        )
    return text
