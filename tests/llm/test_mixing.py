from collections import Counter

import pytest

from meterlake.llm import mixing
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
    split_words,
)
from tests.support import assert_rows_equal, make_df

MEASURED_DOC_TYPES = {
    "doc_id": "bigint",
    "source": "string",
    "size": "bigint",
    "quality": "double",
}


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: float
) -> dict:
    targets, budget = {}, scale * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        unit_budget = (budget - sum(targets.values())) / sum(
            weights[source] for source in pending_sources
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in pending_sources
            if unit_budget * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {
            source: unit_budget * weights[source] for source in pending_sources
        }
    return targets


def collect_mixture(spark, rows: list[tuple], scale: float, seed: int = 0):
    measured_df = make_df(spark, MEASURED_DOC_TYPES, rows).repartition(3)
    sources = mixing.repeating_weights(
        mixing.compute_source_sizes(measured_df), (5, 2, 1)
    )
    plan = mixing.plan_mixture(
        measured_df, mixing.compute_source_targets(sources, scale, 2), seed
    )
    return (
        mixing.apply_mixture(measured_df, plan, seed)
        .withColumn("key", mixing.sampling_key(seed))
        .collect()
    )


def test_samples_full_epochs_then_lowest_keys_per_source(spark):
    source_names = ["Z", "a", "é", "hot", "hot", "hot", "hot", None, "\U0001f642", "Ａ"]
    rows = [(n, source_names[n % 10], n * 7 % 90, 0.2 + n % 3) for n in range(4000)] + [
        (-1, "wordless", 0, None)
    ]
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    result = collect_mixture(spark, rows, 1.5)
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in result if row.source == source), key=lambda row: row.key
        )
        epochs, remainder = divmod(source_rows[0].target, sizes[source] or 1)
        assert (
            source_rows[0].target == pytest.approx(target)
            and source_rows[0].source_size == sizes[source]
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 45
        for row in source_rows:
            assert not row.size or row.copies == epochs + (row.size / 2 <= remainder)
            remainder -= row.size
    assert max(row.copies for row in result) == 2 and len(result) == len(rows)


def test_sampling_is_quality_weighted_and_deterministic_per_seed(spark):
    rows = [(n, "web", 10, 3.0 if n % 2 else 1.0) for n in range(4000)]
    mixtures = (collect_mixture(spark, rows, 0.1, seed) for seed in (0, 0, 1))
    sampled_ids, same_seed_ids, other_seed_ids = (
        {row.doc_id for row in mixture if row.copies} for mixture in mixtures
    )
    assert sampled_ids == same_seed_ids != other_seed_ids and len(sampled_ids) == 400
    assert 0.68 < sum(n % 2 for n in sampled_ids) / len(sampled_ids) < 0.8


def test_measures_and_resamples_edge_case_rows_preserving_columns(spark):
    docs_df = make_edge_case_documents_df(spark)
    measured_df, plan = mixing.mix_sources(docs_df, (5, 2, 1), scale=2, max_epochs=2)
    expected_sizes = [
        (row.doc_id, len(split_words(row.text))) for row in docs_df.collect()
    ]
    assert_rows_equal(measured_df.select("doc_id", "size"), expected_sizes)
    resampled_df = mixing.resample_documents(docs_df, plan)
    assert_rows_equal(resampled_df, 2 * list(map(tuple, docs_df.collect())))
    assert_input_columns_preserved(resampled_df)


def test_sources_can_be_weighted_by_name(spark):
    docs_df = make_documents_df(spark, ["two words"] * 90)
    _, plan = mixing.mix_sources(
        docs_df, {"web": 3, None: 1}, scale=2 / 3, max_epochs=2
    )
    assert_rows_equal(
        mixing.resample_documents(docs_df, plan).groupBy("source").count(),
        [("web", 45), (None, 15)],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    measured_df, plan = mixing.mix_sources(
        make_documents_df(spark, texts), (5, 2, 1), 1.5, 2
    )
    assert_rows_equal(
        mixing.apply_mixture(measured_df, plan).select("target", "copies"),
        [(0.0, 0)] * len(texts),
    )
