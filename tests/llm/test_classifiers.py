"""Tests for the quality and toxicity models, evaluated on documents with held-out labels."""

import random
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.batches import Texts
from meterlake.llm.quality_classifier import train_quality_model
from meterlake.llm.toxicity import (
    ExtremeValueLaw,
    maximal_segments,
    split_words,
    train_toxicity_model,
)
from tests.llm.corpus import (
    LABEL_TYPES,
    assert_input_columns_preserved,
    make_documents_df,
    generate_labelled_corpus,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import make_df, get_physical_plan

TEXTS, LABELS = generate_labelled_corpus()
NUM_LABELLED_DOCS = 300
# Null, duplicate and conflicting labels, plus a label for an unknown document.
EDGE_CASE_LABELS = [
    (0, None, None),
    LABELS[1],
    (2, 0, 0),
    (2, 1, 1),
    (None, 1, 1),
    (10**9, 0, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, TEXTS)


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, LABEL_TYPES, LABELS[:NUM_LABELLED_DOCS] + EDGE_CASE_LABELS)


@pytest.fixture(scope="module")
def quality(docs, labels):
    return train_quality_model(docs, labels)


@pytest.fixture(scope="module")
def toxicity(docs, labels):
    return train_toxicity_model(docs, labels)


def test_predicts_quality_of_unlabelled_documents(docs, quality):
    scored_df = quality.score(docs)
    rows = sorted(scored_df.collect())[NUM_LABELLED_DOCS:]
    assert np.mean([row.kept == LABELS[row.doc_id][1] for row in rows]) >= 0.99
    assert "Exchange" not in get_physical_plan(scored_df)


def test_co_training_views_exchange_pseudo_labels_every_round(quality):
    assert len(quality.exchanged) == 3 and all(
        min(counts.values()) > 0 for counts in quality.exchanged
    )


def test_rejects_gibberish_formatted_as_prose(spark, quality):
    rng = random.Random(0)
    clean_texts = [generate_text(2000 + i, 100) for i in range(30)]
    gibberish = [
        regex.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in clean_texts
    ]
    predictions = [
        row.kept
        for row in sorted(
            quality.score(make_documents_df(spark, clean_texts + gibberish)).collect()
        )
    ]
    assert predictions == [True] * 30 + [False] * 30


def test_co_training_generalises_content_view_to_unlabelled_noise(spark):
    def generate_page(seed: int, kind: str, words_per_line: int) -> str:
        words = generate_text(seed, 150).split()
        words = {
            "good": words,
            "hashes": [f"{word}#" for word in words],
            "capitals": map(str.upper, words),
        }[kind]
        return "\n".join(map(" ".join, batched(words, words_per_line)))

    # Low-quality training pages have one word per line, and only one kind of them is labelled.
    kinds = ["good", "hashes"] * 20 + ["good", "capitals"] * 100
    docs = make_documents_df(
        spark,
        [
            generate_page(i, kind, 50 if kind == "good" else 1)
            for i, kind in enumerate(kinds)
        ],
    )
    labels = make_df(spark, LABEL_TYPES, [(i, 1 - i % 2, 0) for i in range(40)])
    holdout_df = make_documents_df(
        spark, [generate_page(500 + i, kind, 50) for i, kind in enumerate(kinds[-40:])]
    )

    def compute_mae(rounds: int) -> float:
        scored_rows = (
            train_quality_model(docs, labels, rounds).score(holdout_df).collect()
        )
        return np.mean(
            [abs(row.quality_score - (1 - row.doc_id % 2)) for row in scored_rows]
        )

    baseline_mae = compute_mae(0)
    co_trained_mae = compute_mae(3)
    assert co_trained_mae < baseline_mae / 2, (baseline_mae, co_trained_mae)


def test_predicts_toxicity_of_unlabelled_documents(docs, toxicity):
    rows = sorted(toxicity.score(docs).collect())[NUM_LABELLED_DOCS:]
    assert (
        np.mean([(row.score >= 0.5) == LABELS[row.doc_id][2] for row in rows]) >= 0.98
    )


def test_locates_each_toxic_passage_in_long_text(spark, toxicity):
    first = "grobnik ñé Zarfhead grobnik"
    second = "Plonkunseen grobnik zarfhead"
    text = f"{generate_text(1000, 9000)} {first} {generate_text(1001, 9000)} ({second})"
    toxic_row, clean_row = sorted(
        toxicity.score(
            make_documents_df(spark, [text, generate_text(1002, 20_000)])
        ).collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        second,
    ]
    assert toxic_row.score > 0.9 and clean_row.score < 0.1 and clean_row.passages == []


def test_toxicity_score_is_independent_of_word_separator(spark, toxicity):
    texts = [
        separator.join(["bake"] * 20 + ["grobnik", "zarfhead"] * 4)
        for separator in " \xa0，—\u200b🙂"
    ]
    (score,) = {
        row.score for row in toxicity.score(make_documents_df(spark, texts)).collect()
    }
    assert score > 0.9


def test_detects_toxicity_at_end_of_unsegmented_text(spark):
    rng, toxic_term = random.Random(0), "鼎鼐"

    def generate_cjk_text(is_toxic: bool) -> str:
        chars = "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(400))
        return chars + toxic_term.join(chars[:5]) * is_toxic

    docs = make_documents_df(spark, [generate_cjk_text(i % 3 == 0) for i in range(300)])
    labels = make_df(spark, LABEL_TYPES, [(i, 1, int(i % 3 == 0)) for i in range(240)])
    rows = sorted(train_toxicity_model(docs, labels).score(docs).collect())[240:]
    assert [row.score >= 0.5 for row in rows] == [row.doc_id % 3 == 0 for row in rows]
    assert all(passage.start >= 400 for row in rows for passage in row.passages)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZ7é\u0301я _\xa0—。，日本のก🙂", max_size=30), min_size=1, max_size=4
    )
)
def test_split_words_matches_reference_regex(texts):
    unsegmented_char = r"[\p{Han}\p{Hiragana}\p{Thai}]"
    pattern = (
        rf"(?=({unsegmented_char}{{1,2}})).|((?:(?!{unsegmented_char})[\pL\pM\pN])+)"
    )
    words = split_words(Texts.of(pa.array(texts)))
    tokens = words.distinct.take(words.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
        list(map("".join, regex.findall(pattern, text))) for text in texts
    ]
    assert [
        "".join(texts).encode()[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ] == tokens


def test_toxicity_score_matches_reference_calculation(spark, toxicity):
    lexicon = dict(zip(toxicity.lexicon.stems.to_pylist(), toxicity.lexicon.scores))
    distribution = toxicity.law
    for row in toxicity.score(
        make_documents_df(
            spark,
            [text[:500] for text in TEXTS[NUM_LABELLED_DOCS : NUM_LABELLED_DOCS + 60]],
        )
    ).collect():
        words = regex.findall(r"[\pL\pN]+", row.text.lower())
        word_scores = [
            max(lexicon.get(f"{word} "[:length], 0) for length in (4, 5, 6, 7, 8, None))
            for word in words
        ]
        segments = reference_segments(
            [score if score > toxicity.floor else -0.05 for score in word_scores]
        )
        e_values = [
            distribution.rate * len(words) * np.exp(-distribution.decay * score)
            for _, _, score in segments
        ]
        evidence = np.log1p(-np.log(-np.expm1(-np.array(e_values))).sum())
        logit = toxicity.calibration.bias + toxicity.calibration.weights[0] * evidence
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by brute force: take the shortest top-scoring one and recurse on both sides."""
    spans = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i, len(scores))
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    best_score, _, start, end = max(spans)
    left = reference_segments(scores[:start], offset)
    right = reference_segments(scores[end + 1 :], offset + end + 1)
    return [*left, (offset + start, offset + end, best_score), *right]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_reference(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        positions, [scores[i] for i in positions], -2
    ) == reference_segments(scores)


def test_p_values_of_clean_texts_are_uniform():
    rng = np.random.default_rng(0)
    scores_by_text = [rng.exponential(2.0, rng.poisson(20)) for _ in range(2000)]
    distribution = ExtremeValueLaw.fit(np.concatenate(scores_by_text), 2000 * 1000)
    p_values = np.exp(
        -distribution.surprise(
            np.array([scores.max() for scores in scores_by_text]), 1000
        )
    )
    assert np.abs(np.sort(p_values) - np.linspace(0, 1, 2000)).max() < 0.04


def test_edge_case_rows_score_between_zero_and_one(spark, labels, quality, toxicity):
    edge_case_df = make_edge_case_documents_df(spark)
    for model in (quality, train_quality_model(edge_case_df, labels, rounds=1)):
        assert [
            0 <= row.quality_score <= 1 for row in model.score(edge_case_df).collect()
        ] == [True] * 14
    for model in (toxicity, train_toxicity_model(edge_case_df, labels)):
        assert [0 <= row.score <= 1 for row in model.score(edge_case_df).collect()] == [
            True
        ] * 14
    assert_input_columns_preserved(quality.score(edge_case_df))
    assert_input_columns_preserved(toxicity.score(edge_case_df), "score")


def test_nothing_is_rejected_or_flagged_without_labels(spark, labels):
    empty_df = make_documents_df(spark, [])
    sample_df = make_documents_df(spark, TEXTS[:5])
    model = train_quality_model(empty_df, labels, rounds=1)
    assert [row.kept for row in model.score(sample_df).collect()] == [True] * 5
    model = train_toxicity_model(sample_df, labels.limit(0))
    assert [row.score < 0.5 for row in model.score(sample_df).collect()] == [True] * 5
    assert model.score(empty_df).collect() == []
