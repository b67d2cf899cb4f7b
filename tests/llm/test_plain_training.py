"""Compare model training on Spark with plain Python reference implementations, using synthetic texts."""

import math
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pytest
import regex
import xxhash
import zstandard

from meterlake.llm.logistic import fit_logistic, sigmoid
from meterlake.llm.quality_classifier import _BYTE_CLASSES, VIEWS, train_quality_model
from meterlake.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    LABEL_TYPES,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_labelled_corpus,
)
from tests.support import make_df

NUM_LABELLED_DOCS = 200
TEXTS, LABELS = generate_labelled_corpus(NUM_LABELLED_DOCS + 25)
# Training only augments Latin-script texts with randomly corrupted copies, so Cyrillic avoids that step.
TO_CYRILLIC = str.maketrans(
    ascii_lowercase, "".join(chr(ord("а") + n) for n in range(26))
)


def multiplicative_hash(value: int) -> int:
    return value * 0x9E3779B1 % 2**32


def hash_trigrams(data: bytes) -> list[int]:
    return [
        multiplicative_hash(int.from_bytes(data[max(0, end - 3) : end]))
        for end in range(1, len(data) + 1)
    ]


def ngram_slots(data: bytes) -> list[list[tuple]]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", data.lower())
    word_hashes = [
        multiplicative_hash(sum(h ^ h >> 15 for h in hash_trigrams(word)))
        for word in words
    ]
    return [
        [(kind, h >> 15) for h in hashes]
        for kind, hashes in enumerate([hash_trigrams(data.lower()), word_hashes])
    ]


def content_features(data: bytes, frequency_scores: dict) -> list[float]:
    words = data.split()
    class_counts = [
        sum(byte in byte_class for byte in data) for byte_class in _BYTE_CLASSES
    ]
    bigrams = list(pairwise(words))
    lengths = list(map(len, words))
    word_stats = [len(words) - len(set(words)), len(bigrams) - len(set(bigrams))]
    word_stats += [sum(a == b for a, b in bigrams), sum(a != b for a, b in bigrams)]
    word_stats += [
        sum(low <= n <= high for n in lengths)
        for low, high in ((1, 1), (2, 4), (21, math.inf))
    ]
    ratios = [
        n / (len(data) + 8) for n in (*class_counts, len(data) - sum(class_counts))
    ]
    ratios += [n / (len(words) + 8) for n in word_stats]
    rarity = [
        sum(1 - frequency_scores.get(slot, 0) for slot in slots) / (len(slots) + 8)
        for slots in ngram_slots(data)
    ]
    return [*map(math.sqrt, ratios), *rarity]


def metadata_features(data: bytes, *categories: str | None) -> list[float]:
    compressed = zstandard.ZstdCompressor(level=1).compress(data)
    log_size, log_lines, compressed = map(
        math.log1p, (len(data), data.count(b"\n"), len(compressed))
    )
    log_size, log_line_length, log_ratio = (
        log_size / 10,
        (log_size - log_lines) / 5,
        compressed - log_size,
    )
    hashes = [
        42 if name is None else xxhash.xxh64_intdigest(name.encode(), 42)
        for name in categories
    ]
    one_hot = [0.1 * (h % 16 == slot) for h in hashes for slot in range(16)]
    return [
        log_size,
        log_size**2,
        log_line_length,
        log_line_length**2,
        log_ratio,
        log_ratio * log_size,
        *one_hot,
    ]


def reference_features(
    texts: list[str | None], labels: list[int]
) -> dict[str, np.ndarray]:
    docs = [
        ((text or "").encode(), source, lang)
        for _, text, lang, source, _ in make_document_rows(texts)
    ]
    positives = [doc[0] for doc, label in zip(docs, labels) if label]
    counts = Counter(
        slot for data in positives for slots in ngram_slots(data) for slot in set(slots)
    )
    frequency_scores = {
        slot: math.log1p(1000 * (n - 1) / len(positives)) / math.log(1001)
        for slot, n in counts.items()
    }
    content = [content_features(data, frequency_scores) for data, _, _ in docs]
    return {
        "content": np.array(content),
        "metadata": np.array([metadata_features(*doc) for doc in docs]),
    }


def test_co_training_matches_reference_implementation(spark):
    # There are fewer unlabelled rows than labels of either class, so every confident row is pseudo-labelled.
    texts = [text.translate(TO_CYRILLIC) for text in TEXTS] + EDGE_CASE_TEXTS[:10]
    labels = [quality for _, quality, _ in LABELS[:NUM_LABELLED_DOCS]]
    features = reference_features(texts, labels)
    examples = {
        view: [(i, label, 1.0) for i, label in enumerate(labels)] for view in VIEWS
    }

    def fit_predict_logits(view: str) -> np.ndarray:
        indices, targets, weights = map(np.array, zip(*examples[view]))
        return fit_logistic(features[view][indices], targets, weights, 0.02).logits(
            features[view]
        )

    exchange_counts = []
    for _ in range(2):
        predictions = {
            view: enumerate(
                fit_predict_logits(view)[NUM_LABELLED_DOCS:], NUM_LABELLED_DOCS
            )
            for view in VIEWS
        }
        pseudo_labels = {
            v: [
                (i, int(x > 0), 0.5) for i, x in predictions[v] if abs(x) >= math.log(9)
            ]
            for v in VIEWS
        }
        for teacher, student in (VIEWS, VIEWS[::-1]):
            examples[student] += pseudo_labels[teacher]
        exchange_counts.append(
            {view: len(rows) for view, rows in pseudo_labels.items()}
        )

    docs_df = make_documents_df(spark, texts)
    model = train_quality_model(
        docs_df,
        make_df(spark, LABEL_TYPES, LABELS[:NUM_LABELLED_DOCS]),
        rounds=2,
        confidence=0.9,
    )
    assert model.exchanged == exchange_counts and min(exchange_counts[0].values()) > 0
    expected = sigmoid(
        model.combiner.logits(
            np.column_stack([fit_predict_logits(view) for view in VIEWS])
        )
    )
    scores = [row.quality_score for row in sorted(model.score(docs_df).collect())]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_toxicity_lexicon_matches_reference_stem_scores(spark):
    counts = [Counter(), Counter()]
    for text, (_, _, is_toxic) in zip(TEXTS, LABELS):
        for word in set(regex.findall(r"[\pL\pN]+", text)):
            counts[is_toxic].update(
                {f"{word.lower()} "[:length] for length in (4, 5, 6, 7, 8, None)}
            )
    toxic_prior = (counts[1].total() + 1) / (counts[0].total() + counts[1].total() + 2)

    def score_stem(stem: str) -> float:
        clean = counts[0][stem] + 4 * (1 - toxic_prior)
        toxic = counts[1][stem] + 4 * toxic_prior
        return math.log(
            toxic / toxic_prior * (1 - toxic_prior) / clean
        ) - 3 * math.sqrt(1 / toxic + 1 / clean)

    expected = {
        stem: score_stem(stem) for stem in counts[0] + counts[1] if score_stem(stem) > 0
    }
    lexicon = train_toxicity_model(
        make_documents_df(spark, TEXTS), make_df(spark, LABEL_TYPES, LABELS)
    ).lexicon
    assert "grob" in expected
    assert dict(zip(lexicon.stems.to_pylist(), lexicon.scores)) == pytest.approx(
        expected
    )
