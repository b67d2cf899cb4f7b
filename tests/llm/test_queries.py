"""Check the columns that corpus queries derive from their operators against plain Python references."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlake.llm import queries
from meterlake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    DOCUMENT_TYPES,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.llm.test_quality_rules import reference_quality_metrics
from tests.support import assert_rows_equal, write_table

# The password below is fake and used only for testing.
TEXTS = [
    *EDGE_CASE_TEXTS[:9],
    "password=9f2c81d07be44a6c13",
    "buy now and " * 40,
    *(generate_text(n % 296, 30 if n % 4 else 400) for n in range(300)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("documents")
    write_table(data_dir, "documents", DOCUMENT_TYPES, make_document_rows(TEXTS)[::-1])
    return str(data_dir)


def test_secret_findings_report_doc_id_and_span(spark, folder):
    findings_df = queries.secret_findings(spark, folder).select(
        "doc_id", "start", "length", "is_secret"
    )
    assert_rows_equal(findings_df, [(9, 9, 18, True)])


def test_fingerprints_are_padded_hex_and_component_id_is_min_doc_id(spark, folder):
    rows = sorted(queries.simhash_groups(spark, folder).collect())
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    assert [tuple(row)[1:] for row in rows[:3]] == [("0" * 16, 0)] * 3
    assert len(rows) == len(TEXTS) and rows[6].component_id == 5


def test_token_file_checksums_match_tokenizer_output(spark, folder):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in enumerate(TEXTS):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.token_file_checksums(spark, folder), expected)


def test_removes_sentences_only_from_duplicate_documents(spark, folder):
    modified_df = queries.texts_without_repeats(spark, folder).filter(
        "removed_sentences > 0 AND doc_id > 10"
    )
    assert_rows_equal(
        modified_df.select("doc_id"), [(len(TEXTS) - n,) for n in (1, 2, 3, 4)]
    )


def test_token_ids_decode_to_original_text(spark, folder):
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for text in TEXTS]
    assert_rows_equal(
        queries.bpe_round_trip(spark, folder).select("doc_id", "decoded_sha256"),
        enumerate(digests),
    )


def test_sampled_word_counts_approximate_source_targets(spark, folder):
    rows = sorted(queries.source_mixture(spark, folder).collect())
    sampled_words = Counter()
    assert [row.size for row in rows] == [len(split_words(text)) for text in TEXTS]
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 200 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_rule_verdicts_match_metrics_and_report_cheapest_failed_rule(spark, folder):
    rows = sorted(queries.rule_verdicts(spark, folder).collect())
    for row, text in zip(rows, TEXTS, strict=True):
        n_words, *_, n_repeated = metrics = reference_quality_metrics(text)
        assert tuple(row)[1:6] == metrics
        assert (
            row.base_failed
            == (n_words < 50 or 2 * n_repeated > n_words)
            == (not row.kept)
        )
    # Document 5 is both too short and repetitive.
    assert [rows[n].rejected_by for n in (5, 10, 11)] == [
        "too_short",
        "repetitive",
        None,
    ]
