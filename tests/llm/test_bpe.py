import base64
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterlake.llm import bpe
from meterlake.llm.batches import Texts
from meterlake.llm.queries import MULTILINGUAL_RANKS
from meterlake.llm.vocabularies import SPLIT_PATTERN, WordCache, vocabulary_path
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t\r\xa0\x85 　\x1c'aé1!.,日🙂", "'s", "the", "  "])
).map("".join)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[bpe.BacktrackingEncoder, tiktoken.Encoding]:
    ranks = bpe.parse_ranks(Path(vocabulary_path(MULTILINGUAL_RANKS)).read_text())
    return bpe.BacktrackingEncoder(ranks), make_tiktoken_encoding(ranks)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F)),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    cache = WordCache(lambda words: list(map(encoder.encode, words)), capacity=6)
    for _ in range(2):
        assert cache.encode(Texts.of(pa.array(texts))).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", max_size=40),
)
def test_backtracking_encoder_matches_tiktoken_for_any_ranks(tokens, text):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert bpe.BacktrackingEncoder(ranks).encode(text) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_very_long_word_encoding_matches_tiktoken(encoders):
    encoder, reference = encoders
    assert encoder.encode("abracadabra" * 10_000) == reference.encode_ordinary(
        "abracadabra" * 10_000
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, encoders):
    codec = bpe.BytePairCodec(spark, vocabulary_path(MULTILINGUAL_RANKS))
    encoded_df = codec.encode_documents(make_edge_case_documents_df(spark))
    encoded_df = encoded_df.withColumn("back", codec.decode(codec.encode(col("text"))))
    encoded_df = encoded_df.withColumn(
        "packed", codec.round_trip(col("text"))["packed_ids"]
    )
    rows = encoded_df.collect()
    assert len(rows) == 14 and "Exchange" not in get_physical_plan(encoded_df)
    for row in rows:
        assert row.token_ids == encoders[1].encode_ordinary(row.text or "")
        assert (
            row.n_tokens == len(row.token_ids) and row.back == (row.text or "").encode()
        )
        assert row.round_trip and row.packed == struct.pack(
            f"<{row.n_tokens}I", *row.token_ids
        )
    assert_input_columns_preserved(encoded_df)
    assert codec.encode_documents(make_documents_df(spark, [])).collect() == []


def test_decode_rejects_out_of_vocabulary_id(spark, tmp_path):
    lines = [
        f"{base64.b64encode(token).decode()} {rank}"
        for token, rank in (BYTE_RANKS | {b"ab": 300}).items()
    ]
    (tmp_path / "gaps.tiktoken").write_text("\n".join(lines))
    codec = bpe.BytePairCodec(spark, str(tmp_path / "gaps.tiktoken"))
    assert spark.range(1).select(codec.decode(lit([300, 99]))).first()[0] == b"abc"
    with pytest.raises(Exception, match="no token"):
        spark.range(1).select(codec.decode(lit([299]))).collect()
