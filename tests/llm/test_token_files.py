from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import token_files
from meterlake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = BYTE_LEVEL_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    docs_df = make_edge_case_documents_df(spark)
    path = str(tmp_path / "with space")
    token_files.write_token_files(
        docs_df, path, vocabulary_path(name), 2, 16, shard_bytes=50_000
    )
    sorted_rows = docs_df.orderBy("doc_id").collect()
    token_ids = reference_token_ids([row.text for row in sorted_rows], name)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row.doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(sorted_rows, offsets, token_ids)
    ]
    assert_rows_equal(token_files.read_token_files(spark, path), expected)


def test_sequences_are_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(60)]
    docs_df = make_documents_df(spark, texts).orderBy("text")
    token_files.write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE),
        2,
        32,
        shard_bytes=30_000,
    )
    # Simulate an orphan file left by a lost executor; it is not listed in the manifest.
    Path(tmp_path, "shards", "shard-000000-lost.arrows").write_bytes(b"half a file")
    shards = token_files.read_manifest(spark, str(tmp_path)).orderBy("shard").collect()
    assert len(shards) > 1 and token_files.read_token_files(
        spark, str(tmp_path)
    ).count() == len(texts)
    token_stream = []
    for shard in shards:
        allocated_before = pa.total_allocated_bytes()
        reader = token_files.ShardReader(shard.file)
        sequences = [reader[i] for i in range(len(reader))]
        assert pa.total_allocated_bytes() <= allocated_before and shard.start == len(
            token_stream
        )
        assert {
            (len(ids), len(mask), ids.flags.owndata) for ids, mask in sequences
        } == {(32, 32, False)}
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        token_stream += [
            int(token_id)
            for ids, mask in sequences
            for token_id in ids[: mask.true_count]
        ]
    assert token_stream == sum(reference_token_ids(texts), [])


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE),
        2,
    )
    token_files.write_token_files(*args)
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*args)
