"""Store token ids as Arrow stream files of fixed-length sequences that can be memory-mapped for training.

A dataset is a folder of shards plus a Parquet ``manifest`` that lists them. Each shard holds a range of
documents in ascending ``doc_id`` order, each followed by the end token, packed into fixed-length rows:

    input_ids       fixed_size_list<uint16>, or uint32 for a larger vocabulary
    attention_mask  fixed_size_list<bool>; false only for the padding of a shard's last row
    doc_ids         list<int64>, the documents that end in this row
    doc_ends        list<int32>, the exclusive end offset of each of those documents within the row

Every task attempt writes its own file, and Spark commits the manifest. Orphaned files from a lost
executor are not listed in the manifest and are never read.
"""

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from meterlake.llm.batches import Texts, distribute_package
from meterlake.llm.vocabularies import WordCache, broadcast_vocabulary
from meterlake.schema import to_ddl
from meterlake.sources.files import Folder

ROWS_PER_BATCH = 256

_MANIFEST_SCHEMA = {"file": "string"} | dict.fromkeys(
    ("shard", "n_documents", "n_tokens", "n_sequences"), "bigint"
)


@lru_cache(1)
def _load_tokenizer(content: str) -> tuple[Callable[[Texts], pa.ListArray], np.dtype]:
    """Load a tokenizer from JSON; return an encode function and the smallest dtype that fits its token ids."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_uncached(texts: Texts) -> pa.ListArray:
        return pa.array(
            [encode([text.decode()])[0] for text in texts], pa.list_(pa.int32())
        )

    return (
        WordCache(encode).encode
        if _is_plain_byte_level_bpe(json.loads(content))
        else encode_uncached
    ), id_dtype


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes each word independently of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    fs, fs_path = pyarrow.fs.FileSystem.from_uri(
        path.replace(" ", "%20") if ":" in path else path
    )
    return (
        pyarrow.fs.LocalFileSystem(use_mmap=True) if fs.type_name == "local" else fs
    ), fs_path


class _SequencePacker:
    """Pack a stream of documents into record batches of fixed-length sequences, buffering less than one batch."""

    def __init__(self, length: int, id_dtype: np.dtype):
        self._length = length
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, doc_ends + len(self._ids))
        self._ids = np.concatenate(
            [self._ids, token_ids], dtype=self._ids.dtype, casting="unsafe"
        )
        while len(self._ids) >= ROWS_PER_BATCH * self._length:
            yield self._take(ROWS_PER_BATCH)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(math.ceil(len(self._ids) / self._length))

    def _take(self, n_rows: int) -> pa.RecordBatch:
        size = n_rows * self._length
        token_ids, self._ids = self._ids[:size], self._ids[size:]
        offsets = np.searchsorted(
            self._ends, np.arange(n_rows + 1) * self._length, "right"
        ).astype(np.int32)
        n_documents = offsets[-1]
        doc_ids, self._doc_ids = (
            self._doc_ids[:n_documents],
            self._doc_ids[n_documents:],
        )
        doc_ends, self._ends = self._ends[:n_documents], self._ends[n_documents:] - size
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(token_ids, (0, size - len(token_ids))), self._length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(size) < len(token_ids), self._length
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((doc_ends - 1) % self._length + 1).astype(np.int32)
            ),
        }
        return pa.record_batch(columns)


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode, id_dtype = _load_tokenizer(tokenizer.value)
    if not 0 <= end_id <= np.iinfo(id_dtype).max:
        raise ValueError(f"The end id {end_id} does not fit ids of type {id_dtype}")
    packer = _SequencePacker(length, id_dtype)
    for batch in batches:
        offset = 0
        for texts in Texts.of(batch["text"]).slices():
            encoded = encode(texts)
            doc_ends = np.cumsum(encoded.value_lengths().to_numpy())
            token_ids = np.insert(encoded.flatten().to_numpy(), doc_ends, end_id)
            doc_ids = batch["doc_id"][offset : offset + len(texts)]
            yield from packer.add(
                doc_ids, token_ids, doc_ends + np.arange(1, len(texts) + 1)
            )
            offset += len(texts)
    yield from packer.rest()


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, **encoding
) -> Iterator[pa.RecordBatch]:
    sequences = _pack_sequences(batches, **encoding)
    if (first_batch := next(sequences, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrows"
    n_documents = n_tokens = n_sequences = 0
    fs, path = _resolve_file_system(f"{folder}/{file_name}")
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    yield pa.record_batch(
        [[file_name], [shard_id], [n_documents], [n_tokens], [n_sequences]],
        list(_MANIFEST_SCHEMA),
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize documents with a ``tokenizers`` JSON file and write them to a new folder at ``path``.

    Each shard holds about ``shard_bytes`` of text. A null or empty text produces only ``end_id``, and
    special token strings are encoded as ordinary text. Duplicate rows are all written; rows that share
    an id are ordered by text, and null ids sort first. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest/_SUCCESS") or folder.names("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    distribute_package(spark)
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_bytes),
        min(spark.sparkContext.defaultParallelism, 1 + (n_bytes >> 20)),
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokenizer = broadcast_vocabulary(spark, tokenizer_path)
    folder.write_text("shards/_started")
    encoding = {"tokenizer": tokenizer, "length": sequence_length, "end_id": end_id}
    write_shard = partial(
        _write_shard, folder=f"{folder.qualified_path}/shards", **encoding
    )
    sorted_texts.mapInArrow(write_shard, to_ddl(_MANIFEST_SCHEMA)).write.parquet(
        f"{folder.path}/manifest", "append"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its ``file``, counts and ``start``, the token count of all earlier shards."""
    folder = Folder(spark, path)
    shards = spark.read.schema(to_ddl(_MANIFEST_SCHEMA)).parquet(
        f"{folder.path}/manifest"
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    file = concat(lit(f"{folder.qualified_path}/shards/"), "file")
    return shards.withColumns({"file": file, "start": start})


def _read_record_batches(file: str) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(file)
    with fs.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


class ShardReader:
    """Random access to one shard's sequences. Reads are zero-copy on a local or mounted file system."""

    def __init__(self, file: str):
        self._batches = list(_read_record_batches(file))

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch = self._batches[row // ROWS_PER_BATCH]
        token_ids, mask = (
            batch[name][row % ROWS_PER_BATCH].values
            for name in ("input_ids", "attention_mask")
        )
        return token_ids.to_numpy(zero_copy_only=True), mask


def _read_documents(entries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in entries):
        start = shard["start"]
        pending_ids = np.empty(0, "<u4")
        for batch in _read_record_batches(shard["file"]):
            length = batch["input_ids"].type.list_size
            row_offsets = batch["doc_ends"].value_parent_indices().to_numpy() * length
            bounds = np.append(
                0,
                len(pending_ids) + row_offsets + batch["doc_ends"].flatten().to_numpy(),
            )
            token_ids = np.concatenate(
                [pending_ids, batch["input_ids"].flatten().to_numpy()]
            )
            columns = {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.array(
                    Texts(token_ids.view(np.uint8), 4 * bounds), pa.binary()
                ),
            }
            yield pa.record_batch(columns)
            start = start + bounds[-1]
            pending_ids = token_ids[bounds[-1] :]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all earlier documents, excluding padding. ``ids`` holds the document's
    token ids and the end token as little-endian unsigned 32-bit integers.
    """
    distribute_package(spark)
    shards = read_manifest(spark, path).select("file", "start")
    repartitioned = shards.repartition(max(1, shards.count()))
    return repartitioned.mapInArrow(
        _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
