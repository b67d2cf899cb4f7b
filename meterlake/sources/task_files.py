"""File operations that run on executors, for directories with too many files to process serially.

Python tasks have no Hadoop client, so they access storage through Arrow: a mounted file system,
HDFS, S3 or GCS. Callers check access with ``can_open`` first and need a fallback for other storage.
Task functions are nested so that this package does not have to be installed on the executors.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, open_csv
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import to_ddl

_QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_MOVES_PER_TASK = 64
_BLOCK_BYTES = 4 << 20


def _to_arrow_uri(qualified_path: str) -> str:
    """Convert a Hadoop path, in which percent signs and spaces are literal, to an Arrow URI."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"


def can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether an executor can access the directory at the given fully qualified path."""

    def is_accessible_dir(uri: str) -> bool:
        try:
            fs, path = FileSystem.from_uri(uri)
            return fs.get_file_info(path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    return all(
        spark.sparkContext.parallelize([_to_arrow_uri(folder)], 1)
        .map(is_accessible_dir)
        .collect()
    )


def move_files(
    spark: SparkSession, source: str, target: str, names: Sequence[str]
) -> None:
    """Move files between directories on the same file system. Task retries skip files already moved."""
    uris = _to_arrow_uri(source), _to_arrow_uri(target)

    def move_batch(file_names: Iterable[str]) -> None:
        (fs, source_dir), (_, target_dir) = map(FileSystem.from_uri, uris)
        for name in file_names:
            if fs.type_name == "local":
                # On local file systems, Hadoop stores checksums in a hidden .crc sidecar file.
                with suppress(FileNotFoundError):
                    fs.move(f"{source_dir}/.{name}.crc", f"{target_dir}/.{name}.crc")
            try:
                fs.move(f"{source_dir}/{name}", f"{target_dir}/{name}")
            except OSError:
                source_info, target_info = fs.get_file_info(
                    [f"{source_dir}/{name}", f"{target_dir}/{name}"]
                )
                if source_info.is_file or not target_info.is_file:
                    raise

    num_tasks = max(1, math.ceil(len(names) / _MOVES_PER_TASK))
    spark.sparkContext.parallelize(names, num_tasks).foreachPartition(move_batch)


def read_csv_files_in_order(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    columns: list[str],
    null_marker: str,
) -> DataFrame:
    """Read standard CSV files as string columns, with one partition per file in the order of ``names``.

    Each file must have a header. Unquoted fields that are empty or equal ``null_marker`` become null.
    Plain or gzipped files are streamed in blocks, and the block size grows if a record does not fit.
    """
    uri = _to_arrow_uri(folder)
    initial_block_size = _BLOCK_BYTES
    parse_options = ParseOptions(newlines_in_values=True)
    null_options = {
        "null_values": ["", null_marker],
        "quoted_strings_can_be_null": False,
    }
    type_options = {
        "column_types": dict.fromkeys(columns, pa.string()),
        "strings_can_be_null": True,
    }

    def read_file(fs: FileSystem, path: str) -> Iterator[pa.RecordBatch]:
        # Skip the header by counting it as already emitted.
        rows_emitted, block_size = 1, initial_block_size
        while True:
            read_options = ReadOptions(
                column_names=columns, block_size=block_size, use_threads=False
            )
            rows_read = 0
            try:
                with fs.open_input_stream(path) as stream:
                    for batch in open_csv(
                        stream,
                        read_options,
                        parse_options,
                        ConvertOptions(**null_options, **type_options),
                    ):
                        if (rows_read := rows_read + len(batch)) > rows_emitted:
                            yield batch[rows_emitted - rows_read :]
                            rows_emitted = rows_read
                return
            except pa.ArrowInvalid:
                with fs.open_input_stream(path) as stream:
                    if len(stream.read(block_size)) < block_size:
                        raise
                block_size *= 4

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch[0].to_pylist():
                yield from read_file(fs, f"{path}/{name}")

    file_names_df = spark.createDataFrame(
        spark.sparkContext.parallelize(names, len(names)), "string"
    )
    return file_names_df.mapInArrow(
        read_partition, to_ddl(dict.fromkeys(columns, "string"))
    )
