"""Compact the small files that repeated appends create in a partitioned table."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    pmod,
    xxhash64,
)

from meterlake.schema import to_ddl, quoted
from meterlake.sources.tables import Partition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_partition_sizes(table: Table) -> DataFrame:
    """Return the file count and total bytes per partition, without opening any files."""
    listing_schema = f"{_FILE_LISTING_SCHEMA}, {to_ddl(table.partitioning)}"
    return (
        table.spark.read.load(table.path, "binaryFile", listing_schema)
        .groupBy(*table.partitioning)
        .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    )


def _find_fragmented_partitions(
    table: Table, target_bytes: int
) -> dict[Partition, int]:
    """Return the target file count for each partition that has too many files."""
    target_file_count = ceil(col("n_bytes") / target_bytes)
    partition_columns = [col(name).cast("string") for name in table.partitioning]
    fragmented_df = (
        get_partition_sizes(table)
        .filter(col("n_files") > target_file_count)
        .select(target_file_count, *partition_columns)
    )
    return {tuple(row[1:]): row[0] for row in fragmented_df.collect()}


def _repartition_by_file_count(
    table: Table, file_counts: dict[Partition, int]
) -> DataFrame:
    """Read the given partitions and distribute their rows evenly, with one task per target file."""
    df = table.read_partitions(file_counts)
    partition_key = concat_ws(
        "/", *(col(name).cast("string") for name in table.partitioning)
    )
    partition_keys = lit(["/".join(partition) for partition in file_counts])
    counts = list(file_counts.values())
    offsets = list(accumulate(counts, initial=0))
    partition_index = array_position(partition_keys, partition_key).cast("int")
    # Salt with the file name to spread duplicate rows. The hash is deterministic, so task retries are safe.
    row_hash = xxhash64("_metadata.file_name", *map(quoted, df.columns))
    bucket = pmod(row_hash, element_at(lit(counts), partition_index))
    task_id = (element_at(lit(offsets), partition_index) + bucket).cast("int")
    return df.repartitionById(sum(counts), task_id)


def compact_table(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact partitions that have more files than their size requires, and return those partitions.

    The table's rows, name, path and partitions are preserved, even if the job is interrupted.
    Compaction reduces the total size, so a partition may take several passes to converge.
    """
    if not table.open():
        raise LookupError(f"There is no table {table.full_name}")
    compacted: dict[Partition, int] = {}
    while table.has_data():
        # Only recompact a partition if its target file count decreases, which guarantees termination.
        file_counts = {
            p: n
            for p, n in _find_fragmented_partitions(table, target_bytes).items()
            if n < compacted.get(p, n + 1)
        }
        if not file_counts:
            break
        log.info("Compacting %d partitions of %s", len(file_counts), table.full_name)
        table.rewrite_partitions(
            _repartition_by_file_count(table, file_counts),
            file_counts,
            maxRecordsPerFile=0,
        )
        compacted |= file_counts
    return sorted(compacted)
