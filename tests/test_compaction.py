"""Tests that compaction rewrites a table's files without changing its data."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, rand, sha2, when

from meterlake.jobs.compaction import compact_table
from meterlake.session import session_settings
from meterlake.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_data_file_mtimes,
    drop_database_from_catalog,
    collect_rows,
    stop_at,
)


@pytest.fixture
def table(spark, lake) -> Table:
    """Build a table with partitions 01 (large, fragmented), 02 (small, fragmented) and 03 (one file)."""
    table = lake.table("t", {"month": "string"})
    month = when(col("id") % 50 == 0, "02").otherwise("01").alias("month")
    for _ in range(2):
        table.save(
            spark.range(0, 6000, 1, 6).select(
                sha2(rand().cast("string"), 256).alias("v"), month
            )
        )
    table.save(spark.range(0, 2, 1, 1).selectExpr("string(NULL) v", "'03' month"))
    return table


def count_files_per_partition(table: Table) -> dict[str, int]:
    return dict(
        Counter(name.partition("/")[0] for name in get_data_file_mtimes(table.path))
    )


def test_only_fragmented_partitions_are_rewritten(table):
    rows_before = collect_rows(table.read())
    mtimes_before = get_data_file_mtimes(f"{table.path}/month=03")
    assert compact_table(table) == [("01",), ("02",)]
    assert count_files_per_partition(table) == {
        "month=01": 1,
        "month=02": 1,
        "month=03": 1,
    }
    assert get_data_file_mtimes(f"{table.path}/month=03") == mtimes_before
    assert_rows_equal(table.read(), rows_before)


def test_large_partition_is_compacted_to_target_file_size(table):
    target_bytes = 200_000
    compact_table(table, target_bytes)
    mtimes = get_data_file_mtimes(table.path)
    sizes = [
        Path(table.path, name).stat().st_size
        for name in mtimes
        if name.startswith("month=01")
    ]
    assert len(sizes) > 2 and all(
        0.6 * target_bytes < size < 1.1 * target_bytes for size in sizes
    )
    assert (
        compact_table(table, target_bytes) == []
        and get_data_file_mtimes(table.path) == mtimes
    )


@pytest.mark.parametrize(
    "step", ["_apply", "_clear"], ids=["before the swap", "after the swap"]
)
def test_crash_does_not_lose_or_duplicate_rows(table, step):
    rows_before = collect_rows(table.read())
    with stop_at(Table, step), pytest.raises(SimulatedCrash):
        compact_table(table)
    assert_rows_equal(
        table.spark.read.schema("v string, month string").parquet(table.path),
        rows_before,
    )
    drop_database_from_catalog(table)
    compact_table(table)
    assert set(count_files_per_partition(table).values()) == {1}
    assert_rows_equal(table.read(), rows_before)


def test_compaction_ignores_session_max_records_per_file(spark, table):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        compact_table(table)
    assert set(count_files_per_partition(table).values()) == {1}


def test_missing_table_raises_lookup_error(lake):
    with pytest.raises(LookupError):
        compact_table(lake.table("missing", {"month": "string"}))
