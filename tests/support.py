"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from meterlake.operators.joins import key_bucket_sql
from meterlake.schema import DELIVERY_DATE, Entity, to_ddl
from meterlake.sources import tables
from meterlake.sources.files import Folder
from meterlake.sources.tables import Table

NAN = float("nan")
INF = float("inf")

# With these settings a few thousand rows behave like a table too large to broadcast or coalesce.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if isinstance(text, str) else text


def make_arrow_table(column_types: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Dates may be given as ISO strings."""
    columns = list(zip(*rows)) or [()] * len(column_types)
    arrays = [
        pa.array(
            [parse_date(v) for v in values] if dtype == "date" else values,
            _ARROW_TYPES[dtype],
        )
        for dtype, values in zip(column_types.values(), columns, strict=True)
    ]
    return pa.table(arrays, names=list(column_types))


def make_df(
    spark: SparkSession, column_types: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(column_types, rows), to_ddl(column_types)
    )


def curated(spark: SparkSession, entity: Entity, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, entity.curated_types, rows)


def delivery_types(entity: Entity) -> dict[str, str]:
    return {**entity.extract_types, DELIVERY_DATE: "date"}


def make_deliveries_df(
    spark: SparkSession, entity: Entity, rows: Iterable[tuple]
) -> DataFrame:
    return make_df(spark, delivery_types(entity), rows)


def write_table(
    folder: Path, name: str, column_types: dict[str, str], rows: Iterable[tuple]
) -> None:
    pq.write_table(make_arrow_table(column_types, rows), folder / f"{name}.parquet")


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_data_file_mtimes(folder: str | Path) -> dict[str, float]:
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    }


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    non_floats = [(v is not None, v) for v in row if not isinstance(v, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return [v is None for v in row], non_floats, floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts. NaN equals NaN."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"row {index} of {len(actual_rows)} (expected {len(expected_rows)}): {actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], inputs: list
) -> list:
    """Apply a column function to each input string and return the results in order."""
    df = make_df(spark, {"text": "string"}, [(text,) for text in inputs])
    return [value for (value,) in collect_rows(df.select(function(col("text"))))]


def assert_evaluates_to(
    spark: SparkSession, function: Callable[[Column], Column], cases: dict
) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise SimulatedCrash just before the given call (1-based)."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash(f"stopped before call {call} of {method}")
        return original(*args, **kwargs)

    with patch.object(owner, method, crashing_wrapper):
        yield


@contextmanager
def watch_states(spark: SparkSession, name: str) -> Iterator[list[list[tuple]]]:
    """Record the successive table states visible to ``spark.table`` at each possible crash point."""
    states = []

    def record_state() -> None:
        rows = sorted(collect_rows(spark.table(name)), key=_sort_key)
        states.extend([rows] if [rows] != states[-1:] else [])

    def record_state_before(step: Callable) -> Callable:
        return lambda *args, **kwargs: record_state() or step(*args, **kwargs)

    crash_points = {
        Folder: ["move"],
        Table: ["_alter", "_empty"],
        DataFrameWriter: ["save"],
    }
    with ExitStack() as patches:
        for owner, step_names in (
            crash_points | {tables: ["relocate_partitions"]}
        ).items():
            for step in step_names:
                patches.enter_context(
                    patch.object(owner, step, record_state_before(getattr(owner, step)))
                )
        yield states
    record_state()


def get_hot_key_buckets(spark: SparkSession, *keys: int | None) -> set[int]:
    """Return the buckets used to identify the given keys as hot keys."""
    keys_df = make_df(spark, {"key": "bigint"}, [(key,) for key in keys])
    return {
        bucket for (bucket,) in collect_rows(keys_df.selectExpr(key_bucket_sql("key")))
    }


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes the session's JVM has read from the local file system."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead()
        for fs_stats in statistics
        if fs_stats.getScheme() == "file"
    )


def drop_database_from_catalog(table: Table) -> None:
    """Drop a table's database from the catalog to simulate a new session without a metastore."""
    table.spark.sql(f"DROP DATABASE IF EXISTS {table.database} CASCADE")


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    schemas = [
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the same DataFrame, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()
