"""Tests for catalog tables: on-disk writes, unregistered table directories and crash recovery."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from meterlake.session import session_settings
from meterlake.sources.files import Folder
from meterlake.sources.tables import Table, TableExistsError, TableMismatchError
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_data_file_mtimes,
    drop_database_from_catalog,
    make_df,
    stop_at,
    watch_states,
)

OLD_ROWS = [(1, "01"), (2, "02"), (2, "02")]
NEW_ROWS = [(3, "02"), (4, "03")]


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, {"id": "bigint", "month": "string"}, values)


@pytest.fixture
def table(lake, rows) -> Table:
    table = lake.table("numbers", {"month": "string"})
    table.save(rows(OLD_ROWS))
    return table


def list_staged_paths(table: Table) -> list[Path]:
    return list(Path(table.path).parent.glob(f"_staged/{table.name}/*"))


def partitions(table: Table) -> list[str]:
    return sorted(
        row[0]
        for row in table.spark.sql(f"SHOW PARTITIONS {table.full_name}").collect()
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("append", OLD_ROWS + NEW_ROWS), ("overwrite", NEW_ROWS), ("ignore", OLD_ROWS)],
)
@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_save_modes(spark, table, rows, mode, expected, session_mode):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.save(rows(NEW_ROWS), mode)
    assert_rows_equal(spark.table(table.full_name), expected)
    assert partitions(table) == sorted({f"month={month}" for _, month in expected})


def test_rejected_save_leaves_files_unchanged(table, rows):
    mtimes_before = get_data_file_mtimes(table.path)
    with pytest.raises(TableExistsError):
        table.save(rows(NEW_ROWS), "error")
    with pytest.raises(ValueError, match="Unknown save mode"):
        table.save(rows(NEW_ROWS), "upsert")
    for mismatched_df in (
        rows(NEW_ROWS).withColumn("more", lit(1)),
        rows(NEW_ROWS).withColumn("id", lit("3")),
    ):
        with pytest.raises(TableMismatchError):
            table.save(mismatched_df)
    for mismatched_table in (
        replace(table, path=table.path + "2"),
        replace(table, file_format="orc"),
    ):
        with pytest.raises(TableMismatchError):
            mismatched_table.save(rows(NEW_ROWS))
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_columns_are_matched_by_name(table, rows):
    table.save(rows(NEW_ROWS).selectExpr("month", "id AS ID"))
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_save_to_unregistered_directory_preserves_existing_files(
    lake, rows, file_format
):
    table = replace(lake, root=f"{lake.root}/it's", file_format=file_format).table(
        "t", {"month": "string"}
    )
    rows(OLD_ROWS).write.partitionBy("month").save(table.path, file_format)
    mtimes_before = get_data_file_mtimes(table.path)
    table.save(rows(NEW_ROWS))
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)
    assert mtimes_before.items() <= get_data_file_mtimes(table.path).items()
    assert all(name.endswith(file_format) for name in get_data_file_mtimes(table.path))


def test_dropping_database_preserves_data(table):
    drop_database_from_catalog(table)
    assert_rows_equal(table.read(), OLD_ROWS)


def test_replace_partitions_leaves_other_partitions_unchanged(table, rows):
    mtimes_before = get_data_file_mtimes(f"{table.path}/month=01")
    table.replace_partitions(rows(NEW_ROWS + [(9, "01")]), [("02",), ("03",)])
    assert_rows_equal(table.read(), [(1, "01"), *NEW_ROWS])
    assert get_data_file_mtimes(f"{table.path}/month=01") == mtimes_before


def test_replace_partitions_with_empty_input_drops_partitions(table, rows):
    table.replace_partitions(rows([]), [("02",), ("09",)])
    assert partitions(table) == ["month=01"]
    drop_database_from_catalog(table)
    assert_rows_equal(table.read(), [(1, "01")])


def test_failed_replace_or_overwrite_preserves_rows_and_cleans_up_staging(
    spark, table, rows
):
    failing_df = (
        rows(NEW_ROWS)
        .repartition(2)
        .withColumn("id", raise_error("lost").cast("bigint"))
    )
    partition_writes = dict.fromkeys(
        (table.replace_partitions, table.rewrite_partitions), [("02",)]
    )
    for write, partitions_or_mode in (
        partition_writes | {table.save: "overwrite"}
    ).items():
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df, partitions_or_mode)
        assert_rows_equal(spark.table(table.full_name), OLD_ROWS)
    assert list_staged_paths(table) == []


def test_append_once_is_idempotent_per_load_key(table, rows):
    assert table.append_once(rows(NEW_ROWS), "a")
    assert not table.append_once(rows(NEW_ROWS), "a")
    assert table.load_keys() == {"a"}
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)
    assert list_staged_paths(table) == []


def test_staged_rows_are_visible_only_after_publish(spark, lake, rows):
    table = lake.table("new", {"month": "string"})
    with table.stage(rows(OLD_ROWS)):
        assert len(list_staged_paths(table)) == 1
    assert not table.open() and list_staged_paths(table) == []
    with table.stage(rows(NEW_ROWS)) as publish:
        publish(load_key="a", details={"checked": True})
    assert_rows_equal(spark.table(table.full_name), NEW_ROWS)
    assert table.load_details("a") == {"checked": True}


@pytest.mark.parametrize(
    "partitioning", [{"month": "string"}, {}], ids=["partitioned", "plain"]
)
@pytest.mark.parametrize("new", [NEW_ROWS, []], ids=["rows", "none"])
def test_overwrite_is_atomic_for_readers(spark, lake, rows, partitioning, new):
    table = lake.table("t", partitioning)
    table.save(rows(OLD_ROWS))
    with watch_states(spark, table.full_name) as states:
        table.save(rows(new), "overwrite")
    assert states == [OLD_ROWS, new] and list_staged_paths(table) == []
    assert_rows_equal(
        spark.read.schema("id bigint, month string")
        .parquet(table.path)
        .select("id", "month"),
        new,
    )
    drop_database_from_catalog(table)
    assert_rows_equal(table.read(), new)


def test_rewrite_replaces_adds_and_drops_partitions_atomically(spark, table, rows):
    with watch_states(spark, table.full_name) as states:
        table.rewrite_partitions(rows(NEW_ROWS), [("01",), ("02",)])
    assert states == [OLD_ROWS, NEW_ROWS] and list_staged_paths(table) == []
    assert sorted(name[:8] for name in get_data_file_mtimes(table.path)) == [
        "month=02",
        "month=03",
    ]


@pytest.mark.parametrize(
    ("partitioning", "step"),
    [
        ({"month": "string"}, (Table, "_switch")),
        ({"month": "string"}, (Folder, "write_text", 2)),
        ({}, (Table, "_copy_in")),
        ({}, (Table, "_switch", 2)),
    ],
    ids=["before the swap", "inside the copy", "before the copy", "after the copy"],
)
def test_overwrite_with_schema_change_recovers_from_crash(
    spark, lake, rows, partitioning, step
):
    table = lake.table("t", partitioning)
    table.save(rows(OLD_ROWS))
    expected = [(str(row_id), month) for row_id, month in OLD_ROWS]
    with stop_at(*step), pytest.raises(SimulatedCrash):
        table.save(table.read().selectExpr("string(id) AS name", "month"), "overwrite")
    assert_rows_equal(Table.registered(spark, table.database, "t").read(), expected)
    drop_database_from_catalog(table)
    assert_rows_equal(table.read(), expected)
    assert table.open()
    drop_database_from_catalog(table)
    assert_rows_equal(table.read().select("name", "month"), expected)
    assert not any("_staged" in file for file in table.read().inputFiles())


def test_read_does_not_delete_files_during_pending_rewrite(table, rows):
    mtimes_before = get_data_file_mtimes(table.path)
    with stop_at(Table, "_apply"), pytest.raises(SimulatedCrash):
        table.rewrite_partitions(rows(NEW_ROWS), [("01",), ("02",)])
    assert_rows_equal(table.read(), NEW_ROWS)
    assert mtimes_before.items() < get_data_file_mtimes(table.path).items()


@pytest.mark.parametrize("move", [1, 2, 3, 4], ids=["plan", "file", "folder", "finish"])
def test_append_once_is_idempotent_after_crash_at_any_step(table, rows, move):
    with stop_at(Folder, "move", move), pytest.raises(SimulatedCrash):
        table.append_once(rows(NEW_ROWS), "a")
    drop_database_from_catalog(table)
    table.append_once(rows(NEW_ROWS), "a")
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)


def test_replace_partitions_handles_null_and_special_character_values(lake, rows):
    table = lake.table("t", {"month": "string"})
    partition_values = [None, "a/b: 100% 'ñ'"]
    table.save(rows([(1, value) for value in partition_values]))
    table.replace_partitions(
        rows([(2, value) for value in partition_values]), table.partitions()
    )
    assert_rows_equal(table.read(), [(2, value) for value in partition_values])


def test_rewrite_moves_rows_between_partitions(table):
    moved_df = table.read().withColumn(
        "month", when(col("id") == 1, "02").otherwise("03")
    )
    table.rewrite_partitions(moved_df, [("01",), ("02",), ("03",)])
    assert_rows_equal(table.read(), [(1, "02"), (2, "03"), (2, "03")])
    assert partitions(table) == ["month=02", "month=03"]


@pytest.mark.parametrize(
    "step", [("_switch", 1), ("_copy_in", 1), ("_switch", 2), ("_clear", 1)], ids=str
)
def test_rewrite_recovers_from_crash_during_swap(table, step):
    doubled_ids_df = table.read_partitions([("02",)]).withColumn("id", col("id") * 2)
    with stop_at(Table, *step), pytest.raises(SimulatedCrash):
        table.rewrite_partitions(doubled_ids_df, [("02",)], "double")
    drop_database_from_catalog(table)
    assert table.open() and table.has_load("double")
    assert_rows_equal(table.read(), [(1, "01"), (4, "02"), (4, "02")])


@pytest.mark.parametrize(
    "partitioning", [{"month": "string"}, {}], ids=["partitioned", "plain"]
)
def test_append_publishes_in_single_move_without_copying(
    spark, lake, rows, partitioning
):
    table = lake.table("t", partitioning)
    table.save(rows(OLD_ROWS))
    with patch.object(
        Folder, "move", autospec=True, side_effect=Folder.move
    ) as move_spy:
        with stop_at(Table, "_copy_in"):
            table.save(spark.range(0, 40, 1, 20).selectExpr("id", "'03' AS month"))
    assert sum("=" in call.args[1] for call in move_spy.call_args_list) == 1
    assert (
        spark.table(table.full_name).count()
        == spark.read.parquet(table.path).count()
        == 43
    )


def test_rewrite_preserves_file_count_without_per_file_moves(spark, table):
    multi_file_df = spark.range(0, 40, 1, 20).selectExpr(
        "id", "if(id % 2 = 0, '02', '03') AS month"
    )
    with patch.object(
        Folder, "move", autospec=True, side_effect=Folder.move
    ) as move_spy:
        table.rewrite_partitions(multi_file_df, [("02",)])
    assert [
        call.args[1] for call in move_spy.call_args_list if "month" in call.args[1]
    ] == ["month=03"]
    assert (
        len(get_data_file_mtimes(f"{table.path}/month=02")) == 20
        and table.read().count() == 41
    )


@pytest.mark.parametrize("first_mode", ["append", "overwrite"])
def test_partition_overwrite_does_not_depend_on_or_modify_session_conf(
    spark, table, rows, first_mode
):
    table.save(rows(OLD_ROWS[:1]), first_mode)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        with patch.object(
            spark.conf, "set", side_effect=AssertionError("the session is shared")
        ):
            table.replace_partitions(rows(NEW_ROWS), [("02",)])
            table.rewrite_partitions(rows(NEW_ROWS[1:]), [("03",)])
    assert_rows_equal(
        table.read(), [(1, "01")] * (2 if first_mode == "append" else 1) + NEW_ROWS
    )


def test_replace_partitions_does_not_truncate_table_in_static_overwrite_mode(
    spark, table, rows
):
    spark.sql(
        f"ALTER TABLE {table.full_name} SET SERDEPROPERTIES (partitionOverwriteMode = 'static')"
    )
    table.replace_partitions(rows(NEW_ROWS), [("02",)])
    assert_rows_equal(table.read(), [OLD_ROWS[0], NEW_ROWS[0]])
