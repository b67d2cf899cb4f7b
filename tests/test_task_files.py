"""Tests for file moves that run in Spark tasks on the executors."""

from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from meterlake.sources import files, task_files
from meterlake.sources.files import Folder
from tests.support import (
    SimulatedCrash,
    get_data_file_mtimes,
    drop_database_from_catalog,
    write_text,
)

SPECIAL_CHARS_VALUE = "a/b: 100% ñ?"


@pytest.fixture
def many_files(spark, monkeypatch):
    """Lower the driver-side move limit and return a factory for DataFrames that write `num_files` files to one partition."""
    monkeypatch.setattr(files, "_MOST_OWN_MOVES", 2)
    return lambda num_files: spark.range(0, num_files, 1, num_files).selectExpr(
        "id", f"'{SPECIAL_CHARS_VALUE}' AS month"
    )


@pytest.fixture
def table(lake, many_files):
    table = lake.table("numbers", {"month": "string"})
    table.save(many_files(1))
    return table


def test_append_driver_call_count_is_independent_of_file_count(
    spark, table, many_files
):
    mtimes_before = get_data_file_mtimes(table.path)
    call_counts = []
    for num_files in (3, 12):
        with patch.object(
            Folder, "_resolve", autospec=True, side_effect=Folder._resolve
        ) as resolve_spy:
            table.save(many_files(num_files))
        call_counts.append(resolve_spy.call_count)
    assert call_counts[0] == call_counts[1]
    assert (
        spark.table(table.full_name).count() == 16
        and mtimes_before.items() < get_data_file_mtimes(table.path).items()
    )
    assert len(list(Path(table.path).glob("*/.part-*.crc"))) == 16


def test_append_once_is_idempotent_after_crash_between_file_moves(table, many_files):
    original_move_files = task_files.move_files

    def move_two_files_then_crash(spark, source, target, names):
        original_move_files(spark, source, target, names[:2])
        raise SimulatedCrash

    with patch.object(
        task_files, "move_files", move_two_files_then_crash
    ), pytest.raises(SimulatedCrash):
        table.append_once(many_files(6), "a")
    drop_database_from_catalog(table)
    assert not table.append_once(many_files(6), "a")
    assert table.read().count() == 7


def test_move_files_skips_already_moved_files_and_fails_on_missing_files(
    spark, tmp_path
):
    write_text(tmp_path / "from" / "waiting")
    write_text(tmp_path / "to" / "arrived")
    source, target = (f"file:{tmp_path}/{name}" for name in ("from", "to"))
    task_files.move_files(spark, source, target, ["arrived", "waiting"])
    assert sorted(get_data_file_mtimes(tmp_path)) == ["to/arrived", "to/waiting"]
    with pytest.raises(Py4JJavaError, match="FileNotFoundError"):
        task_files.move_files(spark, source, target, ["lost"])


def test_can_open_detects_storage_inaccessible_to_executors(spark, tmp_path):
    folders = [
        f"file:{tmp_path}",
        f"file:{tmp_path}/missing",
        f"unknown://host{tmp_path}",
    ]
    assert [task_files.can_open(spark, folder) for folder in folders] == [
        True,
        False,
        False,
    ]
