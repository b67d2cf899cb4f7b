"""Tests for repairing duplicated runs. Names and contact details are fictitious."""

from datetime import date

import pytest

from meterlake.jobs.maintenance import RunRepair, repair_duplicated_runs
from meterlake.schema import DAY_PARTITIONS, TRANSACTIONS
from meterlake.sources.tables import Table
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    stop_at,
)

RUN_DATES = [date(2024, 9, 20), date(2024, 9, 27), date(2024, 10, 4)]


def make_transaction(customer_id, run_index, comment="nota"):
    return (1, customer_id, None, None, NAN, 2.0, comment, RUN_DATES[run_index])


def make_customer(customer_id, run_index):
    return (
        customer_id,
        f"Nombre {customer_id}",
        "T",
        "a@x.co",
        "1",
        RUN_DATES[run_index],
    )


def read_curated(lake, entity):
    return lake.curated(entity).read().drop(*DAY_PARTITIONS)


def test_repair_only_deduplicates_runs_appended_multiple_times(spark, lake):
    first_run_rows = [
        make_transaction(1, 0),
        make_transaction(None, 0),
        make_transaction(3, 0),
        make_transaction(3, 0),
    ]
    second_run_rows = [
        make_transaction(1, 1),
        make_transaction(2, 1),
        make_transaction(2, 1),
    ]
    stored_rows = first_run_rows * 2 + second_run_rows + [make_transaction(1, 2)] * 3
    table = lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, stored_rows))
    mtimes_before = get_data_file_mtimes(f"{table.path}/year=2024/month=09/day=27")
    expected_repairs = [
        RunRepair(table.name, RUN_DATES[0], 8, 4),
        RunRepair(table.name, RUN_DATES[2], 3, 1),
    ]
    assert repair_duplicated_runs(lake) == expected_repairs
    assert repair_duplicated_runs(lake) == []
    assert (
        get_data_file_mtimes(f"{table.path}/year=2024/month=09/day=27") == mtimes_before
    )
    lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, second_run_rows))
    with stop_at(Table, "_copy_in"), pytest.raises(SimulatedCrash):
        repair_duplicated_runs(lake)
    repair_duplicated_runs(lake)
    assert_rows_equal(
        read_curated(lake, TRANSACTIONS),
        [*first_run_rows, *second_run_rows, make_transaction(1, 2)],
    )
