"""Tests for merging into the master tables. Names and contact details are fictitious."""

from datetime import date

import pytest

from meterlake.jobs import current_state
from meterlake.jobs.current_state import merge_customers, merge_transactions
from meterlake.schema import CUSTOMERS, TRANSACTIONS
from meterlake.sources.tables import Table
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    drop_database_from_catalog,
    stop_at,
)

OLD, NEW = date(2025, 1, 3), date(2025, 1, 10)


def make_transaction(transaction_id, month, amount, run_date):
    return (
        transaction_id,
        1,
        None,
        month and date(2024, month, 1),
        amount,
        0.0,
        None,
        run_date,
    )


EXISTING_ROWS = [
    make_transaction(1, 1, 1.0, OLD),
    make_transaction(2, 2, NAN, OLD),
    make_transaction(3, 3, 3.0, NEW),
    make_transaction(None, 3, 9.0, OLD),
]
INCOMING_ROWS = [
    make_transaction(1, None, 1.0, NEW),
    make_transaction(2, 2, NAN, NEW),
    make_transaction(3, 3, 99.0, OLD),
    make_transaction(4, 2, 4.0, NEW),
    *[make_transaction(None, 3, 9.0, NEW)] * 2,
]
EXPECTED_MERGED_ROWS = [
    (*INCOMING_ROWS[0], "unknown"),
    (*INCOMING_ROWS[1], "2024-02"),
    (*EXISTING_ROWS[2], "2024-03"),
    (*INCOMING_ROWS[3], "2024-02"),
]


@pytest.fixture
def master(spark, lake) -> Table:
    merge_transactions(lake, curated(spark, TRANSACTIONS, EXISTING_ROWS))
    return current_state.get_transaction_master(lake)


def test_merge_replaces_outdated_versions(spark, lake, master):
    march_mtimes = get_data_file_mtimes(f"{master.path}/business_month=2024-03")
    outcomes_df = merge_transactions(lake, curated(spark, TRANSACTIONS, INCOMING_ROWS))
    assert_rows_equal(outcomes_df, [(1, "updated"), (2, "kept"), (4, "inserted")])
    assert_rows_equal(master.read(), EXPECTED_MERGED_ROWS)
    assert get_data_file_mtimes(f"{master.path}/business_month=2024-03") == march_mtimes


def test_merge_is_idempotent(spark, lake, master):
    merge_transactions(lake, curated(spark, TRANSACTIONS, INCOMING_ROWS))
    mtimes_before = get_data_file_mtimes(master.path)
    assert merge_transactions(
        lake, curated(spark, TRANSACTIONS, INCOMING_ROWS + EXISTING_ROWS)
    ).isEmpty()
    assert get_data_file_mtimes(master.path) == mtimes_before
    assert_rows_equal(
        lake.table("transacciones_maestro_sin_id").read(),
        [EXISTING_ROWS[-1], *INCOMING_ROWS[-2:]],
    )


@pytest.mark.parametrize(("step", "call"), [("_apply", 2), ("_clear", 2)])
def test_merge_can_be_retried_after_crash(spark, lake, master, step, call):
    with stop_at(Table, step, call), pytest.raises(SimulatedCrash):
        merge_transactions(lake, curated(spark, TRANSACTIONS, INCOMING_ROWS))
    drop_database_from_catalog(master)
    merge_transactions(lake, curated(spark, TRANSACTIONS, INCOMING_ROWS))
    assert_rows_equal(master.read(), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_customer_merge_is_independent_of_delivery_order(spark, lake, order):
    def make_customer(customer_id, name, run_date):
        return (customer_id, name, "T", "a@x.co", "1", run_date)

    deliveries = [
        [make_customer(1, "Zoe", OLD), make_customer(2, "Eva", OLD)],
        [
            make_customer(1, "Ana", NEW),
            make_customer(1, "Bea", NEW),
            make_customer(3, "Ivo", NEW),
        ],
    ]
    for index in order:
        merge_customers(lake, curated(spark, CUSTOMERS, deliveries[index]))
    master_df = current_state.get_customer_master(lake).read()
    assert_rows_equal(
        master_df.select("cliente_id", "nombre", "first_seen", "updated_on"),
        [(1, "Bea", OLD, NEW), (2, "Eva", OLD, OLD), (3, "Ivo", NEW, NEW)],
    )


def test_small_delivery_does_not_rewrite_existing_customer_files(spark, lake):
    def make_customers_df(start_id, end_id, run_date):
        attribute_exprs = [
            f"md5(concat(id, '{name}{run_date}')) AS {name}"
            for name in CUSTOMERS.attributes
        ]
        run_date_expr = f"DATE '{run_date}' AS fecha_ejecucion"
        return spark.range(start_id, end_id).selectExpr(
            "id AS cliente_id", *attribute_exprs, run_date_expr
        )

    master = current_state.get_customer_master(lake)
    merge_customers(lake, make_customers_df(0, 5000, OLD))
    mtimes_before = get_data_file_mtimes(master.versions.path)
    merge_customers(lake, make_customers_df(4950, 5050, NEW))
    assert mtimes_before.items() < get_data_file_mtimes(master.versions.path).items()
    date_cols = ["first_seen", "updated_on"]
    assert_rows_equal(
        master.read().groupBy(date_cols).count(),
        [(OLD, OLD, 4950), (OLD, NEW, 50), (NEW, NEW, 50)],
    )
    with stop_at(Table, "_clear", 2), pytest.raises(SimulatedCrash):
        merge_customers(lake, make_customers_df(2000, 5050, NEW))
    drop_database_from_catalog(master.versions)
    assert_rows_equal(
        master.read().groupBy(date_cols).count(),
        [(OLD, OLD, 2000), (OLD, NEW, 3000), (NEW, NEW, 50)],
    )
    assert master.versions.read().count() == 5050


def test_rebuild_overwrites_current_and_null_id_tables(spark, lake):
    for rows in (INCOMING_ROWS, EXISTING_ROWS):
        table = current_state.write_current_transactions(
            lake, curated(spark, TRANSACTIONS, rows)
        )
    assert_rows_equal(
        table.read().select("transaccion_id", "n_versions"), [(1, 1), (2, 1), (3, 1)]
    )
    assert_rows_equal(lake.table("transacciones_sin_id").read(), EXISTING_ROWS[-1:])
