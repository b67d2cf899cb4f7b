"""Tests for erasing former customers from all data stores. All personal data is fictitious."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake.jobs import current_state, warehousing
from meterlake.jobs.erasure import IncompleteErasureError, erase_former_customers
from meterlake.jobs.retention import archive_old_runs
from meterlake.plans import star
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import CatalogWarehouse
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    stop_at,
    write_text,
)
from tests.test_maintenance import (
    RUN_DATES,
    make_customer,
    read_curated,
    make_transaction,
)
from tests.test_warehouse import make_derby_warehouse

CUTOFF = date(2024, 10, 1)
CUSTOMER_ROWS = [
    make_customer(1, 0),
    make_customer(1, 1),
    make_customer(2, 1),
    make_customer(4, 2),
]


def read_all_parquet_values(*folders: str | Path) -> str:
    """Return the contents of all Parquet files under the folders, including hidden ones, as a string."""
    roots = (Path(str(folder).removeprefix("file:")) for folder in folders)
    files = (path for root in roots for path in root.rglob("*.parquet"))
    return str([pq.ParquetFile(path).read().to_pydict() for path in files])


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_removes_pii_and_preserves_amounts(spark, lake, stopped):
    transactions = [
        make_transaction(1, 0, "privado"),
        make_transaction(3, 0, "privado"),
        make_transaction(None, 0),
        make_transaction(4, 1),
        make_transaction(2, 2),
    ]
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, CUSTOMER_ROWS))
    table = lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, transactions))
    mtimes_before = get_data_file_mtimes(f"{table.path}/year=2024/month=09/day=27")
    if stopped:
        with stop_at(Table, "_clear"), pytest.raises(SimulatedCrash):
            erase_former_customers(spark, lake.database, CUTOFF)
    assert erase_former_customers(spark, lake.database, CUTOFF) == (1 if stopped else 2)
    assert erase_former_customers(spark, lake.database, CUTOFF) == 0
    assert_rows_equal(read_curated(lake, CUSTOMERS), CUSTOMER_ROWS[2:])
    assert_rows_equal(
        read_curated(lake, TRANSACTIONS),
        [make_transaction(None, 0, None)] * 2 + transactions[2:],
    )
    assert (
        spark.sql(f"SHOW PARTITIONS {lake.curated(CUSTOMERS).full_name}").count() == 2
    )
    assert (
        get_data_file_mtimes(f"{table.path}/year=2024/month=09/day=27") == mtimes_before
    )
    stored_values = read_all_parquet_values(lake.root)
    assert (
        "privado" not in stored_values
        and "Nombre 1" not in stored_values
        and "Nombre 2" in stored_values
    )


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_resumed_erasure_propagates_to_derived_tables_and_warehouse(
    spark, lake, tmp_path, kind
):
    def make_row(transaction_id, customer_id, comment, run_index=0):
        return (
            transaction_id,
            customer_id,
            None,
            None,
            1.5,
            2.0,
            comment,
            RUN_DATES[run_index],
        )

    transactions = [
        make_row(7, 1, "privado"),
        make_row(None, 1, "privado"),
        make_row(1, 2, "nota", 2),
    ]
    customers_df = curated(spark, CUSTOMERS, CUSTOMER_ROWS)
    transactions_df = curated(spark, TRANSACTIONS, transactions)
    lake.import_runs(CUSTOMERS, customers_df)
    lake.import_runs(TRANSACTIONS, transactions_df)
    lake.import_runs(SUPPLIERS, curated(spark, SUPPLIERS, []))
    history = current_state.write_customer_history(lake, customers_df)
    current_state.merge_transactions(lake, transactions_df)
    warehouse = CatalogWarehouse(
        spark, str(tmp_path / "warehouse"), f"{lake.database}_public"
    )
    warehouse = (
        make_derby_warehouse(spark, lake.database) if kind == "jdbc" else warehouse
    )
    warehouse.create_tables()
    # The warehouse also has a late row for a former customer, and a customer missing from the lake.
    warehouse.append(
        CUSTOMERS,
        curated(
            spark, CUSTOMERS, [*CUSTOMER_ROWS, make_customer(1, 2), make_customer(9, 0)]
        ),
    )
    warehouse.append(TRANSACTIONS, transactions_df)
    warehousing.publish_star_schema(spark, lake.database, warehouse)
    spark.sql(f"DROP TABLE {history.full_name}")

    with stop_at(Table, "_copy_in", 2), pytest.raises(SimulatedCrash):
        erase_former_customers(spark, lake.database, CUTOFF, warehouse)
    assert erase_former_customers(spark, lake.database, CUTOFF, warehouse) == 1

    expected = [make_row(7, None, None), make_row(None, None, None), transactions[2]]
    assert_rows_equal(
        warehouse.read(CUSTOMERS), [*CUSTOMER_ROWS[2:], make_customer(9, 0)]
    )
    assert_rows_equal(warehouse.read(TRANSACTIONS), expected)
    assert_rows_equal(
        warehouse.read_table(star.NULL_ID_FACT_TABLE, "cliente_id"), expected[1:2]
    )
    facts_df = warehousing.read_star_schema(warehouse).select(
        "transaccion_id", "customer_key", "nombre_cliente"
    )
    assert_rows_equal(facts_df, [(7, 0, None), (1, 2, "Nombre 2")])
    assert_rows_equal(history.read().select("cliente_id"), [(2,), (4,)])
    assert_rows_equal(
        current_state.get_transaction_master(lake).read().drop("business_month"),
        expected[::2],
    )
    stored_values = read_all_parquet_values(tmp_path)
    assert (
        "privado" not in stored_values
        and "Nombre 1" not in stored_values
        and "Nombre 2" in stored_values
    )


def test_erasure_includes_archived_runs(spark, lake, tmp_path):
    transactions = [make_transaction(3, 0, "privado"), make_transaction(4, 0)]
    for entity, rows in (
        (CUSTOMERS, CUSTOMER_ROWS),
        (SUPPLIERS, []),
        (TRANSACTIONS, transactions),
    ):
        lake.import_runs(entity, curated(spark, entity, rows))
    archive = archive_old_runs(
        spark, lake.database, str(tmp_path / "archive"), RUN_DATES[1]
    )
    assert erase_former_customers(spark, lake.database, CUTOFF) == 3
    assert_rows_equal(
        read_curated(archive, TRANSACTIONS),
        [make_transaction(None, 0, None), transactions[1]],
    )
    assert "privado" not in read_all_parquet_values(
        tmp_path
    ) and "Nombre 1" not in read_all_parquet_values(tmp_path)


def test_orphaned_staging_files_abort_erasure_before_modifying_lake(spark, lake):
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, CUSTOMER_ROWS))
    table = lake.import_runs(
        TRANSACTIONS, curated(spark, TRANSACTIONS, [make_transaction(1, 0, "privado")])
    )
    table.read().write.partitionBy(*table.partitioning).parquet(
        f"{lake.root}/_staged/{table.name}/killed"
    )
    with pytest.raises(IncompleteErasureError, match="_staged/co_transacciones/killed"):
        erase_former_customers(spark, lake.database, CUTOFF)
    assert_rows_equal(read_curated(lake, CUSTOMERS), CUSTOMER_ROWS)
