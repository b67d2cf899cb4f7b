"""Tests for the star schema. All names and contact details are synthetic."""

from datetime import date

import pytest

from meterlake.jobs.warehousing import publish_star_schema, read_star_schema
from meterlake.operators.ranking import add_row_number
from meterlake.plans import star
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.session import session_settings
from meterlake.sources.warehouse import CatalogWarehouse
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    assert_rows_equal,
    curated,
    stop_at,
)

MARCH, JUNE, JULY = (date(2024, month, 1) for month in (3, 6, 7))


def make_customer(customer_id, name, run_date):
    return (customer_id, name, "T", "a@x.co", "1", run_date)


def make_transaction(transaction_id, customer_id, business_date):
    return (transaction_id, customer_id, 7, business_date, 1.0, 2.0, None, JUNE)


def test_facts_join_dimension_version_by_date_and_surrogate_keys_are_stable(
    spark, lake
):
    customers = [
        make_customer(9, "Ana", MARCH),
        make_customer(9, "Bea", JUNE),
        make_customer(2, "Eva", JUNE),
    ]
    transactions = [
        make_transaction(1, 9, "2020-01-01"),
        make_transaction(2, 9, "2024-05-31"),
        make_transaction(3, 9, None),
        make_transaction(4, 2, JULY),
    ]
    transactions += [
        make_transaction(5, 77, JUNE),
        make_transaction(6, None, JUNE),
        make_transaction(None, 9, JUNE),
    ]
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, customers * 2))
    lake.import_runs(SUPPLIERS, curated(spark, SUPPLIERS, [(7, "Sol", "R", JUNE)]))
    lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, transactions * 2))
    warehouse = CatalogWarehouse.scratch(spark)

    def publish_and_read_facts():
        publish_star_schema(spark, lake.database, warehouse)
        return read_star_schema(warehouse).select(
            "transaccion_id", "customer_key", "nombre_cliente"
        )

    unchanged_facts = [
        (1, 1, "Ana"),
        (2, 1, "Ana"),
        (3, 3, "Bea"),
        (5, 0, None),
        (6, 0, None),
    ]
    assert_rows_equal(publish_and_read_facts(), [*unchanged_facts, (4, 2, "Eva")])
    july_customers = [
        make_customer(1, "Ivo", JULY),
        make_customer(2, "Eva María", JULY),
        make_customer(9, "Bea", JULY),
    ]
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, july_customers))
    assert_rows_equal(publish_and_read_facts(), [*unchanged_facts, (4, 5, "Eva María")])
    assert_rows_equal(
        spark.table(f"{warehouse.schema}.{star.NULL_ID_FACT_TABLE}"),
        transactions[-1:] * 2,
    )
    expected_suppliers = [(0, *[None] * 6), (1, 7, "Sol", "R", 1, JUNE, None)]
    assert_rows_equal(
        spark.table(f"{warehouse.schema}.dim_proveedores"), expected_suppliers
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5_000, 1, 3).selectExpr(
        "id % 2 AS early", "id * 7919 % 5000 AS value"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        numbered_df = add_row_number(df, ["early", "value"], "key")
    assert len(numbered_df.inputFiles()) > 4
    assert_rows_equal(
        numbered_df,
        [(*row, key) for key, row in enumerate(sorted(df.collect()), start=1)],
    )


def test_facts_never_join_wrong_customer_during_key_reassignment(spark, lake):
    customers = [
        make_customer(1, "Ana", MARCH),
        make_customer(2, "Bea", MARCH),
        make_customer(3, "Eva", MARCH),
    ]
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, customers))
    lake.import_runs(SUPPLIERS, curated(spark, SUPPLIERS, [(7, "Sol", "R", JUNE)]))
    lake.import_runs(
        TRANSACTIONS,
        curated(spark, TRANSACTIONS, [make_transaction(n, n, JUNE) for n in (1, 2, 3)]),
    )
    warehouse = CatalogWarehouse.scratch(spark)
    publish_star_schema(spark, lake.database, warehouse)

    def read_facts():
        return read_star_schema(warehouse).select(
            "transaccion_id", "customer_key", "nombre_cliente", "supplier_key"
        )

    # Removing the second customer reassigns its surrogate key to the third.
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, customers[::2]), "overwrite")
    with pytest.raises(SimulatedCrash), stop_at(
        CatalogWarehouse, "replace_table", call=3
    ):
        publish_star_schema(spark, lake.database, warehouse)
    assert_rows_equal(
        read_facts(), [(1, 1, "Ana", 1), (2, 0, None, 1), (3, 0, None, 1)]
    )
    publish_star_schema(spark, lake.database, warehouse)
    assert_rows_equal(
        read_facts(), [(1, 1, "Ana", 1), (2, 0, None, 1), (3, 2, "Eva", 1)]
    )
