"""Tests for the catalog and JDBC warehouses. JDBC tests use the embedded Derby database bundled with Spark."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from meterlake.jobs import warehousing
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.sources.files import Folder
from meterlake.sources.tables import Table, TableMismatchError
from meterlake.sources.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    MissingSettingError,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    get_physical_plan,
    stop_at,
    watch_states,
)

RUN_DATES = [date(2025, 1, day) for day in (3, 10, 17, 24, 31)]
EXPECTED_ERRORS = (PySparkException, Py4JJavaError, LookupError)


def make_transaction(transaction_id, run_date, amount=1.5):
    return (transaction_id, None, 7, None, amount, 0.0, " largo" * 100, run_date)


def make_derby_warehouse(spark, name: str) -> JdbcWarehouse:
    return JdbcWarehouse(
        spark, f"jdbc:derby:memory:{name};create=true", "energia", connections=2
    )


@pytest.fixture(params=["catalog", "jdbc"])
def new_warehouse(request, spark, tmp_path, new_name):
    if request.param == "jdbc":
        return make_derby_warehouse(spark, new_name)
    return CatalogWarehouse(spark, str(tmp_path / "warehouse"), f"{new_name}_public")


@pytest.fixture
def warehouse(new_warehouse):
    new_warehouse.create_tables()
    return new_warehouse


@pytest.fixture
def filled_lake(spark, lake):
    # The customer record is synthetic.
    lake.import_runs(
        CUSTOMERS,
        curated(spark, CUSTOMERS, [(1, "A", "B", "a@x.co", "1", RUN_DATES[0])]),
    )
    lake.import_runs(
        SUPPLIERS,
        curated(
            spark, SUPPLIERS, [(7, "S", "R", run_date) for run_date in RUN_DATES[:2]]
        ),
    )
    transactions = [
        make_transaction(1, RUN_DATES[0]),
        make_transaction(2, RUN_DATES[1]),
        make_transaction(2, RUN_DATES[1]),
        make_transaction(None, RUN_DATES[1]),
    ]
    lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, transactions))
    return lake


def test_load_day_loads_only_requested_run_and_is_optionally_idempotent(
    filled_lake, warehouse
):
    assert (
        len(warehousing.load_day(filled_lake, warehouse, RUN_DATES[1], once=True)) == 3
    )
    assert warehousing.load_day(filled_lake, warehouse, RUN_DATES[1], once=True) == []
    assert_rows_equal(warehouse.read(CUSTOMERS), [])
    assert_rows_equal(
        warehouse.read(TRANSACTIONS),
        [
            make_transaction(2, RUN_DATES[1]),
            make_transaction(2, RUN_DATES[1]),
            make_transaction(None, RUN_DATES[1]),
        ],
    )
    warehousing.load_day(filled_lake, warehouse, RUN_DATES[1])
    assert_rows_equal(warehouse.read(SUPPLIERS), [(7, "S", "R", RUN_DATES[1])] * 2)


def test_read_run_uses_partition_pruning(filled_lake):
    run_df = filled_lake.read_run(TRANSACTIONS, RUN_DATES[1])
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(
        run_df
    ) and "PartitionFilters: [isnotnull" in get_physical_plan(run_df)


def test_load_day_does_not_create_missing_tables(filled_lake, new_warehouse):
    with pytest.raises(EXPECTED_ERRORS):
        warehousing.load_day(filled_lake, new_warehouse, RUN_DATES[0])


def test_load_day_skips_remaining_tables_after_first_failure(
    spark, filled_lake, warehouse
):
    suppliers_table = filled_lake.curated(SUPPLIERS)
    suppliers_table.save(
        spark.sql("SELECT 1 other, '2025' year, '01' month, '03' day"), "overwrite"
    )
    with pytest.raises(TableMismatchError):
        warehousing.load_day(filled_lake, warehouse, RUN_DATES[0])
    assert [
        warehouse.read(entity).count()
        for entity in (CUSTOMERS, SUPPLIERS, TRANSACTIONS)
    ] == [1, 0, 0]


def test_task_failure_leaves_no_partial_load(spark, warehouse):
    transactions_df = curated(
        spark, TRANSACTIONS, [make_transaction(n, RUN_DATES[0]) for n in range(20)]
    ).repartition(2)
    failing_amount = when(col("transaccion_id") == 19, raise_error("lost")).otherwise(
        col("valor")
    )
    with pytest.raises(EXPECTED_ERRORS):
        warehouse.append(
            TRANSACTIONS, transactions_df.withColumn("valor", failing_amount), "run"
        )
    assert warehouse.read(TRANSACTIONS).isEmpty()
    assert warehouse.append(TRANSACTIONS, transactions_df, "run")


@pytest.mark.parametrize(
    "earlier", [RUN_DATES[0], RUN_DATES[1]], ids=["new run", "known run"]
)
@pytest.mark.parametrize(
    "step",
    [
        (Folder, "move", 1),
        (Folder, "move", 2),
        (Folder, "move", 3),
        (Folder, "write_text", 2),
    ],
)
def test_interrupted_publish_is_atomic_and_retry_adds_no_duplicates(
    spark, tmp_path, new_name, earlier, step
):
    warehouse = CatalogWarehouse(spark, str(tmp_path), new_name)
    warehouse.create_tables()
    warehouse.append(
        TRANSACTIONS, curated(spark, TRANSACTIONS, [make_transaction(-1, earlier)] * 8)
    )
    transactions_df = curated(
        spark, TRANSACTIONS, [make_transaction(n, RUN_DATES[1]) for n in range(100)]
    ).repartition(4)
    with stop_at(*step), pytest.raises(SimulatedCrash):
        warehouse.append(TRANSACTIONS, transactions_df)
    parquet_df = spark.read.schema(transactions_df.schema).parquet(
        warehouse.table(TRANSACTIONS).path
    )
    assert parquet_df.count() in (8, 108)
    assert spark.table(f"{new_name}.co_transacciones").count() in (8, 108)
    assert warehouse.read(TRANSACTIONS).count() in (8, 108)
    warehouse.append(TRANSACTIONS, transactions_df)
    assert warehouse.read(TRANSACTIONS).count() == 108


def test_writes_are_atomic_for_catalog_readers(spark):
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.create_tables()
    initial_rows = [make_transaction(1, RUN_DATES[0])]
    appended_rows = [
        make_transaction(2, RUN_DATES[0]),
        make_transaction(3, RUN_DATES[1]),
    ]
    replacement_rows = [make_transaction(4, RUN_DATES[0])]
    warehouse.append(TRANSACTIONS, curated(spark, TRANSACTIONS, initial_rows))
    mtimes_before = get_data_file_mtimes(warehouse.root)
    with watch_states(spark, f"{warehouse.schema}.co_transacciones") as states, stop_at(
        Table, "_copy_in"
    ):
        warehouse.append(TRANSACTIONS, curated(spark, TRANSACTIONS, appended_rows))
        assert mtimes_before.items() < get_data_file_mtimes(warehouse.root).items()
        warehouse.replace_runs(
            TRANSACTIONS, curated(spark, TRANSACTIONS, replacement_rows), RUN_DATES[:2]
        )
    assert (
        states == [initial_rows, initial_rows + appended_rows, replacement_rows]
        and len(get_data_file_mtimes(warehouse.root)) == 1
    )


def test_failed_load_reports_table_cleans_up_and_resumes_from_failed_table(
    spark, filled_lake, warehouse
):
    warehouse.append(
        TRANSACTIONS, curated(spark, TRANSACTIONS, [make_transaction(9, RUN_DATES[0])])
    )
    crash_points = {
        CatalogWarehouse: (Table, "_publish", 3),
        JdbcWarehouse: (JdbcWarehouse, "_transaction", 5),
    }
    with stop_at(*crash_points[type(warehouse)]), pytest.raises(
        SimulatedCrash, match="in the table co_transacciones"
    ):
        warehousing.load_day(filled_lake, warehouse, RUN_DATES[0], once=True)
    assert_rows_equal(warehouse.read(TRANSACTIONS), [make_transaction(9, RUN_DATES[0])])
    assert warehouse.leftovers(TRANSACTIONS.table) == {}
    assert warehousing.load_day(filled_lake, warehouse, RUN_DATES[0], once=True) == [
        TRANSACTIONS.table
    ]
    assert [
        warehouse.read(entity).count()
        for entity in (CUSTOMERS, SUPPLIERS, TRANSACTIONS)
    ] == [1, 1, 2]


def test_duplicates_from_task_retry_are_not_published(spark, new_name, monkeypatch):
    warehouse = make_derby_warehouse(spark, new_name)
    warehouse.create_tables()
    original_write = JdbcWarehouse._write

    def write_with_duplicates(self, df, *args, **options):
        original_write(self, df.unionByName(df), *args, **options)

    monkeypatch.setattr(JdbcWarehouse, "_write", write_with_duplicates)
    with pytest.raises(RuntimeError, match="does not hold"):
        warehouse.append(
            TRANSACTIONS,
            curated(spark, TRANSACTIONS, [make_transaction(1, RUN_DATES[0])]),
        )
    assert warehouse.read(TRANSACTIONS).isEmpty()


def test_load_recovers_from_single_task_retry(spark, new_name, monkeypatch):
    warehouse = make_derby_warehouse(spark, new_name)
    warehouse.create_tables()
    warehouse.append(
        TRANSACTIONS, curated(spark, TRANSACTIONS, [make_transaction(9, RUN_DATES[0])])
    )
    original_write = JdbcWarehouse._write
    write_counts = iter([2, 1])

    def write_with_retry(self, df, table, mode, **options):
        for _ in range(next(write_counts) if mode == "append" else 1):
            original_write(self, df, table, mode, **options)

    monkeypatch.setattr(JdbcWarehouse, "_write", write_with_retry)
    transactions = [
        make_transaction(1, RUN_DATES[0]),
        make_transaction(1, RUN_DATES[0]),
    ]
    warehouse.replace_runs(
        TRANSACTIONS, curated(spark, TRANSACTIONS, transactions), [RUN_DATES[0]]
    )
    assert_rows_equal(warehouse.read(TRANSACTIONS), transactions)


def test_missing_or_invalid_settings_are_rejected(spark):
    for warehouse_cls in (CatalogWarehouse, JdbcWarehouse):
        with pytest.raises(MissingSettingError, match="warehouse, schema"):
            warehouse_cls(spark, "", "")
    with pytest.raises(ValueError, match="schema name"):
        JdbcWarehouse(spark, "jdbc:derby:memory:unused", "a; DROP TABLE b")


def test_sync_reloads_only_runs_that_differ(spark, warehouse):
    out_of_range_date, unchanged_date, missing_date, modified_date, orphaned_date = (
        RUN_DATES
    )
    lake_rows = [
        make_transaction(1, out_of_range_date),
        make_transaction(2, unchanged_date),
        make_transaction(3, missing_date),
        make_transaction(4, modified_date),
        make_transaction(4, modified_date),
    ]
    warehouse_rows = [
        make_transaction(9, out_of_range_date),
        make_transaction(2, unchanged_date),
        make_transaction(4, modified_date),
        make_transaction(4, modified_date, 9.0),
        make_transaction(5, orphaned_date),
    ]
    warehouse.append(TRANSACTIONS, curated(spark, TRANSACTIONS, warehouse_rows))
    lake_df = curated(spark, TRANSACTIONS, lake_rows)
    assert_rows_equal(
        warehousing.sync_warehouse(lake_df, warehouse, TRANSACTIONS, unchanged_date),
        [
            (unchanged_date, "kept", 1, 1),
            (missing_date, "loaded", 0, 1),
            (modified_date, "replaced", 2, 2),
            (orphaned_date, "removed", 1, 0),
        ],
    )
    assert_rows_equal(
        warehouse.read(TRANSACTIONS),
        [make_transaction(9, out_of_range_date), *lake_rows[1:]],
    )
    resync_report_df = warehousing.sync_warehouse(
        lake_df, warehouse, TRANSACTIONS, unchanged_date
    )
    assert {row.repair for row in resync_report_df.collect()} == {"kept"}


def test_sync_preserves_files_of_unchanged_runs(spark, tmp_path, new_name):
    warehouse = CatalogWarehouse(spark, str(tmp_path), new_name)
    warehouse.create_tables()
    warehouse.append(
        TRANSACTIONS, curated(spark, TRANSACTIONS, [make_transaction(1, RUN_DATES[0])])
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    lake_df = curated(
        spark,
        TRANSACTIONS,
        [make_transaction(1, RUN_DATES[0]), make_transaction(2, RUN_DATES[1])],
    )
    warehousing.sync_warehouse(lake_df, warehouse, TRANSACTIONS, RUN_DATES[0])
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
