"""Tests for the report and SQL jobs against a catalog database. Names are fictitious."""

from datetime import date

import pytest

from meterlake.jobs import reporting
from meterlake.jobs.maintenance import repair_duplicated_runs
from meterlake.plans import queries
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.session import session_settings
from meterlake.sources.files import Folder
from meterlake.sources.snapshots import read_curated_tables
from meterlake.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    collect_rows,
    run_duckdb_sql,
    stop_at,
)

RUN, EARLIER = date(2025, 5, 9), date(2025, 5, 2)


@pytest.fixture
def database(spark, lake) -> str:
    customers = [
        (1, ' Ana, "la" ', "T", "a@x.co", "1", run_date) for run_date in (EARLIER, RUN)
    ]
    transactions = [
        (10, 1, 7, "2025-01-01", 1.0, 2.0, None, EARLIER),
        (11, 1, None, None, 1.0, 2.0, None, RUN),
        (12, 1, 8, "2025-03-01", 1.0, 2.0, None, RUN),
        (13, 2, 7, "2025-04-01", 1.0, 2.0, None, RUN),
        (14, None, 7, "2025-04-01", 1.0, 2.0, None, RUN),
    ]
    lake.import_runs(CUSTOMERS, curated(spark, CUSTOMERS, customers))
    lake.import_runs(SUPPLIERS, curated(spark, SUPPLIERS, [(7, "Sol", "R", RUN)] * 3))
    lake.import_runs(TRANSACTIONS, curated(spark, TRANSACTIONS, transactions))
    return lake.database


def test_report_fans_out_on_duplicate_join_keys_and_sorts_newest_first(
    spark, database, tmp_path, capsys
):
    output_dir = str(tmp_path / "results")
    execution_id = reporting.run_report(spark, database, output_dir)
    report_df = reporting.read_report(spark, output_dir, execution_id).select(
        "transaccion_id", "nombre_cliente"
    )
    assert collect_rows(report_df) == [
        (n, ' Ana, "la" ') for n in [12] * 2 + [10] * 6 + [11] * 2
    ]
    stdout = capsys.readouterr().out
    assert (stdout.count("2025-03-01"), stdout.count("2025-01-01")) == (2, 3)
    first_part_file = tmp_path / "results" / min(get_data_file_mtimes(output_dir))
    assert first_part_file.read_text().startswith(
        "transaccion_id,nombre_cliente,nombre_proveedor,"
    )


def test_report_filters_by_run_date(spark, database, tmp_path):
    execution_id = reporting.run_report(
        spark, database, str(tmp_path), run_date=EARLIER
    )
    report_df = reporting.read_report(spark, str(tmp_path), execution_id)
    assert_rows_equal(report_df.select("transaccion_id"), [(10,)] * 6)


def test_report_is_complete_after_interrupted_repair(spark, lake, database, tmp_path):
    with stop_at(Table, "_copy_in"), pytest.raises(SimulatedCrash):
        repair_duplicated_runs(lake)
    report_df = reporting.read_report(
        spark, str(tmp_path), reporting.run_report(spark, database, str(tmp_path))
    )
    assert collect_rows(report_df.select("transaccion_id")) == [
        (n,) for n in (12, 12, 10, 10, 11, 11)
    ]


def test_sql_reads_all_rows_after_append_crashes_between_file_moves(
    spark, lake, database
):
    new_suppliers_df = curated(spark, SUPPLIERS, [(8, "Luz", "R", RUN)] * 4)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        with stop_at(Folder, "move", 3), pytest.raises(SimulatedCrash):
            lake.import_runs(SUPPLIERS, new_suppliers_df)
    assert (
        reporting.execute_in_database(
            spark, "FROM co_proveedores SELECT *", database
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    "statement",
    ["SELEKT 1", "SELECT * FROM nada", "SELECT raise_error(nombre) FROM co_clientes"],
)
def test_failed_statement_leaves_no_output_files(spark, database, tmp_path, statement):
    with pytest.raises(reporting.QueryFailedError):
        reporting.run_sql(spark, statement, database, str(tmp_path / "results"))
    assert get_data_file_mtimes(tmp_path / "results") == {}


def test_failed_report_prints_no_results(spark, tmp_path, capsys):
    with pytest.raises(reporting.QueryFailedError):
        reporting.run_report(spark, "no_such_database", str(tmp_path))
    assert "transaccion_id" not in capsys.readouterr().out
