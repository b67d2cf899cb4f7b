"""End-to-end tests for the load jobs, backfill and daily pipeline, from CSV files to tables."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from meterlake.jobs import daily_run, reporting
from meterlake.schema import ENTITIES, TRANSACTIONS
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import CatalogWarehouse
from tests.extract_files import (
    EXPECTED_CLEANED_ROWS,
    EXPECTED_REPORT_ROWS,
    RUN_DATE,
    write_delivery,
    expected_curated_rows,
    write_extract,
)
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
    write_text,
)

EARLIER_RUN_DATE = date(2025, 5, 2)


@pytest.fixture
def start_run(spark, lake, tmp_path):
    """Yield a daily pipeline runner. On teardown, verify the output matches one uninterrupted run."""
    warehouse = CatalogWarehouse(
        spark, str(tmp_path / "warehouse"), f"{lake.database}_public"
    )
    warehouse.create_tables()
    extracts = {e: write_extract(tmp_path, e) for e in ENTITIES}
    output_dir = str(tmp_path / "results")

    def run_pipeline(extract_overrides=()):
        return daily_run.run_daily_pipeline(
            lake,
            {**extracts, **dict(extract_overrides)},
            output_dir,
            warehouse,
            RUN_DATE,
        )

    yield run_pipeline
    rerun_result = run_pipeline()
    assert rerun_result.stages_run == []
    assert (
        collect_rows(
            reporting.read_report(spark, output_dir, rerun_result.execution_id)
        )
        == EXPECTED_REPORT_ROWS
    )
    for entity in ENTITIES:
        assert_rows_equal(lake.curated(entity).read(), expected_curated_rows(entity))
        assert_rows_equal(
            warehouse.read(entity),
            [(*row, RUN_DATE) for row in EXPECTED_CLEANED_ROWS[entity]],
        )


def test_pipeline_writes_report_as_gzipped_csv(start_run, tmp_path):
    report_dir = tmp_path / "results" / start_run().execution_id
    parts = [
        gzip.decompress((report_dir / name).read_bytes())
        for name in get_data_file_mtimes(report_dir)
    ]
    assert parts and all(
        part.startswith(b"transaccion_id,nombre_cliente,") for part in parts
    )


def test_pipeline_resumes_after_supplier_load(start_run, tmp_path):
    with pytest.raises(AnalysisException):
        start_run({TRANSACTIONS: str(tmp_path / "late.csv")})
    assert not (tmp_path / "results").exists()
    copy_stages = [f"copy {entity.table}" for entity in ENTITIES]
    assert start_run().stages_run == ["load co_transacciones", "report", *copy_stages]
