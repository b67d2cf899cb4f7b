"""End-to-end daily pipeline: ingest the extracts, generate the report and load the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from meterlake.jobs.loads import load_extract
from meterlake.jobs.reporting import run_report
from meterlake.jobs.warehousing import load_day
from meterlake.schema import ENTITIES, Entity
from meterlake.sources.csv_files import DEFAULT_DIALECT, CsvDialect
from meterlake.sources.lake import Lake
from meterlake.sources.results import ResultStore
from meterlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunSummary:
    """The report's execution id and the stages executed by this attempt."""

    execution_id: str
    stages_run: list[str]


def run_daily_pipeline(
    lake: Lake,
    extract_paths: Mapping[Entity, str],
    output_path: str,
    warehouse: Warehouse,
    run_date: date | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
    gzip: bool = True,
) -> RunSummary:
    """Load the three extracts, write the report and copy the run to the warehouse.

    A failure aborts all downstream stages. Each stage records its completion with its output
    rather than in a separate log, so a restart skips completed stages wherever the run failed.

    The daily report covers the entire lake and is several times larger than it as plain text, so
    the CSV part files are compressed unless ``gzip`` is false.
    """
    run_date = run_date or date.today()
    stages_run = []
    for entity in ENTITIES:
        if load_extract(lake, entity, extract_paths[entity], run_date, "once", dialect):
            stages_run.append(f"load {entity.table}")
    execution_id = f"report-{run_date}"
    if not ResultStore(lake.spark, output_path).has(execution_id):
        run_report(lake.spark, lake.database, output_path, execution_id, gzip=gzip)
        stages_run.append("report")
    stages_run += [
        f"copy {table}" for table in load_day(lake, warehouse, run_date, once=True)
    ]
    return RunSummary(execution_id, stages_run)
