"""The command line: one command per job, with every location and date as an argument."""

import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs import (
    analysis,
    compaction,
    current_state,
    daily_run,
    erasure,
    intake,
    loads,
    maintenance,
    pseudonyms,
    reporting,
    retention,
    warehousing,
)
from meterlake.schema import CUSTOMERS, DAY_PARTITIONS, SUPPLIERS, TRANSACTIONS, Entity
from meterlake.session import create_session
from meterlake.sources import warehouse as warehouses
from meterlake.sources.csv_files import CsvDialect, read_lines
from meterlake.sources.lake import Lake
from meterlake.sources.results import ResultStore
from meterlake.sources.scratch import workspace
from meterlake.streaming import daily_totals
from meterlake.streaming import loads as stream_loads
from meterlake.streaming.runner import StreamRun, read_delivery_stream
from meterlake.streaming.waiting_room import PendingTransactionBuffer

log = logging.getLogger(__name__)

ENTITIES_BY_NAME = {
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "transactions": TRANSACTIONS,
}
FILE_FORMATS = ("parquet", "orc")
STREAMS = (
    *ENTITIES_BY_NAME,
    "customer-master",
    "unrepeated",
    "daily-totals",
    "report",
    "waiting-room",
)

# Credentials come from the environment, so that they show in no process list or job definition.
CREDENTIAL_ENV_VARS = {
    "user": "METERLAKE_WAREHOUSE_USER",
    "password": "METERLAKE_WAREHOUSE_PASSWORD",
}
SECRET_ENV_VAR = "METERLAKE_TOKEN_SECRET"


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.database, args.lake, args.format)


def _resolve_database(spark: SparkSession, args: Namespace) -> str:
    """The lake's database, with its tables registered from their folders if those are named."""
    if args.lake:
        _build_lake(spark, args).open()
    return args.database


def _build_csv_dialect(args: Namespace) -> CsvDialect:
    return CsvDialect(args.separator, args.escape, args.multi_line)


def _build_warehouse(spark: SparkSession, args: Namespace) -> warehouses.Warehouse:
    credentials = {
        option: os.environ.get(name) for option, name in CREDENTIAL_ENV_VARS.items()
    }
    if not args.warehouse.startswith("jdbc:"):
        return warehouses.CatalogWarehouse(spark, args.warehouse, args.schema)
    warehouses.require_settings(
        **{CREDENTIAL_ENV_VARS[k]: v for k, v in credentials.items()}
    )
    return warehouses.JdbcWarehouse(spark, args.warehouse, args.schema, credentials)


def _read_curated_rows(lake: Lake, entity: Entity) -> DataFrame:
    return lake.curated(entity).read().drop(*DAY_PARTITIONS)


def load(spark: SparkSession, args: Namespace) -> None:
    """Clean one CSV extract and store it in its curated table under the run date."""
    loads.load_extract(
        _build_lake(spark, args),
        ENTITIES_BY_NAME[args.entity],
        args.extract,
        args.run_date,
        args.mode,
        _build_csv_dialect(args),
        args.repair,
        args.measure_type,
        args.new_columns,
    )


def load_multi_line(spark: SparkSession, args: Namespace) -> None:
    """Load files whose quoted fields hold line breaks, and set their broken records aside."""
    entity = ENTITIES_BY_NAME[args.entity]
    loads.load_multi_line(
        _build_lake(spark, args), entity, args.extract, args.run_date, args.separator
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the waiting deliveries of a range of dates, each once and under its own date."""
    loads.backfill(
        _build_lake(spark, args),
        args.landing,
        args.first,
        args.last,
        _build_csv_dialect(args),
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Store the loads of a curated table, with the rows that each read and dropped; print the id."""
    table = _build_lake(spark, args).curated(ENTITIES_BY_NAME[args.entity])
    print(ResultStore(spark, args.output).save(loads.load_history(table)))


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the transaction report as CSV, show its first rows and print its execution id."""
    database = _resolve_database(spark, args)
    print(
        reporting.run_report(
            spark, database, args.output, run_date=args.run_date, gzip=args.gzip
        )
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Store the result of a SQL query over the curated tables and print its execution id."""
    print(
        reporting.run_sql(
            spark, args.statement, _resolve_database(spark, args), args.output
        )
    )


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Store the result of a check, analysis or model over a lake and print its execution id."""
    if args.lake and args.database:
        _build_lake(spark, args).open()
    run_on = analysis.analyze_lake if args.database else analysis.analyze_data
    result = run_on(
        spark, args.database or args.data, args.name, args.year, args.cutoff
    )
    print(ResultStore(spark, args.output).save(result))


def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored result."""
    ResultStore(spark, args.output).head(args.execution_id, args.rows).show(
        args.rows, False
    )


def warehouse_create(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables that are missing."""
    _build_warehouse(spark, args).create_tables()


def warehouse_load(spark: SparkSession, args: Namespace) -> None:
    """Append one run of the three curated tables to the warehouse."""
    warehousing.load_day(
        _build_lake(spark, args),
        _build_warehouse(spark, args),
        args.run_date,
        args.once,
    )


def warehouse_repair(spark: SparkSession, args: Namespace) -> None:
    """Reload the runs in which a warehouse table differs from the lake."""
    entity = ENTITIES_BY_NAME[args.entity]
    curated = _read_curated_rows(_build_lake(spark, args), entity)
    repairs = warehousing.sync_warehouse(
        curated, _build_warehouse(spark, args), entity, args.since
    )
    repairs.filter("repair <> 'kept'").show(100)


def warehouse_star(spark: SparkSession, args: Namespace) -> None:
    """Publish the lake to the warehouse as two versioned dimensions and a fact table."""
    warehousing.publish_star_schema(
        spark, _resolve_database(spark, args), _build_warehouse(spark, args)
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one date from the extracts to report and warehouse; after a stop, run it again."""
    extracts = {
        entity: getattr(args, name) for name, entity in ENTITIES_BY_NAME.items()
    }
    lake = _build_lake(spark, args)
    warehouse = _build_warehouse(spark, args)
    summary = daily_run.run_daily_pipeline(
        lake,
        extracts,
        args.output,
        warehouse,
        args.run_date,
        _build_csv_dialect(args),
        args.gzip,
    )
    print(summary.execution_id)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one run, or all runs, into the table with each record's current version."""
    lake = _build_lake(spark, args)
    entity = ENTITIES_BY_NAME[args.entity]
    rows = (
        lake.read_run(entity, args.run_date)
        if args.run_date
        else _read_curated_rows(lake, entity)
    )
    if entity is CUSTOMERS:
        current_state.merge_customers(lake, rows)
    else:
        current_state.merge_transactions(lake, rows)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the customer history and the table of current transactions from all runs."""
    lake = _build_lake(spark, args)
    current_state.write_customer_history(lake, _read_curated_rows(lake, CUSTOMERS))
    current_state.write_current_transactions(
        lake, _read_curated_rows(lake, TRANSACTIONS)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a curated table."""
    table = _build_lake(spark, args).curated(ENTITIES_BY_NAME[args.entity])
    compaction.compact_table(table, args.target_mb * 1024 * 1024)


def undo_doubled(spark: SparkSession, args: Namespace) -> None:
    """Bring the runs that were appended several times back to one append, and list them."""
    for repair in maintenance.repair_duplicated_runs(_build_lake(spark, args)):
        print(repair.table, repair.run_date, repair.rows_before, repair.rows_after)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the personal data of the customers that no run has named since the cutoff."""
    warehouse = _build_warehouse(spark, args) if args.warehouse else None
    archived = args.archive_database or retention.default_archive_database(
        args.database
    )
    if args.archive:
        Lake(spark, archived, args.archive).open()
    print(
        erasure.erase_former_customers(
            spark, _resolve_database(spark, args), args.cutoff, warehouse, archived
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move the runs before the cutoff to an archive, keeping the master rows that are still in force."""
    retention.archive_old_runs(
        spark, _resolve_database(spark, args), args.to, args.cutoff, args.to_database
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Bring a range of archived runs back into the lake."""
    archived = Lake(
        spark,
        args.archive_database or retention.default_archive_database(args.database),
        args.archive,
    )
    restored = retention.restore_runs(
        _resolve_database(spark, args), archived, args.first, args.last
    )
    for table, runs in restored.items():
        print(table, *runs)


def pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of the lake with tokens in place of customers; the secret is in the environment."""
    warehouses.require_settings(**{SECRET_ENV_VAR: os.environ.get(SECRET_ENV_VAR)})
    database = _resolve_database(spark, args)
    secret = os.environ[SECRET_ENV_VAR]
    pseudonyms.publish_pseudonymized(
        spark, database, args.to_database, args.to, secret, args.allow
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Sort the lines of a folder of CSV files into accepted and quarantined ones."""
    with workspace(spark) as store:
        lines = read_lines(spark, args.folder, store)
        quarantined = intake.quarantine_lines(lines, args.output, args.separator)
    quarantined.groupBy("reason").count().show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process deliveries as they arrive in the landing folder, resuming from the checkpoint."""
    lake = _build_lake(spark, args)
    progress = StreamRun(args.checkpoint, args.interval)

    def arriving(entity: Entity) -> DataFrame:
        folder = f"{args.landing}/{entity.extract}"
        return read_delivery_stream(
            spark, folder, entity, dialect=_build_csv_dialect(args)
        )

    match args.name:
        case "customer-master":
            query = stream_loads.upsert_customers(arriving(CUSTOMERS), lake, progress)
        case "unrepeated":
            query = stream_loads.deduplicate_deliveries(
                arriving(TRANSACTIONS), TRANSACTIONS, lake, progress
            )
        case "daily-totals":
            query = daily_totals.maintain_daily_totals(
                arriving(TRANSACTIONS), lake, progress
            )
        case "report":
            masters = [
                _read_curated_rows(lake, entity) for entity in (CUSTOMERS, SUPPLIERS)
            ]
            output = lake.table("informe_continuo").path
            query = stream_loads.append_to_report(
                arriving(TRANSACTIONS), *masters, output, progress
            )
        case "waiting-room":
            streams = map(arriving, (TRANSACTIONS, CUSTOMERS))
            known = _read_curated_rows(lake, CUSTOMERS)
            query = PendingTransactionBuffer(lake).start(*streams, known, progress)
        case _:
            entity = ENTITIES_BY_NAME[args.name]
            query = stream_loads.load_deliveries(
                arriving(entity), entity, lake, progress
            )
    query.awaitTermination()


def _lake_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--lake", required=required, help="root folder of the lake")
    parser.add_argument(
        "--database", required=True, help="catalog database of its tables"
    )
    parser.add_argument("--format", default="parquet", choices=FILE_FORMATS)


def _csv_options(parser: ArgumentParser) -> None:
    parser.add_argument("--separator", default=CsvDialect.separator)
    parser.add_argument(
        "--escape", default=CsvDialect.escape, help="what precedes an inner quote"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )


def _warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="a jdbc: URL or a folder"
    )
    parser.add_argument("--schema", default=warehouses.DEFAULT_SCHEMA)


def _run_date_option(parser: ArgumentParser) -> None:
    parser.add_argument("--run-date", type=date.fromisoformat, help="yyyy-mm-dd")


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def _gzip_option(parser: ArgumentParser, default: bool = False) -> None:
    parser.add_argument(
        "--gzip",
        action=BooleanOptionalAction,
        default=default,
        help="compress the report",
    )


def _entity_argument(parser: ArgumentParser) -> None:
    parser.add_argument("entity", choices=ENTITIES_BY_NAME)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterlake", description=__doc__)
    parser.add_argument(
        "--metastore", action="store_true", help="use the cluster's Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    options = command(
        load, _entity_argument, _lake_options, _csv_options, _run_date_option
    )
    options.add_argument("--extract", required=True, help="CSV file or folder")
    options.add_argument("--mode", default="append", choices=loads.LOAD_MODES)
    options.add_argument(
        "--repair", action="store_true", help="recover unreadable values first"
    )
    options.add_argument(
        "--measure-type", default="float", help="or double, or decimal(18,2)"
    )
    options.add_argument(
        "--new-columns", action="store_true", help="widen the table if need be"
    )

    options = command(
        load_multi_line, _entity_argument, _lake_options, _run_date_option
    )
    options.add_argument("--extract", required=True, help="CSV file or folder")
    options.add_argument("--separator", default=CsvDialect.separator)

    options = command(backfill, _lake_options, _csv_options)
    options.add_argument(
        "--landing", required=True, help="folder of the waiting deliveries"
    )
    options.add_argument("--first", type=date.fromisoformat, default=date.min)
    options.add_argument("--last", type=date.fromisoformat, default=date.max)

    options = command(
        run,
        _lake_options,
        _csv_options,
        _warehouse_options,
        _output_option,
        _run_date_option,
    )
    _gzip_option(options, default=True)
    for name in ENTITIES_BY_NAME:
        options.add_argument(f"--{name}", required=True, help="CSV file or folder")

    command(history, _entity_argument, _lake_options, _output_option)

    _lake_options(
        command(report, _output_option, _run_date_option, _gzip_option), required=False
    )

    options = command(sql, _output_option)
    _lake_options(options, required=False)
    options.add_argument("statement")

    options = command(analyze, _output_option)
    options.add_argument(
        "name", choices=sorted(analysis.ANALYSES), metavar="name", help="%(choices)s"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--database", help="catalog database of a lake's tables")
    source.add_argument("--data", help="a folder of Parquet snapshots")
    options.add_argument(
        "--lake", help="root folder of the lake, if the catalog does not know it"
    )
    options.add_argument("--format", default="parquet", choices=FILE_FORMATS)
    options.add_argument(
        "--year", type=int, help="for the analyses that cover one year"
    )
    options.add_argument(
        "--cutoff", type=date.fromisoformat, help="for the models that hold rows out"
    )

    options = command(show, _output_option)
    options.add_argument("execution_id")
    options.add_argument("--rows", type=int, default=5)

    command(warehouse_create, _warehouse_options)

    options = command(
        warehouse_load, _lake_options, _warehouse_options, _run_date_option
    )
    options.add_argument(
        "--once", action="store_true", help="skip tables that have this run"
    )

    options = command(
        warehouse_repair, _entity_argument, _lake_options, _warehouse_options
    )
    options.add_argument("--since", type=date.fromisoformat, required=True)

    _lake_options(command(warehouse_star, _warehouse_options), required=False)

    options = command(merge, _lake_options, _run_date_option)
    options.add_argument("entity", choices=("customers", "transactions"))

    command(rebuild, _lake_options)

    options = command(compact, _entity_argument, _lake_options)
    options.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )

    command(undo_doubled, _lake_options)

    options = command(erase)
    _lake_options(options, required=False)
    _warehouse_options(options, required=False)
    options.add_argument(
        "--archive", help="root folder of the archive, if the catalog does not know it"
    )
    options.add_argument(
        "--archive-database", help="its database; by default <database>_archivo"
    )
    options.add_argument("--cutoff", type=date.fromisoformat, required=True)

    options = command(archive)
    _lake_options(options, required=False)
    options.add_argument("--cutoff", type=date.fromisoformat, required=True)
    options.add_argument("--to", required=True, help="root folder of the archive")
    options.add_argument(
        "--to-database", help="its database; by default <database>_archivo"
    )

    options = command(restore)
    _lake_options(options, required=False)
    options.add_argument("--archive", required=True, help="root folder of the archive")
    options.add_argument(
        "--archive-database", help="its database; by default <database>_archivo"
    )
    options.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first run date"
    )
    options.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last run date, included"
    )

    options = command(pseudonymize)
    _lake_options(options, required=False)
    options.add_argument("--to", required=True, help="root folder of the copy")
    options.add_argument("--to-database", required=True, help="its database")
    options.add_argument(
        "--allow", nargs="*", default=[], help="further columns that may be copied"
    )

    options = command(screen, _output_option)
    options.add_argument("folder")
    options.add_argument("--separator", default=";")

    options = command(stream, _lake_options, _csv_options)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--landing", required=True, help="folder in which deliveries arrive"
    )
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    options.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Returns 0, or 1 if the job was refused or failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        args.job(spark or create_session(metastore=args.metastore), args)
    except (PySparkException, RuntimeError, ValueError, LookupError, OSError) as error:
        log.error("%s failed: %s", args.job.__name__, error)
        return 1
    return 0
