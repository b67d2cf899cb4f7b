"""Run batch jobs on a data directory. Each writes to a new scratch location and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from meterlake.jobs import current_state, intake, pseudonyms, reporting, warehousing
from meterlake.operators.joins import union_tables
from meterlake.plans.current import UPDATED_ON
from meterlake.plans.extracts import clean_customers, clean_transactions
from meterlake.schema import CUSTOMERS, DELIVERY_DATE, ENTITIES, TRANSACTIONS
from meterlake.sources.lake import Lake, register_snapshot_views
from meterlake.sources.scratch import scratch_path
from meterlake.sources.snapshots import read_csv_lines, read_curated, read_deliveries
from meterlake.sources.warehouse import CatalogWarehouse

# Placeholder for demos only. A real secret is supplied by the caller and is never persisted.
DEMO_SECRET = "clave-de-prueba"
PSEUDONYMIZED_COLUMNS = (
    "transaction_token customer_token proveedor_id tipo_cliente email_token phone_token "
    "nombre_proveedor region fecha valor consumo_kwh fecha_ejecucion year month day"
).split()


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction report as CSV under an execution id and read it back, newest first."""
    output_path = scratch_path(spark, "results")
    execution_id = reporting.run_report(
        spark, register_snapshot_views(spark, data_dir), output_path
    )
    return reporting.read_report(spark, output_path, execution_id)


def orc_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated transactions to an ORC catalog table, partitioned by run date."""
    lake = Lake.scratch(spark, "orc")
    return lake.import_runs(
        TRANSACTIONS, read_curated(spark, data_dir, TRANSACTIONS)
    ).read()


def transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with the latest version of each transaction, partitioned by business month."""
    transactions_df = read_curated(spark, data_dir, TRANSACTIONS)
    return current_state.write_current_transactions(
        Lake.scratch(spark), transactions_df
    ).read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with one row per customer validity period."""
    customers_df = read_curated(spark, data_dir, CUSTOMERS)
    return current_state.write_customer_history(
        Lake.scratch(spark), customers_df
    ).read()


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master table from the lake and upsert the pending deliveries."""
    lake = Lake.scratch(spark)
    current_state.merge_customers(lake, read_curated(spark, data_dir, CUSTOMERS))
    incoming_df = clean_customers(read_deliveries(spark, data_dir, CUSTOMERS))
    current_state.merge_customers(lake, incoming_df, DELIVERY_DATE)
    return current_state.get_customer_master(lake).read()


def transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending deliveries into the transaction master and return it with each id's outcome."""
    lake = Lake.scratch(spark)
    current_state.merge_transactions(lake, read_curated(spark, data_dir, TRANSACTIONS))
    incoming_df = clean_transactions(read_deliveries(spark, data_dir, TRANSACTIONS))
    outcomes_df = current_state.merge_transactions(lake, incoming_df, DELIVERY_DATE)
    merged_df = (
        current_state.get_transaction_master(lake)
        .read()
        .join(outcomes_df, TRANSACTIONS.key, "left")
    )
    outcome = coalesce("outcome", lit("kept")).alias("outcome")
    return merged_df.select(*TRANSACTIONS.columns, UPDATED_ON, outcome)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the branch office files and return them with their reasons."""
    return intake.quarantine_lines(
        read_csv_lines(spark, data_dir), scratch_path(spark, "lines")
    )


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read branch office transactions into a common schema, regardless of each file's column order."""
    return intake.read_by_header(
        read_csv_lines(spark, data_dir), scratch_path(spark, "headers")
    )


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected customer rows and return them with every validation rule they failed."""
    raw_df = read_deliveries(spark, data_dir, CUSTOMERS)
    return intake.quarantine_customers(Lake.scratch(spark), raw_df, "deliveries").read()


def pseudonymize_lake(
    spark: SparkSession, data_dir: str, secret: str = DEMO_SECRET
) -> DataFrame:
    """Publish the three analyst tables with ids and contact details tokenized, and return their union."""
    database = register_snapshot_views(spark, data_dir)
    target_lake = Lake.scratch(spark)
    published_lake = pseudonyms.publish_pseudonymized(
        spark, database, target_lake.database, target_lake.root, secret
    )
    return union_tables(
        {entity.table: published_lake.curated(entity).read() for entity in ENTITIES},
        PSEUDONYMIZED_COLUMNS,
    )


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the facts joined to the dimension versions they reference."""
    warehouse = CatalogWarehouse.scratch(spark)
    warehousing.publish_star_schema(
        spark, register_snapshot_views(spark, data_dir), warehouse
    )
    return warehousing.read_star_schema(warehouse)
