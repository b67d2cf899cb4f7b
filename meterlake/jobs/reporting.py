"""Jobs that query the curated tables of a database and store the result as CSV."""

import logging
import re
from collections.abc import Callable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.plans.report import transaction_report
from meterlake.schema import CUSTOMERS, DAY_PARTITIONS, SUPPLIERS, TRANSACTIONS
from meterlake.session import clone_session
from meterlake.sources.lake import day_partition
from meterlake.sources.results import ResultStore
from meterlake.sources.snapshots import (
    catalog_data_dir,
    read_hot_keys,
    read_catalog_table,
)
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)

# Row count and distinct id count for every partition of the three curated tables.
PARTITION_INVENTORY = """
    SELECT table_name, year, month, day, count(*) AS n_rows, count(DISTINCT id) AS n_ids
    FROM (
        SELECT 'co_clientes' AS table_name, year, month, day, cliente_id AS id FROM co_clientes
        UNION ALL
        SELECT 'co_proveedores', year, month, day, proveedor_id FROM co_proveedores
        UNION ALL
        SELECT 'co_transacciones', year, month, day, transaccion_id FROM co_transacciones
    )
    GROUP BY table_name, year, month, day
"""


class QueryFailedError(RuntimeError):
    """Raised when a query is invalid or fails during execution. No result is stored."""


def _store_query_result(
    store: ResultStore,
    build_query: Callable[[], DataFrame],
    execution_id: str | None,
    gzip: bool = False,
) -> str:
    try:
        execution_id = store.save(build_query(), execution_id, gzip)
    except (PySparkException, Py4JJavaError) as error:
        log.error("The query failed: %s", error)
        raise QueryFailedError(str(error)) from error
    log.info("Stored the result %s in %s", execution_id, store.location)
    return execution_id


def execute_in_database(
    spark: SparkSession, statement: str, database: str
) -> DataFrame:
    """Run SQL, resolving unqualified table names against ``database``.

    The statement runs in a cloned session with the same configuration, so the caller's current
    database is unchanged and the caller's temporary views cannot shadow a table. Referenced tables
    fully reflect any change that an interrupted job has already committed.
    """
    session = clone_session(spark)
    identifiers = set(re.findall(r"\w+", statement.lower()))
    session.catalog.setCurrentDatabase(database)
    for table_name in identifiers & {
        row.tableName for row in session.sql("SHOW TABLES").collect()
    }:
        if table := Table.find(session, database, table_name):
            table.open(finish=False)
    return session.sql(statement)


def run_sql(
    spark: SparkSession, statement: str, database: str, output_path: str
) -> str:
    """Run a SQL query against a database, store the result and return its new execution id."""
    store = ResultStore(spark, output_path)
    return _store_query_result(
        store, lambda: execute_in_database(spark, statement, database), None
    )


def run_report(
    spark: SparkSession,
    database: str,
    output_path: str,
    execution_id: str | None = None,
    run_date: date | None = None,
    gzip: bool = False,
) -> str:
    """Store the transaction report, newest first, print a preview and return its execution id.

    If ``run_date`` is given, only that run's transactions are reported. If ``gzip`` is set, the CSV
    part files are compressed.
    """

    def build_report() -> DataFrame:
        transactions = read_catalog_table(spark, database, TRANSACTIONS.table)
        customers = read_catalog_table(spark, database, CUSTOMERS.table)
        suppliers = read_catalog_table(spark, database, SUPPLIERS.table, sized=True)
        if run_date:
            for partition_col, value in zip(DAY_PARTITIONS, day_partition(run_date)):
                transactions = transactions.filter(col(partition_col) == value)
        hot_keys = read_hot_keys(spark, catalog_data_dir(database))
        return transaction_report(transactions, customers, suppliers, hot_keys)

    store = ResultStore(spark, output_path)
    execution_id = _store_query_result(store, build_report, execution_id, gzip)
    store.head(execution_id).show()
    return execution_id


def read_report(spark: SparkSession, output_path: str, execution_id: str) -> DataFrame:
    """Read a stored report, preserving its newest-first order."""
    return ResultStore(spark, output_path).read(execution_id, in_order=True)
