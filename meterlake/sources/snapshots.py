"""Readers for the business tables used by the analyses.

``data_dir`` is either a folder with one ``<name>.parquet`` snapshot per table, or a reference
to a lake database as returned by ``catalog_data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import (
    CUSTOMERS,
    DELIVERY_DATE,
    SUPPLIERS,
    TRANSACTIONS,
    Entity,
    to_ddl,
    quoted,
)
from meterlake.sources.key_counts import get_hot_keys
from meterlake.sources.tables import Table

CSV_LINES = "lineas_csv"
WAREHOUSE_EXPORTS = {CUSTOMERS: "dwh_clientes", TRANSACTIONS: "dwh_transacciones"}

_CATALOG_PREFIX = "catalog:"


def catalog_data_dir(database: str) -> str:
    """Return the ``data_dir`` value that reads tables from a catalog database."""
    return _CATALOG_PREFIX + database


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_catalog_table(
    spark: SparkSession, database: str, name: str, sized: bool = False
) -> DataFrame:
    """Read a catalog view or table, including any change committed by an interrupted job.

    With ``sized``, Spark gets size statistics for a partitioned table and can decide whether to broadcast it.
    """
    if table := Table.find(spark, database, name):
        return table.read_sized() if sized else table.read()
    return spark.table(f"{quoted(database)}.{quoted(name)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    column_types: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table. ``column_types`` selects only those columns and skips schema inference for snapshots.

    A catalog table is refreshed first and keeps its own format and types, except that decimals
    are cast to double, the type the analyses compute with.
    """
    if str(data_dir).startswith(_CATALOG_PREFIX):
        df = read_catalog_table(spark, data_dir.removeprefix(_CATALOG_PREFIX), name)
        df = df.select(*column_types) if column_types else df
        decimal_columns = [
            column for column, dtype in df.dtypes if dtype.startswith("decimal")
        ]
        return df.withColumns(
            {column: df[column].cast("double") for column in decimal_columns}
        )
    if column_types is None:
        return spark.read.parquet(table_path(data_dir, name))
    return (
        spark.read.schema(to_ddl(column_types))
        .parquet(table_path(data_dir, name))
        .select(*column_types)
    )


def read_curated(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all runs of an entity's curated table, without the partition columns."""
    return read_table(spark, data_dir, entity.table, entity.curated_types)


def read_curated_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the curated transactions, customers and suppliers, in that order."""
    return tuple(
        read_curated(spark, data_dir, entity)
        for entity in (TRANSACTIONS, CUSTOMERS, SUPPLIERS)
    )


def read_hot_keys(spark: SparkSession, data_dir: str) -> dict[str, list[int]] | None:
    """Return the hot customer and supplier key buckets of the transactions table, if collected at load time."""
    is_catalog = str(data_dir).startswith(_CATALOG_PREFIX)
    table = (
        Table.find(spark, data_dir.removeprefix(_CATALOG_PREFIX), TRANSACTIONS.table)
        if is_catalog
        else None
    )
    return table and get_hot_keys(table)


def read_deliveries(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw rows that are pending ingestion, with their delivery date."""
    column_types = {**entity.extract_types, DELIVERY_DATE: "date"}
    return read_table(spark, data_dir, entity.extract, column_types)


def read_csv_lines(
    spark: SparkSession, data_dir: str, name: str = CSV_LINES
) -> DataFrame:
    """Read the branch offices' files as one row per line: file name, line number and text."""
    column_types = {"archivo": "string", "num_linea": "bigint", "texto": "string"}
    return read_table(spark, data_dir, name, column_types)


def read_warehouse_export(
    spark: SparkSession, data_dir: str, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Read the warehouse export of the transactions or customers table."""
    return read_table(spark, data_dir, WAREHOUSE_EXPORTS[entity], entity.curated_types)
