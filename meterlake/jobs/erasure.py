"""Erase former customers from the lake, its archive, its derived tables and the warehouse.

Customer rows are deleted. Their transactions have the customer id and comment set to null, but
retain amounts and consumption for accounting. Each table is updated atomically, and only where needed.

The lake is the only source for identifying former customers, so it is erased last. A restart can
therefore find every customer still present in any table, without persisting a list of their ids.
"""

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterlake.jobs.current_state import DERIVED_TABLES, get_derived_table
from meterlake.jobs.retention import default_archive_database
from meterlake.operators.joins import lookup_join
from meterlake.plans.star import (
    CUSTOMER_DIMENSION,
    FACT_TABLE,
    NULL_ID_FACT_TABLE,
    remap_to_unknown_member,
)
from meterlake.schema import CUSTOMERS, RUN_DATE, TRANSACTIONS
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import Materializer, workspace
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CUSTOMER_KEY = CUSTOMERS.key


class IncompleteErasureError(RuntimeError):
    """Raised when orphaned staging data from an interrupted job still contains former customers."""


def find_former_customers(dfs: Iterable[DataFrame], cutoff: date) -> DataFrame:
    """Return the ids of customers whose latest run date across all inputs is before ``cutoff``."""
    activity_df = reduce(
        DataFrame.union, (df.select(_CUSTOMER_KEY, RUN_DATE) for df in dfs)
    )
    last_seen_df = (
        activity_df.dropna(subset=_CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY)
        .agg(F.max(RUN_DATE).alias(RUN_DATE))
    )
    return last_seen_df.filter(col(RUN_DATE) < cutoff).select(_CUSTOMER_KEY)


def apply_erasure(df: DataFrame, former_ids_df: DataFrame) -> DataFrame:
    """Drop former customers' rows or, for transactions, null out their customer id and comment."""
    if TRANSACTIONS.key not in df.columns:
        return lookup_join(df, former_ids_df, _CUSTOMER_KEY, "left_anti")
    flagged_df = lookup_join(
        df, former_ids_df.withColumn("_former", lit(True)), _CUSTOMER_KEY
    )
    masked_columns = {
        name: when(col("_former").isNull(), col(name))
        for name in (_CUSTOMER_KEY, "comentarios")
    }
    return flagged_df.withColumns(masked_columns).drop("_former")


def _find_affected_partitions(
    df: DataFrame, former_ids_df: DataFrame, *columns: str
) -> list[tuple]:
    """Return the distinct values of ``columns`` in former customers' rows.

    With no columns, the result is a single empty tuple if any row matches.
    """
    matched_df = lookup_join(
        df.select(_CUSTOMER_KEY, *columns), former_ids_df, _CUSTOMER_KEY, "left_semi"
    )
    return [
        tuple(row)[1:]
        for row in matched_df.select(lit(0), *columns).distinct().collect()
    ]


def _erase_table(table: Table, former_ids_df: DataFrame) -> None:
    partitions = _find_affected_partitions(
        table.read(), former_ids_df, *table.partitioning
    )
    if partitions and table.partitioning:
        table.rewrite_partitions(
            table.arrange(
                apply_erasure(table.read_partitions(partitions), former_ids_df)
            ),
            partitions,
        )
    elif partitions:
        table.save(apply_erasure(table.read(), former_ids_df), "overwrite")
    log.info("Rewrote %d parts of %s", len(partitions), table.full_name)


def _erase_star_schema(
    warehouse: Warehouse, former_ids_df: DataFrame, materialize: Materializer
) -> None:
    """Remap former customers' facts to the unknown member, then delete their dimension rows."""
    table_name = CUSTOMER_DIMENSION.table
    key = CUSTOMER_DIMENSION.key
    dimension_df = warehouse.read_table(table_name, key)
    surrogate_keys_df = materialize(
        lookup_join(dimension_df, former_ids_df, _CUSTOMER_KEY, "left_semi").select(key)
    )
    if surrogate_keys_df.isEmpty():
        return
    if warehouse.has_table(FACT_TABLE):
        facts_df = warehouse.read_table(FACT_TABLE, TRANSACTIONS.key)
        warehouse.replace_table(
            FACT_TABLE,
            remap_to_unknown_member(facts_df, CUSTOMER_DIMENSION, surrogate_keys_df),
        )
    warehouse.replace_table(table_name, apply_erasure(dimension_df, former_ids_df))


def _erase_warehouse(
    warehouse: Warehouse, former_ids_df: DataFrame, materialize: Materializer
) -> dict[str, DataFrame]:
    """Erase former customers from existing warehouse tables and return any orphaned staging data."""
    table_names = (
        CUSTOMERS.table,
        TRANSACTIONS.table,
        NULL_ID_FACT_TABLE,
        CUSTOMER_DIMENSION.table,
    )
    existing_tables = list(filter(warehouse.has_table, table_names))
    if not existing_tables:
        raise LookupError(f"The warehouse has none of the tables {table_names}")
    for entity in (
        entity
        for entity in (CUSTOMERS, TRANSACTIONS)
        if entity.table in existing_tables
    ):
        df = warehouse.read(entity)
        if affected_runs := _find_affected_partitions(df, former_ids_df, RUN_DATE):
            warehouse.replace_runs(
                entity,
                apply_erasure(df, former_ids_df),
                [run_date for (run_date,) in affected_runs],
            )
    if NULL_ID_FACT_TABLE in existing_tables and _find_affected_partitions(
        df := warehouse.read_table(NULL_ID_FACT_TABLE, _CUSTOMER_KEY), former_ids_df
    ):
        warehouse.replace_table(NULL_ID_FACT_TABLE, apply_erasure(df, former_ids_df))
    if CUSTOMER_DIMENSION.table in existing_tables:
        _erase_star_schema(warehouse, former_ids_df, materialize)
    return {
        location: df
        for name in existing_tables
        for location, df in warehouse.leftovers(name).items()
    }


def erase_former_customers(
    spark: SparkSession,
    database: str,
    cutoff: date,
    warehouse: Warehouse | None = None,
    archive_database: str | None = None,
) -> int:
    """Erase customers that appear in no run on or after ``cutoff``, and return their count.

    This also covers the database's master tables, history, current transactions and archive, where
    they exist. If a ``warehouse`` is given, its table copies and star schema are included. The
    current version of each record is not recomputed.

    An interrupted job may have left staging data that this job is not allowed to delete. If it
    contains former customers, ``IncompleteErasureError`` reports its locations before the lake is
    modified, so the erasure can be rerun after cleanup.
    """
    customers, transactions = (
        Table.registered(spark, database, e.table) for e in (CUSTOMERS, TRANSACTIONS)
    )
    # If a derived table is missing from the catalog, look for it under the curated tables' root path.
    lake = Lake(
        spark, database, customers.path.rpartition("/")[0], customers.file_format
    )
    derived_tables = (
        Table.find(spark, database, name) or get_derived_table(lake, name)
        for name in DERIVED_TABLES
    )
    archive_db = archive_database or default_archive_database(database)
    archived_tables = filter(
        None,
        (
            Table.find(spark, archive_db, table.name)
            for table in (transactions, customers)
        ),
    )
    source_tables = [*archived_tables, transactions, customers]
    tables = [table for table in (*derived_tables, *source_tables) if table.open()]
    with workspace(spark) as materialize:
        former_ids_df = materialize(
            find_former_customers((table.read() for table in source_tables), cutoff)
        )
        orphaned_data = (
            _erase_warehouse(warehouse, former_ids_df, materialize) if warehouse else {}
        )
        for table in tables:
            orphaned_data |= table.leftovers()
        if affected_locations := [
            location
            for location, df in orphaned_data.items()
            if _find_affected_partitions(df, former_ids_df)
        ]:
            raise IncompleteErasureError(
                f"Remove what stopped jobs left in {affected_locations}, then erase again"
            )
        for table in tables:
            _erase_table(table, former_ids_df)
        return former_ids_df.count()
