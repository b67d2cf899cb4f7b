"""Jobs that load runs from the lake into the warehouse, reconcile them, and publish a star schema."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from meterlake.plans import star
from meterlake.quality.reconciliation import run_repairs
from meterlake.schema import ENTITIES, RUN_DATE, TRANSACTIONS, Entity
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import Materializer, materialize, workspace
from meterlake.sources.snapshots import read_catalog_table
from meterlake.sources.warehouse import Warehouse, require_settings

log = logging.getLogger(__name__)


def load_day(
    lake: Lake, warehouse: Warehouse, run_date: date | None = None, once: bool = False
) -> list[str]:
    """Append one run of each curated table to the warehouse table of the same name.

    Customers are loaded first, then suppliers, then transactions. Each table loads atomically, and
    the first failure aborts the job with an error naming the table. With ``once``, the load is
    idempotent: tables that already loaded this run with ``once`` are skipped, so repeating the call
    resumes a failed load. Returns the names of the loaded tables.
    """
    require_settings(lake=lake.root, database=lake.database, warehouse=warehouse)
    run_date = run_date or date.today()
    loaded_tables = []
    load_key = str(run_date) if once else None
    for entity in ENTITIES:
        try:
            was_loaded = warehouse.append(
                entity, lake.read_run(entity, run_date), load_key
            )
        except Exception as error:
            message = f"The load of {run_date} failed in the table {entity.table}, after loading {loaded_tables}"
            log.error(message)
            error.add_note(message)
            raise
        if was_loaded:
            log.info("Copied the run %s of %s to the warehouse", run_date, entity.table)
            loaded_tables.append(entity.table)
    return loaded_tables


def sync_warehouse(
    curated_df: DataFrame, warehouse: Warehouse, entity: Entity, since: date
) -> DataFrame:
    """Reconcile the warehouse with ``curated_df`` for every run date on or after ``since``.

    Only mismatched dates are reloaded. Each call recomputes the diff, so an interrupted sync is safe
    to rerun. Returns each date with its repair action and its row counts before and after.
    """
    target_df = warehouse.read(entity)
    source_df = curated_df.select(*target_df.columns)
    repairs_df = materialize(run_repairs(source_df, target_df, since))
    mismatched_dates = [
        row[RUN_DATE] for row in repairs_df.filter(col("repair") != "kept").collect()
    ]
    if mismatched_dates:
        warehouse.replace_runs(
            entity,
            source_df.filter(col(RUN_DATE).isin(mismatched_dates)),
            mismatched_dates,
        )
    log.info("Reloaded %d runs of %s", len(mismatched_dates), entity.table)
    counts_after_df = (
        warehouse.read(entity).filter(col(RUN_DATE) >= since).groupBy(RUN_DATE).count()
    )
    return materialize(
        repairs_df.join(counts_after_df, RUN_DATE, "left").select(
            RUN_DATE,
            "repair",
            "rows_before",
            coalesce("count", lit(0)).alias("rows_after"),
        )
    )


def _detach_stale_foreign_keys(
    warehouse: Warehouse,
    dimensions: dict[star.Dimension, DataFrame],
    materializer: Materializer,
) -> None:
    """Remap facts to the unknown member if the new ``dimensions`` drop or reassign their surrogate keys."""
    existing_facts_df = facts_df = warehouse.read_table(
        star.FACT_TABLE, TRANSACTIONS.key
    )
    for dimension, dimension_df in dimensions.items():
        published_df = warehouse.read_table(dimension.table, dimension.key)
        stale_keys_df = materializer(
            star.find_stale_surrogate_keys(dimension, published_df, dimension_df)
        )
        if not stale_keys_df.isEmpty():
            log.warning("Some keys of %s are being renumbered", dimension.table)
            facts_df = star.remap_to_unknown_member(facts_df, dimension, stale_keys_df)
    if facts_df is not existing_facts_df:
        warehouse.replace_table(star.FACT_TABLE, facts_df)


def publish_star_schema(
    spark: SparkSession, database: str, warehouse: Warehouse
) -> None:
    """Rebuild the warehouse's two dimension tables and its fact table from the lake's current state.

    Transactions with a null id go to a separate table. Each table is replaced atomically, dimensions
    first. Surrogate keys are stable when later runs are added, so after an interruption the existing
    facts still join to the right versions. Erasing, archiving or backfilling runs does renumber keys.
    Existing facts with such a key are first remapped to the unknown member, so that none is lost or
    attributed to the wrong member.
    """
    require_settings(database=database, warehouse=warehouse)
    curated_dfs = {
        e: read_catalog_table(spark, database, e.table).select(*e.curated_types)
        for e in ENTITIES
    }
    with workspace(spark) as materializer:
        dimensions = {
            dim: star.build_dimension(dim, curated_dfs[dim.entity], materializer)
            for dim in star.DIMENSIONS
        }
        if warehouse.has_table(star.FACT_TABLE):
            _detach_stale_foreign_keys(warehouse, dimensions, materializer)
        for dimension, dimension_df in dimensions.items():
            warehouse.replace_table(dimension.table, dimension_df)
        warehouse.replace_table(
            star.FACT_TABLE, star.build_facts(curated_dfs[TRANSACTIONS], dimensions)
        )
    warehouse.replace_table(
        star.NULL_ID_FACT_TABLE,
        curated_dfs[TRANSACTIONS].filter(col(TRANSACTIONS.key).isNull()),
    )
    log.info("Published the star schema of %s", database)


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to both dimensions on their surrogate keys."""
    dimension_dfs = (
        warehouse.read_table(dimension.table, dimension.key)
        for dimension in star.DIMENSIONS
    )
    return star.denormalize_facts(
        warehouse.read_table(star.FACT_TABLE, TRANSACTIONS.key), *dimension_dfs
    )
