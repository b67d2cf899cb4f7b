"""Streaming jobs that load deliveries into the lake and append to the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs.current_state import get_customer_master, merge_customers
from meterlake.jobs.intake import quarantine_customers
from meterlake.jobs.loads import load_arrivals
from meterlake.plans.extracts import (
    clean_customers,
    clean_transactions,
    curate_deliveries,
)
from meterlake.plans.report import latest_names, with_names
from meterlake.schema import DELIVERY_DATE, Entity
from meterlake.session import session_settings
from meterlake.sources.csv_files import source_file_name
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import as_table
from meterlake.sources.tables import Table
from meterlake.streaming.runner import StreamRun

# The state is never evicted, so store it on disk instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count only feeds a metric and adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def load_deliveries(
    deliveries: DataFrame, entity: Entity, lake: Lake, config: StreamRun
) -> StreamingQuery:
    """Append each incoming row to its curated table exactly once, dated by its delivery.

    ``deliveries`` must come from ``read_delivery_stream``. Micro-batches and backfills both record
    their files in a manifest, so neither reloads the other's files. Batch jobs may write to the same
    table between micro-batches, which Spark's built-in file sink would not allow.
    """

    def append_batch(batch_df: DataFrame, _: str) -> None:
        load_arrivals(
            lake.using(batch_df.sparkSession).curated(entity), entity, batch_df
        )

    lake.curated(entity).create(dict(curate_deliveries(entity, deliveries).dtypes))
    return config.for_each_batch(
        deliveries.withColumn("source_file", source_file_name()), append_batch
    )


def upsert_customers(
    deliveries: DataFrame, lake: Lake, config: StreamRun
) -> StreamingQuery:
    """Upsert valid rows into the customer master table and quarantine each invalid row once."""

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        batch_lake = lake.using(batch_df.sparkSession)
        quarantine_customers(batch_lake, batch_df, batch_key)
        merge_customers(batch_lake, clean_customers(batch_df), DELIVERY_DATE)

    get_customer_master(lake).create()
    return config.for_each_batch(deliveries, upsert_batch)


def deduplicated_table(lake: Lake, entity: Entity) -> Table:
    return lake.table(f"{entity.extract}_sin_repetir")


def deduplicate_deliveries(
    deliveries: DataFrame,
    entity: Entity,
    lake: Lake,
    config: StreamRun,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each distinct raw row once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The state holds the timestamps of the first and last batch
    containing each row, and a row is new when the two are equal. ``state_partitions`` defaults to
    one per core and cannot be changed after the first run.
    """
    spark = deliveries.sparkSession
    first_seen_df = (
        deliveries.withColumn("batch", current_timestamp())
        .groupBy(*entity.columns)
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
        .filter(col("first_batch") == col("last_batch"))
        .select(*entity.columns)
    )

    def append_batch(batch_df: DataFrame, batch_key: str) -> None:
        if not deduplicated_table(
            lake.using(batch_df.sparkSession), entity
        ).append_once(batch_df, batch_key):
            # A replayed batch must still be evaluated, or its rows never reach the state store.
            batch_df.write.format("noop").mode("append").save()

    deduplicated_table(lake, entity).create(dict(first_seen_df.dtypes))
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": num_partitions}
    ):
        return config.for_each_batch(first_seen_df, append_batch, mode="update")


def append_to_report(
    deliveries: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    output_path: str,
    config: StreamRun,
) -> StreamingQuery:
    """Append a report row to ``output_path`` for each incoming transaction of a known customer.

    Customer and supplier names come from the latest runs as of stream startup. They are computed
    once and are not refreshed per batch.
    """
    name_lookups = map(as_table, latest_names(customers, suppliers))
    report_df = with_names(clean_transactions(deliveries), *name_lookups)
    return config.start(
        report_df.writeStream.format("parquet").option("path", output_path)
    )
