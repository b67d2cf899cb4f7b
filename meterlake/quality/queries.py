"""Data quality queries over the full tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from meterlake.schema import ENTITIES, TRANSACTIONS, Entity
from meterlake.sources.snapshots import (
    read_csv_lines,
    read_curated,
    read_deliveries,
    read_curated_tables,
    read_warehouse_export,
)

FIRST_WAREHOUSE_RUN = date(2024, 11, 1)


def _read_all_deliveries(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    return {entity: read_deliveries(spark, data_dir, entity) for entity in ENTITIES}
