"""Report variants and extract-to-lake comparison queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import current
from meterlake.plans.extracts import clean_customers
from meterlake.schema import CUSTOMERS, DELIVERY_DATE, SUPPLIERS, TRANSACTIONS
from meterlake.sources.snapshots import (
    read_curated,
    read_deliveries,
    read_hot_keys,
    read_curated_tables,
)


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming customers as new, changed or unchanged relative to the lake."""
    incoming_df = clean_customers(read_deliveries(spark, data_dir, CUSTOMERS))
    return current.classify_customer_changes(
        read_curated(spark, data_dir, CUSTOMERS), incoming_df, DELIVERY_DATE
    )
