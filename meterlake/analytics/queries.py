"""Business analytics queries over the full tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.sources.lake import Lake
from meterlake.sources.snapshots import read_curated, read_curated_tables

BUSINESS_YEAR = 2024


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curated(spark, data_dir, TRANSACTIONS)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curated(spark, data_dir, CUSTOMERS)


def _read_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curated(spark, data_dir, SUPPLIERS)
