"""Queries that train and apply each model on the full tables of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from meterlake.schema import CUSTOMERS, TRANSACTIONS
from meterlake.sources.snapshots import read_curated
