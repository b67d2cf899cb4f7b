"""Transaction filters and aggregations shared by several analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake.functions.dates import month_start
from meterlake.functions.numbers import is_finite, is_positive
from meterlake.plans.current import get_latest_records
from meterlake.schema import TRANSACTIONS

# Skip reading ``comentarios``: it only breaks ties between otherwise identical versions.
VERSION_VALUE_COLUMNS = [
    name for name in TRANSACTIONS.attributes if name != "comentarios"
]


def billing_month() -> Column:
    return month_start(col("fecha")).alias("month_start")


def is_in_year(year: int) -> Column:
    """Check whether the business date is in ``year``. Supports Parquet predicate pushdown."""
    return col("fecha").between(date(year, 1, 1), date(year, 12, 31))


def has_finite_measures() -> Column:
    return is_finite(col("valor")) & is_finite(col("consumo_kwh"))


def filter_not_null(transactions_df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Supports Parquet predicate pushdown."""
    for name in columns:
        transactions_df = transactions_df.filter(col(name).isNotNull())
    return transactions_df


def filter_valid_consumption(transactions_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows with a non-null date, non-null keys and a finite, positive consumption."""
    return filter_not_null(transactions_df, "fecha", *keys).filter(
        is_positive(col("consumo_kwh"))
    )


def aggregate_monthly_kwh(transactions_df: DataFrame, *keys: str) -> DataFrame:
    """Sum valid consumption as ``kwh``, grouped by ``keys`` and calendar month."""
    monthly_groups = filter_valid_consumption(transactions_df, *keys).groupBy(
        *keys, billing_month()
    )
    return monthly_groups.agg(F.sum("consumo_kwh").alias("kwh"))


def get_latest_versions(transactions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, without the ``comentarios`` column."""
    return get_latest_records(TRANSACTIONS, transactions_df, *VERSION_VALUE_COLUMNS)


def get_latest_valid_transactions(transactions_df: DataFrame, key: str) -> DataFrame:
    """Return each transaction's latest version if its date and key are non-null and its measures finite."""
    return filter_not_null(get_latest_versions(transactions_df), "fecha", key).filter(
        has_finite_measures()
    )
