"""Derive the current state of records from their versions in the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from meterlake.functions.dates import month_label
from meterlake.operators.joins import lookup_join
from meterlake.operators.versions import build_version_history, deduplicate_by_max
from meterlake.schema import CUSTOMERS, RUN_DATE, TRANSACTIONS, Entity

UPDATED_ON = "updated_on"


def get_latest_records(
    entity: Entity, df: DataFrame, *columns: str, dated_by: str = RUN_DATE
) -> DataFrame:
    """Return the latest record for each non-null ID, breaking ties by the greatest ``columns``.

    If ``columns`` is omitted, all attributes are returned and used as tiebreakers in schema order.
    """
    non_null_key_df = df.filter(col(entity.key).isNotNull())
    value_cols = list(columns or entity.attributes)
    latest_df = deduplicate_by_max(
        non_null_key_df, [entity.key], [dated_by, *value_cols]
    )
    return latest_df.select(entity.key, *value_cols, dated_by)


def get_latest_attribute(
    entity: Entity, master_df: DataFrame, column: str, alias: str | None = None
) -> DataFrame:
    """Return one attribute for each ID, as of its latest run."""
    return get_latest_records(entity, master_df, column).select(
        entity.key, col(column).alias(alias or column)
    )


def join_latest_attribute(
    df: DataFrame, entity: Entity, master_df: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Join the latest value of a customer or supplier attribute, without row fan-out."""
    return lookup_join(
        df, get_latest_attribute(entity, master_df, column), entity.key, how
    )


def business_month() -> Column:
    return month_label(col("fecha")).alias("business_month")


def get_current_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction with its count of distinct versions."""
    key = TRANSACTIONS.key
    value_cols = list(TRANSACTIONS.attributes)
    versions_df = (
        transactions_df.filter(col(key).isNotNull())
        .groupBy(key, *value_cols)
        .agg(F.max(RUN_DATE).alias(RUN_DATE))
    )
    latest_df = deduplicate_by_max(
        versions_df, [key], [RUN_DATE, *value_cols], count("*").alias("n_versions")
    )
    return latest_df.select(key, *value_cols, RUN_DATE, "n_versions", business_month())


def to_customer_master_rows(customers_df: DataFrame, dated_by: str) -> DataFrame:
    """Map cleaned customers to the master table schema, using ``dated_by`` for both audit dates."""
    record_date = col(dated_by)
    return customers_df.select(
        *CUSTOMERS.columns,
        record_date.alias("first_seen"),
        record_date.alias(UPDATED_ON)
    )


def merge_customer_versions(versions_df: DataFrame) -> DataFrame:
    """Merge versions into one master row per customer. The merge is idempotent and order-independent."""
    order_by = [UPDATED_ON, *CUSTOMERS.attributes]
    first_seen = F.min("first_seen").alias("first_seen")
    latest_df = deduplicate_by_max(versions_df, [CUSTOMERS.key], order_by, first_seen)
    return latest_df.select(*CUSTOMERS.columns, "first_seen", UPDATED_ON)


def get_transaction_upserts(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return incoming rows that are new or supersede existing ones. Both inputs must be unique by ID.

    ``outcome`` is "inserted", "updated", or "kept" if only the version date advances.
    ``replaced_month`` is the business month of the superseded version.
    """
    key = TRANSACTIONS.key
    values_struct = struct(*TRANSACTIONS.attributes)
    previous_df = existing_df.select(
        key,
        struct(UPDATED_ON, values_struct.alias("values")).alias("stored"),
        col("business_month").alias("replaced_month"),
    )
    is_new = col("stored").isNull()
    outcome = (
        when(is_new, "inserted")
        .when(col("stored.values") == values_struct, "kept")
        .otherwise("updated")
    )
    return (
        incoming_df.join(previous_df, key, "left")
        .filter(
            is_new | (struct(UPDATED_ON, values_struct.alias("values")) > col("stored"))
        )
        .select(
            *incoming_df.columns,
            business_month(),
            "replaced_month",
            outcome.alias("outcome")
        )
    )


def build_customer_history(customers_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name, type, email and phone."""
    history_df = build_version_history(
        customers_df, CUSTOMERS.key, RUN_DATE, list(CUSTOMERS.attributes)
    )
    return history_df.withColumn("is_current", col("valid_to").isNull())


def classify_customer_changes(
    customers_df: DataFrame, incoming_df: DataFrame, dated_by: str
) -> DataFrame:
    """Classify each cleaned incoming customer as "new", "changed" or "unchanged" relative to the lake."""
    value_cols = list(CUSTOMERS.attributes)
    existing_df = get_latest_records(CUSTOMERS, customers_df).select(
        CUSTOMERS.key, struct(*value_cols).alias("known")
    )
    changed_columns = concat_ws(
        ",", *(when(col(c) != col("known")[c], c) for c in value_cols)
    )
    status = (
        when(col("known").isNull(), "new")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return (
        get_latest_records(CUSTOMERS, incoming_df, dated_by=dated_by)
        .join(existing_df, CUSTOMERS.key, "left")
        .select(
            CUSTOMERS.key,
            status.alias("status"),
            changed_columns.alias("changed_columns"),
        )
    )
