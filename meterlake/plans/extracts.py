"""Transform raw extracts into curated rows without a shuffle. Extra columns pass through."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from meterlake.functions.contacts import is_valid_email, is_valid_phone
from meterlake.functions.text import empty_as_null, tidy_name
from meterlake.operators import cleaning
from meterlake.schema import (
    CUSTOMERS,
    DELIVERY_DATE,
    MEASURES,
    SUPPLIERS,
    TRANSACTIONS,
    Entity,
)


def _normalize_names(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({name: tidy_name(col(name)) for name in columns})


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Keep complete rows with a valid email and phone, and normalize name, type and phone."""
    return (
        raw_df.transform(cleaning.empty_text_as_null)
        .transform(cleaning.drop_incomplete)
        .transform(cleaning.keep_valid_emails)
        .transform(cleaning.keep_valid_phones)
        .transform(_normalize_names, "nombre", "tipo_cliente")
    )


def clean_suppliers(raw_df: DataFrame) -> DataFrame:
    """Keep complete rows, and normalize name and region."""
    return (
        raw_df.transform(cleaning.empty_text_as_null)
        .transform(cleaning.drop_incomplete)
        .transform(_normalize_names, "nombre", "region")
    )


def clean_transactions(raw_df: DataFrame, measure_type: str = "float") -> DataFrame:
    """Parse the date and measures, and strip accents from comments. No rows are dropped.

    An unparseable date becomes null, and a missing or unparseable measure becomes zero.
    """
    df = raw_df.transform(cleaning.empty_text_as_null)
    for measure in MEASURES:
        df = df.transform(cleaning.to_number, measure, data_type=measure_type)
        df = df.transform(cleaning.fill_blank_with_zero, measure)
    return df.transform(cleaning.to_date, "fecha").transform(
        cleaning.strip_accents, "comentarios"
    )


def clean_extract(
    entity: Entity, raw_df: DataFrame, measure_type: str = "float"
) -> DataFrame:
    if entity is TRANSACTIONS:
        return clean_transactions(raw_df, measure_type)
    return clean_customers(raw_df) if entity is CUSTOMERS else clean_suppliers(raw_df)


def curate_extract(
    entity: Entity,
    raw_df: DataFrame,
    run_date: date | None = None,
    measure_type: str = "float",
) -> DataFrame:
    """Clean an extract and add a single run date, producing rows for the curated table."""
    return cleaning.add_run_date(clean_extract(entity, raw_df, measure_type), run_date)


def curate_deliveries(entity: Entity, deliveries_df: DataFrame) -> DataFrame:
    """Like ``curate_extract``, but use each row's delivery date as its run date."""
    curated_df = cleaning.add_run_date(
        clean_extract(entity, deliveries_df), col(DELIVERY_DATE)
    )
    return curated_df.drop(DELIVERY_DATE)


def has_missing_values(entity: Entity) -> Column:
    """Return whether any of the entity's columns is null or empty in a raw row."""
    values = [
        empty_as_null(col(name)) if data_type == "string" else col(name)
        for name, data_type in entity.extract_types.items()
    ]
    return greatest(*(value.isNull() for value in values))


def customer_rejection_flags() -> dict[str, Column]:
    """Return a non-null boolean flag for each reason ``clean_customers`` can reject a raw row."""
    email = empty_as_null(col("email"))
    phone = empty_as_null(col("telefono"))
    return {
        "incomplete": has_missing_values(CUSTOMERS),
        "bad_email": email.isNotNull() & ~is_valid_email(email),
        "bad_phone": phone.isNotNull() & ~is_valid_phone(phone),
    }


def is_rejected(entity: Entity) -> Column:
    """Return whether cleaning rejects a raw row of the entity."""
    if entity is CUSTOMERS:
        return greatest(*customer_rejection_flags().values())
    return has_missing_values(entity) if entity is SUPPLIERS else lit(False)


def get_rejected_customers(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_customers`` rejects, with a failure flag per validation rule."""
    return raw_df.filter(is_rejected(CUSTOMERS)).withColumns(customer_rejection_flags())
