"""Publish a pseudonymized copy of the lake for analysts, with customer and transaction identifiers tokenized.

Tokenization is deterministic, so joins and household groupings match the source lake. Without the
secret, a token cannot be reversed or checked against a candidate value.
"""

import logging
from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, translate

from meterlake.functions.tokens import KEY_REDACTION_PATTERN, hmac_sha256
from meterlake.schema import (
    CUSTOMERS,
    DAY_PARTITIONS,
    ENTITIES,
    SUPPLIERS,
    TRANSACTIONS,
    Entity,
    quoted,
)
from meterlake.session import clone_session
from meterlake.sources.lake import Lake, require_isolated_lake
from meterlake.sources.snapshots import read_catalog_table
from meterlake.sources.warehouse import require_settings

log = logging.getLogger(__name__)

TOKEN_COLUMNS = {
    "transaccion_id": "transaction_token",
    "cliente_id": "customer_token",
    "email": "email_token",
    "telefono": "phone_token",
}
# Columns to rename in the pseudonymized copy. None drops the column.
_COLUMN_RENAMES = {
    CUSTOMERS: {"nombre": None},
    SUPPLIERS: {"nombre": "nombre_proveedor"},
    TRANSACTIONS: {"comentarios": None},
}
_REDACTION_CONFIG_KEY = "spark.sql.redaction.string.regex"


def tokenize_column(secret: str, column: str) -> Column:
    """Tokenize a column, prefixing values with its name so that an id never matches a phone number."""
    value = col(column).cast("string")
    if column == "email":
        value = translate(value, ascii_uppercase, ascii_lowercase)
    return hmac_sha256(secret, concat(lit(f"{column}:"), value))


def pseudonymize_rows(
    entity: Entity, df: DataFrame, secret: str, allowed: Collection[str] = ()
) -> DataFrame:
    """Tokenize identifiers in curated rows and drop customer names and comments, without a shuffle.

    Columns outside the curated schema may contain PII, so they are dropped unless listed in ``allowed``.
    """
    output_columns = []
    for name in entity.curated_types:
        if name in TOKEN_COLUMNS:
            output_columns.append(
                tokenize_column(secret, name).alias(TOKEN_COLUMNS[name])
            )
        elif new_name := _COLUMN_RENAMES[entity].get(name, name):
            output_columns.append(col(name).alias(new_name))
    extra_columns = [
        name
        for name in df.columns
        if name.lower() not in entity.curated_types | DAY_PARTITIONS
    ]
    return df.select(
        *output_columns,
        *(quoted(name) for name in extra_columns if name in allowed),
        *DAY_PARTITIONS,
    )


def publish_pseudonymized(
    spark: SparkSession,
    database: str,
    copy_database: str,
    location: str,
    secret: str | None,
    allowed: Collection[str] = (),
) -> Lake:
    """Overwrite the three tables of ``copy_database``, under ``location``, with pseudonymized data.

    The secret is never persisted, and the key is redacted from the query plans that Spark logs. A
    target that would overwrite the source lake is rejected. Returns the target lake.
    """
    require_settings(
        database=database, copy_database=copy_database, location=location, secret=secret
    )
    session = clone_session(spark)
    target_lake = Lake(spark, copy_database, location)
    require_isolated_lake(target_lake, database)
    session.conf.set(
        _REDACTION_CONFIG_KEY,
        "|".join(
            filter(
                None,
                [KEY_REDACTION_PATTERN, spark.conf.get(_REDACTION_CONFIG_KEY, None)],
            )
        ),
    )
    for entity in ENTITIES:
        pseudonymized_df = pseudonymize_rows(
            entity, read_catalog_table(session, database, entity.table), secret, allowed
        )
        target_lake.using(session).curated(entity).save(pseudonymized_df, "overwrite")
        log.info("Published %s.%s", copy_database, entity.table)
    target_lake.open()
    return target_lake
