"""Star schema over the lake: SCD Type 2 dimensions and facts that reference them by surrogate key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from meterlake.operators.joins import lookup_join
from meterlake.operators.ranking import add_row_number
from meterlake.operators.versions import build_version_history
from meterlake.plans.current import get_latest_records
from meterlake.schema import (
    CUSTOMERS,
    MEASURES,
    RUN_DATE,
    SUPPLIERS,
    TRANSACTIONS,
    Entity,
)
from meterlake.sources.scratch import Materializer


@dataclass(frozen=True)
class Dimension:
    """An entity's dimension table and the surrogate key that facts use to reference a version."""

    entity: Entity
    table: str
    key: str


CUSTOMER_DIMENSION = Dimension(CUSTOMERS, "dim_clientes", "customer_key")
SUPPLIER_DIMENSION = Dimension(SUPPLIERS, "dim_proveedores", "supplier_key")
DIMENSIONS = (CUSTOMER_DIMENSION, SUPPLIER_DIMENSION)
FACT_TABLE = "hechos_transacciones"
NULL_ID_FACT_TABLE = "hechos_sin_id"
UNKNOWN_MEMBER_KEY = 0


def build_dimension(
    dimension: Dimension, curated_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per record version, plus the unknown member.

    Surrogate keys are assigned from 1 by ``valid_from`` and then ID, so later runs never renumber a version.
    """
    entity = dimension.entity
    versions_df = build_version_history(
        curated_df, entity.key, RUN_DATE, list(entity.attributes)
    )
    keyed_df = add_row_number(
        versions_df, ["valid_from", entity.key], dimension.key, materializer
    )
    unknown_member_df = curated_df.sparkSession.range(
        UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, 1, 1
    ).toDF(dimension.key)
    columns = [dimension.key, *entity.columns, "version_no", "valid_from", "valid_to"]
    return keyed_df.select(columns).unionByName(
        unknown_member_df, allowMissingColumns=True
    )


def build_facts(
    transactions_df: DataFrame, dimensions: dict[Dimension, DataFrame]
) -> DataFrame:
    """Build one fact per transaction from its latest version, with the surrogate keys valid on its date.

    Undated transactions fall back to the run date, and those predating the first dimension version
    use that version. Null or unmatched IDs map to the unknown member, so joins never drop a fact.
    """
    # Skip the comment column: it only breaks ties between rows that produce the same fact.
    facts_df = get_latest_records(
        TRANSACTIONS,
        transactions_df,
        *(c for c in TRANSACTIONS.attributes if c != "comentarios")
    )
    effective_date = coalesce("fecha", RUN_DATE)
    has_started = (col("version_no") == 1) | (col("valid_from") <= effective_date)
    is_valid = has_started & (
        col("valid_to").isNull() | (effective_date < col("valid_to"))
    )
    scd_cols = ("version_no", "valid_from", "valid_to")
    for dimension, dimension_df in dimensions.items():
        versions_df = dimension_df.select(
            dimension.entity.key, dimension.key, *scd_cols
        )
        facts_df = lookup_join(
            facts_df, versions_df, dimension.entity.key, where=is_valid
        ).drop(*scd_cols)
    surrogate_keys = [
        coalesce(dimension.key, lit(UNKNOWN_MEMBER_KEY)).alias(dimension.key)
        for dimension in dimensions
    ]
    return facts_df.select(TRANSACTIONS.key, *surrogate_keys, "fecha", *MEASURES)


def find_stale_surrogate_keys(
    dimension: Dimension, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the surrogate keys in ``old_df`` that are missing or identify another version in ``new_df``."""
    join_keys = [dimension.key, dimension.entity.key, "valid_from"]
    versions_df = old_df.filter(col(dimension.key) != UNKNOWN_MEMBER_KEY)
    return versions_df.join(new_df, join_keys, "left_anti").select(dimension.key)


def remap_to_unknown_member(
    facts_df: DataFrame, dimension: Dimension, keys_df: DataFrame
) -> DataFrame:
    """Remap facts that reference a surrogate key in ``keys_df`` to the dimension's unknown member."""
    joined_df = lookup_join(
        facts_df, keys_df.withColumn("_new", lit(UNKNOWN_MEMBER_KEY)), dimension.key
    )
    return joined_df.withColumn(dimension.key, coalesce("_new", dimension.key)).drop(
        "_new"
    )


def denormalize_facts(
    facts_df: DataFrame, customers_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """Enrich facts with the customer's name and type, and the supplier's name and region."""
    keys = [dimension.key for dimension in DIMENSIONS]
    customers_df = customers_df.select(
        keys[0], col("nombre").alias("nombre_cliente"), "tipo_cliente"
    )
    suppliers_df = suppliers_df.select(
        keys[1], col("nombre").alias("nombre_proveedor"), "region"
    )
    enriched_df = lookup_join(
        lookup_join(facts_df, customers_df, keys[0], "inner"),
        suppliers_df,
        keys[1],
        "inner",
    )
    attribute_cols = customers_df.columns[1:] + suppliers_df.columns[1:]
    return enriched_df.select(
        TRANSACTIONS.key, *keys, *attribute_cols, "fecha", *MEASURES
    )
