"""Current-state tables with one row per record, derived from the lake and maintained by upserts.

A merge rewrites only the affected partitions and is safe to rerun after an interruption.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from meterlake.operators.versions import except_all_skew_safe
from meterlake.plans import current
from meterlake.plans.current import UPDATED_ON
from meterlake.schema import CUSTOMERS, RUN_DATE, TRANSACTIONS, quoted
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import as_table, workspace
from meterlake.sources.tables import Partition, Table

# Compact the recent customer tier into the settled tier once it exceeds this fraction of the settled size.
_COMPACTION_THRESHOLD = 0.25
_SETTLED, _RECENT = "settled", "recent"

_MONTH_PARTITION_SCHEMA = {"business_month": "string"}
_NULL_ID_FILTER = f"{TRANSACTIONS.key} IS NULL"

# Tables derived from the curated tables, mapped to their partition schemas.
DERIVED_TABLES = {
    "clientes_maestro_versiones": {"tier": "string"},
    "clientes_historia": {},
    "transacciones_vigentes": _MONTH_PARTITION_SCHEMA,
    "transacciones_sin_id": {},
    "transacciones_maestro": _MONTH_PARTITION_SCHEMA,
    "transacciones_maestro_sin_id": {},
}


def get_derived_table(lake: Lake, name: str) -> Table:
    return lake.table(name, DERIVED_TABLES[name])


def get_affected_partitions(df: DataFrame, *columns: str) -> list[Partition]:
    """Return the distinct non-null values across ``columns`` as single-column partitions."""
    partition_values = explode(array(*(col(name).cast("string") for name in columns)))
    return [
        tuple(row) for row in df.select(partition_values).dropna().distinct().collect()
    ]


def write_current_transactions(lake: Lake, transactions_df: DataFrame) -> Table:
    """Rebuild ``transacciones_vigentes``, writing rows with a null id to ``transacciones_sin_id``."""
    get_derived_table(lake, "transacciones_sin_id").save(
        transactions_df.filter(_NULL_ID_FILTER), "overwrite"
    )
    table = get_derived_table(lake, "transacciones_vigentes")
    table.save(
        table.arrange(current.get_current_transactions(transactions_df)), "overwrite"
    )
    return table


def write_customer_history(lake: Lake, customers_df: DataFrame) -> Table:
    """Rebuild the SCD Type 2 table ``clientes_historia``, with one row per customer validity period."""
    table = get_derived_table(lake, "clientes_historia")
    table.save(current.build_customer_history(customers_df), "overwrite")
    return table


@dataclass(frozen=True)
class CustomerMaster:
    """The ``clientes_maestro`` view, with one current row per customer, and its backing table.

    Customer ids are uniformly distributed, so with copy-on-write any realistic delivery would
    rewrite every file. This uses merge-on-read instead: deliveries are appended to the "recent"
    tier, the view merges it with the "settled" tier, and the two are compacted occasionally.
    """

    versions: Table

    @property
    def _view(self) -> str:
        return f"{quoted(self.versions.database)}.clientes_maestro"

    def create(self) -> None:
        """Create the table and view, or bring them up to date."""
        key, table = CUSTOMERS.key, self.versions
        date_columns = {"first_seen": "date", UPDATED_ON: "date"}
        table.create(
            {
                key: "bigint",
                **CUSTOMERS.attributes,
                **date_columns,
                **table.partitioning,
            }
        )
        value_columns = ", ".join(CUSTOMERS.attributes)
        table.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self._view} AS
            WITH settled AS (SELECT * FROM {table.full_name} WHERE tier = '{_SETTLED}'),
            recent AS (SELECT * FROM {table.full_name} WHERE tier = '{_RECENT}'),
            changed AS (
                SELECT {key}, min(first_seen) AS first_seen, max(struct({UPDATED_ON}, {value_columns})) AS winner
                FROM (SELECT * FROM settled SEMI JOIN recent USING ({key}) UNION ALL SELECT * FROM recent)
                GROUP BY {key}
            )
            SELECT {key}, {value_columns}, first_seen, {UPDATED_ON} FROM settled ANTI JOIN recent USING ({key})
            UNION ALL
            SELECT {key}, {value_columns}, first_seen, {UPDATED_ON} FROM (SELECT *, winner.* FROM changed)
        """)

    def read(self) -> DataFrame:
        self.create()
        return self.versions.spark.table(self._view)

    def add(self, df: DataFrame) -> None:
        """Append customer versions and compact if needed. Expects one row per customer."""
        self.create()
        table = self.versions

        def get_tier_size(tier: str) -> int:
            return table.folder.size(f"tier={tier}")

        table.append_once(
            df.withColumn("tier", lit(_RECENT if get_tier_size(_SETTLED) else _SETTLED))
        )
        if get_tier_size(_RECENT) > _COMPACTION_THRESHOLD * get_tier_size(_SETTLED):
            compacted_df = self.read().withColumn("tier", lit(_SETTLED))
            table.rewrite_partitions(compacted_df, [(_SETTLED,), (_RECENT,)])


def get_customer_master(lake: Lake) -> CustomerMaster:
    return CustomerMaster(get_derived_table(lake, "clientes_maestro_versiones"))


def merge_customers(
    lake: Lake, customers_df: DataFrame, date_column: str = RUN_DATE
) -> None:
    """Upsert cleaned customer rows into the customer master.

    The latest version is kept regardless of arrival order, so late and duplicate deliveries are safe.
    """
    get_customer_master(lake).add(
        current.merge_customer_versions(
            current.to_customer_master_rows(customers_df, date_column)
        )
    )


def get_transaction_master(lake: Lake) -> Table:
    return get_derived_table(lake, "transacciones_maestro")


def _append_missing_rows(table: Table, df: DataFrame) -> None:
    """Idempotently append the rows of ``df`` missing from the table, using EXCEPT ALL semantics."""
    table.append_once(
        table.arrange(except_all_skew_safe(df, table.read()))
        if table.has_data()
        else df
    )


def merge_transactions(
    lake: Lake, transactions_df: DataFrame, date_column: str = RUN_DATE
) -> DataFrame:
    """Upsert cleaned transactions into the master table, replacing originals with their corrections.

    The full scan of the master reads only ids. Month partitions with replaced rows are rewritten
    once, and those with only new rows are appended to. Rows with a null id go to
    ``transacciones_maestro_sin_id``. Returns the ``outcome`` for each id that was written.
    """
    key = TRANSACTIONS.key
    master = get_transaction_master(lake)
    versions_df = transactions_df.select(
        *TRANSACTIONS.columns, col(date_column).alias(UPDATED_ON)
    )
    _append_missing_rows(
        get_derived_table(lake, f"{master.name}_sin_id"),
        versions_df.filter(_NULL_ID_FILTER),
    )
    incoming_df = current.get_latest_records(
        TRANSACTIONS, versions_df, dated_by=UPDATED_ON
    )
    if not master.has_data():
        master.append_once(
            master.arrange(incoming_df.select("*", current.business_month()))
        )
        return incoming_df.select(key, lit("inserted").alias("outcome"))
    with workspace(lake.spark) as materialize:
        incoming_df = materialize(incoming_df)
        incoming_ids_df = materialize(incoming_df.select(key))
        matched_partitions = get_affected_partitions(
            master.read().join(incoming_ids_df, key, "left_semi"), "business_month"
        )
        existing_df = master.read_partitions(matched_partitions).join(
            incoming_ids_df, key, "left_semi"
        )
        upserts_df = materialize(
            current.get_transaction_upserts(existing_df, incoming_df)
        )
        if not upserts_df.isEmpty():
            partitions_to_rewrite = get_affected_partitions(
                upserts_df, "replaced_month"
            )
            replaced_ids_df = materialize(
                upserts_df.filter(col("replaced_month").isNotNull()).select(key)
            )
            unchanged_df = master.read_partitions(partitions_to_rewrite).join(
                replaced_ids_df, key, "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                upserts_df.select(*unchanged_df.columns)
            )
            master.rewrite_partitions(master.arrange(merged_df), partitions_to_rewrite)
        return as_table(upserts_df.select(key, "outcome"))
