"""Buffer transactions until their late-arriving customer record is delivered.

Pending rows are stored in a table because per-customer streaming state would send all transactions
of a large unknown account to one task. Each batch moves resolved rows from the table's "waiting"
partition to their delivery date partitions in a single commit.
"""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.joins import lookup_join
from meterlake.plans.extracts import is_rejected
from meterlake.schema import CUSTOMERS, DELIVERY_DATE, TRANSACTIONS
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import as_table, workspace
from meterlake.sources.tables import Table
from meterlake.streaming.runner import StreamRun

_WAITING = "waiting"
_ROW_TYPES = {**TRANSACTIONS.extract_types, DELIVERY_DATE: "date"}
_STATUS_TYPES = {"status": "string", "released_on": "date", "shelf": "string"}
_CUSTOMER_ARRIVAL_TYPES = {CUSTOMERS.key: "bigint", "known_on": "date"}


@dataclass(frozen=True)
class PendingTransactionBuffer:
    """Buffer transactions whose customer is not in the lake, releasing or expiring each exactly once.

    A transaction is "ready" if its customer's first valid row arrived on or before the transaction's
    delivery date, "waited" if it arrived up to ``max_wait_days`` later, and "expired" otherwise.
    """

    lake: Lake
    max_wait_days: int = 28

    @property
    def _rows(self) -> Table:
        return self.lake.table("transacciones_en_espera", {"shelf": "string"})

    @property
    def _arrivals(self) -> Table:
        return self.lake.table("clientes_llegados")

    @property
    def _progress(self) -> Table:
        """Single-row table holding the watermark: the latest customer delivery date seen."""
        return self.lake.table("clientes_llegados_hasta", {"stream": "string"})

    def decided(self) -> DataFrame:
        """Return the released and expired raw rows, with ``status`` and ``released_on``."""
        return self._rows.read().filter(col("shelf") != _WAITING).drop("shelf")

    def waiting(self) -> DataFrame:
        return self._rows.read_partitions([(_WAITING,)]).select(*_ROW_TYPES)

    def start(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        known_customers: DataFrame,
        config: StreamRun,
    ) -> StreamingQuery:
        """Start a query over both streams. ``known_customers`` holds those already in the lake.

        Customers must arrive in delivery order. How the two streams interleave does not matter,
        because expiry depends only on the customer stream's progress.
        """
        self._rows.create({**_ROW_TYPES, **_STATUS_TYPES})
        self._arrivals.create(_CUSTOMER_ARRIVAL_TYPES)
        self._progress.create({DELIVERY_DATE: "date", "stream": "string"})
        known_ids = as_table(known_customers.select(CUSTOMERS.key).distinct())
        arrivals_df = customers.select(
            CUSTOMERS.key,
            DELIVERY_DATE,
            (~is_rejected(CUSTOMERS)).alias("valid_customer"),
        )

        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            buffer = PendingTransactionBuffer(
                self.lake.using(batch_df.sparkSession), self.max_wait_days
            )
            is_transaction = col("valid_customer").isNull()
            watermark = buffer._note_arrivals(
                batch_df.filter(~is_transaction), known_ids, batch_key
            )
            keyed_df = batch_df.filter(is_transaction & col(CUSTOMERS.key).isNotNull())
            unmatched_df = lookup_join(
                keyed_df.select(*_ROW_TYPES), known_ids, CUSTOMERS.key, "left_anti"
            )
            is_overdue = (
                datediff(lit(watermark).cast("date"), DELIVERY_DATE)
                > self.max_wait_days
            )
            buffer._decide(
                buffer.waiting().unionByName(unmatched_df), is_overdue, batch_key
            )

        return config.for_each_batch(
            transactions.unionByName(arrivals_df, allowMissingColumns=True),
            process_batch,
        )

    def close(self) -> None:
        """Expire all pending rows. Call once the streams have stopped and no more input is expected."""
        self._decide(self.waiting(), lit(True), f"close-{uuid.uuid4().hex}")

    def _known_on(self, customer_ids: DataFrame) -> DataFrame:
        """Return each given customer's first arrival date. Other rows are scanned but not aggregated."""
        arrivals_df = self._arrivals.read().join(
            customer_ids, CUSTOMERS.key, "left_semi"
        )
        return arrivals_df.groupBy(CUSTOMERS.key).agg(
            F.min("known_on").alias("known_on")
        )

    def _note_arrivals(
        self, customers: DataFrame, known_ids: DataFrame, batch_key: str
    ) -> date | None:
        """Record each new customer once, ignoring redeliveries, and return the updated watermark."""
        key = CUSTOMERS.key
        delivery_date = col(DELIVERY_DATE)
        valid_on = F.min(when(col("valid_customer"), delivery_date)).alias("valid_on")
        incoming_df = as_table(
            customers.groupBy(key).agg(
                valid_on, F.max(delivery_date).alias(DELIVERY_DATE)
            )
        )
        joined_df = incoming_df.join(known_ids, key, "left_anti").join(
            self._known_on(incoming_df), key, "left"
        )
        new_arrivals_df = joined_df.filter(
            col("valid_on") < coalesce("known_on", lit(date.max))
        )
        self._arrivals.append_once(
            new_arrivals_df.select(key, col("valid_on").alias("known_on")), batch_key
        )
        dates_df = (
            self._progress.read()
            .select(delivery_date)
            .union(incoming_df.select(delivery_date))
        )
        watermark_df = dates_df.agg(
            F.max(delivery_date).alias(DELIVERY_DATE),
            lit(CUSTOMERS.extract).alias("stream"),
        )
        self._progress.rewrite_partitions(watermark_df, [(CUSTOMERS.extract,)])
        return self._progress.read().first()[DELIVERY_DATE]

    def _decide(
        self, pending_df: DataFrame, is_overdue: Column, batch_key: str
    ) -> None:
        """Overwrite the waiting partition with unresolved rows and store the rest by delivery date."""
        wait_days = datediff("known_on", DELIVERY_DATE)
        status = (
            when(wait_days <= 0, "ready")
            .when(wait_days <= self.max_wait_days, "waited")
            .when(wait_days.isNotNull() | is_overdue, "expired")
        )
        released_on = when(
            wait_days <= self.max_wait_days, greatest("known_on", DELIVERY_DATE)
        )
        partition_value = when(status.isNull(), _WAITING).otherwise(
            col(DELIVERY_DATE).cast("string")
        )
        with workspace(self.lake.spark) as materialize:
            pending_df = materialize(pending_df)
            arrivals_df = self._known_on(
                materialize(pending_df.select(CUSTOMERS.key).distinct())
            )
            classified_df = lookup_join(pending_df, arrivals_df, CUSTOMERS.key).select(
                *_ROW_TYPES,
                status.alias("status"),
                released_on.alias("released_on"),
                partition_value.alias("shelf"),
            )
            self._rows.rewrite_partitions(
                self._rows.arrange(classified_df), [(_WAITING,)], batch_key
            )
