"""Running totals per business date and supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs.current_state import get_affected_partitions
from meterlake.plans.current import business_month
from meterlake.plans.extracts import clean_transactions
from meterlake.schema import DELIVERY_DATE
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import Table
from meterlake.streaming.runner import StreamRun

_GROUP_KEY_TYPES = {"fecha": "date", "proveedor_id": "bigint"}
_METRIC_TYPES = {"n_rows": "bigint", "amount": "double", "kwh": "double"}


def totals_table(lake: Lake) -> Table:
    return lake.table("totales_diarios", {"business_month": "string"})


def excluded_rows_table(lake: Lake) -> Table:
    return lake.table("totales_diarios_excluidos")


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _METRIC_TYPES]
    return df.groupBy(*_GROUP_KEY_TYPES).agg(*sums).select("*", business_month())


def maintain_daily_totals(
    deliveries_df: DataFrame,
    lake: Lake,
    stream_config: StreamRun,
    max_delay_days: int = 30,
) -> StreamingQuery:
    """Merge each micro-batch into the totals and quarantine undated, future-dated or late rows.

    Lateness is measured against each row's delivery date rather than a watermark, so results do
    not depend on batch boundaries. The table itself holds the state: each batch rewrites the
    affected month partitions and records its batch key in the same commit.
    """
    delay_days = datediff(DELIVERY_DATE, "fecha")
    exclusion_reason = (
        when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "future")
        .when(delay_days > max_delay_days, "late")
    )

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        batch_lake = lake.using(batch_df.sparkSession)
        excluded_rows_table(batch_lake).append_once(
            batch_df.filter(col("reason").isNotNull()), batch_key
        )
        valid_df = batch_df.filter(col("reason").isNull()).withColumns(
            {"n_rows": lit(1), "amount": col("valor"), "kwh": col("consumo_kwh")}
        )
        table = totals_table(batch_lake)
        increments_df = _aggregate_daily_totals(valid_df)
        if not table.has_data():
            table.append_once(table.arrange(increments_df), batch_key)
            return
        increments_df = materialize(increments_df)
        if affected_months := get_affected_partitions(increments_df, "business_month"):
            totals_df = _aggregate_daily_totals(
                table.read_partitions(affected_months).unionByName(increments_df)
            )
            table.rewrite_partitions(
                table.arrange(totals_df), affected_months, batch_key
            )

    totals_table(lake).create(
        {**_GROUP_KEY_TYPES, **_METRIC_TYPES, "business_month": "string"}
    )
    return stream_config.for_each_batch(
        clean_transactions(deliveries_df).withColumn("reason", exclusion_reason),
        merge_batch,
    )
