"""Shared streaming helpers for reading a landing folder and starting checkpointed queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.schema import DELIVERY_DATE, Entity, to_ddl
from meterlake.sources.csv_files import DEFAULT_DIALECT, CsvDialect, cast_ids_to_integer
from meterlake.sources.files import Folder


def read_delivery_stream(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    file_format: str = "csv",
    dialect: CsvDialect = DEFAULT_DIALECT,
    max_bytes_per_trigger: int = 256 * 1024**3,
) -> DataFrame:
    """Stream raw rows from ``<folder>/fecha_entrega=<date>``, including the delivery date.

    A CSV header that does not match the entity's columns fails the query instead of loading
    misaligned data. So does a record with an unescaped quote or the wrong number of fields.
    ``max_bytes_per_trigger`` splits a backlog into micro-batches.
    """
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.format(file_format).options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge="36500d"
    )
    if file_format != "csv":
        return reader.schema(
            to_ddl({**entity.extract_types, DELIVERY_DATE: "date"})
        ).load(folder)
    raw_types = {**dict.fromkeys(entity.columns, "string"), DELIVERY_DATE: "date"}
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = reader.options(**dialect.options, **strict_options).schema(
        to_ddl(raw_types)
    )
    return cast_ids_to_integer(reader.load(folder))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval (e.g. "1 minute") of a streaming query.

    Without an ``interval``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its idempotency key.

        A batch replayed after a restart has the same key. The key includes the query ID, so keys
        from a new checkpoint never collide with those of an earlier one.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = Folder(batch_df.sparkSession, self.checkpoint).read_text(
                "metadata"
            )
            handler(batch_df, f"{json.loads(metadata)['id']}-{batch_id}")

        return self.start(df.writeStream.outputMode(mode).foreachBatch(process_batch))
