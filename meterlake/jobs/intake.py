"""Jobs that validate incoming data and quarantine rejected records with the rejection reason."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from meterlake.plans.extracts import get_rejected_customers
from meterlake.quality import csv_lines
from meterlake.sources.lake import Lake
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_lines(
    lines_df: DataFrame, output_path: str, separator: str = ";"
) -> DataFrame:
    """Write data lines to ``verdict=accepted`` or ``verdict=quarantined`` under ``output_path``.

    A single write produces both partitions, so each line lands in exactly one. Returns the
    quarantined lines, read back from the output.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = csv_lines.line_faults(lines_df, separator).withColumn(
        "verdict", verdict
    )
    validated_df.write.partitionBy("verdict").parquet(output_path)
    written_df = lines_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return written_df.filter(col("verdict") == "quarantined").drop("verdict")


def read_by_header(
    lines_df: DataFrame, report_path: str, separator: str = ";"
) -> DataFrame:
    """Parse files with different layouts into a common schema and write a header mismatch report."""
    headers = csv_lines.file_headers(lines_df, separator)
    csv_lines.header_differences(headers).write.parquet(report_path)
    log.info("Stored the missing and unknown columns of each file in %s", report_path)
    return csv_lines.rows_by_header(lines_df, headers, separator)


def quarantine_customers(lake: Lake, raw_df: DataFrame, load_key: str) -> Table:
    """Append rejected customer rows to ``clientes_rechazados``. Idempotent per ``load_key``."""
    table = lake.table("clientes_rechazados")
    table.append_once(get_rejected_customers(raw_df), load_key)
    return table
