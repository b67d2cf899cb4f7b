"""Deduplicate runs that were appended more than once.

Only duplicated runs are rewritten, atomically per table, and the repair is idempotent.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, create_map, expr, lit

from meterlake.operators.versions import replicate_rows
from meterlake.schema import ENTITIES, RUN_DATE, quoted
from meterlake.sources.lake import Lake, day_partition
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunRepair:
    """Row counts before and after repairing a run that was appended more than once."""

    table: str
    run_date: date
    rows_before: int
    rows_after: int


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))


def _remove_duplicate_appends(table: Table) -> list[RunRepair]:
    # A run of n rows has fewer than sqrt(2n) distinct copy counts, so the collected sets stay small.
    run_stats = (
        _count_row_copies(table.read())
        .groupBy(RUN_DATE)
        .agg(F.sum("_copies"), collect_set("_copies"))
        .collect()
    )
    duplicated_runs = {
        day: (n_rows, n_appends)
        for day, n_rows, copy_counts in run_stats
        if (n_appends := math.gcd(*copy_counts)) > 1
    }
    if duplicated_runs:
        partitions = list(map(day_partition, duplicated_runs))
        appends_by_date = create_map(
            *(
                lit(value)
                for day, (_, n) in duplicated_runs.items()
                for value in (day, n)
            )
        )
        counts_df = _count_row_copies(table.read_partitions(partitions)).withColumn(
            "_times", appends_by_date[col(RUN_DATE)]
        )
        corrected_counts_df = counts_df.withColumn(
            "_copies", expr("_copies div _times")
        ).drop("_times")
        table.rewrite_partitions(
            table.arrange(replicate_rows(corrected_counts_df, "_copies")), partitions
        )
    return [
        RunRepair(table.name, day, n_rows, n_rows // n_appends)
        for day, (n_rows, n_appends) in sorted(duplicated_runs.items())
    ]


def repair_duplicated_runs(lake: Lake) -> list[RunRepair]:
    """Reduce each run that was appended k times to a single append, and return the repaired runs.

    k is inferred as the greatest common divisor of the run's per-row copy counts, which preserves
    duplicates from the source extract. A run with only one distinct row is reduced to one copy.
    """
    tables = [table for table in map(lake.curated, ENTITIES) if table.open()]
    repairs = [
        repair for table in tables for repair in _remove_duplicate_appends(table)
    ]
    for repair in repairs:
        log.info("Repaired %s", repair)
    return repairs
