"""Deduplication and version history for records in append-only tables.

Versions are compared column by column: nulls sort lowest, NaN sorts above all numbers and strings
compare by code point. The selected version is therefore independent of row order and duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the greatest ``order_by`` tuple and any additional aggregates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    deduped_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_winner"), *aggregates
    )
    return deduped_df.select(*keys, "_winner.*", *deduped_df.columns[len(keys) + 1 :])


def build_version_history(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged ``value_cols``.

    Rows with the same key and ``time_col`` are deduplicated to the greatest, so a key's window holds
    at most one row per distinct time. ``valid_to`` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values_struct = struct(*value_cols)
    return (
        deduplicate_by_max(
            df.withColumnRenamed(time_col, "valid_from"),
            [key, "valid_from"],
            value_cols,
        )
        .withColumn(
            "_unchanged", values_struct.eqNullSafe(lag(values_struct).over(window))
        )
        .filter(~col("_unchanged"))
        .select(
            key,
            row_number().over(window).alias("version_no"),
            *value_cols,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def compare_row_counts(
    left_df: DataFrame, right_df: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Count the occurrences of each distinct row in both DataFrames, using a single shuffle.

    Grouping treats nulls as equal and NaNs as equal; a join on all columns would not match nulls.
    """
    union_df = left_df.withColumn("_left", lit(True)).unionByName(
        right_df.withColumn("_left", lit(False))
    )
    return union_df.groupBy(*left_df.columns).agg(
        count_if("_left").alias(left_count_col),
        count_if(~col("_left")).alias(right_count_col),
    )


def replicate_rows(df: DataFrame, count_col: str, portion: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times, spread across tasks in chunks of up to ``portion`` rows."""
    chunks_df = (
        df.filter(col(count_col) > 0).withColumn(
            count_col, explode(sequence(count_col, lit(1), lit(-portion)))
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows into one partition.
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = sequence(lit(1), least(count_col, lit(portion)))
    return chunks_df.withColumn(count_col, explode(copy_indices)).drop(count_col)


def except_all_skew_safe(
    df: DataFrame, other_df: DataFrame, portion: int = 100_000
) -> DataFrame:
    """Return the multiset difference of ``df`` and ``other_df``, preserving duplicates.

    ``exceptAll`` returns the same result, but generates all duplicates of a row in a single task.
    """
    counts_df = compare_row_counts(df, other_df, "_copies", "_known")
    diff_df = counts_df.withColumn("_copies", col("_copies") - col("_known")).drop(
        "_known"
    )
    return replicate_rows(diff_df, "_copies", portion)
