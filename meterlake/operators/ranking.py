"""Skew-safe ranks and running totals that avoid processing an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import Materializer, as_table, materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    For limits up to 1,000, Spark also applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def rank_in_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    slice_expr: Column,
    up_to: Column | None = None,
) -> DataFrame:
    """Add each row's ``rank`` within its group, and the ``group_size``. Ties share a rank.

    ``slice_expr`` splits a group into slices and must be non-decreasing along ``order_by``. Rows are
    ranked within their slice, then offset by the row count of the preceding slices. ``up_to`` is the
    maximum rank to keep and may reference ``group_size``; slices beyond it are pruned before sorting.

    ``df`` is evaluated twice and must be deterministic.
    """
    sliced_df = df.withColumn("_slice", slice_expr)
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")).alias(
                "_earlier"
            ),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    slice_filter = lit(True) if up_to is None else col("_earlier") < up_to
    rank = col("_earlier") + F.rank().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    )
    ranked_df = lookup_join(
        sliced_df,
        as_table(offsets_df.filter(slice_filter)),
        [*group_cols, "_slice"],
        "inner",
    )
    ranked_df = ranked_df.withColumn("rank", rank).drop("_slice", "_earlier")
    return ranked_df if up_to is None else ranked_df.filter(col("rank") <= up_to)


def add_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``place``, ``total_before`` and ``grand_total`` for ``value_col``, sorted by ``order_by``.

    Rows are range-partitioned on the full sort key, so ties in the leading columns do not cause skew.
    Only one count and one sum per partition are collected to the driver. ``order_by`` must have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_stats = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*"), F.sum(value_col).cast("double"))
        .collect()
    )
    counts = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    totals = [0.0] * len(counts)
    for partition_id, count, total in partition_stats:
        counts[partition_id], totals[partition_id] = count, total or 0.0
    row_offset = lit(list(accumulate(counts, initial=0)))[col("_range")]
    total_offset = lit(list(accumulate(totals, initial=0.0)))[col("_range")]

    window = Window.partitionBy("_range").orderBy(*order_by)
    local_prefix_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.withColumns(
        {
            "place": row_offset.cast("bigint") + F.row_number().over(window),
            "total_before": total_offset + coalesce(local_prefix_sum, lit(0.0)),
            "grand_total": lit(sum(totals)),
        }
    ).drop("_range")


def add_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    materializer: Materializer = as_table,
) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``output_col``, sorted by ``order_by``.

    Each sorted partition is numbered independently. Only one count per partition is collected to the driver.
    """
    # The upper bits of this ID hold the partition ID; the lower 33 hold the row index within it.
    sorted_df = materializer(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, 33).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    first_row_numbers = expr(f"array({', '.join(f'{n + 1}L' for n in offsets)})")
    return sorted_df.withColumn(
        output_col, first_row_numbers[partition_id] + col(output_col) % 2**33
    )
