"""Joins that handle data skew, where one key accounts for a large fraction of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, sequence, when

from meterlake.schema import quoted

HOT_KEY_THRESHOLD = 0.02
_NUM_KEY_BUCKETS = 1 << 20
_MIN_SALTS = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with a plan that lets Spark split hot keys across tasks.

    There is no broadcast hint: Spark broadcasts the lookup table automatically while it is small.
    Otherwise, adaptive query execution (AQE) splits skewed partitions, but only if both sides come
    directly from the join's own shuffle and nothing downstream relies on that shuffle. A grouping by
    the same keys, before or after, would pin the hot key to one task. The join keys on both sides are
    therefore wrapped in no-op expressions whose partitioning Spark does not recognise.

    ``where`` is an additional join condition. With ``match_nulls``, keys use null-safe equality.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    prefix = "_lookup_"
    while any(
        name.lower().startswith(prefix) for name in (*df.columns, *lookup_df.columns)
    ):
        prefix += "_"
    key_exprs = {prefix + key: greatest(key, key) for key in keys}
    predicates = [
        expr.eqNullSafe(col(n)) if match_nulls else expr == col(n)
        for n, expr in key_exprs.items()
    ]
    condition = reduce(and_, predicates if where is None else [*predicates, where])
    return df.join(lookup_df.withColumns(key_exprs).drop(*keys), condition, how).drop(
        *key_exprs
    )


def key_bucket_sql(key: str) -> str:
    """Return SQL for the hash bucket that identifies a hot key. Unlike the id, it is not subject to erasure."""
    # Cast so that both sides of a join get the same bucket even if their integer types differ.
    return f"pmod(xxhash64(try_cast({quoted(key)} AS bigint)), {_NUM_KEY_BUCKETS})"


def find_hot_keys(df: DataFrame, *keys: str) -> list[list[int]]:
    """Return up to 50 key buckets per id column, including every bucket with over 2% of the rows."""
    buckets = df.selectExpr(
        *(f"{key_bucket_sql(key)} AS {quoted(key)}" for key in keys)
    )
    return list(buckets.freqItems(list(keys), HOT_KEY_THRESHOLD).first())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_buckets: Sequence[int],
    salt_source: Column,
) -> DataFrame:
    """Run an inner or left join, salting null keys and ``hot_buckets`` to spread their rows across tasks.

    Unlike AQE, salting can split the output of a single scan task. Only the lookup rows for hot keys
    are replicated. ``salt_source`` must be deterministic for each row across task retries.
    """
    num_salts = max(_MIN_SALTS, df.sparkSession.sparkContext.defaultParallelism)
    is_hot = F.expr(
        f"{key_bucket_sql(key)} IN ({', '.join(map(str, hot_buckets)) or 'NULL'})"
    )
    row_salt = when(
        is_hot | col(key).isNull(), pmod(F.hash(salt_source), lit(num_salts))
    ).otherwise(0)
    exploded_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", row_salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", exploded_salt), [key, "_salt"], how
    ).drop("_salt")


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_column: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key that was valid at the time in ``time_column``.

    ``versions`` has ``valid_from`` and an exclusive ``valid_to``, which is null for the latest version.
    """
    as_of = col(time_column)
    is_valid = (col("valid_from") <= as_of) & (
        col("valid_to").isNull() | (as_of < col("valid_to"))
    )
    return lookup_join(df, versions, key, how, where=is_valid).drop(
        "valid_from", "valid_to"
    )


def union_tables(tables: Mapping[str, DataFrame], columns: Iterable[str]) -> DataFrame:
    """Union tables by column name, adding a ``table_name`` column and filling missing columns with null."""
    tagged_dfs = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select("table_name", *columns)
