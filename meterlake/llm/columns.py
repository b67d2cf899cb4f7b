"""Column expressions and small DataFrame transformations shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. A literal split is much faster than a regex split."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def count_chars(text: Column, character_class: str) -> Column:
    """Count the code points of ``text`` that match a regex character class, given without brackets."""
    return length(regexp_replace(text, f"[^{character_class}]+", "")).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def column_or_null(df: DataFrame, name: str) -> Column:
    """Return an optional column cast to string, or null if the column is missing."""
    return (col(name) if name in df.columns else lit(None)).cast("string")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Deterministically sample the ``limit`` rows with the lowest hash of ``key_cols``.

    Rows whose hash is well above the expected cutoff are filtered out first; otherwise every task
    would send its local top ``limit`` rows to the single task that merges them.
    """
    sample_key = deterministic_uniform(*key_cols)
    return (
        df.filter(sample_key * df.count() < 2 * limit + 100)
        .orderBy(sample_key, *key_cols)
        .limit(limit)
    )


def sample_labels(labels_df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``doc_id`` and a binary ``label`` for a sample of at most ``limit`` documents.

    Labels other than 0 and 1 are dropped, as are documents with conflicting labels.
    """
    valid_df = labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("high")
    )
    return bounded_sample(
        label_range_df.filter("label = high").drop("high"), limit, "doc_id"
    )
