"""Parallel parsing of multi-line CSV records, without reading each file in a single task.

A line's end state (inside or outside a quoted field) depends only on its text and its start state.
Each slice of a file is therefore evaluated for both start states at once. Composing the slices' state
transitions then gives each slice's actual start state, and from that its record boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from meterlake.functions.delimited import (
    has_unclosed_quote,
    has_valid_quoting,
    split_fields,
)
from meterlake.functions.text import is_blank
from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import Materializer, as_table

LINES_PER_SLICE = 20_000

# End state of a range of lines (1 = inside quotes, 0 = outside), for each of the two start states.
_END_STATE_COLUMNS = ("if_outside", "if_inside")


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the composition of all transitions up to and including it.

    A transition preserves the state, flips it, or resets it to a constant. The current state is therefore
    the value of the last reset (or the start state if there was none), flipped once per subsequent flip.
    """
    if_outside, if_inside = map(col, _END_STATE_COLUMNS)
    flip_parity = col("flips")
    parity_df = transitions_df.withColumn(
        "flips", (count_if(if_outside > if_inside).over(window) % 2).cast("int")
    )
    last_reset = last(
        when(if_outside == if_inside, if_outside.bitwiseXOR(flip_parity)),
        ignorenulls=True,
    ).over(window)
    end_states = {
        name: flip_parity.bitwiseXOR(coalesce(last_reset, lit(state)))
        for state, name in enumerate(_END_STATE_COLUMNS)
    }
    return parity_df.withColumns(end_states).drop("flips")


def _select_by_start_state(prefix: str) -> Column:
    """Select ``<prefix>if_outside`` or ``<prefix>if_inside`` based on the slice's actual start state."""
    if_outside, if_inside = (col(prefix + name) for name in _END_STATE_COLUMNS)
    return when(col("began_inside") == 1, if_inside).otherwise(if_outside)


def assemble_records(
    lines_df: DataFrame,
    separator: str = ",",
    slice_lines: int = LINES_PER_SLICE,
    materializer: Materializer = as_table,
) -> DataFrame:
    """Group each file's lines into records with ``num_linea`` (first line), ``texto`` and ``is_open`` (unclosed quote).

    ``lines_df`` must have ``archivo``, ``num_linea`` and ``texto``. Quotes in quoted fields are escaped by doubling.
    """
    text = col("texto")
    slice_window = Window.partitionBy("archivo", "slice").orderBy("num_linea")
    transitions_df = lines_df.withColumns(
        {
            "slice": floor(col("num_linea") / slice_lines),
            "if_outside": has_unclosed_quote(text, separator).cast("int"),
            "if_inside": has_unclosed_quote(concat(lit('"'), text), separator).cast(
                "int"
            ),
        }
    )
    record_counts = {
        f"ended_{name}": F.sum(1 - col(name)).over(slice_window)
        for name in _END_STATE_COLUMNS
    }
    line_states_df = materializer(
        _compose_transitions(transitions_df, slice_window).withColumns(record_counts)
    )

    file_window = Window.partitionBy("archivo").orderBy("slice")
    last_values = [
        max_by(name, "num_linea").alias(name)
        for name in (*_END_STATE_COLUMNS, *record_counts)
    ]
    slices_df = _compose_transitions(
        line_states_df.groupBy("archivo", "slice").agg(*last_values), file_window
    )
    slices_df = slices_df.withColumn(
        "began_inside", lag("if_outside", 1, 0).over(file_window)
    )
    record_offset = (
        F.sum(_select_by_start_state("ended_")).over(file_window)
        - _select_by_start_state("ended_")
    ).alias("earlier")
    start_states_df = materializer(
        slices_df.select("archivo", "slice", "began_inside", record_offset)
    )

    record_index = (
        col("earlier")
        + _select_by_start_state("ended_")
        - 1
        + _select_by_start_state("")
    ).alias("record")
    sorted_lines = sort_array(collect_list(struct("num_linea", "texto")))
    return (
        lookup_join(line_states_df, start_states_df, ["archivo", "slice"], "inner")
        .groupBy("archivo", record_index)
        .agg(
            F.min("num_linea").alias("num_linea"),
            array_join(sorted_lines["texto"], "\n").alias("texto"),
            (F.min(_select_by_start_state("")) == 1).alias("is_open"),
        )
        .drop("record")
    )


def validate_records(
    records_df: DataFrame,
    num_fields: int,
    separator: str = ",",
    materializer: Materializer = as_table,
) -> DataFrame:
    """Parse the records after each file's header into ``fields``, setting ``reason`` and ``texto`` if malformed."""
    text = col("texto")
    fields = when(
        has_valid_quoting(text, separator, '"'), split_fields(text, separator, '"')
    )
    reason = (
        when(col("is_open"), "unclosed_quote")
        .when(col("fields").isNull(), "text_after_quote")
        .when(size("fields") < num_fields, "too_few_fields")
        .when(size("fields") > num_fields, "too_many_fields")
    )
    parsed_df = records_df.filter(~is_blank(text)).withColumn("fields", fields)
    malformed_text = when(reason.isNotNull(), text).alias("texto")
    validated_df = materializer(
        parsed_df.select(
            "archivo", "num_linea", malformed_text, "fields", reason.alias("reason")
        )
    )
    headers_df = materializer(
        validated_df.groupBy("archivo").agg(F.min("num_linea").alias("header_line"))
    )
    is_after_header = col("num_linea") > col("header_line")
    return lookup_join(
        validated_df, headers_df, "archivo", "inner", where=is_after_header
    ).drop("header_line")
