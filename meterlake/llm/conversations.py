"""Conversation repair using the minimum-cost edits that make roles alternate.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
This grammar is a four-state machine, and a Viterbi decoder finds the minimum-cost path through it.

Long conversations are split into chunks so that no task has to process one whole. Each chunk is
first decoded from all four states. A sequential pass over those outcomes resolves each chunk's entry
and exit states. The chunks are then repaired in parallel, with the same result as a single-pass decode.
"""

from collections import deque, namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.batches import SLICE_BYTES, distribute_package
from meterlake.llm.viterbi import Decoder, Move
from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import as_table

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITESPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text")

_OUTCOME_SCHEMA = "moves array<array<bigint>>, last_turn bigint, last_role string"
_BOUNDARY_SCHEMA = "part bigint, number int, entry int, exit int, earlier_turn bigint, earlier_role string"
_REPAIR_SCHEMA = (
    f"number int, is_last boolean, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, audit string, "
    "messages array<struct<turn: bigint, role: string, text: string>>"
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but retaining a ``truncated`` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something: {self}")

    def decoder(self, state: int) -> Decoder:
        # Any path can match another after two insertions, except that it must delete a system turn.
        return Decoder(state, slack=2 * self.insert + self.delete)


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


@cache
def _build_transitions(
    costs: EditCosts, initial: str, fault: str | None
) -> dict[int, list[Move[str]]]:
    """Return each state's cheapest transitions for a row: up to two insertions, then the row's edit."""
    penalty = costs.truncated if fault == "truncated" else 0
    transitions = {}
    for source_state in _STATES:
        state, candidates = source_state, []
        for n_inserted in range(3):
            role, next_state = _next_turn(state)
            edits = [(state, costs.delete, "D")]
            if fault not in ("blank", "duplicate"):
                edits.append((next_state, costs.rerole + penalty, "R"))
                if initial == role[0]:
                    edits.append((next_state, penalty, "K"))
                elif initial == "s" and state == _START:
                    edits.append((_AFTER_SYSTEM, penalty, "K"))
            candidates += [
                (
                    target_state,
                    cost + n_inserted * costs.insert,
                    "I" * n_inserted + edit,
                )
                for target_state, cost, edit in edits
            ]
            state = next_state
        transitions[source_state] = [
            min(group)
            for _, group in groupby(
                sorted(candidates), key=lambda candidate: candidate[0]
            )
        ]
    return transitions


@cache
def _build_final_transitions(costs: EditCosts) -> dict[int, list[Move[str]]]:
    """Return each state's insertions needed to complete the final user/assistant pair."""
    missing_turns = {_START: 0, _AFTER_SYSTEM: 2, _AFTER_USER: 1, _AFTER_ASSISTANT: 0}
    return {
        state: [(_AFTER_ASSISTANT, n * costs.insert, "I" * n)]
        for state, n in missing_turns.items()
    }


def _compute_chunk_outcomes(rows: Iterator[tuple], costs: EditCosts) -> Iterator[dict]:
    """Summarize a chunk as transitions: entry state, exit state, cost, and edit-sequence rank per entry state."""
    decoders = {state: costs.decoder(state) for state in _STATES}
    for row in rows:
        for decoder in decoders.values():
            decoder.step(_build_transitions(costs, row.role[:1], row.fault))
    transitions = [
        [entry_state, exit_state, cost, rank]
        for entry_state, decoder in decoders.items()
        for rank, (exit_state, cost) in enumerate(decoder.costs.items())
    ]
    yield {"moves": transitions, "last_turn": row.turn, "last_role": row.role}


def _resolve_chunk_boundaries(
    chunks: Iterator[tuple], costs: EditCosts
) -> Iterator[dict]:
    """Yield each chunk's entry and exit states, along with the turn and role of the preceding row."""
    decoder = costs.decoder(_START)
    pending = deque()
    previous_row = {}

    def pop_resolved(labels: list[tuple]) -> Iterator[dict]:
        return (
            pending.popleft() | {"entry": entry_state, "exit": exit_state}
            for _, entry_state, exit_state in labels
        )

    labels = []
    for chunk_idx, chunk in enumerate(chunks):
        yield from pop_resolved(labels)
        pending.append({"part": chunk.part, "number": chunk_idx, **previous_row})
        previous_row = {
            "earlier_turn": chunk.last_turn,
            "earlier_role": chunk.last_role,
        }
        transitions = {}
        for entry_state, exit_state, cost, rank in chunk.moves:
            transitions.setdefault(entry_state, []).append(
                (exit_state, cost, (rank, entry_state, exit_state))
            )
        labels = decoder.step(transitions)
    *labels, (_, entry_state, _), _ = labels + decoder.step(
        _build_final_transitions(costs)
    )
    yield from pop_resolved([*labels, (0, entry_state, None)])


def _repair_chunk(rows: Iterator[tuple], costs: EditCosts) -> Iterator[dict]:
    """Decode one chunk, applying each edit as soon as the decoder finalizes it."""
    first_row = next(rows)
    state, prev_turn, prev_role = (
        first_row.entry,
        first_row.earlier_turn,
        first_row.earlier_role,
    )
    decoder, pending = costs.decoder(state), deque()
    counts, audit, messages = dict.fromkeys(COUNT_COLUMNS, 0), [], []

    def apply_edits(labels: list[str]) -> None:
        nonlocal state
        audit.extend(labels)
        for edit in "".join(labels):
            row, (expected_role, next_state) = (
                None if edit == "I" else pending.popleft()
            ), _next_turn(state)
            if edit == "K":
                messages.append((row.turn, row.role, row.text))
                state = next_state if row.role[0] == expected_role[0] else _AFTER_SYSTEM
            elif edit != "D":
                messages.append(
                    (row.turn, expected_role, row.text)
                    if row
                    else (None, expected_role, "")
                )
                state = next_state

    for row in chain([first_row], rows):
        counts["gaps"] += 0 if prev_turn is None else max(row.turn - prev_turn - 1, 0)
        counts["illegal"] += (
            prev_role is not None
            and prev_role[:1] + row.role[:1] not in _VALID_ROLE_PAIRS
        )
        if row.fault:
            counts[row.fault] += 1
        prev_turn, prev_role = row.turn, row.role
        pending.append(row)
        apply_edits(decoder.step(_build_transitions(costs, prev_role[:1], row.fault)))
    is_last = first_row.exit is None
    apply_edits(
        decoder.step(_build_final_transitions(costs))
        if is_last
        else decoder.end_in(first_row.exit)
    )
    (counts["cost"],) = decoder.costs.values()
    yield dict(
        counts,
        number=first_row.number,
        is_last=is_last,
        audit="".join(audit),
        messages=messages,
    )


def map_sorted_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[tuple]], Iterable[dict]],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows pre-sorted by ``keys``, returning the keys and its output.

    Unlike ``applyInArrow``, this streams groups instead of buffering them and has no per-group overhead.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_schema)])
    arrow_schema, column_names = to_arrow_schema(schema), df.columns

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type, output_rows, bytes_read = namedtuple("Row", column_names), [], 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal bytes_read
            for batch in batches:
                bytes_read += batch.nbytes
                yield from map(
                    row_type, *(column.to_pylist() for column in batch.columns)
                )

        for key, group in groupby(iter_rows(), attrgetter(*keys)):
            key_values = dict(zip(keys, key if len(keys) > 1 else [key]))
            for values in func(group):
                output_rows.append(key_values | values)
                if bytes_read >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                    output_rows, bytes_read = [], 0
        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _classify_defect(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    return (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    """Prepare each short conversation as a single chunk, using one shuffle."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered_df = turns.repartition("conv_id").withColumn(
        "place", row_number().over(duplicate_window)
    )
    boundary_defaults = {
        "number": 0,
        "entry": _START,
        "exit": None,
        "earlier_turn": None,
        "earlier_role": None,
    }
    chunked_df = numbered_df.withColumns(
        {name: lit(value).cast("int") for name, value in boundary_defaults.items()}
    )
    classified_df = chunked_df.withColumn("fault", _classify_defect(col("place") > 1))
    return classified_df.sortWithinPartitions("conv_id", *_SORT_COLUMNS, "place")


def _chunk_long_conversations(
    turns: DataFrame, costs: EditCosts, part_rows: int
) -> DataFrame:
    """Split long conversations into chunks annotated with their position and boundary states."""
    # Materialize both sets of row ids so that a task retry cannot assign different ones.
    row_id = monotonically_increasing_id()
    chunk_keys = ["conv_id", "part"]
    sorted_df = as_table(turns.withColumn("place", row_id)).orderBy(
        "conv_id", *_SORT_COLUMNS, "place"
    )
    numbered_df = as_table(
        sorted_df.withColumn("place", row_id).withColumn("digest", sha2("text", 256))
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_occurrence_df = as_table(
        numbered_df.groupBy(*dedup_keys).agg(F.min("place").alias("first"))
    )
    chunked_df = lookup_join(
        numbered_df, first_occurrence_df, dedup_keys, "inner", match_nulls=True
    ).withColumns(
        {
            "fault": _classify_defect(col("place") > col("first")),
            "part": expr(f"place div {part_rows}"),
        }
    )

    def partition_by_chunk(df: DataFrame) -> DataFrame:
        return df.repartition(*chunk_keys).sortWithinPartitions("place")

    projected_df = partition_by_chunk(
        chunked_df.select(*chunk_keys, "place", "turn", "role", "fault")
    )
    outcomes_df = map_sorted_groups(
        projected_df,
        chunk_keys,
        lambda chunk: _compute_chunk_outcomes(chunk, costs),
        _OUTCOME_SCHEMA,
    )
    sorted_outcomes_df = outcomes_df.repartition("conv_id").sortWithinPartitions(
        *chunk_keys
    )
    boundaries_df = map_sorted_groups(
        sorted_outcomes_df,
        ["conv_id"],
        lambda chunks: _resolve_chunk_boundaries(chunks, costs),
        _BOUNDARY_SCHEMA,
    )
    return partition_by_chunk(
        lookup_join(
            chunked_df.drop("digest"),
            as_table(boundaries_df),
            chunk_keys,
            "inner",
            match_nulls=True,
        )
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 5_000
) -> DataFrame:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped.

    Returns one row per conversation, or one per chunk for conversations over ``part_rows`` rows.
    Chunks are indexed by ``number`` from 0, and ``is_last`` marks the final one. To combine chunks,
    sum the counts and concatenate the other fields in order:

    - ``messages``: the repaired turns. Inserted turns have a null turn number and empty text.
    - ``audit``: the edit sequence (K=keep, R=rerole, D=delete, I=insert), with its total in ``cost``.
      Ties on cost are broken by the lexicographically smallest audit string.
    - ``blank``, ``duplicate``, ``truncated``: row counts by first matching defect. A duplicate has
      the same role and text as an earlier row, and a truncated text does not end in one of ``.!?``.
      Blank rows and duplicates are always deleted.
    - ``gaps``: count of missing turn numbers. ``illegal``: count of invalid adjacent role pairs.

    Rows are ordered by turn, nulls first, then by role and text. Roles are matched on their first
    letter; a null role is never valid, and null text is treated as blank. Rows with a null id form
    one conversation. Empty input gives empty output.
    """
    string_cols = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select("conv_id", col("turn").cast("bigint"), *string_cols)
    turn_counts_df = turns.groupBy("conv_id").count()
    long_ids_df = as_table(
        turn_counts_df.where(col("count") > part_rows).select("conv_id")
    )

    def apply_repairs(df: DataFrame) -> DataFrame:
        def repair_chunks(conversation: Iterator[tuple]) -> Iterator[dict]:
            for _, chunk in groupby(conversation, attrgetter("number")):
                yield from _repair_chunk(chunk, costs)

        return map_sorted_groups(df, ["conv_id"], repair_chunks, _REPAIR_SCHEMA)

    if long_ids_df.isEmpty():
        return apply_repairs(_prepare_short_conversations(turns))
    short_df, long_df = (
        lookup_join(turns, long_ids_df, "conv_id", how, match_nulls=True)
        for how in ("anti", "semi")
    )
    return apply_repairs(_prepare_short_conversations(short_df)).union(
        apply_repairs(_chunk_long_conversations(long_df, costs, part_rows))
    )
