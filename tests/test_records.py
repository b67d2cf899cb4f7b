"""Tests for multiline CSV records. The files are synthetic, and many are deliberately malformed."""

import random
from datetime import date

import pytest
from meterlake.sources.records import assemble_records
from tests.support import assert_rows_equal, make_df, write_text

RUN_DATE = date(2025, 6, 6)


def reference_records(lines: list[str]) -> list[tuple]:
    """Parse character by character, returning (start line, text, has unclosed quote) per record."""
    records, state, start_line = [], "start", 0
    for line_number, line in enumerate(lines):
        for character in line:
            if state == "quoted":
                state = "after quote" if character == '"' else "quoted"
            elif character == '"':
                state = "text" if state == "text" else "quoted"
            else:
                state = "start" if character == "," else "text"
        if state != "quoted" or line_number == len(lines) - 1:
            records.append(
                (
                    start_line,
                    "\n".join(lines[start_line : line_number + 1]),
                    state == "quoted",
                )
            )
            state, start_line = "start", line_number + 1
    return records


@pytest.mark.parametrize("slice_lines", [1, 7, 1000])
def test_assemble_records_matches_sequential_parser(spark, slice_lines):
    rng = random.Random(slice_lines)
    files = {
        f"{n}.csv": [
            "".join(rng.choices('"",a', k=rng.randint(0, 5))) for _ in range(10 * n)
        ]
        for n in range(12)
    }
    column_types = {"archivo": "string", "num_linea": "bigint", "texto": "string"}
    lines_df = make_df(
        spark,
        column_types,
        [(name, *line) for name, lines in files.items() for line in enumerate(lines)],
    )
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in reference_records(lines)
    ]
    assert_rows_equal(assemble_records(lines_df, slice_lines=slice_lines), expected)
