"""Parsing and type inference for delimited lines with an unknown number of fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from meterlake.functions.numbers import parse_id

_DOUBLE_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_YEAR_MONTH_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_PATTERN = rf"\A{_YEAR_MONTH_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_YEAR_MONTH_DAY_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

# Bit flag for each inferable type, ordered narrowest first.
TYPE_BITS = {"integer": 1, "double": 2, "date": 4, "timestamp": 8, "boolean": 16}


def _quoted_field_pattern(escape: str) -> str:
    """Build a regex for a double-quoted field whose embedded quotes are escaped with ``escape``."""
    if escape == '"':
        return r'"[^"]*+(?:""[^"]*+)*+"'
    unescaped_pattern = f'[^"{re.escape(escape)}]*+'
    return f'"{unescaped_pattern}(?:{re.escape(escape)}.{unescaped_pattern})*+"'


def _fields_pattern(separator: str, escape: str, text_after_quote: bool = False) -> str:
    """Build a regex for a complete record in which every quoted field is closed."""
    sep_pattern = re.escape(separator)
    unquoted_pattern = (
        f"[^{sep_pattern}]*+" if len(separator) == 1 else f"(?:(?!{sep_pattern}).)*+"
    )
    field_pattern = f'(?:{_quoted_field_pattern(escape)}{unquoted_pattern if text_after_quote else ""}|(?!"){unquoted_pattern})'
    return rf"(?s)\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z"


def has_valid_quoting(record: Column, separator: str, escape: str = "\\") -> Column:
    """Check whether every quoted field is closed, with no text after its closing quote."""
    return ~record.contains('"') | record.rlike(_fields_pattern(separator, escape))


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line has an unclosed quoted field, assuming quotes are escaped by doubling."""
    return line.contains('"') & ~line.rlike(
        _fields_pattern(separator, '"', text_after_quote=True)
    )


def split_fields(line: Column, separator: str, escape: str = "\\") -> Column:
    """Split a line into fields, including empty ones. Quoted fields may contain the separator."""
    sep_pattern = re.escape(separator)
    quoted_pattern = _quoted_field_pattern(escape)
    escape_pattern = re.escape(escape)

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(
            field.substr(lit(2), length(field) - 2),
            f'{escape_pattern}(["{escape_pattern}])',
            "$1",
        )
        return when(field.rlike(rf"(?s)\A{quoted_pattern}\z"), unescaped).otherwise(
            field
        )

    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(
        terminated_line, lit(f"(?s)({quoted_pattern}|.*?){sep_pattern}"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, sep_pattern)
    )


def compatible_type_mask(field: Column) -> Column:
    """Return a ``TYPE_BITS`` bitmask of all types that the untrimmed field can be parsed as."""
    bits = TYPE_BITS
    is_valid_date = left(field, lit(10)).try_cast("date").isNotNull()
    return (
        when(parse_id(field).isNotNull(), bits["integer"] | bits["double"])
        .when(field.rlike(_DOUBLE_PATTERN), bits["double"])
        .when(
            field.rlike(_DATE_PATTERN) & is_valid_date, bits["date"] | bits["timestamp"]
        )
        .when(field.rlike(_TIMESTAMP_PATTERN) & is_valid_date, bits["timestamp"])
        .when(field.rlike(r"(?i)\A(?:true|false)\z"), bits["boolean"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type set in the bitmask, falling back to "string"."""
    candidate_types = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return coalesce(*candidate_types, lit("string"))
