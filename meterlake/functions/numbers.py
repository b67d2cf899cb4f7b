"""Parse manually entered billing numbers, written as numerals or as Spanish words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from meterlake.functions.text import WHITESPACE_PATTERN, is_blank

# Spanish number words supported in measure columns: 0 to 30, the tens, the hundreds and 1000.
_WORDS = """
    cero uno dos tres cuatro cinco seis siete ocho nueve
    diez once doce trece catorce quince dieciséis diecisiete dieciocho diecinueve
    veinte veintiuno veintidós veintitrés veinticuatro
    veinticinco veintiséis veintisiete veintiocho veintinueve
    treinta cuarenta cincuenta sesenta setenta ochenta noventa
    cien doscientos trescientos cuatrocientos quinientos
    seiscientos setecientos ochocientos novecientos
    mil
""".split()
_VALUES = [*range(30), *range(30, 100, 10), *range(100, 1001, 100)]
NUMBER_WORDS = dict(zip(_WORDS, _VALUES, strict=True))

# Stricter than Spark's cast, which also accepts "12f", "0x1p3" and "NaN".
_NUMERAL_PATTERN = r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?"
_BARE_NUMERAL_PATTERN = rf"\A{_NUMERAL_PATTERN}\z"
_PADDED_NUMERAL_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+{_NUMERAL_PATTERN}{WHITESPACE_PATTERN}*+\z"
)


def lookup_word(word: Column, mapping: dict[str, int]) -> Column:
    """Look up a word in a small, static mapping. Return null if it is not found."""
    map_entries = ", ".join(f"'{key}', {value}D" for key, value in mapping.items())
    return try_element_at(expr(f"map({map_entries})"), word)


def parse_number_word(text: Column) -> Column:
    """Parse a single number word, or return null. Ignores case, but not accents or whitespace."""
    return lookup_word(lower(text), NUMBER_WORDS)


def normalize_numeral(text: Column) -> Column:
    """Trim a numeral and normalize its decimal separator to a dot. Return null for other text.

    Commas are always treated as decimal separators, so "1,000" equals 1 and "1.234,56" is invalid.
    """
    normalized = replace(text, lit(","), lit("."))
    # Surrounding whitespace is rare, and handling it separately halves the cost for all other values.
    return when(text.rlike(_BARE_NUMERAL_PATTERN), normalized).when(
        text.rlike(_PADDED_NUMERAL_PATTERN),
        regexp_replace(normalized, WHITESPACE_PATTERN, ""),
    )


def parse_numeral(text: Column) -> Column:
    return normalize_numeral(text).cast("double")


def parse_number(text: Column) -> Column:
    """Parse a numeral or number word as a double. Return null if the text is neither."""
    return coalesce(parse_numeral(text), parse_number_word(text))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse like ``parse_number``, but cast numerals directly to decimal, rounding ties away from zero."""
    value = parse_number(text)
    # A numeral such as "1e-999999999" is zero at any scale, but has too many digits for the decimal cast.
    numeral = when(F.abs(value) < 1e-39, "0").otherwise(normalize_numeral(text))
    return coalesce(numeral.try_cast(data_type), value.try_cast(data_type))


def classify_number_format(text: Column) -> Column:
    """Classify a measure's format as "missing", "numeral", "word" or "unreadable"."""
    return (
        when(is_blank(text), "missing")
        .when(normalize_numeral(text).isNotNull(), "numeral")
        .when(parse_number_word(text).isNotNull(), "word")
        .otherwise("unreadable")
    )


def parse_id(text: Column) -> Column:
    """Parse optionally signed digits with no whitespace as a bigint. Return null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def is_positive(number: Column) -> Column:
    """Return true for finite numbers greater than zero."""
    return (number > 0) & (number < float("inf"))


def finite_or_zero(number: Column) -> Column:
    return when(is_finite(number), number.cast("double")).otherwise(0.0)
