"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    translate,
    trim,
)

# Accented Spanish letters and their ASCII replacements in curated text.
ACCENTED_LETTERS = "áéíóúñÁÉÍÓÚÑ"
UNACCENTED_LETTERS = "aeiounAEIOUN"

# Regex character class for whitespace, including non-breaking and other Unicode spaces.
WHITESPACE_PATTERN = r"[\s\x85\p{Z}]"


def strip_accents(text: Column) -> Column:
    """Replace acute vowels and ñ with ASCII letters. Other diacritics, such as ü or ç, are preserved."""
    return translate(text, ACCENTED_LETTERS, UNACCENTED_LETTERS)


def title_case(text: Column) -> Column:
    """Convert text to title case. Only spaces are treated as word delimiters."""
    return initcap(text)


def tidy_name(text: Column) -> Column:
    """Normalize a name by stripping accents and converting it to title case."""
    return title_case(strip_accents(text))


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def words(text: Column, min_length: int = 1) -> Column:
    """Extract the distinct lowercase words, defined as sequences of letters and combining marks."""
    pattern = rf"[\p{{L}}\p{{M}}]{{{min_length},}}"
    return array_distinct(regexp_extract_all(lower(text), lit(pattern), 0))
