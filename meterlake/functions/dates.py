"""Date parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    lpad,
    month,
    trunc,
    when,
    year,
)

# Matches yyyy, yyyy-m or yyyy-m-d. A full date may be followed by a space or T and any suffix.
_ISO_DATE_PATTERN = (
    r"\A\s*+(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T](?s:.*+))?)?)?\s*+\z"
)

UNKNOWN_MONTH = "unknown"


def parse_date(text: Column) -> Column:
    """Parse an ISO-like string as a date, ignoring any time and UTC offset.

    A year or year-month resolves to its first day. Malformed or invalid dates return null.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_parts(date_col: Column) -> dict[str, Column]:
    """Return the year, month and day of a date as zero-padded strings."""
    return {
        "year": lpad(year(date_col).cast("string"), 4, "0"),
        "month": lpad(month(date_col).cast("string"), 2, "0"),
        "day": lpad(dayofmonth(date_col).cast("string"), 2, "0"),
    }


def month_start(date_col: Column) -> Column:
    return trunc(date_col, "month")


def quarter_start(date_col: Column) -> Column:
    return trunc(date_col, "quarter")


def month_index(date_col: Column) -> Column:
    """Return months since year zero, so consecutive months differ by one even across years."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM, or return "unknown" if it is null."""
    parts = day_parts(date_col)
    return coalesce(concat(parts["year"], lit("-"), parts["month"]), lit(UNKNOWN_MONTH))
