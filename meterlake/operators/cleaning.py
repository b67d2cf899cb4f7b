"""Row-level cleaning steps for use with ``DataFrame.transform``. None of them causes a shuffle.

Steps that accept a ``target`` write their result to that column and keep the source column; without
one they overwrite the source. An unknown column fails when the step is applied, before any job runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_date, lit, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from meterlake.functions import contacts, dates, numbers, text
from meterlake.schema import RUN_DATE, quoted


def _col(name: str) -> Column:
    return col(quoted(name))


def _get_column_type(rows: DataFrame, column: str) -> DataType:
    return rows.select(_col(column)).schema[0].dataType


def title_case(rows: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Capitalise each word of a column."""
    return rows.withColumn(target or column, text.title_case(_col(column)))


def strip_accents(rows: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Replace acute-accented vowels and ñ in a column with unaccented letters."""
    return rows.withColumn(target or column, text.strip_accents(_col(column)))


def to_date(rows: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Convert timestamps or ISO-like strings to dates. Unparseable strings become null."""
    is_string = isinstance(_get_column_type(rows, column), StringType)
    date_col = (
        dates.parse_date(_col(column)) if is_string else _col(column).cast("date")
    )
    return rows.withColumn(target or column, date_col)


def to_number(
    rows: DataFrame, column: str, target: str | None = None, data_type: str = "float"
) -> DataFrame:
    """Convert number words, numeric strings, numbers or booleans; anything else becomes null.

    A float loses cent precision above 131,072; pass a double or decimal type where that matters.
    """
    source_type = _get_column_type(rows, column)
    if isinstance(source_type, (NumericType, BooleanType)):
        number = _col(column).try_cast(data_type)
    elif not isinstance(source_type, StringType):
        number = lit(None).cast(data_type)
    elif data_type.startswith("decimal"):
        number = numbers.parse_decimal(_col(column), data_type)
    else:
        number = numbers.parse_number(_col(column)).cast(data_type)
    return rows.withColumn(target or column, number)


def fill_blank_with_zero(rows: DataFrame, column: str) -> DataFrame:
    """Replace nulls, and strings that are empty or only spaces, with a zero of the column's type.

    The column name is matched case-sensitively.
    """
    if column not in rows.columns:
        raise ValueError(f"No column {column!r} among {rows.columns}")
    value = _col(column)
    data_type = rows.schema[column].dataType
    if isinstance(data_type, StringType):
        return rows.withColumn(column, when(text.is_blank(value), "0").otherwise(value))
    return rows.withColumn(column, coalesce(value, lit(0).cast(data_type)))


def empty_text_as_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as the CSV reader does."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns(
        {name: text.empty_as_null(_col(name)) for name in string_columns}
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return rows.na.drop("any")


def keep_valid_emails(rows: DataFrame, column: str = "email") -> DataFrame:
    """Keep rows where the column is a valid email address, without normalising it first."""
    return rows.filter(contacts.is_valid_email(_col(column)))


def keep_valid_phones(rows: DataFrame, column: str = "telefono") -> DataFrame:
    """Keep rows with a phone number of valid length, and strip its country code."""
    valid_df = rows.filter(contacts.is_valid_phone(_col(column)))
    return valid_df.withColumn(column, contacts.strip_phone_prefix(_col(column)))


def add_day_partitions(rows: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` partition columns, derived from the run date."""
    return rows.withColumns(dates.day_parts(col(RUN_DATE)))


def add_run_date(rows: DataFrame, run_date: date | Column | None = None) -> DataFrame:
    """Add the run date, today by default, and its partition columns."""
    date_col = current_date() if run_date is None else lit(run_date)
    return add_day_partitions(rows.withColumn(RUN_DATE, date_col))
