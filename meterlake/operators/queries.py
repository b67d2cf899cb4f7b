"""Queries that apply a single cleaning step to a full table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions import contacts, numbers
from meterlake.operators import cleaning
from meterlake.schema import CUSTOMERS, MEASURES, SUPPLIERS, TRANSACTIONS
from meterlake.sources.snapshots import read_curated, read_deliveries, read_table

LAST_DELIVERY_DATE = date(2025, 5, 9)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer names with a title-cased copy."""
    names_df = read_deliveries(spark, data_dir, CUSTOMERS).select(
        "cliente_id", "nombre"
    )
    return cleaning.title_case(names_df, "nombre", "nombre_capitalizado")


def strip_accents_to_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw comments with a copy stripped of Spanish accents."""
    comments_df = read_deliveries(spark, data_dir, TRANSACTIONS).select(
        "transaccion_id", "comentarios"
    )
    return cleaning.strip_accents(comments_df, "comentarios", "comentarios_limpio")


def strip_phone_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw phone numbers with a copy stripped of the country code. No rows are dropped."""
    phones_df = read_deliveries(spark, data_dir, CUSTOMERS).select(
        "cliente_id", "telefono"
    )
    return phones_df.withColumn(
        "telefono_nacional", contacts.strip_phone_prefix(col("telefono"))
    )


def keep_valid_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer rows with a valid-length phone number, with the country code removed."""
    return cleaning.keep_valid_phones(read_deliveries(spark, data_dir, CUSTOMERS))


def keep_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer rows with a well-formed email address."""
    return cleaning.keep_valid_emails(read_deliveries(spark, data_dir, CUSTOMERS))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated transactions with no null or NaN in any column."""
    return cleaning.drop_incomplete(read_curated(spark, data_dir, TRANSACTIONS))


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event timestamps with their calendar date."""
    events_df = read_table(
        spark, data_dir, "events", {"event_id": "bigint", "ts": "timestamp_ntz"}
    )
    return cleaning.to_date(events_df, "ts", "event_date")


def _read_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, data_dir, TRANSACTIONS).select(
        "transaccion_id", *MEASURES
    )


def number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw measures written as Spanish number words. Other values become null."""
    parsed_cols = {name: numbers.parse_number_word(col(name)) for name in MEASURES}
    return _read_raw_measures(spark, data_dir).withColumns(parsed_cols)


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw measures written as numerals with a decimal comma or point. Other values become null."""
    parsed_cols = {name: numbers.parse_numeral(col(name)) for name in MEASURES}
    return _read_raw_measures(spark, data_dir).withColumns(parsed_cols)


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw measures in any supported format to floats. Unparseable values become null."""
    df = _read_raw_measures(spark, data_dir)
    for name in MEASURES:
        df = cleaning.to_number(df, name)
    return df


def fill_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and blank raw measures with "0", keeping the columns as strings."""
    df = _read_raw_measures(spark, data_dir)
    for name in MEASURES:
        df = cleaning.fill_blank_with_zero(df, name)
    return df


def numbers_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric line item measures to floats and fill nulls with zero."""
    measure_cols = ["l_linenumber", "l_quantity", "l_extendedprice"]
    df = read_table(spark, data_dir, "lineitem").select("l_orderkey", *measure_cols)
    for name in measure_cols:
        df = cleaning.fill_blank_with_zero(cleaning.to_number(df, name), name)
    return df


def stamp_run_date(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY_DATE
) -> DataFrame:
    """Return raw suppliers with a run date and the partition columns derived from it."""
    return cleaning.add_run_date(read_deliveries(spark, data_dir, SUPPLIERS), run_date)
