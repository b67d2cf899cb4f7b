"""Readers for CSV files with a header row."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from meterlake.functions.delimited import has_valid_quoting, split_fields
from meterlake.functions.numbers import parse_id
from meterlake.functions.text import empty_as_null, is_blank
from meterlake.operators.joins import lookup_join
from meterlake.schema import DELIVERY_DATE, ID_COLUMNS, Entity, to_ddl, quoted
from meterlake.session import set_scan_split_size, clone_session, default_split_bytes
from meterlake.sources.files import Folder
from meterlake.sources.scratch import Materializer, as_table

log = logging.getLogger(__name__)

# (delivery date, file name)
DeliveredFile = tuple[date, str]


class MissingColumnsError(ValueError):
    """Raised when an extract's header is missing required columns."""


class MalformedExtractError(ValueError):
    """Raised when an extract's quoting does not match its dialect, which would yield truncated or spurious rows."""


@dataclass(frozen=True)
class CsvDialect:
    """The CSV format options of a source system.

    ``escape`` is the character that escapes a quote inside a quoted field. ``multi_line`` allows line
    breaks in quoted fields, but makes files non-splittable, so each is read by a single task.
    """

    separator: str = ","
    escape: str = "\\"
    multi_line: bool = False

    @property
    def options(self) -> dict[str, object]:
        return {
            "header": True,
            "sep": self.separator,
            "escape": self.escape,
            "multiLine": self.multi_line,
        }


DEFAULT_DIALECT = CsvDialect()


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    # Spark reports a URI-encoded name, in which "+" is literal and must not be decoded to a space.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
    column_types: Mapping[str, str] | None = None,
    include_source_file: bool = False,
) -> DataFrame:
    """Read a CSV file or folder. Raise ``AnalysisException`` if the path does not exist.

    Without ``column_types``, the schema is inferred, which costs an extra pass over the data. Otherwise,
    fields map to columns by position: missing and unparseable fields become null, extra fields are
    ignored and the row is kept. ``include_source_file`` adds a column with each row's file name.
    """
    log.info("Reading CSV from %s with separator %r", path, dialect.separator)
    reader = spark.read.options(**dialect.options, recursiveFileLookup=True)
    reader = (
        reader.schema(to_ddl(column_types))
        if column_types
        else reader.option("inferSchema", True)
    )
    try:
        df = reader.csv(path)
    except AnalysisException:
        log.error("Could not read CSV from %s", path)
        raise
    return (
        df.withColumn("source_file", source_file_name()) if include_source_file else df
    )


def cast_ids_to_integer(df: DataFrame) -> DataFrame:
    """Cast the id columns from string to integer. Non-integer values become null."""
    return df.withColumns(
        {name: parse_id(col(name)) for name in ID_COLUMNS if name in df.columns}
    )


def map_fields_by_position(entity: Entity, fields: Column) -> list[Column]:
    """Map ``fields`` to an entity's raw columns by position. Missing and empty fields become null."""
    values = {
        name: empty_as_null(get(fields, index))
        for index, name in enumerate(entity.columns)
    }
    return [
        (parse_id(value) if name in ID_COLUMNS else value).alias(name)
        for name, value in values.items()
    ]


def scan_folder(
    spark: SparkSession, folder: str, separator: str, entity: Entity
) -> DataFrame:
    """Read all files in a folder by column position, ignoring their headers, and add ``source_file``.

    Only empty or all-space lines are skipped, consistent with the line checks; Spark's CSV reader
    would also skip tab-only lines. This takes a single pass with no shuffle or materialization: each
    file split gets its own task, so the header is the first non-blank line of the file's first split.
    """
    scan_session = clone_session(spark)
    lines_df = scan_session.read.text(folder, recursiveFileLookup=True)
    set_scan_split_size(scan_session, default_split_bytes(lines_df))
    # The lower 33 bits of this id are the row index within the partition.
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    flagged_df = lines_df.filter(~is_blank(col("value"))).select(
        "value",
        source_file_name().alias("source_file"),
        (is_first_in_partition & (col("_metadata.file_block_start") == 0)).alias(
            "is_header"
        ),
    )
    # The union binds the result to the caller's session, while the scan keeps the cloned session's config.
    data_lines_df = spark.sql("SELECT '' AS value, '' AS source_file LIMIT 0").union(
        flagged_df.filter("NOT is_header").drop("is_header")
    )
    parsed_df = data_lines_df.withColumn(
        "fields", split_fields(col("value"), separator)
    )
    return parsed_df.select(
        *map_fields_by_position(entity, col("fields")), "source_file"
    )


@dataclass(frozen=True)
class Extract:
    """Raw rows with an observation that collects row and malformed-line counts during the first action."""

    rows: DataFrame
    observation: Observation

    def verify(self) -> int:
        """Return the row count, or raise ``MalformedExtractError``. Call only after ``rows`` is fully read."""
        metrics = self.observation.get
        if metrics["broken"]:
            raise MalformedExtractError(
                f"{metrics['broken']} lines, first in {metrics['file']}, have an unclosed or misplaced quote. "
                "Check the dialect's escape, or load the files as multi-line"
            )
        return metrics["n_rows"]


def _read_raw_records(
    spark: SparkSession, paths: list[str], dialect: CsvDialect, **options: object
) -> DataFrame:
    """Read string columns named by the header. ``_broken_in`` holds the file name for rows with invalid quoting."""
    # Without enforceSchema=False, a file with different or reordered columns would load misaligned.
    options = {**dialect.options, **options, "enforceSchema": False}
    if dialect.multi_line:
        return (
            spark.read.options(**options)
            .csv(paths)
            .withColumn("_broken_in", lit(None).cast("string"))
        )
    # A line never contains a line break, so using one as the separator reads each data line as a single column.
    lines_df = spark.read.options(**options | {"sep": "\r", "quote": ""}).csv(paths)
    header, *partition_keys = lines_df.columns or [""]
    line = col(quoted(header))
    parse_options = {"sep": dialect.separator, "escape": dialect.escape}
    column_names = (
        spark.sql("VALUES (0)")
        .select(split_fields(lit(header), *parse_options.values()))
        .first()[0]
    )
    column_names = [name or f"_c{index}" for index, name in enumerate(column_names)]
    if not header or len({name.lower() for name in column_names}) < len(column_names):
        raise MissingColumnsError(
            f"The header of {paths[0]} is missing or names a column twice"
        )
    return lines_df.select(
        from_csv(
            line, to_ddl(dict.fromkeys(column_names, "string")), parse_options
        ).alias("fields"),
        *partition_keys,
        when(
            ~has_valid_quoting(line, *parse_options.values()), source_file_name()
        ).alias("_broken_in"),
    ).select("fields.*", *partition_keys, "_broken_in")


def _build_extract(records_df: DataFrame, entity: Entity, path: str) -> Extract:
    source_columns = {name.strip().lower(): name for name in records_df.columns}
    missing_columns = [name for name in entity.columns if name not in source_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"The header of {path} lacks the columns {missing_columns}"
        )
    observation = Observation()
    malformed_file = col("_broken_in")
    metrics = (
        count("*").alias("n_rows"),
        count(malformed_file).alias("broken"),
        F.min(malformed_file).alias("file"),
    )
    used_columns = [*(source_columns[name] for name in entity.columns), "_broken_in"]
    df = records_df.observe(observation, *metrics).select(
        *(col(quoted(source_columns[name])).alias(name) for name in entity.columns),
        *(quoted(name) for name in records_df.columns if name not in used_columns),
    )
    return Extract(cast_ids_to_integer(df), observation)


def read_extract(
    spark: SparkSession,
    path: str,
    entity: Entity,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> Extract:
    """Read an extract by column name, with ids as integers and all other columns, including extras, as strings.

    The schema is not inferred, so phone numbers keep their leading zero or plus sign. Unless the dialect
    is multi-line, ``verify`` rejects the extract if any line has an unclosed or misplaced quote.
    """
    log.info("Reading the %s extract from %s", entity.extract, path)
    return _build_extract(
        _read_raw_records(spark, [path], dialect, recursiveFileLookup=True),
        entity,
        path,
    )


def delivery_folder(folder: str, delivery_date: date) -> str:
    """Return the partition path of a delivery: ``<folder>/fecha_entrega=<date>``."""
    return f"{folder}/{DELIVERY_DATE}={delivery_date}"


def list_deliveries(spark: SparkSession, folder: str) -> list[date]:
    """List the delivery dates in a folder, oldest first."""
    name_parts = (name.partition("=") for name in Folder(spark, folder).names())
    return [
        date.fromisoformat(value)
        for column, _, value in name_parts
        if column == DELIVERY_DATE
    ]


def list_delivered_files(
    spark: SparkSession, folder: str, start_date: date, end_date: date
) -> list[DeliveredFile]:
    """List the files delivered from ``start_date`` to ``end_date``, inclusive."""
    days = [
        day for day in list_deliveries(spark, folder) if start_date <= day <= end_date
    ]
    return [
        (day, name)
        for day in days
        for name in Folder(spark, delivery_folder(folder, day)).names()
    ]


def _escape_glob(name: str) -> str:
    """Escape glob characters so that Spark treats the file name literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", name)


def read_delivered_files(
    spark: SparkSession,
    folder: str,
    files: Sequence[DeliveredFile],
    entity: Entity,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> Extract:
    """Read the given delivered files as an extract, with a delivery date column."""
    paths = [
        f"{delivery_folder(folder, day)}/{_escape_glob(name)}" for day, name in files
    ]
    records_df = _read_raw_records(spark, paths, dialect, basePath=folder)
    return _build_extract(
        records_df.withColumn(DELIVERY_DATE, col(DELIVERY_DATE).cast("date")),
        entity,
        paths[0],
    )


def read_lines(
    spark: SparkSession, folder: str, materializer: Materializer = as_table
) -> DataFrame:
    """Read a folder's files as one row per line: ``archivo``, ``num_linea`` (1-based) and ``texto``.

    Large files are split and read in parallel. A line's number is its position in its split plus the line
    count of the file's preceding splits. Files with the same name in different subfolders count as one file.
    """
    lines_df = materializer(
        spark.read.text(folder, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("path"),
            source_file_name().alias("archivo"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("texto"),
        )
    )
    cumulative_window = Window.partitionBy("archivo").orderBy("path", "block")
    offsets_df = (
        lines_df.groupBy("archivo", "path", "block")
        .agg(count("*").alias("n"), F.max("serial").alias("last"))
        .select(
            "path",
            "block",
            (F.sum("n").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    joined_df = lookup_join(lines_df, offsets_df, ["path", "block"], "inner")
    return joined_df.select(
        "archivo", (col("serial") + col("shift")).alias("num_linea"), "texto"
    )
