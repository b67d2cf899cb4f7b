"""Helpers for querying and updating the Spark catalog."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from meterlake.schema import quoted


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, parent_dir: str) -> None:
    """Create a database if it does not exist.

    The database gets its own directory, so dropping it cannot delete the tables in ``parent_dir``.
    """
    location = sql_string(f"{parent_dir}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")


def describe_table(spark: SparkSession, full_name: str) -> dict:
    """Return the metadata of a table or view: type, location, format, options and partition columns."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {full_name} AS JSON").collect()[0][0]
    )


def relocate_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    locations: Iterable[tuple[Mapping[str, str], str]],
) -> None:
    """Atomically update the locations of multiple partitions.

    SQL's ``SET LOCATION`` alters one partition at a time, which would expose a partial update to readers.
    The underlying catalog API alters any number of partitions in a single metastore transaction.
    """
    jvm = spark._jvm
    catalog = spark._jsparkSession.sessionState().catalog()
    python_utils = jvm.PythonUtils
    some = jvm.scala.Some
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    identifier = jvm.org.apache.spark.sql.catalyst.TableIdentifier(
        table, some(database)
    )
    updated_partitions = []
    for spec, location in locations:
        partition = catalog.getPartition(
            identifier, python_utils.toScalaMap(dict(spec))
        )
        storage = partition.storage()
        formats = (
            storage.inputFormat(),
            storage.outputFormat(),
            storage.serde(),
            storage.compressed(),
            storage.properties(),
        )
        new_storage = storage.copy(some(hadoop_path(location).toUri()), *formats)
        timestamps = partition.createTime(), partition.lastAccessTime()
        updated_partitions.append(
            partition.copy(
                partition.spec(),
                new_storage,
                partition.parameters(),
                *timestamps,
                partition.stats(),
            )
        )
    catalog.alterPartitions(identifier, python_utils.toSeq(updated_partitions))
