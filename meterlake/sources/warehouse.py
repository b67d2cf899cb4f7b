"""Warehouse tables with the curated schema, backed by a Spark catalog or a JDBC database.

Both backends write atomically and can record each load under an idempotency key, so that a
restarted job does not repeat it.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from meterlake.schema import ENTITIES, RUN_DATE, Entity, to_ddl, quoted
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import LOAD, Table, TableMismatchError

log = logging.getLogger(__name__)

DEFAULT_SCHEMA = "public"

_LOAD_ATTEMPTS = 3


class MissingSettingError(ValueError):
    """Raised when a required warehouse setting is empty."""


class StagingMismatchError(RuntimeError):
    """Raised when a staging table's row count differs from the input's. Nothing has been committed."""


def require_settings(**settings: object) -> None:
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingError(f"Missing required settings: {', '.join(missing)}")


class Warehouse(Protocol):
    def create_tables(self) -> None:
        """Create any missing entity tables as empty tables. Loads never create them implicitly."""

    def has_table(self, name: str) -> bool:
        """Return whether a table exists, completing any pending commit from an interrupted job."""

    def read_table(self, name: str, key_column: str) -> DataFrame:
        """Read a whole table, range-partitioning the read on the integer ``key_column`` if needed."""

    def read(self, entity: Entity) -> DataFrame:
        """Read all rows of an entity's table."""
        return self.read_table(entity.table, entity.key)

    def append(
        self, entity: Entity, df: DataFrame, load_key: str | None = None
    ) -> bool:
        """Append rows to an existing table. Return False if ``load_key`` was already loaded."""

    def replace_runs(
        self, entity: Entity, df: DataFrame, run_dates: Collection[date]
    ) -> None:
        """Overwrite the given run dates with the matching rows of ``df``."""

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating the table if it does not exist."""

    def leftovers(self, name: str) -> dict[str, DataFrame]:
        """Return the uncommitted rows that killed jobs staged for a table, keyed by staging location."""


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Parquet tables under ``<root>/<schema>``, where each load writes to its own partitions.

    Writes therefore never touch a directory that is being read. A load renames its directory into
    place, and one atomic catalog update exposes it and hides the partitions it replaces. Readers
    query a view that omits the load ID column; the underlying table is ``<name>_loads``.
    """

    spark: SparkSession
    root: str
    schema: str = DEFAULT_SCHEMA

    def __post_init__(self) -> None:
        require_settings(warehouse=self.root, schema=self.schema)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "CatalogWarehouse":
        """Create a warehouse with its own schema in the session's scratch space."""
        root = scratch_path(spark, DEFAULT_SCHEMA)
        return cls(spark, root, root.rpartition("/")[2])

    def table(self, entity: Entity) -> Table:
        return self._table(entity.table)

    def _table(self, name: str) -> Table:
        run_partitioning = (
            {RUN_DATE: "date"}
            if any(name == entity.table for entity in ENTITIES)
            else {}
        )
        path = f"{self.root.rstrip('/')}/{self.schema}/{name}"
        return Table(
            self.spark,
            self.schema,
            f"{name}_loads",
            path,
            {**run_partitioning, LOAD: "string"},
        )

    def _view(self, name: str) -> str:
        """Return the qualified name of an open table's view, creating the view if it is missing."""
        view = f"{quoted(self.schema)}.{quoted(name)}"
        table = self._table(name)
        if not self.spark.catalog.tableExists(view):
            columns = ", ".join(
                quoted(column) for column in table.types if column != LOAD
            )
            self.spark.sql(
                f"CREATE VIEW {view} AS SELECT {columns} FROM {table.full_name}"
            )
        return view

    def _existing(self, entity: Entity) -> Table:
        if not self.has_table(entity.table):
            raise LookupError(
                f"The warehouse has no table {self.schema}.{entity.table}"
            )
        return self.table(entity)

    def create_tables(self) -> None:
        for entity in ENTITIES:
            self.table(entity).create({**entity.curated_types, LOAD: "string"})
            self._view(entity.table)

    def has_table(self, name: str) -> bool:
        return self._table(name).open() and bool(self._view(name))

    def read_table(self, name: str, key_column: str) -> DataFrame:
        self._table(name).open(finish=False)
        return self.spark.table(self._view(name))

    def append(
        self, entity: Entity, df: DataFrame, load_key: str | None = None
    ) -> bool:
        """Append rows without reading or modifying existing data.

        Without a ``load_key``, the load is keyed by its checksum and confirmed in the final step.
        Resending the same rows thus counts as a retry after a failure and as a new load after a success.
        """
        table = self._existing(entity)
        observation = Observation()
        if load_key:
            return table.append_once(_with_load_id(df), load_key)
        checksum = F.sum(
            xxhash64(*sorted(map(quoted, df.columns))).cast("decimal(38,0)")
        )
        with table.stage(
            _with_load_id(df.observe(observation, checksum.alias("checksum")))
        ) as commit:
            digest = hashlib.sha256(
                str(observation.get["checksum"]).encode()
            ).hexdigest()[:32]
            checksum_key = f"{digest}-{len(table.load_keys(f'{digest}-confirmed'))}"
            if not table.has_load(checksum_key):
                commit(load_key=checksum_key)
        table.manifests.write_text(f"{digest}-confirmed/{checksum_key}")
        return True

    def replace_runs(
        self, entity: Entity, df: DataFrame, run_dates: Collection[date]
    ) -> None:
        table = self._existing(entity)
        date_strings = set(map(str, run_dates))
        df = _with_load_id(df.filter(col(RUN_DATE).isin(list(run_dates))))
        table.rewrite_partitions(
            table.arrange(df),
            [part for part in table.partitions() if part[0] in date_strings],
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        table = self._table(name)
        table.rewrite_partitions(
            _with_load_id(df), table.partitions() if table.open() else []
        )
        self._view(name)

    def leftovers(self, name: str) -> dict[str, DataFrame]:
        return self._table(name).leftovers()


def _with_load_id(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD, lit(uuid.uuid4().hex))


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """Tables in a SQL database. ``options`` are Spark's JDBC options, such as user and password.

    Spark commits each task separately, so executors write to a staging table and a single
    transaction then copies its rows to the target. A task that fails just after committing is
    retried and stages duplicate rows; a row count check detects this and restarts the load.
    At most ``connections`` tasks run concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = DEFAULT_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def __post_init__(self) -> None:
        require_settings(warehouse=self.url, schema=self.schema)
        if not self.schema.isidentifier():
            raise ValueError(f"{self.schema!r} is not a plain schema name")

    @property
    def _ledger(self) -> str:
        return f"{self.schema}.meterlake_loads"

    def _target(self, entity: Entity) -> str:
        return f"{self.schema}.{entity.table}"

    def _scan(self, table: str, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.options, **options)
        return reader.load(url=self.url, dbtable=table)

    def _write(self, df: DataFrame, table: str, mode: str, **options: object) -> None:
        writer = df.write.format("jdbc").options(**{**self.options, **options})
        writer.save(
            mode=mode, url=self.url, dbtable=table, numPartitions=self.connections
        )

    def _columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their dialect-quoted identifiers."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return {
            name.lower(): dialect.quoteIdentifier(name)
            for name in self._scan(table).columns
        }

    def create_tables(self) -> None:
        for entity in ENTITIES:
            empty_df = self.spark.createDataFrame([], to_ddl(entity.curated_types))
            self._write(empty_df, self._target(entity), "ignore")

    def has_table(self, name: str) -> bool:
        return name in self._table_names()

    def read_table(self, name: str, key_column: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        quoted_key = self._columns(table)[key_column]
        # Push MIN/MAX down to the database; Spark would fetch every ID over a single connection.
        bounds_df = self._scan(
            f"(SELECT MIN({quoted_key}) AS low_id, MAX({quoted_key}) AS high_id FROM {table}) ids"
        )
        lower_bound, upper_bound = (bound or 0 for bound in bounds_df.first())
        partition_options = {
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        df = self._scan(table, partitionColumn=key_column, **partition_options)
        return df.toDF(*(column.lower() for column in df.columns))

    def append(
        self, entity: Entity, df: DataFrame, load_key: str | None = None
    ) -> bool:
        post_statements = []
        if load_key:
            ledger_key = f"{entity.table}/{load_key}"
            if self._is_recorded(ledger_key):
                return False
            post_statements = [(f"INSERT INTO {self._ledger} VALUES (?)", ledger_key)]
        self._publish(self._target(entity), df, [], post_statements)
        return True

    def replace_runs(
        self, entity: Entity, df: DataFrame, run_dates: Collection[date]
    ) -> None:
        target = self._target(entity)
        delete_sql = f"DELETE FROM {target} WHERE {self._columns(target)[RUN_DATE]} = CAST(? AS DATE)"
        delete_statements = [(delete_sql, str(run_date)) for run_date in run_dates]
        self._publish(
            target,
            df.filter(col(RUN_DATE).isin(list(run_dates))),
            delete_statements,
            [],
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        target = f"{self.schema}.{name}"
        # Create every column as nullable, since later loads may contain nulls even if this one does not.
        self._write(
            self.spark.createDataFrame([], to_ddl(dict(df.dtypes))).limit(0),
            target,
            "ignore",
        )
        self._publish(target, df, [(f"DELETE FROM {target}",)], [])

    def leftovers(self, name: str) -> dict[str, DataFrame]:
        staging_tables = (
            table
            for table in self._table_names()
            if re.fullmatch(f"{name}_[0-9a-f]{{12}}", table)
        )
        return {
            f"{self.schema}.{table}": self._scan(f"{self.schema}.{table}")
            for table in staging_tables
        }

    def _table_names(self) -> set[str]:
        """Return the schema's table names in lowercase, regardless of the database's case folding."""
        names = set()
        with closing(self._connect()) as connection:
            for schema in {self.schema.lower(), self.schema.upper()}:
                tables = connection.getMetaData().getTables(None, schema, "%", None)
                while tables.next():
                    names.add(tables.getString("TABLE_NAME").lower())
        return names

    def _is_recorded(self, ledger_key: str) -> bool:
        empty_df = self.spark.createDataFrame([], "load_key string")
        self._write(
            empty_df,
            self._ledger,
            "ignore",
            createTableColumnTypes="load_key VARCHAR(255)",
        )
        return (
            not self._scan(self._ledger).filter(col("load_key") == ledger_key).isEmpty()
        )

    def _publish(
        self,
        target: str,
        df: DataFrame,
        pre_statements: list[tuple[str, ...]],
        post_statements: list[tuple[str, ...]],
    ) -> None:
        """Insert rows in one transaction with the pre- and post-statements, each ``(sql, *parameters)``."""
        columns = self._columns(target)
        if sorted(columns) != sorted(name.lower() for name in df.columns):
            raise TableMismatchError(
                f"{target} has the columns {list(columns)}, not {df.columns}"
            )
        df, expected_count = df.select(*columns), df.count()
        for attempt in range(1, _LOAD_ATTEMPTS + 1):
            try:
                with self._staged(
                    df, target
                ) as staging_table, self._transaction() as execute:
                    for statement in pre_statements:
                        execute(*statement)
                    if (
                        execute(f"INSERT INTO {target} SELECT * FROM {staging_table}")
                        != expected_count
                    ):
                        raise StagingMismatchError(
                            f"{staging_table} does not hold the {expected_count} rows sent"
                        )
                    for statement in post_statements:
                        execute(*statement)
                return
            except StagingMismatchError as error:
                if attempt == _LOAD_ATTEMPTS:
                    raise
                log.warning("%s; sending them again", error)

    @contextmanager
    def _staged(self, df: DataFrame, target: str) -> Iterator[str]:
        """Write ``df`` to a new staging table for ``target``, yield its name and drop it on exit."""
        staging_table = f"{target}_{uuid.uuid4().hex[:12]}"
        self._write(df.limit(0), staging_table, "error")
        try:
            self._write(df, staging_table, "append")
            yield staging_table
        finally:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging_table}")

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator[Callable[..., int]]:
        """Open a transaction and yield a function that runs a statement and returns the affected row count."""
        connection = self._connect()

        def execute(sql: str, *parameters: str) -> int:
            statement = connection.prepareStatement(sql)
            for position, parameter in enumerate(parameters, start=1):
                statement.setString(position, parameter)
            return statement.executeUpdate()

        try:
            connection.setAutoCommit(False)
            yield execute
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
