"""External catalog tables, with a commit protocol for updating them while they are being read.

Plain Parquet or ORC directories have no transactions, so each write is staged and then swapped in:

1. Spark writes the rows to ``_staged/<table>/<id>`` next to the table, where readers cannot see them.
2. Writing a small plan file commits the change. Only changes with a plan file are ever applied.
3. The catalog exposes the change atomically. New partitions have been renamed into place by then.
   Replaced partitions are pointed at their staging directories, so they are never empty or partial.
4. Spark overwrites the replaced directories with the staged rows, and the catalog is pointed back.

Appended rows are therefore written once and replacement rows twice. Between commits, a table is a
plain directory that any tool can read. A load's commit plan is kept in ``_loaded`` as its manifest.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit

from meterlake.schema import to_ddl, quoted
from meterlake.session import set_scan_split_size, clone_session
from meterlake.sources.catalog import (
    create_database,
    describe_table,
    relocate_partitions,
    sql_string,
)
from meterlake.sources.files import Folder

log = logging.getLogger(__name__)

SAVE_MODES = ("append", "overwrite", "ignore", "error")

# Directory level that separates loads when no partition column does, so each load is a single rename.
LOAD = "lake_load"

# Partition values as strings, in partition column order.
Partition = tuple[str, ...]
# Spark's directory name for a null partition value, and the characters it escapes in other values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Each task commits its own files. This is safe because a failed job's staging directory is discarded.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
# Maximum number of partitions that Spark adds in a single catalog operation.
_ADD_PARTITIONS_BATCH_SIZE = 100
_NO_SPLIT_BYTES = 1 << 50

_COLUMNS_FILE = "_columns.json"
_WIDENED = "_widened"
_LOADED = "_loaded"
_STAGED = "_staged"
_PLAN_FILE = "_plan.json"
_COPIED_MARKER = "_copied"


class TableMismatchError(ValueError):
    """Raised when the schema, path or layout does not match the existing table."""


class TableExistsError(RuntimeError):
    """Raised when saving in "error" mode to a table that already exists."""


def require_same_columns(
    name: str, expected_types: Mapping[str, str], rows: DataFrame
) -> None:
    """Validate that ``rows`` has exactly the expected columns and types, in any order."""
    schemas = expected_types.items(), rows.dtypes
    expected, actual = (
        sorted((column.lower(), dtype) for column, dtype in schema)
        for schema in schemas
    )
    if expected != actual:
        raise TableMismatchError(
            f"{name} has the columns {expected}, but the rows have {actual}"
        )


def parse_partition_path(relative_path: str) -> Partition:
    """Parse the partition values from a relative path such as "year=2025/month=01"."""
    return tuple(
        unquote(segment.partition("=")[2])
        for segment in relative_path.split("/")
        if segment
    )


@dataclass(frozen=True)
class _CommitPlan:
    """Describes how to apply staged rows. Setting ``types`` means a full overwrite with that schema."""

    written: list[str]
    replaced: list[Partition]
    types: dict[str, str] | None = None
    load_key: str | None = None
    details: Mapping[str, object] | None = None

    @property
    def replacing(self) -> dict[Partition, str]:
        """The staged subdirectories that replace existing data, keyed by partition."""
        replaced = set(map(tuple, self.replaced))
        return {
            part: path
            for path in self.written
            if (part := parse_partition_path(path)) in replaced or self.types
        }


@dataclass(frozen=True)
class Table:
    """An external table. ``partitioning`` maps its partition columns to their types.

    The directory is the source of truth: if its catalog entry is missing, it is registered again
    before use. Otherwise Spark would overwrite the directory on an append.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    database: str
    name: str
    path: str
    partitioning: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    @classmethod
    def find(cls, spark: SparkSession, database: str, name: str) -> "Table | None":
        """Build a table from its catalog metadata. Return None if it is missing or is a view."""
        full_name = f"{quoted(database)}.{quoted(name)}"
        entry = (
            describe_table(spark, full_name)
            if spark.catalog.tableExists(full_name)
            else {}
        )
        if "location" not in entry:
            return None
        types = dict(spark.table(full_name).dtypes)
        partitioning = {
            column: types[column] for column in entry.get("partition_columns", [])
        }
        return cls(
            spark,
            database,
            name,
            _get_table_location(entry),
            partitioning,
            entry["provider"].lower(),
        )

    @classmethod
    def registered(cls, spark: SparkSession, database: str, name: str) -> "Table":
        """Like ``find``, but raise ``LookupError`` if the table does not exist."""
        if table := cls.find(spark, database, name):
            return table
        raise LookupError(f"There is no table {quoted(database)}.{quoted(name)}")

    @property
    def full_name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def manifests(self) -> Folder:
        """The directory holding one JSON manifest per load, named by load key."""
        return self.folder / _LOADED

    @property
    def types(self) -> dict[str, str]:
        return dict(self.spark.table(self.full_name).dtypes)

    def open(self, finish: bool = True) -> bool:
        """Sync the catalog with the table directory and return whether the table exists.

        Pending commits from interrupted jobs are completed. Readers pass ``finish=False``, which
        only makes those commits visible and deletes nothing, since the writer may still be running.
        """
        pending = [
            staging_dir
            for staging_dir in self._areas()
            if staging_dir.exists(_PLAN_FILE)
        ]
        if self.spark.catalog.tableExists(self.full_name):
            self._require_same_layout(for_writing=finish)
        elif (
            types := (pending and _read_commit_plan(pending[0]).types)
            or self._stored_types()
        ):
            log.info(
                "Registering the existing folder %s as %s", self.path, self.full_name
            )
            self._register(types)
            if self.partitioning and self.folder.exists():
                self.spark.catalog.recoverPartitions(self.full_name)
        else:
            return False
        for staging_dir in pending:
            log.warning("Taking up the unfinished change %s", staging_dir.path)
            if finish:
                self._apply(staging_dir)
            else:
                self._show(staging_dir, _read_commit_plan(staging_dir))
        self.spark.catalog.refreshTable(self.full_name)
        return True

    def create(self, types: Mapping[str, str]) -> None:
        """Create an empty table if it does not exist."""
        if not self.open():
            self._create(types)

    def has_data(self) -> bool:
        """Return whether the table exists and has been written to."""
        return self.open() and bool(self.folder.names())

    def partitions(self) -> list[Partition]:
        """Return the sorted partitions. The table must be open."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
            if self.partitioning
            else []
        )
        return sorted(parse_partition_path(row[0]) for row in partition_rows)

    def read(self) -> DataFrame:
        self.open(finish=False)
        return self.spark.table(self.full_name)

    def read_sized(self) -> DataFrame:
        """Read all rows, with the optimizer's size estimate based on actual file sizes.

        Spark assumes a partitioned table is huge unless a partition filter forces it to list the files.
        """
        always_true_filters = [
            f"({name} IS NULL OR {name} IS NOT NULL)"
            for name in map(quoted, self.partitioning)
        ]
        return self.read().filter(" AND ".join(always_true_filters) or "true")

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        return self.read().filter(self.in_partitions(partitions))

    def in_partitions(self, partitions: Iterable[Partition]) -> Column:
        """Build a partition filter that matches exactly the given partitions."""
        predicates = [
            " AND ".join(self._equalities(partition)) for partition in partitions
        ]
        return expr(" OR ".join(predicates) or "false")

    def leftovers(self) -> dict[str, DataFrame]:
        """Return orphaned staged rows from interrupted jobs, keyed by path. The table must be open.

        Readers never see them. Jobs only delete their own staging directories, so these need manual cleanup.
        """
        orphaned_dirs = [
            staging_dir
            for staging_dir in self._areas()
            if staging_dir.descendants(len(self._levels) + 1)
        ]
        return {
            staging_dir.path: self._staged_rows(self.spark, staging_dir)
            for staging_dir in orphaned_dirs
        }

    def has_load(self, load_key: str) -> bool:
        return self.manifests.exists(load_key)

    def load_keys(self, group: str = "") -> set[str]:
        """Return the keys of an open table's completed loads, or those under ``<group>/`` if given."""
        return set(self.manifests.names(group))

    def load_details(self, load_key: str) -> dict:
        """Return the details recorded in a load's manifest."""
        return json.loads(self.manifests.read_text(load_key))["details"]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to produce fewer, evenly sized output files."""
        return rows.hint("rebalance", *self.partitioning)

    def save(self, rows: DataFrame, mode: str = "append") -> bool:
        """Write rows, creating the database and table if needed. Return whether a write took place.

        If the table exists, "append" adds to it, "ignore" does nothing and "error" raises
        ``TableExistsError``. "overwrite" replaces its data, schema and load history. The input may
        be read from the table itself, and the old data is kept until the new data is fully written.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"Unknown save mode {mode!r}; use one of {SAVE_MODES}")
        if mode == "append" or not self.open():
            return self.append_once(rows)
        if mode == "error":
            raise TableExistsError(f"{self.full_name} already exists")
        if mode == "overwrite":
            types = self._in_table_order(dict(rows.dtypes))
            with self._staging(rows) as (staging_dir, written_paths):
                self._publish(staging_dir, _CommitPlan(written_paths, [], types))
        return mode == "overwrite"

    def append_once(self, rows: DataFrame, load_key: str | None = None) -> bool:
        """Atomically append rows and record the load key. Return False if the key was already loaded."""
        return self.rewrite_partitions(rows, [], load_key)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite ``partitions`` with the matching ``rows``, leaving other partitions untouched."""
        self.rewrite_partitions(rows.filter(self.in_partitions(partitions)), partitions)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        load_key: str | None = None,
        **options,
    ) -> bool:
        """Overwrite ``partitions`` with rows that may be derived from those same partitions.

        Rows belonging to other partitions are appended, and ``options`` are passed to the Spark writer.
        With a ``load_key``, the write is recorded and idempotent: repeating it returns False.
        """
        if load_key and self.open() and self.has_load(load_key):
            log.info("%s already holds %s", self.full_name, load_key)
            return False
        with self.stage(rows, **options) as commit:
            commit(partitions, load_key)
        return True

    @contextmanager
    def stage(
        self, rows: DataFrame, widen: bool = False, **options
    ) -> Iterator[Callable[..., None]]:
        """Write rows to staging so the caller can check observed metrics before committing.

        Yields ``commit(replaced, load_key, details)``. If it is never called, the staged rows are
        discarded and the table is neither created nor modified. ``widen`` enables schema evolution:
        new columns are added to the table and read as null for existing rows.
        """
        existing_types = self.types if self.open() else {}
        existing_names = {name.lower() for name in existing_types}
        added_types = {
            name: dtype
            for name, dtype in rows.dtypes
            if (widen or not existing_types) and name.lower() not in existing_names
        }
        require_same_columns(self.full_name, existing_types | added_types, rows)
        columns = (
            f"{quoted(name)} AS {quoted(name)}"
            for name in self._in_table_order(existing_types | added_types)
        )

        def commit(
            replaced: Collection[Partition] = (),
            load_key: str | None = None,
            details: Mapping | None = None,
        ) -> None:
            if not existing_types:
                self._create(added_types)
            elif added_types:
                self._widen(existing_types, added_types)
            non_empty = [
                partition
                for partition in replaced
                if self.folder.names(self._subfolder(partition))
            ]
            self._publish(
                staging_dir,
                _CommitPlan(written_paths, non_empty, None, load_key, details),
            )

        with self._staging(rows.selectExpr(*columns), **options) as (
            staging_dir,
            written_paths,
        ):
            yield commit

    @contextmanager
    def _staging(
        self, rows: DataFrame, **options
    ) -> Iterator[tuple[Folder, list[str]]]:
        """Stage rows and yield the directory and its subdirectories. Clean up unless a commit is pending."""
        with self._stages.staging_area(keep_with=_PLAN_FILE) as staging_dir:
            rows = (
                rows
                if self.partitioning
                else rows.select("*", lit(staging_dir.name).alias(LOAD))
            )
            self._writer(rows).options(**_COMMITTER_V2_OPTIONS, **options).save(
                staging_dir.path
            )
            yield staging_dir, staging_dir.descendants(len(self._levels))

    def _publish(self, staging_dir: Folder, plan: _CommitPlan) -> None:
        staging_dir.write_text(_PLAN_FILE, json.dumps(asdict(plan)))
        self._apply(staging_dir)

    def _apply(self, staging_dir: Folder) -> None:
        """Apply a committed plan. Every step is idempotent."""
        plan = _read_commit_plan(staging_dir)
        self._show(staging_dir, plan)
        if (plan.replacing or plan.types) and not staging_dir.exists(_COPIED_MARKER):
            self._copy_in(staging_dir, plan)
            self._show(staging_dir, plan)
        self._clear(self._dropped(plan), are_empty=bool(plan.types))
        target_dir, file_name = (
            (self.manifests, plan.load_key)
            if plan.load_key
            else (staging_dir, "_applied.json")
        )
        staging_dir.move(_PLAN_FILE, target_dir, file_name)
        self.spark.catalog.refreshTable(self.full_name)

    def _show(self, staging_dir: Folder, plan: _CommitPlan) -> None:
        """Make a commit visible by pointing the catalog at a complete copy of its data."""
        if plan.types and list(plan.types.items()) != list(self.types.items()):
            self._show_with_other_columns(staging_dir, plan)
            return
        written = {parse_partition_path(path): path for path in plan.written}
        replacements = plan.replacing
        for partition, path in written.items():
            if partition not in replacements and staging_dir.exists(path):
                staging_dir.move_folder(path, self.folder)
        if plan.types or plan.replaced or len(written) > _ADD_PARTITIONS_BATCH_SIZE:
            self._switch(staging_dir, plan)
        elif written and self.partitioning:
            self._alter(f"ADD IF NOT EXISTS {' '.join(map(self._spec, written))}")
        self.spark.catalog.refreshTable(self.full_name)

    def _switch(self, staging_dir: Folder, plan: _CommitPlan) -> None:
        """Atomically point every affected location at its new data, or at an empty path if dropped."""

        def is_staged() -> bool:
            return staging_dir.exists(_PLAN_FILE) and not staging_dir.exists(
                _COPIED_MARKER
            )

        was_staged = is_staged()
        table_path = self.folder.qualified_path
        empty_path = f"{staging_dir.qualified_path}/_none"
        source_path = staging_dir.qualified_path if was_staged else table_path
        locations = {
            parse_partition_path(path): f"{table_path}/{path}" for path in plan.written
        }
        locations |= {
            partition: f"{source_path}/{path}"
            for partition, path in plan.replacing.items()
        }
        locations |= dict.fromkeys(self._dropped(plan), empty_path)
        if not self.partitioning:
            self._alter(f"SET LOCATION {sql_string(source_path)}")
        elif locations:
            if unregistered := locations.keys() - set(self.partitions()):
                add_clauses = (
                    f"{self._spec(part)} LOCATION {sql_string(empty_path)}"
                    for part in unregistered
                )
                self._alter(f"ADD {' '.join(add_clauses)}")
            specs = [dict(zip(self.partitioning, partition)) for partition in locations]
            relocate_partitions(
                self.spark, self.database, self.name, zip(specs, locations.values())
            )
        # A reader must not leave the catalog pointing at a staging directory the writer has just released.
        if was_staged and not is_staged():
            self._switch(staging_dir, plan)

    def _show_with_other_columns(self, staging_dir: Folder, plan: _CommitPlan) -> None:
        """Swap in a catalog entry with the new schema. The table is briefly missing from the catalog."""
        temp_table = replace(self, name=f"{self.name}_{staging_dir.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {temp_table.full_name}")
        temp_table._register(plan.types)
        temp_table._show(staging_dir, plan)
        self.spark.sql(f"DROP TABLE {self.full_name}")
        temp_table._alter(f"RENAME TO {self.full_name}")

    def _copy_in(self, staging_dir: Folder, plan: _CommitPlan) -> None:
        """Overwrite the replaced directories with the staged rows, file by file and without a shuffle."""
        session = clone_session(self.spark)
        set_scan_split_size(session, _NO_SPLIT_BYTES)
        options = {
            "partitionOverwriteMode": "static" if plan.types else "dynamic",
            "maxRecordsPerFile": 0,
        }
        self._writer(self._staged_rows(session, staging_dir)).options(**options).save(
            self.path, mode="overwrite"
        )
        if plan.types:
            self.folder.write_text(_COLUMNS_FILE, json.dumps(plan.types))
        staging_dir.write_text(_COPIED_MARKER)

    def _dropped(self, plan: _CommitPlan) -> set[Partition]:
        """Return the partitions that the commit leaves empty."""
        replaced = self.partitions() if plan.types else map(tuple, plan.replaced)
        return set(replaced) - plan.replacing.keys()

    def _empty(self, partition: Partition) -> None:
        """Truncate a partition with an empty INSERT OVERWRITE, which works in static and dynamic mode."""
        nulls = ", ".join(["NULL"] * (len(self.types) - len(partition)))
        self.spark.sql(
            f"INSERT OVERWRITE {self.full_name} {self._spec(partition)} SELECT {nulls} LIMIT 0"
        )

    def _clear(self, partitions: Collection[Partition], are_empty: bool) -> None:
        """Truncate partitions and drop them from the catalog."""
        for partition in () if are_empty else partitions:
            self._empty(partition)
        if partitions:
            self._alter(f"DROP IF EXISTS {', '.join(map(self._spec, partitions))}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} {clause}")

    @property
    def _levels(self) -> Mapping[str, str]:
        """The columns that define the table's directory layout."""
        return self.partitioning or {LOAD: "string"}

    @property
    def _stages(self) -> Folder:
        parent, _, name = self.folder.qualified_path.rpartition("/")
        return Folder(self.spark, f"{parent}/{_STAGED}/{name}")

    def _areas(self) -> list[Folder]:
        staging_root = self._stages
        return [staging_root / name for name in staging_root.names()]

    def _staged_rows(self, session: SparkSession, staging_dir: Folder) -> DataFrame:
        return session.read.load(
            staging_dir.path, self.file_format, to_ddl({**self.types, **self._levels})
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.file_format).partitionBy(*self._levels)

    def _equalities(
        self, partition: Partition, null_condition: str = "IS NULL"
    ) -> list[str]:
        conditions = (
            (
                null_condition
                if value == _NULL_PARTITION_VALUE
                else f"= {sql_string(value)}"
            )
            for value in partition
        )
        return [
            f"{quoted(name)} {condition}"
            for name, condition in zip(self.partitioning, conditions, strict=True)
        ]

    def _spec(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(self._equalities(partition, '= NULL'))})"

    def _subfolder(self, partition: Partition) -> str:
        values = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in partition
        )
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partitioning, values, strict=True)
        )

    def _stored_types(self) -> dict[str, str]:
        """Return the schema of the table directory, or an empty dict if it holds no table."""
        folder = self.folder
        if schema_versions := folder.names(_WIDENED):
            return json.loads(folder.read_text(f"{_WIDENED}/{schema_versions[-1]}"))
        if folder.exists(_COLUMNS_FILE):
            return json.loads(folder.read_text(_COLUMNS_FILE))
        if folder.names():
            return dict(self.spark.read.load(self.path, self.file_format).dtypes)
        return {}

    def _in_table_order(self, types: Mapping[str, str]) -> dict[str, str]:
        missing = [name for name in self.partitioning if name not in types]
        if missing:
            raise TableMismatchError(
                f"{self.full_name} lacks the partition columns {missing}"
            )
        # Declared partition types override inferred ones, which would turn month 05 into 5.
        return {n: t for n, t in types.items() if n not in self.partitioning} | dict(
            self.partitioning
        )

    def _create(self, types: Mapping[str, str]) -> None:
        self.folder.write_text(_COLUMNS_FILE, json.dumps(self._in_table_order(types)))
        self._register(types)

    def _widen(
        self, existing_types: dict[str, str], added_types: dict[str, str]
    ) -> None:
        log.info("Adding the columns %s to %s", list(added_types), self.full_name)
        if not self.folder.exists(
            schema_file := f"{_WIDENED}/{len(existing_types | added_types):04d}.json"
        ):
            self.folder.write_text(
                schema_file, json.dumps(existing_types | added_types)
            )
        self._alter(f"ADD COLUMNS ({to_ddl(added_types)})")

    def _register(self, types: Mapping[str, str]) -> None:
        partition_columns = ", ".join(map(quoted, self.partitioning))
        # Dynamic overwrite keeps an external INSERT OVERWRITE of one run from wiping the other partitions.
        partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"
        layout_clause = (
            partition_clause
            if partition_columns
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        create_database(self.spark, self.database, self.folder.path.rpartition("/")[0])
        self.spark.sql(
            f"CREATE TABLE {self.full_name} ({to_ddl(self._in_table_order(types))}) "
            f"USING {quoted(self.file_format)} {layout_clause} LOCATION {sql_string(self.path)}"
        )

    def _require_same_layout(self, for_writing: bool) -> None:
        entry = describe_table(self.spark, self.full_name)
        registered = (
            Folder(self.spark, _get_table_location(entry)).qualified_path,
            entry.get("provider", "").lower(),
            entry.get("partition_columns", []),
        )
        expected = (
            self.folder.qualified_path,
            self.file_format.lower(),
            list(self.partitioning),
        )
        if registered != expected:
            raise TableMismatchError(
                f"{self.full_name} is registered as {registered}, not {expected}"
            )
        options = map(str.lower, entry.get("storage_properties", {}))
        if (
            for_writing
            and not self.partitioning
            and "recursivefilelookup" not in options
        ):
            self._alter("SET SERDEPROPERTIES (recursiveFileLookup = 'true')")


def _read_commit_plan(staging_dir: Folder) -> _CommitPlan:
    return _CommitPlan(**json.loads(staging_dir.read_text(_PLAN_FILE)))


def _get_table_location(entry: dict) -> str:
    """Return the table's permanent location, even while the catalog points at a staging directory."""
    return re.sub(
        rf"/{_STAGED}(/[^/]+)/[0-9a-f]{{32}}\Z", r"\1", entry.get("location", "-")
    )
