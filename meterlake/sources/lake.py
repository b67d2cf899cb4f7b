"""The data lake: a catalog database whose tables are stored in subfolders of a common root."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.cleaning import add_day_partitions
from meterlake.schema import DAY_PARTITIONS, ENTITIES, RUN_DATE, Entity, to_ddl, quoted
from meterlake.sources.catalog import create_database, sql_string
from meterlake.sources.key_counts import KeyCounter
from meterlake.sources.scratch import scratch_path
from meterlake.sources.snapshots import table_path
from meterlake.sources.tables import Partition, Table


def day_partition(run_date: date) -> Partition:
    return tuple(run_date.isoformat().split("-"))


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    database: str
    root: str
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> "Lake":
        """Return a new, empty lake with its own database in the session's scratch space."""
        root = scratch_path(spark, "lake")
        return cls(spark, root.rpartition("/")[2], root, file_format)

    def using(self, spark: SparkSession) -> "Lake":
        """Return this lake bound to another session, such as a streaming query's micro-batch session."""
        return replace(self, spark=spark)

    def table(self, name: str, partitioning: Mapping[str, str] | None = None) -> Table:
        path = f"{self.root.rstrip('/')}/{name}"
        return Table(
            self.spark, self.database, name, path, partitioning or {}, self.file_format
        )

    def curated(self, entity: Entity) -> Table:
        """Return the entity's curated table, which holds all runs partitioned by run date."""
        return self.table(entity.table, DAY_PARTITIONS)

    def open(self) -> None:
        """Register the curated tables that exist on storage, so they can be queried with SQL."""
        for entity in ENTITIES:
            self.curated(entity).open(finish=False)

    def read_run(self, entity: Entity, run_date: date) -> DataFrame:
        """Read one run without the partition columns. Only that day's partition is scanned."""
        return (
            self.curated(entity)
            .read_partitions([day_partition(run_date)])
            .drop(*DAY_PARTITIONS)
        )

    def import_runs(self, entity: Entity, df: DataFrame, mode: str = "append") -> Table:
        """Write already curated rows to the entity's table, partitioned by their run date."""
        table = self.curated(entity)
        df = add_day_partitions(df.hint("rebalance", RUN_DATE))
        counter = KeyCounter(table, df, entity.references, afresh=mode == "overwrite")
        if table.save(counter.rows, mode):
            counter.store()
        return table


def require_isolated_lake(other_lake: Lake, database: str) -> None:
    """Raise ``ValueError`` if ``other_lake`` uses ``database`` or its table paths overlap that database's."""
    if other_lake.database.lower() == database.lower():
        raise ValueError(f"The database {database} is the lake's own")
    tables = filter(
        None,
        (Table.find(other_lake.spark, database, entity.table) for entity in ENTITIES),
    )
    for table, entity in product(tables, ENTITIES):
        existing_path, target_path = (
            f"{t.folder.qualified_path}/" for t in (table, other_lake.curated(entity))
        )
        if existing_path.startswith(target_path) or target_path.startswith(
            existing_path
        ):
            raise ValueError(
                f"{other_lake.root} overlaps the lake's table {table.path}"
            )


def register_snapshot_views(spark: SparkSession, data_dir: str) -> str:
    """Register the curated snapshots in ``data_dir`` as views in a new database, under their table names.

    No data is copied: each view reads the files in place and derives the partition columns.
    Return the database name.
    """
    parent_dir, _, database = scratch_path(spark, "snapshot").rpartition("/")
    create_database(spark, database, parent_dir)
    pad_widths = zip(DAY_PARTITIONS, (4, 2, 2))
    partition_exprs = [
        f"lpad({part}({RUN_DATE}), {width}, '0') AS {part}"
        for part, width in pad_widths
    ]
    for entity in ENTITIES:
        external_table = f"{quoted(database)}.{entity.table}_files"
        location = sql_string(table_path(data_dir, entity.table))
        spark.sql(
            f"CREATE TABLE {external_table} ({to_ddl(entity.curated_types)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
        )
        spark.sql(
            f"CREATE VIEW {quoted(database)}.{entity.table} AS "
            f"SELECT *, {', '.join(partition_exprs)} FROM {external_table}"
        )
    return database
