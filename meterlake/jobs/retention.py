"""Jobs that archive old runs without affecting the lake's results for later runs.

Archiving takes two commits: append the rows to the archive, then delete them from the lake. The
first commit's manifest references the second, so a restart can detect a pending delete.
Restoring uses the same two steps, and each job first completes any operation the other left pending.
"""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterlake.operators.joins import lookup_join
from meterlake.operators.versions import except_all_skew_safe
from meterlake.schema import ENTITIES, RUN_DATE, TRANSACTIONS, Entity
from meterlake.sources.lake import Lake, day_partition, require_isolated_lake
from meterlake.sources.scratch import Materializer, workspace
from meterlake.sources.tables import Partition, Table

log = logging.getLogger(__name__)

_ARCHIVE_COMMIT_PREFIX = "archived"
_RESTORE_COMMIT_PREFIX = "restored"


def default_archive_database(database: str) -> str:
    """Return the default name of a lake's archive database."""
    return f"{database}_archivo"


def _split_by_cutoff(
    table: Table, entity: Entity, cutoff: date, materializer: Materializer
) -> tuple[list[Partition], DataFrame, DataFrame]:
    """Return the affected partitions, their rows to archive, and their rows to retain."""
    old_partitions = [
        partition
        for partition in table.partitions()
        if partition < day_partition(cutoff)
    ]
    if entity is TRANSACTIONS:
        df = table.read_partitions(old_partitions)
        return old_partitions, df, df.limit(0)
    history_df = table.read_partitions([*old_partitions, day_partition(cutoff)])
    latest_run_df = materializer(
        history_df.groupBy(entity.key).agg(F.max(RUN_DATE).alias("_in_force"))
    )
    is_superseded = coalesce(col(RUN_DATE) < col("_in_force"), lit(False))
    joined_df = lookup_join(history_df, latest_run_df, entity.key)
    affected_partitions = [
        tuple(row)
        for row in joined_df.filter(is_superseded)
        .select(*table.partitioning)
        .distinct()
        .collect()
    ]
    affected_df = joined_df.filter(table.in_partitions(affected_partitions))
    expired_df, retained_df = (
        table.arrange(affected_df.filter(condition).drop("_in_force"))
        for condition in (is_superseded, ~is_superseded)
    )
    return affected_partitions, expired_df, retained_df


def _finish_pending_archive(
    table: Table, archive: Table, entity: Entity, materializer: Materializer
) -> None:
    """Delete the most recently archived rows from the lake if that delete is still pending."""
    commit_count = len(archive.load_keys(_ARCHIVE_COMMIT_PREFIX))
    details = (
        archive.load_details(f"{_ARCHIVE_COMMIT_PREFIX}/{commit_count}")
        if commit_count
        else None
    )
    if details and not table.has_load(details["removal"]):
        partitions, expired_df, retained_df = _split_by_cutoff(
            table, entity, date.fromisoformat(details["cutoff"]), materializer
        )
        # Late rows may have been added to old runs since the interruption.
        archive.append_once(
            archive.arrange(
                except_all_skew_safe(expired_df, archive.read_partitions(partitions))
            )
        )
        table.rewrite_partitions(retained_df, partitions, details["removal"])


def _archive_table(
    table: Table,
    archive: Table,
    entity: Entity,
    cutoff: date,
    materializer: Materializer,
) -> None:
    partitions, expired_df, retained_df = _split_by_cutoff(
        table, entity, cutoff, materializer
    )
    if partitions:
        details = {
            "cutoff": str(cutoff),
            "removal": f"{_ARCHIVE_COMMIT_PREFIX}/{uuid.uuid4().hex}",
        }
        with archive.stage(expired_df, widen=True) as commit:
            commit(
                load_key=f"{_ARCHIVE_COMMIT_PREFIX}/{len(archive.load_keys(_ARCHIVE_COMMIT_PREFIX)) + 1}",
                details=details,
            )
        table.rewrite_partitions(retained_df, partitions, details["removal"])
    log.info("Archived rows from %d runs of %s", len(partitions), table.full_name)


def _next_restore_key(archive: Table) -> str:
    """Return the load key under which both the lake and the archive record the next restore.

    The key includes the UUID from the archive's first commit, since a lake may have several archives.
    """
    first_key = f"{_ARCHIVE_COMMIT_PREFIX}/1"
    archive_id = (
        archive.load_details(first_key)["removal"].rpartition("/")[2]
        if archive.has_load(first_key)
        else "0"
    )
    return f"{_RESTORE_COMMIT_PREFIX}/{archive_id}-{len(archive.load_keys(_RESTORE_COMMIT_PREFIX)) + 1}"


def _finish_pending_restore(table: Table, archive: Table) -> None:
    """Delete the most recently restored runs from the archive if that delete is still pending."""
    if table.has_load(load_key := _next_restore_key(archive)):
        partitions = list(map(tuple, table.load_details(load_key)["runs"]))
        archive.rewrite_partitions(archive.read().limit(0), partitions, load_key)


def _restore_table(
    table: Table, archive: Table, start_date: date, end_date: date
) -> list[date]:
    partitions = [
        partition
        for partition in archive.partitions()
        if day_partition(start_date) <= partition <= day_partition(end_date)
    ]
    if partitions:
        restored_df = (
            table.read()
            .limit(0)
            .unionByName(archive.read_partitions(partitions), allowMissingColumns=True)
        )
        with table.stage(restored_df) as commit:
            commit(load_key=_next_restore_key(archive), details={"runs": partitions})
        _finish_pending_restore(table, archive)
    log.info("Restored %d runs of %s", len(partitions), table.full_name)
    return [date(*map(int, partition)) for partition in partitions]


def archive_old_runs(
    spark: SparkSession,
    database: str,
    location: str,
    cutoff: date,
    archive_database: str | None = None,
) -> Lake:
    """Move rows that have expired as of ``cutoff`` to archive tables under ``location``.

    Transactions from runs before the cutoff are archived without a shuffle. A customer or supplier
    row is archived once a later run, on or before the cutoff, supersedes it with the same id;
    current versions are retained regardless of age. Unaffected partitions are not rewritten, and
    emptied partitions are dropped.

    An interruption never loses or permanently duplicates rows, though some may exist in both the
    lake and the archive until the restart. The lake keeps its load history, so a backfill does not
    re-ingest archived files. Returns the archive.
    """
    tables = {
        entity: Table.registered(spark, database, entity.table) for entity in ENTITIES
    }
    archive = Lake(
        spark, archive_database or default_archive_database(database), location
    )
    require_isolated_lake(archive, database)
    for entity, table in tables.items():
        table.open()
        archive.curated(entity).create(table.types)
        _finish_pending_restore(table, archive.curated(entity))
        with workspace(spark) as materializer:
            _finish_pending_archive(
                table, archive.curated(entity), entity, materializer
            )
            _archive_table(table, archive.curated(entity), entity, cutoff, materializer)
    return archive


def restore_runs(
    database: str, archive: Lake, start_date: date, end_date: date
) -> dict[str, list[date]]:
    """Move archived runs from ``start_date`` through ``end_date`` back into the lake, e.g. for an audit.

    Only those partitions are read, with no shuffle, and the lake's existing files are not rewritten.
    Columns added to the lake since archiving are null in the restored rows. Customers and suppliers
    are restored before transactions; their versions from before ``start_date`` stay archived.

    An interruption never loses or permanently duplicates rows, though some may exist in both the
    lake and the archive until the restart. Archiving with the previous cutoff archives the runs
    again. Returns the restored run dates for each table.
    """
    if end_date < start_date:
        raise ValueError(f"The last run, {end_date}, is before the first, {start_date}")
    require_isolated_lake(archive, database)
    entities = [entity for entity in ENTITIES if archive.curated(entity).open()]
    if not entities:
        raise LookupError(f"There is no archive in {archive.root}")
    restored_dates = {}
    for entity in entities:
        table = Table.registered(archive.spark, database, entity.table)
        archive_table = archive.curated(entity)
        table.open()
        _finish_pending_restore(table, archive_table)
        with workspace(archive.spark) as materializer:
            _finish_pending_archive(table, archive_table, entity, materializer)
        restored_dates[table.name] = _restore_table(
            table, archive_table, start_date, end_date
        )
    return restored_dates
