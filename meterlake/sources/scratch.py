"""Shared storage for intermediate data that all executors can access and that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to storage and reads it back: ``as_table``, or the function yielded by ``workspace``.
Materializer = Callable[[DataFrame], DataFrame]


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating it under the configured shared directory if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for temporary output."""
    return f"{_checkpoint_folder(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that the optimizer has accurate size statistics.

    Spark overestimates the size of an aggregate over a large table and shuffles both sides when joining
    it. Once written, the aggregate is broadcast if and only if it is below the session's broadcast threshold.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``as_table`` for iterative or multi-step jobs, deleting its tables on exit.

    A checkpoint would inherit the size estimate of its source plan. That estimate multiplies
    with every join and soon takes longer to compute than the query itself.
    """
    with Folder(spark, _checkpoint_folder(spark)).staging_area() as staging_dir:
        yield lambda rows: _write_and_read(
            rows, f"{staging_dir.path}/{uuid.uuid4().hex}"
        )
