"""Spark session setup. Importing the library never starts a session; callers pass their own."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(
    app_name: str = "meterlake",
    settings: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a session. With ``metastore``, register tables in the cluster's Hive metastore."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same tables and an isolated copy of the settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def set_scan_split_size(spark: SparkSession, split_bytes: int) -> None:
    """Configure file scans to use splits of ``split_bytes``, with one task per split."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    spark.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def default_split_bytes(scan_df: DataFrame) -> int:
    """Return the split size Spark would choose to parallelize a file scan across all cores."""
    spark = scan_df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = (
        estimate_size_bytes(scan_df) // spark.sparkContext.defaultParallelism + 1
    )
    return min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )
