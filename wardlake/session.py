"""Spark session creation and configuration helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Lookup joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Approximate number of rows per task under `limit_rows_per_task`.
TASK_ROWS_SETTING = "spark.wardlake.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
# Approximate compressed size of a row with a 64-bit hash. Spark sizes tasks by compressed bytes.
STORED_ROW_BYTES = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to `settings` or spark-submit."""
    builder = SparkSession.builder.appName("wardlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism to avoid one task per file."""
    num_tasks = shuffle_partitions(spark)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the settings that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return overriding(spark, {name: settings[name] for name in unset_names})


def limit_rows_per_task(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Temporarily scale the number of tasks with `row_count` to keep task size bounded.

    A task that groups or sorts nearly unique keys holds all of its rows in memory. Unlike
    `repartition`, these settings still let Spark combine and split the rows of a hot key.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    bytes_per_task = rows_per_task * STORED_ROW_BYTES
    settings = {
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions(spark), math.ceil(row_count / rows_per_task)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        # Parquet files written in this context can only be split at row group boundaries.
        "parquet.block.size": bytes_per_task // 2,
    }
    return overriding(spark, {name: str(value) for name, value in settings.items()})
