"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlake import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list["ScratchFolder"]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A new folder on shared storage, deleted when its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = (
            f"{get_checkpoint_root(spark)}/wardlake-{purpose}-{uuid.uuid4().hex}"
        )
        self._file_system, self._made = storage.resolve_filesystem(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        _scope.get([]).append(self)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. The block must write its result elsewhere."""
    token = _scope.set(folders := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with truncated lineage and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    _folder: ScratchFolder

    def advance(self, next_df: DataFrame, **metrics: Column) -> "Snapshot":
        """Snapshot the next iteration's state, then discard this snapshot."""
        next_snapshot = snapshot(next_df, **metrics)
        self.discard()
        return next_snapshot

    def discard(self) -> None:
        """Delete this snapshot's folder; `rows` cannot be read afterwards."""
        self._folder.remove()


def _write_snapshot(
    df: DataFrame, folder: ScratchFolder, metrics: dict[str, Column]
) -> Snapshot:
    spark = df.sparkSession
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = df.observe(observation, F.count("*").alias("_rows"), *metric_columns)
    observed_df.write.mode("append").parquet(folder.path)
    snapshot_df = spark.read.schema(df.schema).parquet(folder.path)
    metric_values = dict(observation.get)
    return Snapshot(snapshot_df, metric_values.pop("_rows"), metric_values, folder)


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write `df` to scratch storage, computing the `metrics` aggregates in the same job."""
    return _write_snapshot(df, ScratchFolder(df.sparkSession, "snapshot"), metrics)


def snapshot_and_clean_up(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> Snapshot:
    """Snapshot the result of `compute_fn` and delete its intermediate scratch folders."""
    folder = ScratchFolder(spark, "snapshot")
    with scratch_scope():
        return _write_snapshot(compute_fn(), folder, {})


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to avoid recomputation in a plan that reads it several times."""
    return snapshot(df).rows
