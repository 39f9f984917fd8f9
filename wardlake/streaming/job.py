"""Streaming job definition: an input stream, a micro-batch handler and a checkpoint location."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.scratch import scratch_scope
from wardlake.session import listing_settings, overriding, with_default_settings
from wardlake.sources.datasets import from_records

# RocksDB lets state exceed the heap, and changelog checkpointing saves only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A `foreachBatch` query. Spark retries failed micro-batches, so `apply` must be idempotent.

    `settings` override the session config for this query. File sources read only the session
    config, so `source_settings` are applied as session defaults while `run` blocks.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    checkpoint: str
    settings: Mapping[str, str] = field(default_factory=dict)
    source_settings: Mapping[str, str] = field(default_factory=dict)

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="1 minute"`."""
        spark = self.stream.sparkSession
        with with_default_settings(spark, STATE_SETTINGS), overriding(
            spark, self.settings
        ):
            return (
                self.stream.writeStream.outputMode("update")
                .foreachBatch(self._apply_and_tidy)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def run(self, **trigger: str | bool) -> None:
        """Start or resume the query and block until it terminates."""
        spark = self.stream.sparkSession
        with with_default_settings(
            spark, {**listing_settings(spark), **self.source_settings}
        ):
            self.start(**trigger).awaitTermination()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.run(availableNow=True)

    def create_tables(self) -> None:
        """Process an empty batch to create the job's tables before any data arrives."""
        self._apply_and_tidy(
            from_records(self.stream.sparkSession, [], self.stream.schema), 0
        )


def format_batch_id(batch_id: int) -> str:
    """Return the `_batch_id` value for rows written by a micro-batch."""
    return f"stream_{batch_id:08d}"
