"""Backfill a streaming job by replaying a stored dataset as deliveries in arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import storage
from wardlake.scratch import ScratchFolder
from wardlake.sources.datasets import rate_limited_reader, read_dataset
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming.job import StreamJob

NUM_DELIVERIES = 3
# The column that defines arrival order for each dataset.
ARRIVAL_ORDER = {
    "raw_appointments": "ingest_seq",
    "appointment_updates": "ingest_seq",
    "billing": "bill_id",
    "treatments": "treatment_id",
}


def _write_parquet(rows: DataFrame, folder: str, split_by: list[str]) -> None:
    rows.write.mode("append").partitionBy(*split_by).parquet(folder)


class Backlog:
    """A dataset split into roughly equal deliveries, staged for the `inbox` source directory.

    Args:
        arrival_order: Numeric column that orders the rows by arrival.
        write_fn: Writes rows to a directory, partitioned by the given columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_order: Column,
        write_fn: Callable[[DataFrame, str, list[str]], None] = _write_parquet,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = ScratchFolder(self._spark, "backlog")
        self.inbox = ScratchFolder(self._spark, "inbox")
        quantiles = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
        bounds = (
            rows.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0]
            or []
        )
        self.is_empty = not bounds
        delivery_id = sum(
            (F.when(arrival_order > bound, 1).otherwise(0) for bound in bounds),
            F.lit(0),
        )
        write_fn(
            rows.withColumn("delivery", delivery_id), self._waiting.path, ["delivery"]
        )

    @classmethod
    def of_dataset(
        cls,
        spark: SparkSession,
        data_dir: str,
        dataset_name: str,
        columns: Sequence[str] = ("*",),
    ) -> "Backlog":
        """Create a backlog from a dataset listed in `ARRIVAL_ORDER`, optionally selecting `columns`."""
        df = read_dataset(spark, data_dir, dataset_name).select(*columns)
        return cls(df, F.col(ARRIVAL_ORDER[dataset_name]))

    def stream(self) -> DataFrame:
        """Read the Parquet files in the inbox as a stream with the dataset's schema."""
        reader = rate_limited_reader(self._spark).schema(self._schema)
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def deliver(self, delivery_id: int) -> None:
        """Move a staged delivery into the inbox, if it exists."""
        staged_path = f"{self._waiting.path}/delivery={delivery_id}"
        if storage.exists(self._spark, staged_path):
            storage.move(self._spark, staged_path, f"{self.inbox.path}/{delivery_id}")


def replay(job: StreamJob, *backlogs: Backlog) -> None:
    """Process deliveries in order, stopping the job after each and resuming from its checkpoint."""
    if all(backlog.is_empty for backlog in backlogs):
        job.create_tables()
    for delivery_id in range(NUM_DELIVERIES):
        for backlog in backlogs:
            backlog.deliver(delivery_id)
        job.catch_up()
    for backlog in backlogs:
        backlog.inbox.remove()


def replay_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset_name: str,
    job_factory: Callable[[DataFrame, Warehouse], StreamJob],
    columns: Sequence[str] = ("*",),
) -> Warehouse:
    """Replay a raw dataset through a job and return the temporary warehouse holding its output."""
    warehouse = Warehouse.temporary(spark)
    backlog = Backlog.of_dataset(spark, data_dir, dataset_name, columns)
    replay(job_factory(backlog.stream(), warehouse), backlog)
    return warehouse
