"""Ingest messages and CSV exports into bronze exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import epoch_micros, year_month
from wardlake.operators.joins import union_by_name
from wardlake.operators.lineage import with_lineage
from wardlake.operators.merge import append_new_keys
from wardlake.plans.bronze import export_tables, load_exports
from wardlake.plans.specs import APPOINTMENT_FEED
from wardlake.sources import csv_exports
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse
from wardlake.streaming.job import StreamJob, format_batch_id
from wardlake.streaming.replay import Backlog, replay, replay_dataset


def message_table(warehouse: Warehouse) -> Table:
    """Return the bronze table of streamed messages, partitioned by month received."""
    return warehouse.table("bronze", "appointment_messages", partition=MONTH_COLUMN)


def land_messages(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends messages with lineage columns, deduplicated on `ingest_seq`.

    Deduplication runs against the target table, so the stream is stateless and detects
    redelivered messages no matter how late they arrive.
    """
    table = message_table(warehouse)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = with_lineage(
            batch_df, APPOINTMENT_FEED.source, format_batch_id(batch_id)
        )
        append_new_keys(
            table,
            bronze_df.withColumn(MONTH_COLUMN, year_month("received_at")),
            "ingest_seq",
        )

    return StreamJob(
        messages, append_batch, warehouse.checkpoint("appointment_messages")
    )


def ingest_exports(source_dir: str, warehouse: Warehouse) -> StreamJob:
    """Build a job that loads each new CSV file in `source_dir` once and quarantines rejected lines."""
    return StreamJob(
        csv_exports.read_lines(warehouse.spark, source_dir, streaming=True),
        lambda lines_df, batch_id: load_exports(
            lines_df, format_batch_id(batch_id), warehouse
        ),
        warehouse.checkpoint("exports"),
        source_settings=csv_exports.SMALL_FILE_SETTINGS,
    )


def count_export_records(warehouse: Warehouse) -> DataFrame:
    """Count the total, loaded and quarantined records for each file."""
    bronze, quarantine = export_tables(warehouse)
    rejected_df = quarantine.read().filter(F.col("reason") != "unknown_header")
    loaded_df = bronze.read().select("file_name", F.lit(True).alias("loaded"))
    return (
        union_by_name([loaded_df, rejected_df.select("file_name")])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count("loaded").alias("loaded_rows"),
            F.count_if(F.isnull("loaded")).alias("refused_rows"),
        )
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appointment feed into bronze, ingesting each message exactly once."""
    warehouse = replay_dataset(spark, data_dir, "raw_appointments", land_messages)
    bronze_df = message_table(warehouse).read()
    return bronze_df.select(
        "ingest_seq",
        "appointment_id",
        "doctor_id",
        "status",
        "bill_amount",
        "visit_date",
        "received_at",
        "_source",
        "_layer",
        "_batch_id",
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV exports into bronze and return record counts per file."""
    warehouse = Warehouse.temporary(spark)
    archive_df = read_dataset(spark, data_dir, "appointment_files")
    backlog = Backlog(
        archive_df, epoch_micros(F.col("delivered_at")), csv_exports.unpack_exports
    )
    replay(ingest_exports(backlog.inbox.path, warehouse), backlog)
    return count_export_records(warehouse)
