"""Audits of duplicate and late-arriving messages in the appointment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import sum_or_zero
from wardlake.functions.parsing import read_timestamp
from wardlake.operators.joins import lookup
from wardlake.sources.datasets import read_dataset

# Ingestion metadata columns, which are not part of the message payload.
INGEST_METADATA_COLUMNS = ("received_at", "ingest_seq")


def deduplicate_payloads(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on exact payload, adding the number of copies and the earliest arrival time."""
    return raw_df.groupBy(*raw_df.drop(*INGEST_METADATA_COLUMNS).columns).agg(
        F.count("*").alias("copies"), F.min("received_at").alias("first_received")
    )


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return the keys with multiple rows. `contents` > 1 indicates conflicting versions."""
    duplicates = (
        raw_df.groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingest_seq").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("row_count") > 1)
    )
    # Count separately, since two distinct counts in one aggregation would triple the wide rows.
    payload_counts = (
        deduplicate_payloads(raw_df).groupBy(key).agg(F.count("*").alias("contents"))
    )
    conflicts = payload_counts.filter(F.col("contents") > 1)
    return lookup(duplicates, conflicts, [key]).select(
        key,
        "row_count",
        (F.col("row_count") - 1).alias("surplus_rows"),
        "messages",
        F.coalesce("contents", F.lit(1)).alias("contents"),
        "first_received",
        "last_received",
    )


def count_by_arrival_lag(raw_df: DataFrame) -> DataFrame:
    """Count messages per load date, bucketed by the lag in days since the visit date."""
    load_date = F.col("received_at").cast("date")
    visit_date = read_timestamp(F.col("visit_date")).cast("date")
    days_late = F.datediff(load_date, visit_date)
    lag_counts = (
        raw_df.select(
            "ingest_seq", load_date.alias("load_date"), days_late.alias("lag")
        )
        .distinct()
        .groupBy("load_date", "lag")
        .count()
    )
    lag, message_count = F.col("lag"), F.col("count")
    lag_buckets = {
        "undated": lag.isNull(),
        "on_time": lag <= 0,
        "within_week": lag.between(1, 7),
        "later": lag > 7,
    }
    return lag_counts.groupBy("load_date").agg(
        F.sum(message_count).alias("messages"),
        *[
            sum_or_zero(F.when(condition, message_count)).alias(bucket)
            for bucket, condition in lag_buckets.items()
        ],
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > 0).alias("days_touched"),
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by payload and count the copies of each.

    A message resent with a different sequence number counts as a duplicate.
    """
    return deduplicate_payloads(read_dataset(spark, data_dir, "raw_appointments"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, messages and distinct payloads of each appointment received more than once.

    A single payload indicates harmless duplicates; several mean the appointment was corrected.
    """
    return find_duplicate_keys(
        read_dataset(spark, data_dir, "raw_appointments"), "appointment_id"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's messages by arrival lag.

    The maximum lag shows how many days of gold aggregates a load can still change.
    """
    return count_by_arrival_lag(read_dataset(spark, data_dir, "raw_appointments"))
