"""Windowed monitoring metrics: data quality violations and wait times.

Windows stay open for late data, and each micro-batch writes only the windows it updated.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.functions.text import lower_label, title_label
from wardlake.operators.cleaning import convert_types
from wardlake.operators.joins import lookup
from wardlake.operators.merge import append_new_keys, replace_keys
from wardlake.operators.quality import NoNulls, Positive, ValidValues
from wardlake.plans.specs import APPOINTMENT_RULES, KNOWN_STATUSES
from wardlake.scratch import snapshot
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse
from wardlake.streaming.job import StreamJob, format_batch_id
from wardlake.streaming.replay import replay_dataset

log = logging.getLogger(__name__)

MONITORED_RULES = {
    "null_ids": NoNulls("appointment_id"),
    "null_doctors": NoNulls("doctor_id"),
    "bad_amounts": Positive("bill_amount", missing_fails=True),
    "bad_statuses": ValidValues("status", KNOWN_STATUSES),
}
# Tasks partially aggregate before the shuffle, so the hourly windows need only a few state stores.
HOURLY_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
WAIT_PERIOD = timedelta(hours=24)
WAIT_STEP = timedelta(hours=6)
REPORT_COLUMNS = ["ingest_seq", "department", "visit_date", "wait_time_mins"]


def hourly_quality_table(warehouse: Warehouse) -> Table:
    """Return the gold table of rule violations per hour."""
    return warehouse.table("gold", "hourly_quality", partition=MONTH_COLUMN)


def wait_periods_table(warehouse: Warehouse) -> Table:
    """Return the gold table of wait times per department and sliding window."""
    return warehouse.table("gold", "wait_periods", partition=MONTH_COLUMN)


def monitor_quality(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count violations per hour of arrival, and warn of those that could fail a gate.

    The state has one row per hour, so it grows with the calendar and not with the traffic.
    """
    normalized_df = messages.withColumn("status", lower_label("status"))
    violations = [
        rule.violations(normalized_df).alias(name)
        for name, rule in MONITORED_RULES.items()
    ]
    hourly_df = (
        normalized_df.groupBy(F.window("received_at", "1 hour"))
        .agg(F.count("*").alias("rows_seen"), *violations)
        .select(
            F.col("window.start").alias("hour_start"),
            "rows_seen",
            *MONITORED_RULES,
            (F.col("null_ids") + F.col("bad_statuses") > 0).alias("alert"),
            year_month("window.start").alias(MONTH_COLUMN),
        )
    )
    table = hourly_quality_table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_snapshot = snapshot(batch_df, alerts=F.count_if("alert"))
        if alert_count := batch_snapshot.metrics["alerts"]:
            log.warning(
                "Delivery %d: %d hours hold rows that could fail a gate",
                batch_id,
                alert_count,
            )
        replace_keys(table, batch_snapshot.rows, ["hour_start"])
        batch_snapshot.discard()

    return StreamJob(
        hourly_df, upsert_batch, warehouse.checkpoint("hourly_quality"), HOURLY_SETTINGS
    )


def _window_start(time_column: str, duration: timedelta) -> Column:
    intervals = [
        f"{interval.total_seconds():.0f} seconds" for interval in (duration, WAIT_STEP)
    ]
    return F.window(time_column, *intervals)["start"]


def aggregate_tumbling_windows(reports_df: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of wait times per department and six-hour tumbling window."""
    window_start = _window_start("visit_date", WAIT_STEP).alias("at")
    return reports_df.groupBy(
        window_start, title_label("department").alias("department")
    ).agg(
        F.count("*").alias("reports"),
        F.sum("wait_time_mins").alias("minutes"),
        F.max("wait_time_mins").alias("max_wait"),
    )


def aggregate_sliding_windows(
    partials_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Roll up `aggregate_tumbling_windows` partials into the sliding windows affected by `changed_df`."""
    window_keys = ["period_start", "department"]
    window_start = _window_start("at", WAIT_PERIOD)
    affected_df = changed_df.select(
        window_start.alias("period_start"), "department"
    ).distinct()
    matched_df = lookup(
        partials_df.withColumn("period_start", window_start),
        affected_df,
        window_keys,
        "left_semi",
    )
    return matched_df.groupBy(*window_keys).agg(
        F.sum("reports").alias("reports"),
        (F.sum("minutes") / F.sum("reports")).alias("avg_wait"),
        F.max("max_wait").alias("max_wait"),
    )


def monitor_waits(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that tracks wait times per department in 24-hour windows sliding every six hours.

    Messages are deduplicated against a table of reports. Spark's streaming deduplication would keep
    every `ingest_seq` in state indefinitely and shuffle all duplicates of a message to one task.
    Each batch aggregates only its new reports, and windows are rolled up from these partial aggregates.
    """
    reports_table = warehouse.table("silver", "wait_reports", partition=MONTH_COLUMN)
    partials_table = warehouse.table("silver", "wait_steps", partition="_batch_id")
    windows_table = wait_periods_table(warehouse)

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = format_batch_id(batch_id)
        append_new_keys(
            reports_table,
            batch_df.withColumn("_batch_id", F.lit(batch_key)),
            "ingest_seq",
        )
        # Read back from the table, since an earlier attempt at this batch may have written some reports.
        (months,) = batch_df.agg(F.collect_set(MONTH_COLUMN)).first()
        new_df = reports_table.read_partitions(months).filter(
            F.col("_batch_id") == batch_key
        )
        partials_table.replace_partitions(
            aggregate_tumbling_windows(new_df).withColumn(
                "_batch_id", F.lit(batch_key)
            ),
            [batch_key],
        )
        totals_df = aggregate_sliding_windows(
            partials_table.read(), partials_table.read_partitions([batch_key])
        )
        with_month_df = totals_df.withColumn(MONTH_COLUMN, year_month("period_start"))
        replace_keys(windows_table, with_month_df, ["period_start", "department"])

    rules = APPOINTMENT_RULES.needing_only(*REPORT_COLUMNS)
    reports_df = (
        convert_types(messages, rules, filtered=["visit_date", "wait_time_mins"])
        .filter(F.isnotnull("visit_date") & (F.col("wait_time_mins") >= 0))
        .select(*REPORT_COLUMNS, year_month("visit_date").alias(MONTH_COLUMN))
    )
    return StreamJob(reports_df, update_windows, warehouse.checkpoint("wait_periods"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appointment updates and count their rule violations per hour."""
    warehouse = replay_dataset(spark, data_dir, "appointment_updates", monitor_quality)
    return hourly_quality_table(warehouse).read().drop(MONTH_COLUMN)


def stream_wait_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appointment feed and track wait times over sliding 24-hour windows."""
    warehouse = replay_dataset(
        spark, data_dir, "raw_appointments", monitor_waits, REPORT_COLUMNS
    )
    return wait_periods_table(warehouse).read().drop(MONTH_COLUMN)
