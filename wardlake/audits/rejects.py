"""Audit the rows excluded from silver or gold and the reasons for their exclusion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.operators.cleaning import clean, count_invalid
from wardlake.operators.joins import union_by_name
from wardlake.plans import silver
from wardlake.plans.cleaned import is_completed
from wardlake.plans.specs import APPOINTMENT_FEED, APPOINTMENT_RULES
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def count_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Count rejected rows by source and reason; a row with several reasons counts under each."""
    reasons = rejects.select("source_table", F.explode("reasons").alias("reason"))
    return reasons.groupBy("source_table", "reason").agg(
        F.count("*").alias("rejected_rows")
    )


def reconcile_layer_counts(raw: DataFrame) -> DataFrame:
    """Count bronze, invalid, duplicate, silver and completed rows per load month."""
    load_month = month_start("received_at").alias("load_month")
    bronze_counts = count_invalid(raw, APPOINTMENT_RULES, by=[load_month])
    silver_counts = (
        clean(raw, APPOINTMENT_RULES)
        .groupBy(load_month)
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(is_completed()).alias("completed_rows"),
        )
    )
    duplicate_count = F.col("rows_read") - F.col("invalid_rows") - F.col("silver_rows")
    return (
        bronze_counts.join(silver_counts, "load_month", "left")
        .na.fill(0)
        .select(
            "load_month",
            F.col("rows_read").alias("bronze_rows"),
            "invalid_rows",
            duplicate_count.alias("duplicate_rows"),
            "silver_rows",
            "completed_rows",
        )
    )


def _get_appointment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        silver.build_quarantine_rows(
            read_dataset(spark, data_dir, name), APPOINTMENT_FEED, name
        )
        for name in ("raw_appointments", "appointment_updates")
    )


def rejected_visits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the invalid appointment messages and list them for correction at the source."""
    warehouse = warehouse or Warehouse.temporary(spark)
    rejects = warehouse.publish(
        "quarantine", "appointments", _get_appointment_rejects(spark, data_dir)
    )
    for source, reason, row_count in sorted(count_reject_reasons(rejects).collect()):
        log.info("Rejected %d rows of %s for %s", row_count, source, reason)
    return rejects.groupBy(
        "source_table",
        "ingest_seq",
        "appointment_id",
        "doctor_id",
        "bill_amount",
        F.array_join("reasons", ",").alias("reasons"),
    ).agg(F.count("*").alias("copies"))


def rejected_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid appointment messages per source table and reason."""
    return count_reject_reasons(_get_appointment_rejects(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts into invalid, duplicate and retained messages.

    Explains why silver and gold have fewer rows than bronze.
    """
    return reconcile_layer_counts(read_dataset(spark, data_dir, "raw_appointments"))
