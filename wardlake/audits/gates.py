"""Report data quality check results as DataFrames without failing the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean
from wardlake.operators.joins import union_by_name
from wardlake.operators.quality import (
    Unique,
    NoNulls,
    NotEmpty,
    Positive,
    ValidValues,
    check_rules,
)
from wardlake.plans import cleaned
from wardlake.plans.specs import APPOINTMENT_FEED, DATASET_RULES, KNOWN_STATUSES
from wardlake.sources.datasets import read_dataset

# Ingestion checks per dataset, in addition to the non-empty and unique-key checks.
ARRIVAL_RULES = {
    "raw_appointments": (
        NoNulls("doctor_id"),
        Positive("bill_amount"),
        ValidValues("status", KNOWN_STATUSES),
    ),
    "patients": (NoNulls("birth_date"),),
    "doctors": (NoNulls("department"),),
    "admissions": (NoNulls("doctor_id"),),
    "billing": (NoNulls("patient_id"), Positive("amount")),
    "treatments": (
        NoNulls("doctor_id"),
        Positive("charge"),
        ValidValues("status", KNOWN_STATUSES),
    ),
}


def _read_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = read_dataset(spark, data_dir, "appointment_updates")
    return updates.withColumn("delivery", F.concat(F.lit("batch_"), "batch_id"))


def _union_deliveries(main_results: DataFrame, batch_results: DataFrame) -> DataFrame:
    return union_by_name(
        [batch_results, main_results.withColumn("delivery", F.lit("main"))]
    ).drop("column_name")


def bronze_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bronze quality gate on the main feed and return the result of each rule."""
    raw_df = read_dataset(spark, data_dir, APPOINTMENT_FEED.dataset)
    return check_rules(raw_df, APPOINTMENT_FEED.bronze_gate.rules)


def silver_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the silver quality gate on the cleaned main feed and return the result of each rule."""
    return check_rules(
        cleaned.visits(spark, data_dir), APPOINTMENT_FEED.silver_gate.rules
    )


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the main feed and each update batch separately against the bronze rules.

    Shows which deliveries a pipeline run would reject, without loading any of them.
    """
    batches = _read_update_batches(spark, data_dir)
    batch_results = check_rules(
        batches, APPOINTMENT_FEED.bronze_gate.rules, ["delivery"]
    )
    return _union_deliveries(bronze_gate_report(spark, data_dir), batch_results)


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the main feed and each update batch separately and validate against the silver rules.

    A delivery with no rows left after cleaning is still reported and fails the non-empty check.
    """
    batches = _read_update_batches(spark, data_dir)
    batch_results = check_rules(
        clean(batches, APPOINTMENT_FEED.rules, within=["delivery"]),
        APPOINTMENT_FEED.silver_gate.rules,
        by=["delivery"],
        groups=batches.select("delivery").distinct(),
    )
    return _union_deliveries(silver_gate_report(spark, data_dir), batch_results)


def dataset_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw dataset against its `ARRIVAL_RULES` in a single scan.

    No cleaning is applied first, so the counts reflect the quality of the source data.
    """

    def validate_dataset(dataset: str) -> DataFrame:
        rules = (
            NotEmpty(),
            Unique(DATASET_RULES[dataset].key),
            *ARRIVAL_RULES[dataset],
        )
        return check_rules(read_dataset(spark, data_dir, dataset), rules).select(
            F.lit(dataset).alias("dataset"),
            "rule_name",
            "rows_checked",
            "violations",
            "passed",
        )

    return union_by_name(map(validate_dataset, ARRIVAL_RULES))
