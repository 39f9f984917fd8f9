"""Cleaned datasets for reporting: typed and deduplicated, with standardized labels.

These DataFrames clean the raw files lazily, so only the columns a report uses are processed.
Stays, bill lines and treatments without a patient are kept, since most metrics include them.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean, convert_types, standardize_labels
from wardlake.operators.dedup import deduplicate_by_key
from wardlake.plans.specs import (
    APPOINTMENT_RULES,
    DATASET_RULES,
    DOCTOR_RULES,
    PATIENT_RULES,
)
from wardlake.sources.datasets import read_dataset


def is_completed() -> Column:
    """Return a predicate matching cleaned visits or treatments with a completed status."""
    return F.col("status") == "completed"


def filter_completed(cleaned_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the completed visits or treatments with no missing values in `required_cols`."""
    completed_df = cleaned_df.filter(is_completed())
    return completed_df.dropna(subset=required_cols) if required_cols else completed_df


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each appointment."""
    return clean(read_dataset(spark, data_dir, "raw_appointments"), APPOINTMENT_RULES)


def visits_without_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `visits` without imputing missing ratings and tips."""
    raw_df = read_dataset(spark, data_dir, "raw_appointments")
    return clean(raw_df, replace(APPOINTMENT_RULES, fill={}))


def doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doctors with standardized labels. The source already has one row per doctor."""
    return standardize_labels(read_dataset(spark, data_dir, "doctors"), DOCTOR_RULES)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each patient."""
    return clean(read_dataset(spark, data_dir, "patients"), PATIENT_RULES)


def patient_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated version history of each patient."""
    df = convert_types(read_dataset(spark, data_dir, "patients"), PATIENT_RULES)
    return standardize_labels(
        deduplicate_by_key(df, ["patient_id", "updated_at"]), PATIENT_RULES
    )


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated admissions."""
    return _read_deduplicated(spark, data_dir, "admissions")


def bill_lines(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Return deduplicated bill lines, filtering by `only` first to shuffle fewer rows."""
    return _read_deduplicated(spark, data_dir, "billing", only)


def treatments(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Return deduplicated treatment orders, filtering by `only` first to shuffle fewer rows."""
    return _read_deduplicated(spark, data_dir, "treatments", only)


def _read_deduplicated(
    spark: SparkSession, data_dir: str, dataset: str, only: Column | None = None
) -> DataFrame:
    rules = DATASET_RULES[dataset]
    raw_df = read_dataset(spark, data_dir, dataset)
    filtered_df = raw_df if only is None else raw_df.filter(only)
    return standardize_labels(deduplicate_by_key(filtered_df, [rules.key]), rules)
