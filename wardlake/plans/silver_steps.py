"""Intermediate output of each appointment cleaning step, for tracing rows through the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import cleaning
from wardlake.plans import cleaned
from wardlake.plans.bronze import scan_raw_visits
from wardlake.plans.specs import APPOINTMENT_RULES


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and timestamp columns of all messages; unparseable values become null."""
    return cleaning.convert_types(scan_raw_visits(spark, data_dir), APPOINTMENT_RULES)


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed messages that have an appointment ID, a doctor ID and a positive amount."""
    return cleaning.drop_invalid(typed_messages(spark, data_dir), APPOINTMENT_RULES)


def filled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages with default values for missing ratings and tips."""
    return cleaning.fill_missing(valid_messages(spark, data_dir), APPOINTMENT_RULES)


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid message for each appointment, before labels are standardized."""
    return cleaning.keep_latest(filled_messages(spark, data_dir), APPOINTMENT_RULES)


def standardized_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest messages with standardized labels."""
    return cleaning.standardize_labels(
        latest_messages(spark, data_dir), APPOINTMENT_RULES
    )


def visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's timestamp and derived calendar columns."""
    visit_dates_df = latest_messages(spark, data_dir).select(
        "appointment_id", "visit_date"
    )
    return cleaning.add_calendar(visit_dates_df, APPOINTMENT_RULES)


def visit_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient age and derived age group for each visit."""
    ages_df = latest_messages(spark, data_dir).select("appointment_id", "age")
    return cleaning.add_age_group(ages_df, APPOINTMENT_RULES)


def completed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, completed visits that are aggregated into the gold tables."""
    return cleaned.filter_completed(cleaned.visits(spark, data_dir))
