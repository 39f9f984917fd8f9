"""Predict length of stay from the information available at admission."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.analytics.inpatient import seconds_to_days, length_of_stay_seconds
from wardlake.functions.dates import timestamp_ntz_literal
from wardlake.models.linear import fit_and_score
from wardlake.operators.joins import lookup_non_null_keys
from wardlake.plans import cleaned
from wardlake.scratch import snapshot

log = logging.getLogger(__name__)

TRAINING_ENDS = date(2025, 7, 1)
# Added before the log transform to handle zero-length stays.
OFFSET_DAYS = 0.25
# Defaults for when there is no training data or no plausible birth date, respectively.
USUAL_DAYS, USUAL_AGE = 3.0, 45


def predict_stay_lengths(
    stays: DataFrame, patient_versions: DataFrame, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Train on discharges before `training_ends`; predict stay length for admissions from then on.

    The target is log-transformed, so predictions reflect the typical stay and are not inflated
    by a few very long ones.
    """
    birth_dates_df = (
        patient_versions.dropna(subset="birth_date")
        .groupBy("patient_id")
        .agg(F.min_by("birth_date", "updated_at").alias("birth_date"))
    )
    age = F.datediff(F.col("admitted_at").cast("date"), "birth_date") / 365.25
    days = seconds_to_days(length_of_stay_seconds())
    cutoff = timestamp_ntz_literal(training_ends)
    scored_df = fit_and_score(
        lookup_non_null_keys(
            stays, birth_dates_df, "patient_id", spread_by=["admission_id"]
        ),
        keep=["admission_id", "admitted_at", days.alias("actual_days")],
        target=F.when(F.col("discharged_at") < cutoff, F.log(days + OFFSET_DAYS)),
        features={
            "diagnosis": F.col("diagnosis_code"),
            "admission_type": F.col("admission_type"),
            "department": F.col("department"),
            "age": F.when(age.between(0, 120), age - USUAL_AGE),
        },
        fallback=math.log(USUAL_DAYS + OFFSET_DAYS),
    )
    predicted_days = F.greatest(F.exp("score") - OFFSET_DAYS, F.lit(0.0)).alias(
        "predicted_days"
    )
    holdout_df = scored_df.filter(F.col("admitted_at") >= cutoff)
    result = snapshot(
        holdout_df.select("admission_id", "actual_days", predicted_days),
        stays=F.count("actual_days"),
        error=F.round(F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))), 3),
    )
    log.info(
        "Mean absolute error over %(stays)d later stays: %(error)s days", result.metrics
    )
    return result.rows


def stay_length_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict length of stay at admission to estimate bed occupancy."""
    patient_versions = cleaned.patient_versions(spark, data_dir)
    return predict_stay_lengths(cleaned.stays(spark, data_dir), patient_versions)
