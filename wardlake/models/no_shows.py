"""Predict the no-show probability of each appointment."""

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.models.linear import add_id_effect, bucketize, fit_and_score
from wardlake.plans import cleaned
from wardlake.scratch import snapshot

log = logging.getLogger(__name__)

TRAINING_END_DATE = date(2025, 10, 1)
# Fallback when there is no training data; corresponds to a probability of about 1 in 8.
BASELINE_LOG_ODDS = -2.0
# Assumes per-patient effects have a standard deviation of about 0.6 in log-odds.
PATIENT_PRIOR_WEIGHT = 3.0


def predict_no_shows(
    visits: DataFrame, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Train on visits before `training_ends` and predict the no-show `risk` of the remaining ones.

    Uses only features known at booking time: department, city, age, time slot and patient history.
    """
    booked_df = visits.filter(F.col("status").isin("completed", "no_show")).dropna(
        subset="visit_date"
    )
    is_training = F.col("event_date") < training_ends
    scored_df = fit_and_score(
        booked_df,
        keep=[
            "appointment_id",
            "patient_id",
            (F.col("status") == "no_show").alias("no_show"),
        ],
        target=F.when(is_training, F.col("status") == "no_show"),
        features={
            "department": F.col("department"),
            "city": F.col("city"),
            "age": bucketize(F.col("age"), 10, 119),
            "hour": F.col("event_hour").cast("string"),
            "weekend": F.col("is_weekend"),
        },
        fallback=BASELINE_LOG_ODDS,
        logistic=True,
    )
    risk = 1 / (1 + F.exp(-F.col("score")))
    adjusted_df = add_id_effect(
        scored_df,
        "patient_id",
        F.col("target") - risk,
        risk * (1 - risk),
        PATIENT_PRIOR_WEIGHT,
    )
    holdout = snapshot(
        adjusted_df.filter(F.isnull("target")).select(
            "appointment_id", "no_show", risk.alias("risk")
        ),
        risk=F.avg("risk"),
        share=F.avg(F.col("no_show").cast("int")),
    )
    if holdout.count:
        labelled_df = holdout.rows.withColumn("label", F.col("no_show").cast("double"))
        log.info(
            "No-show risk of %d later visits: ROC area %.3f, mean risk %.3f, true share %.3f",
            holdout.count,
            BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
                labelled_df
            ),
            holdout.metrics["risk"],
            holdout.metrics["share"],
        )
    return holdout.rows


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score no-show risk for appointments on or after `TRAINING_END_DATE` to target reminders."""
    return predict_no_shows(cleaned.visits(spark, data_dir))
