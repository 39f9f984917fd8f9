"""Model-based imputation of missing visit ratings."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.models.linear import add_id_effect, bucketize, fit_and_score
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.plans.specs import APPOINTMENT_RULES
from wardlake.scratch import snapshot

log = logging.getLogger(__name__)

TRAINING_ENDS = date(2025, 10, 1)
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
RATING_FILL_VALUE = APPOINTMENT_RULES.fill["rating"]
# Wait time beyond two hours does not lower the rating any further.
WAIT_CAP_MINUTES = 120
# Shrinkage strength: with this many ratings, a doctor's effect is shrunk by half.
DOCTOR_PRIOR_RATINGS = 4.0


def predict_ratings(
    unfilled_visits: DataFrame, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Predict each completed visit's rating from department, wait time, time of day and doctor."""
    rating = F.col("rating")
    wait = F.col("wait_time_mins")
    valid_rating = F.when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)
    capped_wait = F.when(wait >= 0, F.least(wait, F.lit(WAIT_CAP_MINUTES)))
    scored_df = fit_and_score(
        filter_completed(unfilled_visits),
        keep=["appointment_id", "doctor_id", valid_rating.alias("given_rating")],
        target=F.when(F.col("event_date") < training_ends, valid_rating),
        features={
            "department": F.col("department"),
            "wait": bucketize(capped_wait, 10, WAIT_CAP_MINUTES),
            "time_of_day": F.col("time_of_day"),
        },
        fallback=RATING_FILL_VALUE,
    )
    residual = F.col("target") - F.col("score")
    clipped_score = F.greatest(
        F.lit(LOWEST_RATING), F.least("score", F.lit(HIGHEST_RATING))
    )
    predictions_df = add_id_effect(
        scored_df, "doctor_id", residual, F.lit(1), DOCTOR_PRIOR_RATINGS
    ).select(
        "appointment_id",
        "given_rating",
        F.isnotnull("target").alias("in_training"),
        clipped_score.alias("predicted_rating"),
    )

    def compute_holdout_rmse(prediction: Column) -> Column:
        error = F.when(~F.col("in_training"), prediction - F.col("given_rating"))
        return F.round(F.sqrt(F.avg(error * error)), 3)

    result = snapshot(
        predictions_df,
        model=compute_holdout_rmse(F.col("predicted_rating")),
        constant=compute_holdout_rmse(F.lit(RATING_FILL_VALUE)),
    )
    log.info(
        "Rating RMSE outside training: %(model)s, constant fill %(constant)s",
        result.metrics,
    )
    return result.rows


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each completed visit's rating as an alternative to constant-value imputation."""
    return predict_ratings(cleaned.visits_without_imputation(spark, data_dir))
