"""Test model accuracy on held-out rows and check for data leakage."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, fetch_sql_rows
from tests.frames import create_df
from wardlake.jobs import JOBS_BY_TOPIC
from wardlake.models import demand, no_shows, ratings, segments, stay_length
from wardlake.models.linear import fit_and_score
from wardlake.parallel import run_concurrently
from wardlake.plans import cleaned

# Job -> (prediction column, its valid range, reference SQL for the remaining columns).
MODEL_EXPECTATIONS = {
    no_shows.no_show_risk: (
        "risk",
        (0, 1),
        """SELECT appointment_id, status = 'no_show' FROM visits
        WHERE status IN ('completed', 'no_show') AND visit_date >= '2025-10-01'""",
    ),
    ratings.rating_imputation: (
        "predicted_rating",
        (1, 5),
        """SELECT DISTINCT completed.appointment_id,
            CASE WHEN valid.rating BETWEEN 1 AND 5 THEN valid.rating END AS given,
            coalesce(given IS NOT NULL AND event_date < '2025-10-01', false)
        FROM completed JOIN valid USING (ingest_seq) WHERE delivery = 'main'""",
    ),
    stay_length.stay_length_estimate: (
        "predicted_days",
        (0, 10_000),
        """SELECT admission_id, CASE WHEN discharged_at >= admitted_at
            THEN date_diff('microsecond', admitted_at, discharged_at) / 86400e6 END
        FROM stays WHERE admitted_at >= '2025-07-01'""",
    ),
    demand.department_demand_forecast: (
        "forecast",
        (0, 10_000),
        """SELECT department, event_date, count(appointment_id)
        FROM (
            SELECT DISTINCT department, DATE '2025-12-04' + unnest(range(28))::INT AS event_date
            FROM completed WHERE department IS NOT NULL AND visit_date < '2025-12-04')
        LEFT JOIN completed USING (department, event_date) GROUP BY ALL""",
    ),
    segments.patient_segments: (
        "segment",
        (0, 4),
        """SELECT patient_id, count(*),
            coalesce(sum(exact_amount) FILTER (status = 'completed'), 0)::DOUBLE,
            count(*) FILTER (status = 'no_show') / count(*)
        FROM visits WHERE patient_id IS NOT NULL GROUP BY patient_id""",
    ),
}


def job_name(job):
    return job.__name__


def perturb_from_day(df, time_column, day, **overrides):
    """Overwrite the given columns in rows dated on or after `day`."""
    on_or_after_day = F.col(time_column).cast("date") >= day
    return df.withColumns(
        {
            name: F.when(on_or_after_day, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def assert_same_predictions(predict, original_df, perturbed_df, *columns):
    def collect_predictions(df):
        return {
            tuple(row[:-1]): row[-1] for row in predict(df).select(*columns).collect()
        }

    tasks = [partial(collect_predictions, df) for df in (original_df, perturbed_df)]
    expected, actual = run_concurrently(original_df.sparkSession, *tasks)
    assert expected and actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Models"], ids=job_name)
def test_every_edge_case_row_gets_prediction_in_range(spark, awkward_dir, job):
    prediction_column, (lower_bound, upper_bound), expected_sql = MODEL_EXPECTATIONS[
        job
    ]
    result_df = job(spark, awkward_dir)
    assert_rows_equal(
        result_df.drop(prediction_column), fetch_sql_rows(expected_sql, awkward_dir)
    )
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in result_df.select(prediction_column).collect()
    )


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Models"], ids=job_name)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("logistic", [False, True])
def test_linear_model_recovers_categorical_effects(spark, logistic):
    rows = (
        [("a", 1.0)] * 900
        + [("a", 0.0)] * 100
        + [("b", 1.0)] * 200
        + [("b", 0.0)] * 800
    )
    df = create_df(
        spark, "ward string, y double", [*rows, ("unseen", None), (None, None)]
    )
    scored_df = fit_and_score(
        df, ["ward"], F.col("y"), {"label": F.col("ward")}, 0.0, logistic
    )
    probability = 1 / (1 + F.exp(-F.col("score"))) if logistic else F.col("score")
    actual = dict(scored_df.select("ward", probability).distinct().collect())
    assert actual == pytest.approx(
        {"a": 0.9, "b": 0.2, "unseen": 0.57, None: 0.57}, abs=0.04
    )


def test_scores_use_fallback_without_training_data(spark):
    df = create_df(spark, "ward string, y double", [("a", None)])
    scored_df = fit_and_score(
        df, ["ward"], F.col("y"), {"label": F.col("ward")}, fallback=4.0
    )
    assert_rows_equal(scored_df, [("a", None, 4.0)])


def test_no_show_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    holdout = no_shows.no_show_risk(spark, medium_dir).toPandas()
    no_show_risks = holdout.risk[holdout.no_show].to_numpy()
    attended_risks = holdout.risk[~holdout.no_show].to_numpy()
    assert np.mean(no_show_risks[:, None] > attended_risks) >= 0.63
    assert holdout.risk.mean() == pytest.approx(holdout.no_show.mean(), abs=0.025)


def test_predicted_ratings_beat_constant_baseline(spark, medium_dir):
    holdout_df = ratings.rating_imputation(spark, medium_dir).where("NOT in_training")
    rated_visits = holdout_df.toPandas().dropna()

    def compute_rmse(prediction):
        return math.sqrt(((rated_visits.given_rating - prediction) ** 2).mean())

    assert compute_rmse(rated_visits.predicted_rating) <= 0.8 * compute_rmse(4.0)


def test_predicted_stay_lengths_beat_median_baseline(spark, medium_dir):
    completed_stays = (
        stay_length.stay_length_estimate(spark, medium_dir).toPandas().dropna()
    )
    errors = [
        (completed_stays.actual_days - prediction).abs().mean()
        for prediction in (
            completed_stays.predicted_days,
            completed_stays.actual_days.median(),
        )
    ]
    assert errors[0] <= 0.75 * errors[1]


def test_forecast_beats_past_year_mean_baseline(spark, medium_dir):
    forecasts = demand.department_demand_forecast(spark, medium_dir).toPandas()
    baseline_sql = """SELECT department, count(*) / 364 FROM completed
        WHERE DATE '2025-12-04' - event_date BETWEEN 1 AND 364 GROUP BY department"""
    baseline = forecasts.department.map(
        dict(fetch_sql_rows(baseline_sql, medium_dir))
    ).fillna(0)
    errors = [
        (forecasts.actual_visits - prediction).abs().sum()
        for prediction in (forecasts.forecast, baseline)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_captures_weekly_seasonality_and_level_shift(spark):
    start = date(2025, 12, 1)
    days = [start + timedelta(offset) for offset in range(-364, 28)]

    def get_visit_count(day):
        return (2 if day.weekday() >= 5 else 10) * (2 if day >= date(2025, 9, 1) else 1)

    rows = [
        ("Eye Care", day, "completed")
        for day in days
        for _ in range(get_visit_count(day))
    ]
    visits_df = create_df(
        spark, "department string, event_date date, status string", rows
    )
    forecast_df = demand.forecast_demand(visits_df, start).select(
        "event_date", "forecast"
    )
    assert dict(forecast_df.collect()) == pytest.approx(
        {d: get_visit_count(d) for d in days[-28:]}, abs=1
    )


def test_segments_are_compact_and_converged(spark, medium_dir, logged):
    patients = segments.patient_segments(spark, medium_dir).toPandas()
    features = np.c_[
        np.log1p(patients.visits), np.log1p(patients.revenue), patients.no_show_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[patients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[patients.index, patients.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == patients.segment) >= 0.97
    assert f"Segment 0: {sum(patients.segment == 0)} patients" in logged.text


@pytest.mark.parametrize("kinds", [1, 2])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        (patient_id, "completed", 0.1 + patient_id % kinds) for patient_id in range(30)
    ]
    visits_df = create_df(
        spark, "patient_id long, status string, bill_amount double", rows
    )
    actual = (
        segments.segment_patients(visits_df)
        .select("revenue", "segment")
        .distinct()
        .collect()
    )
    assert sorted(segment for _, segment in actual) == list(range(kinds))


def test_no_show_risk_ignores_holdout_outcomes(spark, small_dir):
    visits_df = cleaned.visits(spark, small_dir).where("status <> 'cancelled'")
    overrides = {
        "status": "no_show",
        "bill_amount": 1.0,
        "rating": 1.0,
        "wait_time_mins": 0,
    }
    perturbed_df = perturb_from_day(
        visits_df, "event_date", no_shows.TRAINING_END_DATE, **overrides
    )
    assert_same_predictions(
        no_shows.predict_no_shows, visits_df, perturbed_df, "appointment_id", "risk"
    )


def test_predicted_ratings_ignore_holdout_ratings(spark, small_dir):
    visits_df = cleaned.visits_without_imputation(spark, small_dir)
    perturbed_df = perturb_from_day(
        visits_df, "event_date", ratings.TRAINING_ENDS, rating=1.0
    )
    columns = "appointment_id", "predicted_rating"
    assert_same_predictions(ratings.predict_ratings, visits_df, perturbed_df, *columns)


def test_predicted_stay_lengths_ignore_discharges_after_training_period(
    spark, small_dir
):
    stays_df = cleaned.stays(spark, small_dir)
    versions_df = cleaned.patient_versions(spark, small_dir)
    far_future = F.lit(str(datetime(2030, 1, 1))).cast("timestamp_ntz")
    perturbed_df = perturb_from_day(
        stays_df, "discharged_at", stay_length.TRAINING_ENDS, discharged_at=far_future
    )
    predict = partial(stay_length.predict_stay_lengths, patient_versions=versions_df)
    assert_same_predictions(
        predict, stays_df, perturbed_df, "admission_id", "predicted_days"
    )


def test_forecast_ignores_actuals_in_forecast_horizon(spark, medium_dir):
    visits_df = cleaned.visits(spark, medium_dir)
    perturbed_df = perturb_from_day(
        visits_df, "event_date", demand.FORECAST_START_DATE, status="cancelled"
    )
    columns = "department", "event_date", "forecast"
    assert_same_predictions(demand.forecast_demand, visits_df, perturbed_df, *columns)
