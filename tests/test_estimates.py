"""Compare sketch estimates with exact counts on edge cases and beyond sketch capacity."""

import bisect

import pytest
from pyspark.sql import functions as F

from tests.comparison import fetch_sql_rows
from wardlake.analytics import estimates
from wardlake.jobs import JOBS_BY_TOPIC


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(result_df, exact_rows):
    """Assert that the last column is within tolerance and all other columns match exactly."""
    actual = {tuple(row[:-1]): row[-1] for row in result_df.collect()}
    assert actual == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.03, abs=1
    )


def test_estimates_distinct_patients_by_month_department_and_total(spark, data_dir):
    exact_sql = """
        SELECT ['month', 'department', NULL, 'total'][1 + grouping(department, visit_month)],
            department, visit_month, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, ${month: visit_date} AS visit_month FROM visits)
        WHERE patient_id IS NOT NULL GROUP BY ROLLUP (department, visit_month)"""
    assert_estimates_close(
        estimates.approx_total_patients(spark, data_dir),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_estimates_distinct_patients_over_rolling_30_days(spark, data_dir):
    exact_sql = """
        SELECT days.department, day, count(*), count(DISTINCT patient_id)
        FROM (
            SELECT DISTINCT department, event_date AS day FROM completed
            WHERE patient_id IS NOT NULL) AS days
        JOIN completed ON completed.department IS NOT DISTINCT FROM days.department
            AND event_date BETWEEN day - 29 AND day
        WHERE patient_id IS NOT NULL GROUP BY ALL"""
    assert_estimates_close(
        estimates.approx_active_patients(spark, data_dir),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_daily_sketches_have_bounded_size_and_count_returning_patients_once(spark):
    visits_df = spark.range(400_000).selectExpr(
        "'Eye Care' AS department",
        "'completed' AS status",
        "id % 300000 AS patient_id",
        "DATE '2025-01-01' + int(id / 200000) AS event_date",
    )
    sketches_df = estimates.build_daily_sketches(visits_df)
    assert sketches_df.agg(F.max(F.length("patients"))).first()[0] < 17_000
    rolling_df = estimates.estimate_rolling_patients(sketches_df).select(
        "visits_30d", "approx_patients_30d"
    )
    assert_estimates_close(rolling_df, [(200_000, 200_000), (400_000, 300_000)])


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT department, admission_id IS NOT NULL, list(amount::DOUBLE ORDER BY amount)
        FROM bills WHERE amount > 0 GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    for row in estimates.approx_bill_quantiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop(row[:2])
        assert row.bill_lines == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_detects_hot_keys_and_excludes_rare_keys(spark, data_dir):
    exact_sql = """
        SELECT name, id, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
        FROM raw_appointments UNPIVOT (id FOR name IN (doctor_id, patient_id)) GROUP BY name, id"""
    hot_keys = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    for name, value, row_count, total in fetch_sql_rows(exact_sql, data_dir):
        if (name, value) in hot_keys:
            assert row_count >= 0.001 * total
            assert hot_keys.pop((name, value)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.003 * total
    assert not hot_keys


def test_detects_hot_key_in_high_cardinality_column(spark):
    ids_df = spark.range(1_000_000).selectExpr("if(id % 320 = 0, -1, id) AS account")
    ((_, value, row_count, _),) = estimates.find_frequent_ids(
        ids_df, ["account"]
    ).collect()
    assert (value, row_count) == (-1, pytest.approx(3125, abs=500))


@pytest.mark.parametrize(
    "job", JOBS_BY_TOPIC["Estimates"], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
