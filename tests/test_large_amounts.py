"""Test that metrics include very large amounts without losing precision on ordinary ones."""

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_raw_df, message
from wardlake.analytics import billing, departments, doctors, networks
from wardlake.operators.cleaning import clean
from wardlake.plans import gold
from wardlake.plans.specs import APPOINTMENT_FEED
from wardlake.scratch import materialize


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def visits(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    messages = [
        message(1, doctor_id=1, bill_amount="1.005", visit_date="2025-03-09 09:00:00"),
        message(2, doctor_id=2, bill_amount="10"),
        message(3, doctor_id=2, bill_amount="1e21", rating="1e21"),
        message(4, doctor_id=3, bill_amount="1e30", visit_date="2025-03-11 09:00:00"),
    ]
    return materialize(clean(create_raw_df(session, *messages), APPOINTMENT_FEED.rules))


def test_sums_means_and_ranks(visits):
    assert_rows_equal(
        gold.rank_entities(visits, APPOINTMENT_FEED).drop("tier"),
        [
            (1, 1, 1.01, 1.01, 4.0, 3),
            (2, 2, 1e21, 5e20, 5e20, 2),
            (3, 1, 1e30, 1e30, 4.0, 1),
        ],
    )


def test_running_totals_and_windows(visits):
    daily_df = gold.follow_days(visits, APPOINTMENT_FEED).select(
        "running_total", "trend"
    )
    assert_rows_equal(daily_df, [(1.01, "Same"), (1e21, "Up"), (1.000000001e30, "Up")])
    assert_rows_equal(
        doctors.daily_series(visits).select("revenue_7d"), [(1.01,), (1e21,), (1e30,)]
    )
    assert_rows_equal(
        departments.revenue_anomalies(visits)[["revenue"]], [(1.01,), (1e21,), (1e30,)]
    )


def test_medians(visits):
    outliers_df = billing.outlying_bills(visits).select(
        "appointment_id", "median_amount"
    )
    assert_rows_equal(outliers_df, [(4, 5e20)])


def test_reconciliation_and_team_totals(visits):
    spark = visits.sparkSession
    amounts_df = billing.reconcile(
        visits, create_raw_df(spark, dataset="billing")
    ).select("visit_amount")
    assert_rows_equal(amounts_df, [(1.01,), (10.0,), (1e21,), (1e30,)])
    doctor_rows = [
        {"doctor_id": 1},
        {"doctor_id": 2},
        {"doctor_id": 3, "supervisor_id": 2},
    ]
    teams_df = networks.team_totals(
        create_raw_df(spark, *doctor_rows, dataset="doctors"), visits
    )
    assert_rows_equal(
        teams_df[["doctor_id", "team_revenue"]],
        [(1, 1.005), (2, 1.000000001e30), (3, 1e30)],
    )
