"""Tests that run jobs on small synthetic datasets and check hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward_data import write_datasets
from tests.comparison import assert_rows_equal
from tests.frames import message
from wardlake.jobs import JOBS

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_datasets(tmp_path, tables)
    )


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_visit(number: int, visit_date: date | str, **overrides) -> dict:
    return message(number, visit_date=f"{visit_date} 09:00:00", **overrides)


def test_total_patients(run):
    result = run(
        "total_patients",
        patients=records("patient_id", (1,), (1,), (2,), (3,)),
        raw_appointments=[message(1), message(2, patient_id=2, status="no_show")],
        admissions=records("admission_id patient_id", (1, 1), (2, 9), (3, None)),
    )
    assert_rows_equal(result, [(3, 1, 2, 2, 1, 2, 1)])


def test_admissions_by_department_rounds_half_up_and_keeps_null_and_blank_departments(
    run,
):
    discharged_at = datetime(2025, 1, 1)
    stays = [(n, " eye CARE", n % 2, discharged_at) for n in range(30)] + [
        (30, None, None, None)
    ] * 2
    columns = "admission_id department patient_id discharged_at"
    result = run(
        "admissions_by_department",
        admissions=records(columns, *stays, (31, " ", 5, discharged_at)),
    )
    null_and_blank_rows = [(None, 1, 0, 1, 3.13), ("", 1, 1, 0, 3.13)]
    assert_rows_equal(result, [("Eye Care", 30, 2, 0, 93.75), *null_and_blank_rows])


def test_billing_rollup_distinguishes_null_month_from_subtotal(run):
    paid_line = (1, "a", Decimal("10.10"), datetime(2025, 1, 9), JANUARY)
    unpaid_lines = (2, "A", Decimal("-0.20"), None, None), (3, None, None, None, None)
    billing = records(
        "bill_id department amount billed_at paid_on",
        paid_line,
        paid_line,
        *unpaid_lines,
    )
    expected = [
        ("month", "A", JANUARY, 1, 10.1, 0.0, 10.1),
        ("month", "A", None, 1, -0.2, 0.2, 0.0),
        ("month", None, None, 1, 0.0, 0.0, 0.0),
        ("department", "A", None, 2, 9.9, 0.2, 10.1),
        ("department", None, None, 1, 0.0, 0.0, 0.0),
        ("total", None, None, 3, 9.9, 0.2, 10.1),
    ]
    assert_rows_equal(run("billing_rollup", billing=billing), expected)


def test_doctor_performance_includes_doctors_without_visits_and_ranks_ties_equally(run):
    visits = [
        message(1, rating="4.5"),
        message(2, doctor_id=2),
        message(3, doctor_id=9),
    ]
    result = run(
        "doctor_performance",
        doctors=records("doctor_id department", (1, "a"), (2, "A "), (3, "a")),
        raw_appointments=[*visits, message(4, status="no_show")],
        admissions=records("admission_id doctor_id", (1, 3), (1, 3)),
    )
    doctors_with_visits = [
        (1, "A", 1, 1, 10.0, 4.5, 0, 1),
        (2, "A", 1, 0, 10.0, 4.0, 0, 1),
    ]
    assert_rows_equal(result, [*doctors_with_visits, (3, "A", 0, 0, 0.0, None, 1, 3)])


def test_treatment_trends_skips_empty_months_and_sums_only_positive_charges(run):
    treatments = records(
        "treatment_id treatment_name status charge performed_at",
        (1, "x-ray", "Completed", Decimal(5), datetime(2025, 1, 31)),
        (2, "X-RAY", "completed", Decimal(-5), datetime(2025, 3, 1)),
        (3, "x-ray", "cancelled", Decimal(9), datetime(2025, 2, 1)),
        (4, "x-ray", "completed", Decimal(9), None),
    )
    expected = [(JANUARY, 1, 5.0, 5.0, None, "Same"), (MARCH, 1, 0.0, 5.0, 5.0, "Down")]
    assert_rows_equal(
        run("treatment_trends", treatments=treatments),
        [("X-ray", *row) for row in expected],
    )


def test_distinct_rows_distinguishes_null_from_empty_and_treats_nans_as_equal(run):
    shared_fields = {"appointment_id": 1, "tip_amount": float("nan")}
    first_received = datetime(2025, 1, 1)
    feed = [
        message(1, **shared_fields),
        message(2, **shared_fields, received_at=first_received),
        message(3, **shared_fields, notes=""),
    ]
    result = run("distinct_rows", raw_appointments=feed).select(
        "notes", "copies", "first_received"
    )
    assert_rows_equal(
        result, [(None, 2, first_received), ("", 1, datetime(2025, 6, 1))]
    )


def test_standardize_column_names_keeps_first_duplicate_header(run):
    csv_text = '\r\nNotes,Room, doctor-id ,NOTES\r\n"a,""b""",1,7,c\n\ntoo,short\n,2,,d'
    files = records("file_name csv_text", ("a.csv", csv_text))
    result = run("standardize_column_names", appointment_files=files)
    assert_rows_equal(
        result.select("notes", "doctor_id", "age"), [('a,"b"', "7", None), (None,) * 3]
    )


def test_schema_inference_widens_types_across_files_without_nulling_values(run):
    first_csv = (
        "N,Big,Day,At,Flag,Mixed,Empty,?\n 7,1,2025-01-01,2025-01-01 00:00:00,TRUE,1,,x"
    )
    files = records(
        "file_name csv_text",
        ("a", first_csv),
        ("b", "n,big,mixed\n1e3, 3000000000,NaN"),
    )
    expected = [
        *[("a", "n", "int", "double", 1), ("b", "n", "double", "double", 1)],
        *[("a", "big", "int", "bigint", 1), ("b", "big", "bigint", "bigint", 1)],
        *[("a", "mixed", "int", "string", 1), ("b", "mixed", "string", "string", 1)],
        *[("a", "day", "date", "date", 1), ("a", "at", "timestamp", "timestamp", 1)],
        *[
            ("a", "flag", "boolean", "boolean", 1),
            ("a", "empty", "string", "string", 0),
        ],
    ]
    assert_rows_equal(run("csv_inferred_ingest", appointment_files=files), expected)


def test_patient_summary_breaks_ties_by_lowest_doctor_id(run):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2025, 1, 1)
    versions = (1, "ulm", new_ts), (1, "isk", old_ts), (2, None, old_ts)
    result = run(
        "patient_summary",
        patients=records("patient_id city updated_at", *versions),
        doctors=records("doctor_id department", (4, "skin")),
        raw_appointments=[
            make_visit(1, MARCH, doctor_id=5),
            make_visit(2, JANUARY, doctor_id=4),
        ],
        treatments=records("treatment_id patient_id", (1, 1), (1, 1)),
        billing=records("bill_id patient_id amount", *[(1, 1, Decimal("2.50"))] * 2),
    )
    patient_with_visits = (1, "Ulm", 2, datetime(2025, 3, 1, 9), 0, 1, 2.5, 4, "Skin")
    assert_rows_equal(
        result, [patient_with_visits, (2, None, 0, None, 0, 0, 0.0, None, None)]
    )


def test_billing_reconciliation_classifies_all_six_outcomes(run):
    feed = [
        message(1, bill_amount="10.005"),
        *map(message, (2, 3, 4)),
        message(5, status=None),
    ]
    amounts = [
        (1, "12.01"),
        (1, "-2"),
        (2, "10.01"),
        (3, "0"),
        (5, "10"),
        (6, "1"),
        (None, "1"),
    ]
    lines = [
        (n, appointment_id, Decimal(amount))
        for n, (appointment_id, amount) in enumerate(amounts)
    ]
    billing = records("bill_id appointment_id amount", *lines, lines[0])
    expected = [
        (1, 10.01, 2, 10.01, "matched"),
        (2, 10.0, 1, 10.01, "overbilled"),
        (3, 10.0, 1, 0.0, "underbilled"),
        (4, 10.0, 0, 0.0, "unbilled"),
        (5, 10.0, 1, 10.0, "not_completed"),
        (6, None, 1, 1.0, "no_visit"),
    ]
    assert_rows_equal(
        run("billing_reconciliation", raw_appointments=feed, billing=billing), expected
    )


def test_bed_census_includes_midnight_admissions_and_excludes_midnight_discharges(run):
    stays = records(
        "admission_id patient_id admitted_at discharged_at",
        (1, 7, datetime(2025, 12, 30), datetime(2026, 1, 1)),
        (2, 7, datetime(2025, 12, 30, 0, 1), None),
        (3, 8, datetime(2025, 12, 30), datetime(2025, 12, 1)),
        (4, 9, None, None),
    )
    expected = [
        (date(2025, 12, 30), 1, 1),
        (date(2025, 12, 31), 2, 1),
        (date(2026, 1, 1), 1, 1),
    ]
    assert_rows_equal(
        run("daily_bed_census", admissions=stays), [(None, *row) for row in expected]
    )


def test_revenue_anomalies_zero_fills_missing_weeks_and_uses_strict_threshold(run):
    amounts = [10.0, 10.0, 10.0, 10.0, 10.0, 20.01, 4.99, 5.0]
    feed = [
        make_visit(n, JANUARY + timedelta(7 * n), bill_amount=str(a))
        for n, a in enumerate(amounts)
    ]
    result = run("department_revenue_anomalies", raw_appointments=feed).orderBy(
        "event_date"
    )
    rows_with_baseline = [
        (5.0, "normal"),
        (10.0, "high"),
        (10.0, "low"),
        (10.0, "normal"),
    ]
    assert (
        result.select("baseline", "flag").collect()
        == [(0.0, "no_baseline")] * 4 + rows_with_baseline
    )


def test_tier_changes_compares_only_with_previous_calendar_month(run):
    feed = [make_visit(n, JANUARY, doctor_id=n) for n in (1, 2, 3)]
    months = enumerate([JANUARY, FEBRUARY, APRIL], 4)
    feed += [make_visit(n, month, doctor_id=4, bill_amount="1") for n, month in months]
    expected = [
        (4, JANUARY, 1.0, 4, "Silver", None, None, "New"),
        (4, FEBRUARY, 1.0, 1, "Gold", 4, "Silver", "Up"),
        (4, APRIL, 1.0, 1, "Gold", None, None, "New"),
    ]
    assert_rows_equal(
        run("doctor_tier_changes", raw_appointments=feed).filter("doctor_id = 4"),
        expected,
    )


def test_run_log_health_orders_failures_first_on_tied_start_times(run):
    quality_failure = ("a", "1", "failed", "Quality FAILED: silver!", 9, 5, 5)
    run_logs = records(
        "project started status error secs bronze dropped",
        *[
            quality_failure,
            quality_failure,
            ("a", "2", "success", "None", 1, 10, 1),
            ("a", "2", "failed", "x", 9, 5, 5),
        ],
        *[
            ("a", "3", "success", "None", 4, 30, 9),
            ("b", "1", "Success", "None", 1, 1, 1),
        ],
    )
    expected = [
        ("a", 5, 3, 2, 3, False, 2.5, 0.25),
        ("b", 1, 1, 0, 1, True, None, None),
    ]
    assert_rows_equal(run("run_log_health", run_logs=run_logs), expected)


def test_retention_counts_each_patient_once_per_month(run):
    feed = [
        make_visit(1, "2025-01-31"),
        make_visit(2, MARCH),
        make_visit(3, "2025-03-02"),
    ]
    feed += [
        make_visit(4, JANUARY, patient_id=2),
        make_visit(5, APRIL, patient_id=None),
    ]
    result = run("patient_retention", raw_appointments=feed)
    assert_rows_equal(result, [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 1, 2, 0.5)])


def test_care_episodes_splits_only_on_gaps_over_thirty_days(run):
    jan_31 = date(2025, 1, 31)
    mar_3 = date(2025, 3, 3)
    feed = [
        make_visit(1, JANUARY),
        make_visit(2, jan_31),
        make_visit(3, jan_31, doctor_id=2),
        make_visit(4, mar_3),
    ]
    expected = [(1, 1, JANUARY, jan_31, 3, 2, 30.0), (1, 2, mar_3, mar_3, 1, 1, 10.0)]
    assert_rows_equal(run("care_episodes", raw_appointments=feed), expected)


def test_treatment_bundles_requires_min_support_of_three_stays(run):
    baskets = ["abc", "aBcc", "ab ", "d"]
    basket_items = [
        (admission_id, name)
        for admission_id, basket in enumerate(baskets)
        for name in basket
    ]
    rows = [
        (n, admission_id, name, "completed")
        for n, (admission_id, name) in enumerate(basket_items)
    ]
    treatments = records("treatment_id admission_id treatment_name status", *rows)
    assert_rows_equal(
        run("treatment_bundles", treatments=treatments), [("A + B", 2, 3, 0.75)]
    )


def test_orphan_references_counts_child_duplicates_and_ignores_parent_duplicates(run):
    billing = records("bill_id patient_id", (1, 1), (2, None), (3, 9), (3, 9))
    result = run(
        "orphan_references", billing=billing, patients=records("patient_id", (1,), (1,))
    )
    assert_rows_equal(
        result.filter("orphan_rows > 0"), [("billing", "patient_id", 4, 1, 2, 1)]
    )


def test_late_arrivals_buckets_delays_at_zero_and_seven_days(run):
    days = [
        "2025-06-02",
        "2025-06-01",
        "2025-05-25",
        "2025-05-25",
        "2025-05-24",
        "2025-02-30",
    ]
    feed = [make_visit(n, day, doctor_id=None) for n, day in enumerate(days)] * 2
    result = run("late_arrivals", raw_appointments=feed)
    assert_rows_equal(result, [(date(2025, 6, 1), 6, 1, 2, 2, 1, 8, 2)])
