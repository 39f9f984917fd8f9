"""End-to-end tests for the medallion pipeline: output tables, run logs and failure handling."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.awkward_data import write_datasets
from tests.comparison import assert_rows_equal
from tests.frames import create_raw_df, message
from wardlake.operators.quality import NoNulls, QualityGateError
from wardlake.plans import gold, medallion
from wardlake.plans.bronze import BronzeLoad, track_loads
from wardlake.plans.medallion import (
    MedallionRun,
    RunStopped,
    summarize_layers,
    process_deliveries,
)
from wardlake.plans.specs import APPOINTMENT_FEED, APPOINTMENT_RULES, KNOWN_STATUSES
from wardlake.sources.datasets import read_dataset

VALID_MESSAGES = [
    message(1),
    message(1),
    message(2, doctor_id=2, bill_amount="20.50", visit_date="2025-04-01 10:00:00"),
    message(3, status="no_show"),
    message(4, bill_amount="-1"),
]
EXPECTED_TOTALS = [
    ("bronze", 5, 4, None),
    ("silver", 3, 3, 40.5),
    ("entity_kpis", 2, 2, 30.5),
    ("category_kpis", 1, 2, 31.0),
    ("daily_trends", 2, 2, 30.5),
]
WITHOUT_ID = message(5, appointment_id=None)
UNKNOWN_STATUS = message(6, status="moved")


def read_run_outcomes(run):
    return run.log.runs_table.read().select(*medallion.OUTCOME_COLUMNS)


def test_run_writes_all_layers_and_logs_row_counts(spark, warehouse, logged):
    run = MedallionRun(warehouse)
    run.execute(create_raw_df(spark, *VALID_MESSAGES))
    assert_rows_equal(summarize_layers(warehouse, APPOINTMENT_FEED), EXPECTED_TOTALS)
    assert_rows_equal(read_run_outcomes(run), [(5, 3, 2, 2, "success", "None")])
    assert_rows_equal(
        run.log.stored_steps().select("step", "row_count"),
        [t[:2] for t in EXPECTED_TOTALS],
    )
    assert_rows_equal(
        spark.table(f"{warehouse.name}_gold.daily_trends"),
        [
            (date(2025, 3, 10), 1, 10.0, 10.0, None, "Same"),
            (date(2025, 4, 1), 1, 20.5, 30.5, 10.0, "Up"),
        ],
    )
    assert "removed 1 invalid rows and 1 duplicates" in logged.text


def test_task_retries_do_not_duplicate_rows_or_counts(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    raw_df = create_raw_df(spark, *VALID_MESSAGES)
    run = MedallionRun(warehouse)
    run.execute(raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema))
    assert_rows_equal(summarize_layers(warehouse, APPOINTMENT_FEED), EXPECTED_TOTALS)
    assert_rows_equal(read_run_outcomes(run), [(5, 3, 2, 2, "success", "None")])


def test_invalid_deliveries_are_logged_and_preserve_last_valid_tables(spark, warehouse):
    deliveries = [
        [],
        VALID_MESSAGES,
        [message(7), WITHOUT_ID],
        [message(7), UNKNOWN_STATUS],
    ]
    runs_df = process_deliveries(
        [create_raw_df(spark, *rows) for rows in deliveries],
        APPOINTMENT_FEED,
        warehouse,
    )
    assert_rows_equal(
        runs_df,
        [
            (1, 0, 0, 0, 0, "failed", "Quality FAILED: bronze!", 0),
            (2, 5, 3, 2, 2, "success", "None", 2),
            (3, 0, 0, 0, 0, "failed", "Quality FAILED: bronze!", 2),
            (4, 2, 0, 0, 2, "failed", "Quality FAILED: silver!", 2),
        ],
    )
    totals_df = summarize_layers(warehouse, APPOINTMENT_FEED)
    assert_rows_equal(totals_df, [("bronze", 2, 2, None), *EXPECTED_TOTALS[1:]])


def test_quality_gate_failure_propagates_to_caller(spark, warehouse):
    with pytest.raises(QualityGateError, match="bronze"):
        MedallionRun(warehouse).execute(create_raw_df(spark, WITHOUT_ID))


def test_unexpected_error_is_logged_and_reraised(warehouse):
    def read_unavailable_source():
        raise OSError("The source is down")

    run = MedallionRun(warehouse)
    with pytest.raises(OSError):
        run.attempt(read_unavailable_source)
    assert_rows_equal(
        read_run_outcomes(run), [(0, 0, 0, 0, "failed", "The source is down")]
    )


def test_gold_row_count_is_zero_if_any_gold_table_fails(spark, warehouse, monkeypatch):
    monkeypatch.setitem(
        gold.GOLD_TABLES, "entity_kpis", lambda df, _: df.select("no_such")
    )
    run = MedallionRun(warehouse)
    with pytest.raises(AnalysisException):
        run.execute(create_raw_df(spark, *VALID_MESSAGES))
    assert_rows_equal(read_run_outcomes(run).drop("error"), [(5, 3, 0, 2, "failed")])


def test_resume_does_not_bypass_quality_gate(spark, warehouse):
    invalid_df = create_raw_df(spark, *VALID_MESSAGES, WITHOUT_ID)
    report_only_run = MedallionRun(
        warehouse, APPOINTMENT_FEED.reporting_only(), "monday", "bronze"
    )
    with pytest.raises(RunStopped):
        report_only_run.execute(invalid_df)
    assert not MedallionRun(warehouse, APPOINTMENT_FEED, "monday").attempt(invalid_df)


def test_quality_gate_allows_violations_within_tolerance(spark, warehouse):
    spec = replace(
        APPOINTMENT_FEED, bronze_checks=(NoNulls("appointment_id", tolerance=0.2),)
    )
    run = MedallionRun(warehouse, spec)
    assert run.attempt(create_raw_df(spark, *VALID_MESSAGES, WITHOUT_ID))
    assert_rows_equal(read_run_outcomes(run), [(6, 3, 2, 3, "success", "None")])


def test_unknown_statuses_are_quarantined_up_to_reject_limit(spark, warehouse):
    rules = replace(APPOINTMENT_RULES, allowed={"status": KNOWN_STATUSES})
    spec = replace(APPOINTMENT_FEED, rules=rules, reject_limit=0.4)
    MedallionRun(warehouse, spec).execute(
        create_raw_df(spark, *VALID_MESSAGES, UNKNOWN_STATUS)
    )
    assert_rows_equal(
        summarize_layers(warehouse, spec),
        [("bronze", 6, 5, None), *EXPECTED_TOTALS[1:]],
    )
    assert_rows_equal(
        spark.table(f"{warehouse.name}_quarantine.appointments").select(
            "ingest_seq", "reasons"
        ),
        [(4, ["non_positive_amount"]), (6, ["unknown_status"])],
    )
    with pytest.raises(QualityGateError) as exc_info:
        MedallionRun(warehouse, spec).execute(
            create_raw_df(spark, message(1, status=None), UNKNOWN_STATUS)
        )
    assert exc_info.value.violations == {"valid_rows()": 1}


def test_resumed_run_reuses_completed_steps_with_new_catalog(spark, warehouse):
    stopped_run = MedallionRun(warehouse, delivery="monday", stop_after="entity_kpis")
    with pytest.raises(RunStopped):
        stopped_run.execute(create_raw_df(spark, *VALID_MESSAGES))
    assert not gold.gold_table(warehouse, APPOINTMENT_FEED, "category_kpis").exists()

    renamed_warehouse = replace(warehouse, name=f"{warehouse.name}_later")
    resumed_run = MedallionRun(renamed_warehouse, delivery="monday")
    resumed_run.execute(create_raw_df(spark, *VALID_MESSAGES))
    reused_steps = {name for name, step in resumed_run.log.steps.items() if step.reused}
    assert reused_steps == {"bronze", "silver", "entity_kpis"}
    assert_rows_equal(
        summarize_layers(renamed_warehouse, APPOINTMENT_FEED), EXPECTED_TOTALS
    )
    assert_rows_equal(
        read_run_outcomes(resumed_run).drop("error"),
        [(5, 3, 0, 2, "failed"), (5, 3, 2, 2, "success")],
    )

    next_run = MedallionRun(renamed_warehouse, delivery="tuesday")
    next_run.execute(create_raw_df(spark, message(9)))
    assert {step.row_count for step in next_run.log.steps.values()} == {1}


def test_run_log_preserves_previous_runs(spark, warehouse, small_dir):
    (logged_run,) = medallion.medallion_run(spark, small_dir, warehouse).collect()
    logs_df = spark.table(f"{warehouse.name}_gold.pipeline_logs")
    previous_logs_df = read_dataset(spark, small_dir, "run_logs")
    assert_rows_equal(
        logs_df.exceptAll(previous_logs_df).select("run_id"), [(logged_run.run_id,)]
    )
    assert logs_df.count() == previous_logs_df.count() + 1


def test_doctors_with_equal_rounded_revenue_share_rank_and_tier(spark, tmp_path):
    amounts = ["90", "80", "70.001", "70.004", *["50"] * 5, "40", "40", "30"]
    rows = [
        message(n, doctor_id=n, bill_amount=amount) for n, amount in enumerate(amounts)
    ]
    doctor_kpis_df = gold.entity_kpis(
        spark, write_datasets(tmp_path, {"raw_appointments": rows})
    )
    ranks_by_tier = {"Gold": [1, 2, 3, 3], "Silver": [5] * 5 + [10, 10], "Bronze": [12]}
    expected = [(tier, rank) for tier in ranks_by_tier for rank in ranks_by_tier[tier]]
    assert_rows_equal(doctor_kpis_df.select("tier", "rank"), expected)


def test_departments_are_sorted_by_descending_revenue(spark, small_dir):
    revenues = [
        row.total_revenue for row in gold.category_kpis(spark, small_dir).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


def test_bronze_schema_evolves_on_append_and_overwrite(spark, warehouse):
    loads = [
        BronzeLoad(spark.range(2).toDF("a")),
        BronzeLoad(spark.range(3).toDF("b"), append=True),
        BronzeLoad(spark.range(1).toDF("c")),
    ]
    column_stats_df = track_loads(loads, APPOINTMENT_FEED, warehouse)
    assert_rows_equal(
        column_stats_df,
        [(1, "a", 2, 2), (2, "a", 5, 2), (2, "b", 5, 3), (3, "c", 1, 1)],
    )


def test_feed_requires_time_column():
    with pytest.raises(ValueError, match="time_column"):
        replace(APPOINTMENT_FEED, rules=replace(APPOINTMENT_RULES, time_column=None))
