"""Tests for incremental batches: idempotent upserts, daily restatements and batch quarantine."""

from datetime import date

import pytest

from tests.awkward_data import write_datasets
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.frames import create_raw_df, message
from wardlake.definitions import get_sql_definition
from wardlake.plans.incremental import (
    daily_trends_refresh,
    refresh_daily,
    silver_compaction,
    silver_upsert,
    get_or_create_silver,
)
from wardlake.plans.publishing import gated_batch_publish, publish_batches
from wardlake.plans.rollback import batch_rollback
from wardlake.plans.specs import APPOINTMENT_FEED

INITIAL_MESSAGES = [
    message(1, visit_date="2025-01-05 09:00:00"),
    message(2, visit_date="2025-02-05 09:00:00"),
    message(3, visit_date="2025-04-05 09:00:00"),
]
UPDATE_MESSAGES = [
    message(11, batch_id="a", appointment_id=1, visit_date="2025-02-05 09:00:00"),
    message(12, batch_id="a", appointment_id=2, bill_amount="0"),
    message(13, batch_id="b", appointment_id=None),
    message(14, batch_id="b", status="cancelled"),
    message(15, batch_id="c", status="moved"),
    message(16, batch_id="d", visit_date=None, bill_amount="5"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_datasets(
        tmp_path,
        {"raw_appointments": INITIAL_MESSAGES, "appointment_updates": UPDATE_MESSAGES},
    )


def test_silver_upsert_is_idempotent(spark, warehouse, data_dir):
    def run_upsert():
        merged_df = silver_upsert(spark, data_dir, warehouse)
        changes = dict(merged_df.select("appointment_id", "change_type").collect())
        return changes, sorted(
            spark.table(f"{warehouse.name}_silver.appointments").inputFiles()
        )

    changes, files = run_upsert()
    inserted = dict.fromkeys([14, 15, 16], "inserted")
    assert changes == {1: "updated", 2: "unchanged", 3: "unchanged"} | inserted
    assert run_upsert() == (dict.fromkeys(changes, "unchanged"), files)


def test_visit_date_change_restates_daily_and_running_totals(
    spark, warehouse, data_dir
):
    expected_days = [
        (None, 1, 5.0, 5.0, None, "Same"),
        (date(2025, 2, 5), 2, 20.0, 25.0, 5.0, "Up"),
        (date(2025, 4, 5), 1, 10.0, 35.0, 20.0, "Down"),
    ]
    for restated_flags in ([True, True, False], [False, False, False]):
        refreshed_df = daily_trends_refresh(spark, data_dir, warehouse)
        assert_rows_equal(
            refreshed_df,
            [
                (*day, flag)
                for day, flag in zip(expected_days, restated_flags, strict=True)
            ],
        )
        assert_rows_equal(
            spark.table(f"{warehouse.name}_gold.daily_trends"), expected_days
        )


def test_failed_batches_are_fully_quarantined_exactly_once(spark, warehouse, data_dir):
    expected_results = [
        ("a", 2, "published", 0, 1, 3),
        ("b", 2, "failed_bronze", 0, 0, 3),
        ("c", 1, "failed_silver", 0, 0, 3),
        ("d", 1, "published", 1, 0, 4),
    ]
    assert_rows_equal(gated_batch_publish(spark, data_dir, warehouse), expected_results)
    assert_rows_equal(
        spark.table(f"{warehouse.name}_gold.batch_verdicts"), expected_results
    )

    rerun_df = gated_batch_publish(spark, data_dir, warehouse)
    assert_rows_equal(rerun_df, [(*result[:3], 0, 0, 4) for result in expected_results])
    quarantine_df = spark.table(f"{warehouse.name}_quarantine.appointments_batches")
    assert_rows_equal(quarantine_df.select("ingest_seq"), [(13,), (14,), (15,)])
    silver_df = spark.table(f"{warehouse.name}_silver.appointments")
    assert_rows_equal(silver_df.select("ingest_seq"), [(11,), (2,), (3,), (16,)])


def test_redelivered_failed_batch_adds_new_rows_to_quarantine(
    spark, warehouse, data_dir
):
    gated_batch_publish(spark, data_dir, warehouse)
    redelivered_df = create_raw_df(
        spark,
        UPDATE_MESSAGES[4],
        message(17, batch_id="c"),
        dataset="appointment_updates",
    )
    publish_batches(redelivered_df, APPOINTMENT_FEED, warehouse)
    quarantine_df = spark.table(f"{warehouse.name}_quarantine.appointments_batches")
    assert_rows_equal(quarantine_df.select("ingest_seq"), [(13,), (14,), (15,), (17,)])


@pytest.mark.parametrize("job", [silver_upsert, gated_batch_publish, silver_compaction])
def test_daily_refresh_includes_rows_merged_by_other_jobs(
    spark, warehouse, data_dir, job
):
    get_or_create_silver(spark, data_dir, warehouse)
    refresh_daily(APPOINTMENT_FEED, warehouse)
    job(spark, data_dir, warehouse)
    refreshed_df = daily_trends_refresh(spark, data_dir, warehouse)
    assert_matches_sql(
        refreshed_df, get_sql_definition("daily_trends_refresh"), data_dir
    )
    assert "channel" in spark.table(f"{warehouse.name}_silver.appointments").columns


def test_rollback_removes_withdrawn_batches_from_all_layers(spark, warehouse, tmp_path):
    withdrawn_update = message(20, batch_id="c", appointment_id=1, bill_amount="99")
    tables = {
        "raw_appointments": INITIAL_MESSAGES,
        "appointment_updates": [*UPDATE_MESSAGES, withdrawn_update],
    }
    data_dir = write_datasets(tmp_path, tables)
    assert_rows_equal(
        batch_rollback(spark, data_dir, warehouse).select(
            "withdrawn_seq", "action", "ingest_seq"
        ),
        [(20, "restored", 11), (14, "removed", None), (15, "removed", None)],
    )
    assert batch_rollback(spark, data_dir, warehouse).isEmpty()

    def read_sorted_values(table, column):
        return sorted(
            row[column] for row in spark.table(f"{warehouse.name}_{table}").collect()
        )

    assert read_sorted_values("bronze.appointments_by_batch", "ingest_seq") == [
        1,
        2,
        3,
        11,
        12,
        16,
    ]
    assert read_sorted_values("silver.appointments", "ingest_seq") == [2, 3, 11, 16]
    assert read_sorted_values("gold.entity_kpis", "total_revenue") == [35.0]
    assert read_sorted_values("gold.daily_trends", "running_total") == [5.0, 25.0, 35.0]
