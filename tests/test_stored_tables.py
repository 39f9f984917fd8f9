"""Test the warehouse tables that jobs write in addition to returning a result."""

from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, fetch_sql_rows
from wardlake.analytics.estimates import (
    approx_active_patients,
    estimate_rolling_patients,
)
from wardlake.audits.rejects import rejected_visits
from wardlake.plans.bronze import bronze_ingest
from wardlake.plans.medallion import configured_treatment_run
from wardlake.plans.silver import silver_visits, six_datasets_load
from wardlake.sources.datasets import read_dataset


def test_all_six_silver_tables_are_queryable_with_sql(spark, warehouse, awkward_dir):
    six_datasets_load(spark, awkward_dir, warehouse)
    silver_db = f"{warehouse.name}_silver"
    actual_df = spark.sql(f"""
        SELECT treatment_id, treatment_name, diagnosis_code, d.full_name, birth_date, payer, v.age
        FROM {silver_db}.treatments AS t
        JOIN {silver_db}.doctors AS d USING (doctor_id)
        LEFT JOIN {silver_db}.patients USING (patient_id)
        LEFT JOIN {silver_db}.admissions USING (admission_id)
        LEFT JOIN {silver_db}.appointments AS v USING (appointment_id)
        LEFT JOIN {silver_db}.billing ON bill_id = treatment_id""")
    expected_sql = """
        SELECT treatment_id, treatment_name, upper(trim(diagnosis_code, ' ')),
            ${title: d.full_name}, ${date: birth_date}, payer, visits.age
        FROM (FROM ordered_treatments WHERE patient_id IS NOT NULL)
        JOIN doctors AS d USING (doctor_id)
        LEFT JOIN (SELECT DISTINCT ON (patient_id) * FROM patients ORDER BY updated_at DESC)
            USING (patient_id)
        LEFT JOIN (FROM stays WHERE patient_id IS NOT NULL) USING (admission_id)
        LEFT JOIN visits USING (appointment_id)
        LEFT JOIN (FROM bills WHERE patient_id IS NOT NULL) ON bill_id = treatment_id"""
    assert_rows_equal(actual_df, fetch_sql_rows(expected_sql, awkward_dir))


def test_bronze_reload_overwrites_previous_load(spark, warehouse, awkward_dir):
    bronze_ingest(spark, awkward_dir, warehouse)
    batch_counts_df = (
        bronze_ingest(spark, awkward_dir, warehouse)
        .groupBy("_loaded_at", "_batch_id")
        .count()
    )
    source_count = read_dataset(spark, awkward_dir, "raw_appointments").count()
    assert_rows_equal(batch_counts_df.select("count"), [(source_count,)])


def test_silver_is_built_when_unenforced_gate_fails(
    spark, warehouse, empty_dir, logged
):
    silver_visits(spark, empty_dir, warehouse)
    assert warehouse.open_tables() == [f"{warehouse.name}_silver.appointments"]
    assert "silver gate failed" in logged.text


def test_rejected_rows_are_quarantined_unchanged_and_counted_by_reason(
    spark, warehouse, small_dir, logged
):
    rejected_visits(spark, small_dir, warehouse)
    raw_df = read_dataset(spark, small_dir, "appointment_updates")
    quarantine_df = spark.table(f"{warehouse.name}_quarantine.appointments")
    expected_sql = """FROM appointment_updates
        WHERE ingest_seq NOT IN (SELECT ingest_seq FROM valid WHERE delivery <> 'main')"""
    actual_df = quarantine_df.filter("source_table = 'appointment_updates'").select(
        *raw_df.columns
    )
    assert_rows_equal(actual_df, fetch_sql_rows(expected_sql, small_dir))
    missing_doctor_count = raw_df.filter(F.isnull("doctor_id")).count()
    assert (
        f"{missing_doctor_count} rows of appointment_updates for missing_doctor_id"
        in logged.text
    )


def test_second_feed_writes_own_tables_and_shares_pipeline_log(
    spark, warehouse, small_dir, logged
):
    configured_treatment_run(spark, small_dir, warehouse)
    assert {
        name.removeprefix(f"{warehouse.name}_") for name in warehouse.open_tables()
    } == {
        "bronze.charged_treatments",
        "silver.charged_treatments",
        "gold.treatment_entity_kpis",
        "gold.treatment_category_kpis",
        "gold.treatment_daily_trends",
        "gold.pipeline_logs",
        "gold.pipeline_logs_steps",
    }
    runs_df = spark.table(f"{warehouse.name}_gold.pipeline_logs")
    assert_rows_equal(runs_df.select("project", "status"), [("treatments", "success")])
    assert "bronze gate passed" in logged.text and "silver gate" in logged.text


def test_stored_sketches_support_other_window_sizes(spark, warehouse, small_dir):
    approx_active_patients(spark, small_dir, warehouse)
    sketches_df = spark.table(f"{warehouse.name}_gold.daily_patient_sketches")
    expected_sql = """SELECT department, event_date, count(*), count(DISTINCT patient_id) FROM completed
        WHERE patient_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        estimate_rolling_patients(sketches_df, days=1),
        fetch_sql_rows(expected_sql, small_dir),
    )
