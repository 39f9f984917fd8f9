"""Registry of the jobs that run on a folder of raw datasets, indexed by topic and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake.analytics import (
    billing,
    departments,
    doctors,
    estimates,
    identity,
    inpatient,
    matching,
    networks,
    patients,
    treatments,
)
from wardlake.audits import feed, gates, integrity, profile, rejects, runs
from wardlake.models import demand, no_shows, ratings, segments, stay_length
from wardlake.plans import (
    bronze,
    gold,
    incremental,
    medallion,
    publishing,
    reporting,
    rollback,
    silver,
    silver_steps,
)
from wardlake.streaming import (
    billing_match,
    ingest,
    monitors,
    treatment_sessions,
    upsert,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Whole runs": (
        medallion.medallion_run,
        medallion.medallion_restart,
        medallion.configured_treatment_run,
        medallion.run_summary,
        reporting.stored_reports_run,
    ),
    "Bronze": (
        bronze.scan_raw_visits,
        bronze.bronze_ingest,
        bronze.bronze_csv_ingest,
        bronze.standardize_column_names,
        bronze.csv_inferred_ingest,
    ),
    "Cleaning steps": (
        silver_steps.typed_messages,
        silver_steps.valid_messages,
        silver_steps.filled_messages,
        silver_steps.latest_messages,
        silver_steps.standardized_visits,
        silver_steps.visit_calendar,
        silver_steps.visit_age_groups,
        silver_steps.completed_visits,
    ),
    "Silver": (
        silver.silver_visits,
        silver.clean_patients,
        silver.appointment_history,
        silver.six_datasets_load,
    ),
    "Gold": (gold.entity_kpis, gold.category_kpis, gold.daily_trends),
    "Later batches": (
        incremental.silver_upsert,
        incremental.daily_trends_refresh,
        publishing.gated_batch_publish,
        publishing.gold_after_batches,
        rollback.batch_rollback,
        incremental.silver_compaction,
    ),
    "Audits": (
        gates.bronze_gate_report,
        gates.silver_gate_report,
        gates.bronze_quality_gate,
        gates.silver_quality_gate,
        gates.dataset_rule_report,
        rejects.rejected_visits,
        rejects.rejected_by_reason,
        rejects.layer_counts,
        feed.distinct_rows,
        feed.duplicate_keys,
        feed.late_arrivals,
        profile.raw_column_profile,
        integrity.orphan_references,
        runs.run_log_health,
    ),
    "Doctors": (
        doctors.doctor_performance,
        doctors.top_doctors_by_department,
        doctors.doctor_tier_changes,
        doctors.doctor_daily_trends,
        doctors.doctor_rating_bias,
        doctors.wait_time_percentiles,
        doctors.doctor_double_bookings,
        networks.supervisor_team_revenue,
        networks.doctor_referral_rank,
    ),
    "Departments": (
        departments.visit_load_by_time,
        departments.attendance_cube,
        departments.department_revenue_anomalies,
    ),
    "Patients": (
        patients.total_patients,
        patients.patient_summary,
        patients.care_episodes,
        patients.patient_retention,
        identity.patient_identity_clusters,
        matching.fuzzy_patient_matching,
    ),
    "Billing": (
        billing.billing_rollup,
        billing.billing_reconciliation,
        billing.receivables_aging,
        billing.insurer_revenue,
        billing.bill_outliers,
    ),
    "Stays and treatments": (
        inpatient.admissions_by_department,
        inpatient.readmissions_30d,
        inpatient.stay_length_and_cost,
        inpatient.daily_bed_census,
        inpatient.visit_before_admission,
        inpatient.transfer_chains,
        treatments.treatment_trends,
        treatments.treatment_bundles,
    ),
    "Estimates": (
        estimates.approx_total_patients,
        estimates.approx_active_patients,
        estimates.approx_bill_quantiles,
        estimates.approx_hot_keys,
    ),
    "Models": (
        no_shows.no_show_risk,
        ratings.rating_imputation,
        stay_length.stay_length_estimate,
        demand.department_demand_forecast,
        segments.patient_segments,
    ),
    "Stream replays": (
        ingest.stream_bronze_ingest,
        ingest.stream_csv_ingest,
        upsert.stream_silver_upsert,
        upsert.stream_department_kpis,
        monitors.stream_quality_monitor,
        monitors.stream_wait_windows,
        billing_match.stream_visit_billing_match,
        treatment_sessions.stream_treatment_sessions,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
