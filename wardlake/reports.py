"""Reports that can run against the stored silver tables instead of the raw datasets.

This avoids cleaning the data for every report and includes batches merged since the initial load.
"""

from pyspark.sql import DataFrame

from wardlake.analytics import (
    billing,
    departments,
    doctors,
    estimates,
    inpatient,
    networks,
    patients,
    treatments,
)
from wardlake.models import demand, no_shows, segments
from wardlake.plans.silver import read_reportable_rows
from wardlake.sources.warehouse import Warehouse

# Maps each job name to its report function and input silver tables, in argument order.
REPORTS = {
    "doctor_performance": (
        doctors.score_doctors,
        ["doctors", "appointments", "admissions"],
    ),
    "top_doctors_by_department": (doctors.top_earners, ["appointments"]),
    "doctor_tier_changes": (doctors.monthly_tiers, ["appointments"]),
    "doctor_daily_trends": (doctors.daily_series, ["appointments"]),
    "wait_time_percentiles": (doctors.waiting_times, ["appointments"]),
    "doctor_double_bookings": (doctors.clashing_visits, ["appointments"]),
    "supervisor_team_revenue": (networks.team_totals, ["doctors", "appointments"]),
    "doctor_referral_rank": (networks.referral_scores, ["appointments"]),
    "visit_load_by_time": (departments.load_by_time, ["appointments"]),
    "attendance_cube": (departments.attendance_rates, ["appointments"]),
    "department_revenue_anomalies": (departments.revenue_anomalies, ["appointments"]),
    "total_patients": (
        patients.count_patients,
        ["patients", "appointments", "admissions"],
    ),
    "patient_summary": (
        patients.profile_patients,
        ["patients", "doctors", "appointments", "admissions", "billing", "treatments"],
    ),
    "care_episodes": (patients.episodes_of_care, ["appointments"]),
    "patient_retention": (patients.cohort_retention, ["appointments"]),
    "billing_rollup": (billing.roll_up_billing, ["billing"]),
    "billing_reconciliation": (billing.reconcile, ["appointments", "billing"]),
    "receivables_aging": (billing.age_receivables, ["billing"]),
    "bill_outliers": (billing.outlying_bills, ["appointments"]),
    "admissions_by_department": (inpatient.count_admissions, ["admissions"]),
    "readmissions_30d": (inpatient.mark_readmissions, ["admissions"]),
    "stay_length_and_cost": (
        inpatient.cost_by_diagnosis,
        ["admissions", "billing", "treatments"],
    ),
    "daily_bed_census": (inpatient.bed_census, ["admissions"]),
    "visit_before_admission": (
        inpatient.preceding_visits,
        ["admissions", "appointments"],
    ),
    "transfer_chains": (inpatient.trace_transfers, ["admissions"]),
    "treatment_trends": (treatments.monthly_treatments, ["treatments"]),
    "treatment_bundles": (treatments.frequent_bundles, ["treatments"]),
    "approx_total_patients": (estimates.estimate_patients, ["appointments"]),
    "approx_bill_quantiles": (estimates.estimate_quantiles, ["billing"]),
    "no_show_risk": (no_shows.predict_no_shows, ["appointments"]),
    "department_demand_forecast": (demand.forecast_demand, ["appointments"]),
    "patient_segments": (segments.segment_patients, ["appointments"]),
}


def run_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run one of the `REPORTS` against the tables written by `six_datasets_load`."""
    report_fn, source_tables = REPORTS[name]
    return report_fn(
        *[read_reportable_rows(warehouse, table) for table in source_tables]
    )
