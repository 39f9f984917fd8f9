"""Reporting job that runs the five standard SQL reports on silver and computes control totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardlake.functions.money import EXACT_DECIMAL_TYPE, DECIMAL_LIMIT, exact_sum
from wardlake.operators.joins import union_by_name
from wardlake.operators.ordered import with_rank
from wardlake.parallel import run_concurrently
from wardlake.plans.silver import read_reportable_rows, six_datasets_load
from wardlake.scratch import scratch_scope
from wardlake.sources.warehouse import Warehouse

TABLES = ("appointments", "patients", "doctors", "admissions", "billing", "treatments")

TOTAL_PATIENTS_SQL = """
SELECT count_if(registered) AS registered, count_if(visited) AS visited,
    count_if(admitted) AS admitted, count_if(visited OR admitted) AS served,
    count_if(visited AND admitted) AS visited_and_admitted,
    count_if(NOT (visited OR admitted)) AS never_served, count_if(NOT registered) AS unregistered
FROM (
    SELECT any(seen = 'register') AS registered, any(seen = 'visit') AS visited,
        any(seen = 'stay') AS admitted
    FROM (
        SELECT patient_id, 'register' AS seen FROM {patients}
        UNION ALL SELECT patient_id, 'visit' FROM {appointments} WHERE status = 'completed'
        UNION ALL SELECT patient_id, 'stay' FROM {admissions})
    WHERE patient_id IS NOT NULL GROUP BY patient_id)"""

ADMISSIONS_BY_DEPARTMENT_SQL = """
SELECT *, (20000 * admissions DIV sum(admissions) OVER () + 1) DIV 2 / 100 AS percent_of_all
FROM (
    SELECT department, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
        count_if(discharged_at IS NULL) AS open_stays
    FROM {admissions} GROUP BY department)"""

BILLING_ROLLUP_SQL = """
SELECT CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'department' ELSE 'total' END AS grain,
    department, bill_month, sum(lines) AS bill_lines, double(zeroifnull(sum(billed))) AS billed,
    double(zeroifnull(sum(refunded))) AS refunded, double(zeroifnull(sum(paid))) AS paid
FROM (
    SELECT department, trunc(date(billed_at), 'month') AS bill_month, count(*) AS lines,
        sum(amount) AS billed, sum(-amount) FILTER (WHERE amount < 0) AS refunded,
        sum(amount) FILTER (WHERE paid_on IS NOT NULL) AS paid
    FROM {billing} GROUP BY ALL)
GROUP BY ROLLUP (department, bill_month)"""

TREATMENT_TRENDS_SQL = """
SELECT *,
    CASE WHEN revenue > prev THEN 'Up' WHEN revenue < prev THEN 'Down' ELSE 'Same' END AS trend
FROM (
    SELECT treatment_name, treatment_month, treatments, double(charges) AS revenue,
        double(sum(charges) OVER months) AS running_total, double(lag(charges) OVER months) AS prev
    FROM (
        SELECT treatment_name, trunc(date(performed_at), 'month') AS treatment_month,
            count(*) AS treatments, sum(greatest(charge, 0)) AS charges
        FROM {treatments} WHERE status = 'completed' AND performed_at IS NOT NULL GROUP BY ALL)
    WINDOW months AS (PARTITION BY treatment_name ORDER BY treatment_month))"""


def _completed_sums_sql(column: str) -> str:
    """Build the SQL for both components of a `functions.money.Total` over completed visits."""
    filter_prefix = f"FILTER (WHERE status = 'completed' AND abs({column})"
    return f"""sum(try_cast({column} AS {EXACT_DECIMAL_TYPE.simpleString()})) {filter_prefix} < {DECIMAL_LIMIT}) AS {column},
        sum({column}) {filter_prefix} >= {DECIMAL_LIMIT}) AS huge_{column}"""


DOCTOR_SCORES_SQL = f"""
SELECT doctor_id, department, zeroifnull(visits) AS completed_visits,
    zeroifnull(no_shows) AS no_shows,
    round(zeroifnull(bill_amount), 2) + zeroifnull(huge_bill_amount) AS revenue,
    round(zeroifnull(rating) DIV (visits * 0.001) * 0.001, 2)
        + try_divide(zeroifnull(huge_rating), visits) AS avg_rating,
    zeroifnull(admissions) AS admissions
FROM {{doctors}}
LEFT JOIN (
    SELECT doctor_id, nullifzero(count_if(status = 'completed')) AS visits,
        count_if(status = 'no_show') AS no_shows,
        {_completed_sums_sql("bill_amount")}, {_completed_sums_sql("rating")}
    FROM {{appointments}} GROUP BY doctor_id) USING (doctor_id)
LEFT JOIN (SELECT doctor_id, count(*) AS admissions FROM {{admissions}} GROUP BY doctor_id)
    USING (doctor_id)"""

STANDARD_REPORTS = {
    "total_patients": TOTAL_PATIENTS_SQL,
    "admissions_by_department": ADMISSIONS_BY_DEPARTMENT_SQL,
    "billing_rollup": BILLING_ROLLUP_SQL,
    "doctor_performance": DOCTOR_SCORES_SQL,
    "treatment_trends": TREATMENT_TRENDS_SQL,
}


def publish_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run one of the `STANDARD_REPORTS` against silver and overwrite its gold table."""
    query = STANDARD_REPORTS[name]
    source_tables = [table for table in TABLES if "{" + table + "}" in query]
    report = warehouse.spark.sql(
        query, **{t: read_reportable_rows(warehouse, t) for t in source_tables}
    )
    with scratch_scope():
        if query is DOCTOR_SCORES_SQL:
            # A SQL window function would sort the largest department in a single task.
            report = with_rank(report, "revenue", "department_rank", ["department"])
        return warehouse.publish("gold", name, report)


def control_totals(name: str, report: DataFrame) -> DataFrame:
    """Return the row count, non-null count and sum for each numeric non-ID column of a report."""
    numeric_columns = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    aggregates = [
        F.struct(
            F.lit(name).alias("report"),
            F.lit(measure).alias("measure"),
            F.count("*").alias("report_rows"),
            F.count(measure).alias("filled_rows"),
            exact_sum(measure).alias("total"),
        )
        for measure in numeric_columns
        if not measure.endswith("_id")
    ]
    return report.agg(F.array(*aggregates).alias("figures")).select(F.inline("figures"))


def stored_reports_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the six datasets, publish the five standard reports and return their control totals."""
    warehouse = warehouse or Warehouse.temporary(spark)
    six_datasets_load(spark, data_dir, warehouse)
    publish_jobs = [
        partial(publish_report, name, warehouse) for name in STANDARD_REPORTS
    ]
    return union_by_name(
        map(control_totals, STANDARD_REPORTS, run_concurrently(spark, *publish_jobs))
    )
