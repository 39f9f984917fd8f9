"""Billing reports: rollups, reconciliation, receivables aging, insurer revenue and outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.labels import first_match, rollup_grain
from wardlake.functions.money import (
    decimals_to_double,
    exact_sum,
    apply_as_decimal,
    sum_or_zero,
)
from wardlake.operators.joins import as_of_join, lookup
from wardlake.operators.ordered import exact_percentiles
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed, is_completed
from wardlake.scratch import materialize

REPORTING_DATE = date(2025, 12, 31)
# Inclusive upper bound in days for each aging bucket; older unpaid lines fall into "91+".
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


def roll_up_billing(bill_lines: DataFrame) -> DataFrame:
    """Sum billed, refunded and paid amounts by department and month, by department, and overall."""
    amount = F.col("amount")
    # Pre-aggregate by month because the rollup expands each input row into three.
    monthly_totals = bill_lines.groupBy(
        "department", month_start("billed_at").alias("bill_month")
    ).agg(
        F.count("*").alias("bill_lines"),
        sum_or_zero(amount).alias("billed"),
        sum_or_zero(F.when(amount < 0, -amount)).alias("refunded"),
        sum_or_zero(F.when(F.isnotnull("paid_on"), amount)).alias("paid"),
    )
    rollup_totals = monthly_totals.rollup("department", "bill_month").agg(
        rollup_grain().alias("grain"),
        *[
            F.sum(name).alias(name)
            for name in ("bill_lines", "billed", "refunded", "paid")
        ],
    )
    return decimals_to_double(rollup_totals.select("grain", *monthly_totals.columns))


def reconcile(visits: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Reconcile each completed or billed appointment against the sum of its bill lines."""
    visit_amounts = visits.select(
        "appointment_id",
        apply_as_decimal(lambda amount: F.round(amount, 2), "bill_amount").alias(
            "visit_amount"
        ),
        F.coalesce(is_completed(), F.lit(False)).alias("completed"),
    )
    billed_totals = (
        bill_lines.filter(F.isnotnull("appointment_id"))
        .groupBy("appointment_id")
        .agg(F.count("*").alias("bill_lines"), F.sum("amount").alias("billed"))
    )
    outcome_conditions = {
        "no_visit": F.isnull("completed"),
        "not_completed": ~F.col("completed"),
        "unbilled": F.col("bill_lines") == 0,
        "matched": F.col("billed") == F.col("visit_amount"),
        "overbilled": F.col("billed") > F.col("visit_amount"),
    }
    return decimals_to_double(
        visit_amounts.join(billed_totals, "appointment_id", "full")
        .na.fill(0, ["bill_lines", "billed"])
        .filter(F.col("completed") | (F.col("bill_lines") > 0))
        .withColumn("outcome", first_match(outcome_conditions, "underbilled"))
        .drop("completed")
    )


def _age_in_days(as_of: date) -> Column:
    return F.datediff(F.lit(as_of), F.col("billed_at").cast("date"))


def is_outstanding(as_of: date = REPORTING_DATE) -> Column:
    """Return a predicate for positive bill lines that were billed but still unpaid on `as_of`."""
    is_unpaid = F.isnull("paid_on") | (F.col("paid_on") > as_of)
    return (F.col("amount") > 0) & (_age_in_days(as_of) >= 0) & is_unpaid


def age_receivables(bill_lines: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Aggregate the bill lines outstanding on `as_of` by payer and aging bucket."""
    age_days = _age_in_days(as_of)
    bucket = first_match(
        {label: age_days <= max_days for label, max_days in AGING_BUCKETS.items()},
        "91+",
    )
    payer_total = F.sum("open_amount").over(Window.partitionBy("payer")).cast("double")
    return decimals_to_double(
        bill_lines.filter(is_outstanding(as_of))
        .groupBy("payer", bucket.alias("age_band"))
        .agg(F.count("*").alias("open_lines"), F.sum("amount").alias("open_amount"))
        .withColumn("payer_share", F.col("open_amount") / payer_total)
    )


def revenue_by_insurer(visits: DataFrame, patient_versions: DataFrame) -> DataFrame:
    """Aggregate monthly visit revenue by the patient's insurer as of the visit time."""
    completed_visits = filter_completed(visits, "visit_date").select(
        "patient_id", "visit_date", "bill_amount"
    )
    insurer_history = patient_versions.select("patient_id", "updated_at", "insurer")
    return (
        as_of_join(
            completed_visits, insurer_history, "patient_id", "visit_date", "updated_at"
        )
        .groupBy("insurer", month_start("visit_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
            exact_sum("bill_amount").alias("revenue"),
        )
    )


def outlying_bills(visits: DataFrame, factor: int = 4) -> DataFrame:
    """Return completed visits billed at over `factor` times their department's exact median."""
    bills = materialize(
        filter_completed(visits).select(
            "appointment_id", "doctor_id", "department", "bill_amount"
        )
    )
    medians = exact_percentiles(bills, ["department"], "bill_amount", median_amount=0.5)
    outliers = lookup(bills, medians.drop("values"), ["department"], "inner").filter(
        apply_as_decimal(
            lambda amount, median: amount > median * factor,
            "bill_amount",
            "median_amount",
        )
    )
    ratio_to_median = F.try_divide("bill_amount", "median_amount")
    return outliers.withColumn("times_median", ratio_to_median)


def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billed, refunded and paid amounts rolled up by department and month."""
    return roll_up_billing(cleaned.bill_lines(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that completed visits were billed to the cent and no other visits were billed."""
    return reconcile(
        cleaned.visits(spark, data_dir), cleaned.bill_lines(spark, data_dir)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payer's outstanding balance by aging bucket as of `REPORTING_DATE`."""
    return age_receivables(cleaned.bill_lines(spark, data_dir, only=is_outstanding()))


def insurer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by the patient's insurer at the time of the visit.

    Joining on the current patient record would attribute past visits to a later insurer.
    """
    patient_versions = cleaned.patient_versions(spark, data_dir)
    return revenue_by_insurer(cleaned.visits(spark, data_dir), patient_versions)


def bill_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely data entry errors: visits billed at over four times their department's median."""
    return outlying_bills(cleaned.visits(spark, data_dir))
