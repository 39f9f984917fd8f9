"""Inpatient analytics: admissions, length of stay, cost, prior visits and readmissions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import SECONDS_PER_DAY, seconds_between
from wardlake.functions.money import (
    decimals_to_double,
    exact,
    rounded_ratio,
    sum_or_zero,
)
from wardlake.operators.graph import find_roots
from wardlake.operators.joins import as_of_join, count_preceding_events, lookup
from wardlake.operators.ordered import exact_percentiles
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.scratch import materialize

LAST_CENSUS_DATE = date(2026, 1, 1)


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to fractional 24-hour days."""
    return seconds.cast("double") / SECONDS_PER_DAY


def length_of_stay_seconds() -> Column:
    """Return the length of stay in seconds, or null if it is negative or a timestamp is missing."""
    seconds = seconds_between(F.col("admitted_at"), F.col("discharged_at"))
    return F.when(seconds >= 0, seconds)


def count_admissions(stays: DataFrame) -> DataFrame:
    """Count admissions, patients and open stays per department, with its percentage of all stays."""
    department_counts = stays.groupBy("department").agg(
        F.count("*").alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.isnull("discharged_at")).alias("open_stays"),
    )
    # The unpartitioned window is safe because there is only one row per department.
    total_admissions = F.sum("admissions").over(Window.partitionBy())
    percent = rounded_ratio(exact(F.col("admissions") * 100), F.col("all_stays"))
    return department_counts.withColumn("all_stays", total_admissions).select(
        *department_counts.columns, percent.cast("double").alias("percent_of_all")
    )


def mark_readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Join each completed stay to the patient's next non-transfer admission and flag readmissions."""
    completed_stays = stays.filter(
        F.isnotnull("patient_id") & length_of_stay_seconds().isNotNull()
    ).select("admission_id", "patient_id", "discharged_at")
    non_transfer_admissions = (
        stays.filter(F.isnull("transfer_from"))
        .groupBy("patient_id", "admitted_at")
        .agg(F.min("admission_id").alias("next_admission_id"))
    )
    joined = as_of_join(
        completed_stays,
        non_transfer_admissions,
        "patient_id",
        "discharged_at",
        "admitted_at",
        forward=True,
        strict=True,
    )
    gap_days = seconds_to_days(
        seconds_between(F.col("discharged_at"), F.col("admitted_at"))
    )
    return joined.select(
        *completed_stays.columns,
        "next_admission_id",
        gap_days.alias("gap_days"),
        F.coalesce(gap_days <= within_days, F.lit(False)).alias("readmitted"),
    )


def cost_by_diagnosis(
    stays: DataFrame, bill_lines: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Aggregate length of stay, treatments and billed amount per diagnosis for completed stays."""

    def aggregate_by_stay(df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            df.filter(F.isnotnull("admission_id")).groupBy("admission_id").agg(agg_expr)
        )

    completed_stays = stays.withColumn("seconds", length_of_stay_seconds()).dropna(
        subset="seconds"
    )
    totals = (
        completed_stays.join(
            aggregate_by_stay(treatments, F.count("*").alias("given")),
            "admission_id",
            "left",
        )
        .join(
            aggregate_by_stay(bill_lines, F.sum("amount").alias("billed")),
            "admission_id",
            "left",
        )
        .groupBy("diagnosis_code")
        .agg(
            F.count("*").alias("stays"),
            seconds_to_days(F.sum("seconds")).alias("days"),
            sum_or_zero("given").alias("treatments"),
            sum_or_zero("billed").alias("billed"),
        )
    )
    medians = exact_percentiles(
        completed_stays, ["diagnosis_code"], "seconds", median=0.5
    )
    return decimals_to_double(lookup(totals, medians, ["diagnosis_code"])).select(
        "diagnosis_code",
        "stays",
        (F.col("days") / F.col("stays")).alias("mean_days"),
        seconds_to_days(F.col("median")).alias("median_days"),
        "treatments",
        "billed",
        F.try_divide("billed", "days").alias("billed_per_day"),
    )


def bed_census(stays: DataFrame, until: date = LAST_CENSUS_DATE) -> DataFrame:
    """Count occupied beds and distinct patients per department at each midnight through `until`.

    Each stay produces two deltas, +1 and -1, regardless of its length. Dates are exploded only
    after the deltas are summed per department, and each window has at most one row per day.
    """

    def next_midnight(column_name: str) -> Column:
        return F.date_add(
            (F.col(column_name) - timedelta(microseconds=1)).cast("date"), 1
        )

    def running_total(delta_column: str, *keys: str) -> Column:
        return F.sum(delta_column).over(Window.partitionBy(*keys).orderBy("day"))

    start_date = next_midnight("admitted_at")
    end_date = F.least(next_midnight("discharged_at"), F.lit(until + timedelta(days=1)))
    bed_deltas = F.stack(F.lit(2), start_date, F.lit(1), end_date, F.lit(-1)).alias(
        "day", "beds"
    )
    patient_beds = F.col("held")
    patient_delta = (patient_beds > 0).cast("int") - (
        patient_beds - F.col("beds") > 0
    ).cast("int")
    daily_deltas = (
        stays.filter(start_date < end_date)
        .select("department", "patient_id", bed_deltas)
        .groupBy("department", "patient_id", "day")
        .agg(F.sum("beds").alias("beds"))
        .withColumn("held", running_total("beds", "department", "patient_id"))
        .groupBy("department", "day")
        .agg(
            F.sum("beds").alias("beds"),
            sum_or_zero(F.when(F.isnotnull("patient_id"), patient_delta)).alias(
                "present"
            ),
        )
    )
    next_change_date = F.lead("day").over(
        Window.partitionBy("department").orderBy("day")
    )
    occupancy_intervals = daily_deltas.select(
        "department",
        F.sequence("day", F.date_sub(next_change_date, 1)).alias("days"),
        running_total("beds", "department").alias("occupied_beds"),
        running_total("present", "department").alias("patients"),
    )
    return occupancy_intervals.filter(F.col("occupied_beds") > 0).select(
        "department",
        F.explode("days").alias("census_date"),
        "occupied_beds",
        "patients",
    )


def preceding_visits(stays: DataFrame, visits: DataFrame, days: int = 14) -> DataFrame:
    """Count the patient's completed visits in the `days` before each stay and attach the latest."""
    completed_visits = filter_completed(visits).select(
        "patient_id", "appointment_id", "doctor_id", "visit_date"
    )
    admissions = stays.select("admission_id", "patient_id", "admitted_at")
    return count_preceding_events(
        admissions,
        completed_visits,
        "patient_id",
        "admitted_at",
        "visit_date",
        timedelta(days),
    ).select(
        "admission_id",
        F.col("event_count").alias("prior_visits"),
        "last_event.appointment_id",
        F.col("last_event.doctor_id").alias("visit_doctor_id"),
        "last_event.visit_date",
    )


def trace_transfers(stays: DataFrame) -> DataFrame:
    """Find the root admission of each stay's transfer chain, or null if the chain has a cycle."""
    edges = materialize(
        stays.select(
            F.col("admission_id").alias("node"),
            F.col("transfer_from").alias("parent"),
            "admitted_at",
        )
    )
    origins = edges.select(F.col("node").alias("root"), "admitted_at")
    return lookup(find_roots(edges), origins, ["root"]).select(
        F.col("node").alias("admission_id"),
        F.col("root").alias("origin_id"),
        F.col("admitted_at").alias("origin_admitted_at"),
        F.col("depth").cast("int").alias("transfers"),
        F.isnull("root").alias("in_loop"),
    )


def admissions_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of inpatient stays across departments."""
    return count_admissions(cleaned.stays(spark, data_dir))


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag discharges followed by a readmission within 30 days.

    An early readmission may indicate a premature discharge. Transfers do not count as readmissions.
    """
    return mark_readmissions(cleaned.stays(spark, data_dir))


def stay_length_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare diagnoses by length of stay and amount billed per day."""
    return cost_by_diagnosis(
        cleaned.stays(spark, data_dir),
        cleaned.bill_lines(spark, data_dir, only=F.isnotnull("admission_id")),
        cleaned.treatments(spark, data_dir, only=F.isnotnull("admission_id")),
    )


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's daily midnight census for bed capacity planning."""
    return bed_census(cleaned.stays(spark, data_dir))


def visit_before_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outpatient visits in the two weeks before each admission."""
    return preceding_visits(
        cleaned.stays(spark, data_dir), cleaned.visits(spark, data_dir)
    )


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stay's originating admission and the number of transfers since then.

    This allows a patient transferred between wards to be counted as one case.
    """
    return trace_transfers(cleaned.stays(spark, data_dir))
