"""Patient analytics: counts, profiles, episodes of care and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.money import exact_sum
from wardlake.operators.joins import lookup, lookup_non_null_keys, union_by_name
from wardlake.operators.ordered import split_large_groups
from wardlake.operators.sessions import assign_session_numbers
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.scratch import materialize
from wardlake.sources.datasets import read_dataset


def count_patients(
    register: DataFrame, visits: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return one row of exact patient counts, unaffected by duplicates in `register` or `stays`."""
    sources = {
        "registered": register,
        "visited": filter_completed(visits),
        "admitted": stays,
    }
    patient_flags = (
        union_by_name(
            df.select("patient_id", F.lit(True).alias(flag))
            for flag, df in sources.items()
        )
        .filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(*[(F.count(flag) > 0).alias(flag) for flag in sources])
    )
    registered, visited, admitted = map(F.col, sources)
    served = visited | admitted
    return patient_flags.agg(
        *[F.count_if(flag).alias(flag) for flag in sources],
        F.count_if(served).alias("served"),
        F.count_if(visited & admitted).alias("visited_and_admitted"),
        F.count_if(registered & ~served).alias("never_served"),
        F.count_if(served & ~registered).alias("unregistered"),
    )


def profile_patients(
    patients: DataFrame,
    doctors: DataFrame,
    visits: DataFrame,
    stays: DataFrame,
    bill_lines: DataFrame,
    treatments: DataFrame,
) -> DataFrame:
    """Build one profile per current patient, aggregating each dataset by patient before joining."""
    most_visits_first = F.struct(-F.col("visits"), "doctor_id")
    visit_totals = (
        filter_completed(visits, "patient_id")
        .groupBy("patient_id", "doctor_id")
        .agg(F.count("*").alias("visits"), F.max("visit_date").alias("last_visit"))
        .groupBy("patient_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.max("last_visit").alias("last_visit"),
            F.min_by("doctor_id", most_visits_first).alias("main_doctor_id"),
        )
    )
    profiles = patients.select("patient_id", "city")
    for totals in (
        visit_totals,
        stays.groupBy("patient_id").agg(F.count("*").alias("admissions")),
        treatments.groupBy("patient_id").agg(F.count("*").alias("treatments")),
        bill_lines.groupBy("patient_id").agg(
            F.sum("amount").cast("double").alias("billed")
        ),
    ):
        profiles = profiles.join(totals, "patient_id", "left")
    departments = doctors.select(
        F.col("doctor_id").alias("main_doctor_id"),
        F.col("department").alias("main_department"),
    )
    return (
        lookup_non_null_keys(
            profiles, departments, "main_doctor_id", spread_by=["patient_id"]
        )
        .na.fill(0, ["visits", "admissions", "treatments", "billed"])
        .select(
            "patient_id",
            "city",
            "visits",
            "last_visit",
            "admissions",
            "treatments",
            "billed",
            "main_doctor_id",
            "main_department",
        )
    )


def episodes_of_care(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's visits into episodes separated by more than `gap_days`."""

    def sessionize(df: DataFrame) -> DataFrame:
        return assign_session_numbers(
            df, "patient_id", "event_date", "event_date", timedelta(gap_days)
        )

    patient_day_keys = ["patient_id", "event_date"]
    completed_visits = materialize(
        filter_completed(visits, *patient_day_keys).select(
            *patient_day_keys, "doctor_id", "bill_amount"
        )
    )
    regular_visits, skewed_visits = split_large_groups(completed_visits, "patient_id")
    episodes = _aggregate_episodes(sessionize(regular_visits))
    if skewed_visits is None:
        return episodes
    # An id shared by many patients has too many visits for one task, but few distinct dates.
    sessionized_days = sessionize(skewed_visits.select(*patient_day_keys).distinct())
    return episodes.union(
        _aggregate_episodes(lookup(skewed_visits, sessionized_days, patient_day_keys))
    )


def _aggregate_episodes(sessionized_visits: DataFrame) -> DataFrame:
    return sessionized_visits.groupBy(
        "patient_id", F.col("session_no").alias("episode_no")
    ).agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count("*").alias("visits"),
        F.count_distinct("doctor_id").alias("doctors"),
        exact_sum("bill_amount").alias("revenue"),
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first visit."""
    active_month = F.col("active_month")
    cohort_month = F.col("cohort_month")
    months_since = (
        F.months_between(active_month, cohort_month).cast("int").alias("months_since")
    )
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        filter_completed(visits, "patient_id", "visit_date")
        .groupBy("patient_id")
        .agg(F.collect_set(month_start("visit_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("active_month"),
        )
        .groupBy(cohort_month, months_since)
        .agg(F.count("*").alias("active_patients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_patients") / F.col("cohort_size"))
    )


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct patient ids in the register, visits and stays, and their overlaps."""
    return count_patients(
        read_dataset(spark, data_dir, "patients"),
        cleaned.visits(spark, data_dir),
        read_dataset(spark, data_dir, "admissions"),
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all datasets into one row per registered patient.

    The main doctor is the one the patient visited most often.
    """
    return profile_patients(
        cleaned.patients(spark, data_dir),
        cleaned.doctors(spark, data_dir),
        cleaned.visits(spark, data_dir),
        cleaned.stays(spark, data_dir),
        cleaned.bill_lines(spark, data_dir),
        cleaned.treatments(spark, data_dir),
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each patient's visits into episodes of care at gaps of more than 30 days.

    Reports the visit count, distinct doctor count and revenue per episode.
    """
    return episodes_of_care(cleaned.visits(spark, data_dir))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each month's new patients who return in each subsequent month."""
    return cohort_retention(cleaned.visits(spark, data_dir))
