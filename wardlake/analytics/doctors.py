"""Doctor performance reports: revenue, rankings, ratings, wait times and double bookings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.labels import first_match, revenue_tier
from wardlake.functions.money import exact_sum, rounded_mean, rounded_sum
from wardlake.operators.joins import count_neighbours, lookup
from wardlake.operators.ordered import exact_percentiles, with_rank
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed, is_completed
from wardlake.plans.gold import with_trend
from wardlake.plans.specs import APPOINTMENT_RULES
from wardlake.scratch import materialize


def score_doctors(doctors: DataFrame, visits: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute metrics and department revenue rank for all doctors, even those without visits."""
    visit_metrics = visits.groupBy("doctor_id").agg(
        F.count_if(is_completed()).alias("completed_visits"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"),
        rounded_sum(F.when(is_completed(), F.col("bill_amount"))).alias("revenue"),
        rounded_mean(F.when(is_completed(), F.col("rating"))).alias("avg_rating"),
    )
    admission_counts = stays.groupBy("doctor_id").agg(F.count("*").alias("admissions"))
    doctor_metrics = (
        doctors.select("doctor_id", "department")
        .join(visit_metrics, "doctor_id", "left")
        .join(admission_counts, "doctor_id", "left")
        .na.fill(0, ["completed_visits", "no_shows", "revenue", "admissions"])
    )
    return with_rank(doctor_metrics, "revenue", "department_rank", ["department"])


def _aggregate_monthly_revenue(visits: DataFrame, *group_keys: str) -> DataFrame:
    return (
        filter_completed(visits, "visit_date")
        .withColumn("visit_month", month_start("visit_date"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("visits"), rounded_sum("bill_amount").alias("revenue"))
    )


def top_earners(visits: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` doctors by revenue per department and month, including ties."""
    group_keys = ["department", "visit_month"]
    monthly_revenue = materialize(
        _aggregate_monthly_revenue(visits, *group_keys, "doctor_id")
    )
    # Filtering on the rank lets Spark shuffle only each task's top-ranked rows per group.
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    top_doctors = monthly_revenue.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= places
    )
    group_totals = monthly_revenue.groupBy(*group_keys).agg(
        exact_sum("revenue").alias("league_revenue")
    )
    return (
        lookup(top_doctors, group_totals, group_keys)
        .withColumn("revenue_share", F.try_divide("revenue", "league_revenue"))
        .drop("league_revenue")
    )


def monthly_tiers(visits: DataFrame) -> DataFrame:
    """Compare each doctor's monthly revenue rank and tier with the previous calendar month."""
    monthly_revenue = _aggregate_monthly_revenue(
        visits, "doctor_id", "visit_month"
    ).drop("visits")
    doctor_window = Window.partitionBy("doctor_id").orderBy("visit_month")
    is_consecutive_month = F.add_months(
        F.lag("visit_month").over(doctor_window), 1
    ) == F.col("visit_month")
    rank = F.col("revenue_rank")
    prev_rank = F.col("prev_rank")
    movement_conditions = {
        "New": prev_rank.isNull(),
        "Same": revenue_tier(rank) == revenue_tier(prev_rank),
        "Up": rank < prev_rank,
    }
    return (
        with_rank(monthly_revenue, "revenue", "revenue_rank", ["visit_month"])
        .withColumn("tier", revenue_tier(rank))
        .withColumn(
            "prev_rank", F.when(is_consecutive_month, F.lag(rank).over(doctor_window))
        )
        .withColumn("prev_tier", F.when(prev_rank.isNotNull(), revenue_tier(prev_rank)))
        .withColumn("movement", first_match(movement_conditions, "Down"))
    )


def daily_series(visits: DataFrame) -> DataFrame:
    """Compute daily, cumulative and rolling 7-calendar-day revenue for each day a doctor worked."""
    daily_revenue = (
        filter_completed(visits, "event_date")
        .groupBy("doctor_id", "event_date")
        .agg(
            F.count("*").alias("daily_records"),
            rounded_sum("bill_amount").alias("daily_revenue"),
        )
    )
    window_7d = (
        Window.partitionBy("doctor_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return with_trend(
        daily_revenue, "daily_revenue", "event_date", by=["doctor_id"]
    ).select(
        *daily_revenue.columns,
        "running_total",
        exact_sum("daily_revenue", window_7d).alias("revenue_7d"),
        "prev",
        "trend",
    )


def compare_imputed_ratings(
    visits_without_imputation: DataFrame, fill_value: float
) -> DataFrame:
    """Compute each doctor's mean rating before and after imputing nulls with `fill_value`."""
    return (
        filter_completed(visits_without_imputation)
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("total_records"),
            F.count("rating").alias("rated_records"),
            F.avg("rating").alias("given_rating"),
            F.avg(F.coalesce("rating", F.lit(fill_value))).alias("filled_rating"),
            (F.count("rating") / F.count("*")).alias("rated_share"),
        )
    )


def waiting_times(visits: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum wait time for each doctor."""
    valid_waits = filter_completed(visits).filter(F.col("wait_time_mins") >= 0)
    return exact_percentiles(
        valid_waits,
        ["doctor_id"],
        "wait_time_mins",
        median_wait=0.5,
        p90_wait=0.9,
        max_wait=1.0,
    ).select(
        "doctor_id",
        F.col("values").alias("visits"),
        "median_wait",
        "p90_wait",
        F.col("max_wait").cast("int"),
    )


def clashing_visits(
    visits: DataFrame, slot: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return each doctor's completed or no-show bookings that start less than `slot` apart."""
    bookings = (
        visits.filter(F.col("status").isin("completed", "no_show"))
        .dropna(subset="visit_date")
        .select("appointment_id", "doctor_id", "visit_date")
    )
    overlap_counts = count_neighbours(bookings, "doctor_id", "visit_date", slot)
    return overlap_counts.withColumnRenamed("neighbours", "clashes").filter(
        F.col("clashes") > 0
    )


def doctor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance metrics and department rank for every registered doctor.

    Unlike the gold table, this includes doctors with no visits.
    """
    return score_doctors(
        cleaned.doctors(spark, data_dir),
        cleaned.visits(spark, data_dir),
        cleaned.stays(spark, data_dir),
    )


def top_doctors_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three doctors by revenue for each department and month.

    Their revenue share shows how much a department depends on a few doctors.
    """
    return top_earners(cleaned.visits(spark, data_dir))


def doctor_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly doctor revenue rankings and month-over-month tier changes."""
    return monthly_tiers(cleaned.visits(spark, data_dir))


def doctor_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily revenue trend and rolling 7-day revenue for each doctor."""
    return daily_series(cleaned.visits(spark, data_dir))


def doctor_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's observed mean rating with the imputed mean in the gold table.

    The silver layer imputes missing ratings, biasing rarely rated doctors towards the fill value.
    """
    return compare_imputed_ratings(
        cleaned.visits_without_imputation(spark, data_dir),
        APPOINTMENT_RULES.fill["rating"],
    )


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median, 90th percentile and maximum patient wait time for each doctor."""
    return waiting_times(cleaned.visits(spark, data_dir))


def doctor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visits that start less than 15 minutes from another visit with the same doctor.

    Cancelled bookings are excluded because they free up their slot.
    """
    return clashing_visits(cleaned.visits(spark, data_dir))
