"""Department reports: visit load, attendance rates and daily revenue anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.labels import first_match
from wardlake.functions.money import (
    exact_sum,
    apply_as_decimal,
    rounded_sum,
    sum_or_zero,
)
from wardlake.operators.joins import union_by_name
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed, is_completed
from wardlake.scratch import materialize


def load_by_time(visits: DataFrame) -> DataFrame:
    """Aggregate visits, revenue and mean wait time by department, weekend flag and time of day."""
    wait_mins = F.col("wait_time_mins")
    shift_metrics = visits.groupBy("department", "is_weekend", "time_of_day").agg(
        F.count("*").alias("visits"),
        F.count_if(is_completed()).alias("completed_visits"),
        exact_sum(F.when(is_completed(), F.col("bill_amount"))).alias("revenue"),
        F.avg(F.when(is_completed() & (wait_mins >= 0), wait_mins)).alias("avg_wait"),
    )
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("department"))
    return shift_metrics.withColumn("department_share", share)


def attendance_rates(visits: DataFrame) -> DataFrame:
    """Compute cancellation and no-show rates by city, age group and gender, with all subtotals.

    `totals_mask` is the grouping ID, which distinguishes subtotals from null dimension values.
    A bit is set for each dimension that is rolled up: 4 for city, 2 for age group, 1 for gender.
    """
    dimensions = ["city", "age_group", "gender"]
    measures = ["visits", "cancelled", "no_shows"]
    # Pre-aggregate the visits because the cube expands each input row into eight.
    base_counts = visits.groupBy(*dimensions).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"),
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("totals_mask"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube.select(
        "totals_mask",
        *dimensions,
        *measures,
        (F.col("cancelled") / F.col("visits")).alias("cancel_rate"),
        (F.col("no_shows") / F.col("visits")).alias("no_show_rate"),
    )


def _densify_daily_revenue(visits: DataFrame) -> DataFrame:
    """Return revenue per department for every date with any completed visit, zero-filling gaps."""
    daily_revenue = materialize(
        filter_completed(visits, "department", "event_date")
        .groupBy("department", "event_date")
        .agg(rounded_sum("bill_amount").alias("revenue"))
    )
    # The array size is bounded by the number of distinct dates, regardless of visit volume.
    active_dates = (
        daily_revenue.select("event_date")
        .distinct()
        .agg(F.collect_list("event_date"))
        .scalar()
    )
    date_spine = (
        daily_revenue.select("department")
        .distinct()
        .withColumn("open_days", active_dates)
        .select("department", F.explode("open_days").alias("event_date"))
    )
    return (
        union_by_name([daily_revenue, date_spine])
        .groupBy("department", "event_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )


def revenue_anomalies(visits: DataFrame, weeks: int = 8, factor: int = 2) -> DataFrame:
    """Flag days whose revenue is above or below the baseline by a ratio greater than `factor`.

    The baseline is the same-weekday median over the preceding `weeks`; missing days count as 0.
    """
    weekday_window = (
        Window.partitionBy("department", F.weekday("event_date"))
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    # Sort descending so that missing weeks act as implicit zeros past the end of the array.
    history = F.sort_array(F.collect_list("revenue").over(weekday_window), asc=False)
    median_high, median_low = (
        F.zeroifnull(F.get("history", n)) for n in ((weeks - 1) // 2, weeks // 2)
    )

    def exceeds_by_factor(value_col: str, reference_col: str) -> Column:
        return apply_as_decimal(
            lambda value, reference: value > reference * factor,
            value_col,
            reference_col,
        )

    flag_conditions = {
        "no_baseline": F.col("baseline") == 0,
        "high": exceeds_by_factor("revenue", "baseline"),
        "low": exceeds_by_factor("baseline", "revenue"),
    }
    return (
        _densify_daily_revenue(visits)
        .withColumn("history", history)
        .withColumn(
            "baseline",
            apply_as_decimal(
                lambda high, low: high / 2 + low / 2, median_high, median_low
            ),
        )
        .withColumn("flag", first_match(flag_conditions, "normal"))
        .drop("history")
    )


def visit_load_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's workload by weekday and weekend shift for staff scheduling."""
    return load_by_time(cleaned.visits(spark, data_dir))


def attendance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation and no-show rates for every combination of city, age group and gender."""
    return attendance_rates(cleaned.visits(spark, data_dir))


def department_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's daily revenue with the same weekday in the previous eight weeks.

    Zero-revenue days are included because they often indicate a missing data delivery.
    """
    return revenue_anomalies(cleaned.visits(spark, data_dir))
