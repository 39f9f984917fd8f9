"""Approximate aggregations that use fixed-size sketches to avoid expensive shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.labels import rollup_grain
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import Warehouse

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many IDs bounds each count's error to 0.043% of the column's row count.
MAX_TRACKED_IDS = 6_000
# Number of intermediate groups used to combine per-partition sketches before the final merge.
MERGE_GROUPS = 256


def _build_patient_sketch() -> Column:
    return F.hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("patients")


def _estimate_distinct_patients() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("patients"))


def estimate_patients(visits: DataFrame) -> DataFrame:
    """Estimate distinct patients per department and month, merging HLL sketches for the totals."""
    return (
        visits.filter(F.isnotnull("patient_id"))
        .groupBy("department", month_start("visit_date").alias("visit_month"))
        .agg(F.count("*").alias("visits"), _build_patient_sketch())
        .rollup("department", "visit_month")
        .agg(
            rollup_grain().alias("grain"),
            F.sum("visits").alias("visits"),
            _estimate_distinct_patients().alias("approx_patients"),
        )
        .select("grain", "department", "visit_month", "visits", "approx_patients")
    )


def build_daily_sketches(visits: DataFrame) -> DataFrame:
    """Count completed visits and build an HLL sketch of their patients per department and day."""
    return (
        filter_completed(visits, "patient_id", "event_date")
        .groupBy("department", "event_date")
        .agg(F.count("*").alias("visits"), _build_patient_sketch())
    )


def estimate_rolling_patients(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Sum visits and estimate distinct patients over a trailing window of `days` days.

    Each row from `build_daily_sketches` yields one window, ending on and including its date.
    """
    period_ends = F.sequence("event_date", F.date_add("event_date", days - 1))
    return (
        sketches.withColumn("period_end", F.explode(period_ends))
        .groupBy("department", "period_end")
        .agg(
            F.max("event_date").alias("event_date"),
            F.sum("visits").alias(f"visits_{days}d"),
            _estimate_distinct_patients().alias(f"approx_patients_{days}d"),
        )
        .filter(F.col("event_date") == F.col("period_end"))
        .drop("period_end")
    )


def estimate_quantiles(bill_lines: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of positive bill amounts by department and inpatient flag."""
    amount = F.col("amount").cast("double")
    group_stats = (
        bill_lines.filter(F.col("amount") > 0)
        .groupBy("department", F.isnotnull("admission_id").alias("inpatient"))
        .agg(
            F.count("*").alias("bill_lines"),
            F.percentile_approx(
                amount, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
    )
    quantile_cols = {
        name: F.col("found")[index] for index, name in enumerate(QUANTILES)
    }
    return group_stats.withColumns(quantile_cols).drop("found")


def find_frequent_ids(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return IDs estimated to account for at least `min_share` of a column's non-null rows.

    A single scan builds a frequent-items sketch per column; only the sketches are shuffled.
    """
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    return (
        df.unpivot([], list(columns), "column_name", "id")
        .filter(F.isnotnull("id"))
        .groupBy("column_name", merge_group)
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"approx_top_k_accumulate(id, {MAX_TRACKED_IDS})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})").alias("sketch"),
        )
        .select(
            "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_IDS})"))
        )
        .filter(F.col("count") >= F.col("total_rows") * min_share)
        .select(
            "column_name",
            F.col("item").alias("id_value"),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def approx_total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct patient counts rolled up by department and month."""
    return estimate_patients(cleaned.visits(spark, data_dir))


def approx_active_patients(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish daily patient sketches and use them to estimate rolling 30-day active patients."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sketches = build_daily_sketches(cleaned.visits(spark, data_dir))
    return estimate_rolling_patients(
        warehouse.publish("gold", "daily_patient_sketches", sketches)
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate bill amount quantiles per department, split by inpatient status."""
    return estimate_quantiles(cleaned.bill_lines(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report doctor and patient IDs whose estimated frequency is too high for a single person.

    These hot keys distort per-doctor and per-patient metrics and cause data skew in joins.
    """
    raw_appointments = read_dataset(spark, data_dir, "raw_appointments")
    return find_frequent_ids(raw_appointments, ["doctor_id", "patient_id"])
