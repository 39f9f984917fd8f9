"""Gold layer: KPIs for completed records by entity, category and day."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import labels
from wardlake.functions.money import exact_sum, rounded_mean, rounded_sum
from wardlake.operators.ordered import with_rank
from wardlake.parallel import run_concurrently
from wardlake.plans import cleaned
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import scratch_scope
from wardlake.sources.warehouse import Table, Warehouse


def filter_kpi_rows(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Filter to `spec.counted_status`, or keep all rows if an optional status column is missing."""
    if not spec.rules.present(silver, [spec.status]):
        return silver
    return silver.filter(F.col(spec.status) == spec.counted_status)


def with_trend(
    df: DataFrame, value_col: str, period_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_total`, `prev` and `trend` to a time series with one row per day or month.

    Each window partition is bounded by the number of periods, regardless of source data volume.
    Null periods sort first.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    metrics = {
        "running_total": exact_sum(value_col, running_window),
        "prev": F.lag(value_col).over(window),
    }
    trend = labels.trend_label(F.col(value_col), F.col("prev"))
    return df.withColumns(metrics).withColumn("trend", trend)


def rank_entities(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Aggregate count, revenue and averages per entity, then rank and tier by rounded revenue."""
    metrics = [
        F.count("*").alias("total_records"),
        rounded_sum(spec.amount).alias("total_revenue"),
        rounded_mean(spec.amount).alias("avg_amount"),
    ]
    if spec.rules.present(silver, [spec.rating]):
        metrics.append(rounded_mean(spec.rating).alias("avg_rating"))
    totals_df = filter_kpi_rows(silver, spec).groupBy(spec.entity).agg(*metrics)
    ranked_df = with_rank(totals_df, "total_revenue", "rank")
    return ranked_df.withColumn("tier", labels.revenue_tier(F.col("rank")))


def total_categories(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Aggregate count, revenue (rounded to whole units) and average amount per category."""
    return (
        filter_kpi_rows(silver, spec)
        .groupBy(spec.category)
        .agg(
            F.count("*").alias("total_records"),
            rounded_sum(spec.amount, places=0).alias("total_revenue"),
            rounded_mean(spec.amount).alias("avg_amount"),
        )
    )


def aggregate_daily_totals(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Aggregate count and revenue per day; records with a null date form a single group."""
    return (
        filter_kpi_rows(silver, spec)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("daily_records"),
            rounded_sum(spec.amount).alias("daily_revenue"),
        )
    )


def add_daily_trends(daily_df: DataFrame) -> DataFrame:
    """Add the daily gold table's trend columns to the output of `aggregate_daily_totals`."""
    return with_trend(daily_df, "daily_revenue", "event_date")


def follow_days(silver: DataFrame, spec: FeedSpec) -> DataFrame:
    """Compute daily metrics with the running revenue total and trend."""
    return add_daily_trends(aggregate_daily_totals(silver, spec))


GOLD_TABLES = {
    "entity_kpis": rank_entities,
    "category_kpis": total_categories,
    "daily_trends": follow_days,
}


def gold_table(warehouse: Warehouse, spec: FeedSpec, name: str) -> Table:
    """Return one of the feed's `GOLD_TABLES` by name."""
    return warehouse.table("gold", spec.gold_prefix + name)


def store_gold(
    name: str, silver: DataFrame, spec: FeedSpec, warehouse: Warehouse
) -> int:
    """Overwrite one of the feed's `GOLD_TABLES` and return its row count."""
    with scratch_scope():
        return gold_table(warehouse, spec, name).overwrite(
            GOLD_TABLES[name](silver, spec)
        )


def rebuild_gold(silver: DataFrame, spec: FeedSpec, warehouse: Warehouse) -> None:
    """Rebuild all of the feed's `GOLD_TABLES` concurrently."""
    jobs = [partial(store_gold, name, silver, spec, warehouse) for name in GOLD_TABLES]
    run_concurrently(warehouse.spark, *jobs)


def _rebuild_gold_table(
    name: str, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    store_gold(name, cleaned.visits(spark, data_dir), APPOINTMENT_FEED, warehouse)
    return gold_table(warehouse, APPOINTMENT_FEED, name).read()


def entity_kpis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the gold table of doctor KPIs, ranked and tiered by revenue."""
    return _rebuild_gold_table("entity_kpis", spark, data_dir, warehouse)


def category_kpis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the gold table of department KPIs and return it sorted by descending revenue."""
    departments_df = _rebuild_gold_table("category_kpis", spark, data_dir, warehouse)
    return departments_df.orderBy(F.desc("total_revenue"), "department")


def daily_trends(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the gold table of daily revenue, with running total and trend."""
    return _rebuild_gold_table("daily_trends", spark, data_dir, warehouse)
