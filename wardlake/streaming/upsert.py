"""Incrementally update silver and the downstream department KPIs as corrections arrive."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.functions.money import Total, exact, huge, sum_or_zero
from wardlake.operators.cleaning import count_invalid
from wardlake.operators.joins import lookup
from wardlake.operators.merge import REPLACED_COLUMN, plan_upsert, replace_keys, upsert
from wardlake.parallel import run_concurrently
from wardlake.plans.gold import filter_kpi_rows
from wardlake.plans.silver import transform_to_silver, silver_table
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import materialize
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse
from wardlake.streaming.job import StreamJob
from wardlake.streaming.replay import replay_dataset

log = logging.getLogger(__name__)


def category_days_table(warehouse: Warehouse, spec: FeedSpec) -> Table:
    """Return the gold table of daily KPIs per category, partitioned like silver."""
    return warehouse.table(
        "gold", f"{spec.gold_prefix}category_days", partition=MONTH_COLUMN
    )


def _compute_deltas(changes_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Compute signed deltas per category and day by adding new rows and retracting replaced ones.

    Very large amounts are counted per distinct value, since doubles cannot be retracted exactly.
    """
    kpi_columns = [spec.status, spec.category, spec.amount, "event_date"]
    sign = F.col("sign")
    added_df = changes_df.select(*kpi_columns, F.lit(1).alias("sign"))
    retracted_df = changes_df.select(
        *[F.col(REPLACED_COLUMN)[name] for name in kpi_columns], F.lit(-1)
    )
    return (
        filter_kpi_rows(added_df.union(retracted_df), spec)
        .groupBy(spec.category, "event_date", huge(spec.amount).alias("huge"))
        .agg(
            F.sum(sign).alias("records"),
            F.sum(exact(sign * F.col(spec.amount))).alias("exact"),
        )
    )


def _aggregate_deltas(deltas_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Compute record count, revenue and average amount per category and day, dropping empty groups."""
    group_keys = [spec.category, "event_date"]
    record_count = F.sum("records")
    total = Total(sum_or_zero("exact"), sum_or_zero(F.col("huge") * F.col("records")))
    return (
        deltas_df.groupBy(*group_keys, "huge")
        .agg(record_count.alias("records"), F.sum("exact").alias("exact"))
        .groupBy(*group_keys)
        .agg(
            record_count.alias("total_records"),
            total.value(places=2).alias("total_revenue"),
            total.mean(record_count).alias("avg_amount"),
        )
        .filter(F.col("total_records") > 0)
        .withColumn(MONTH_COLUMN, year_month("event_date"))
    )


def maintain_silver(
    messages: DataFrame, warehouse: Warehouse, spec: FeedSpec = APPOINTMENT_FEED
) -> StreamJob:
    """Build a job that upserts each micro-batch into silver and logs its invalid row count."""
    silver = silver_table(warehouse, spec)
    key = spec.rules.key
    version_order = spec.rules.version_order

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, (row_count, invalid_count) = run_concurrently(
            warehouse.spark,
            lambda: upsert(
                silver, transform_to_silver(batch_df, spec), key, version_order
            ),
            count_invalid(batch_df, spec.rules).first,
        )
        log.info(
            "Delivery %d: %d of %d rows are invalid", batch_id, invalid_count, row_count
        )

    return StreamJob(
        messages, upsert_batch, warehouse.checkpoint(f"silver_{spec.table}")
    )


def maintain_category_days(
    messages: DataFrame, warehouse: Warehouse, spec: FeedSpec = APPOINTMENT_FEED
) -> StreamJob:
    """Build a job that updates daily KPIs per category from a narrow table of per-record contributions.

    Each batch writes its signed deltas, and the affected days are re-aggregated from the delta history.
    Deltas are partitioned by the contributions table version they were computed against, so retries
    are idempotent: a retried batch overwrites its own deltas or finds no changes.
    """
    key = spec.rules.key
    version_order = spec.rules.version_order
    group_keys = [spec.category, "event_date"]
    kpi_columns = [spec.status, spec.amount, *group_keys]
    validation_columns = [
        *spec.rules.required,
        *spec.rules.positive,
        *spec.rules.allowed,
    ]
    input_columns = [
        key,
        *version_order,
        *kpi_columns,
        *validation_columns,
        spec.rules.time_column,
    ]
    spec = replace(spec, rules=spec.rules.needing_only(*input_columns))
    contributions_table = warehouse.table(
        "silver", f"{spec.table}_contributions", partition=MONTH_COLUMN
    )
    history_table = warehouse.table("silver", f"{spec.table}_deltas", partition="start")
    kpi_table = category_days_table(warehouse, spec)

    def update_kpis(batch_df: DataFrame, _: int) -> None:
        updates_df = transform_to_silver(batch_df, spec).select(
            key, *version_order, *kpi_columns, MONTH_COLUMN
        )
        upsert_plan = plan_upsert(
            contributions_table, updates_df, key, version_order, recall=kpi_columns
        )
        base_version = "edition_{}_merge_{}".format(*contributions_table.version())
        deltas_df = _compute_deltas(upsert_plan.changes.rows, spec).withColumn(
            "start", F.lit(base_version)
        )
        history_table.replace_partitions(deltas_df, [base_version])
        affected_df = history_table.read_partitions([base_version]).select(*group_keys)
        totals_df = materialize(
            _aggregate_deltas(
                lookup(history_table.read(), affected_df, group_keys, "left_semi"), spec
            )
        )
        replace_keys(kpi_table, totals_df, group_keys, obsolete=affected_df)
        upsert_plan.commit()

    return StreamJob(
        messages, update_kpis, warehouse.checkpoint(f"{spec.gold_prefix}category_days")
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appointment feed into an empty silver table."""
    warehouse = replay_dataset(spark, data_dir, "raw_appointments", maintain_silver)
    silver_df = silver_table(warehouse, APPOINTMENT_FEED).read()
    return silver_df.select(
        "appointment_id",
        "doctor_id",
        "department",
        "status",
        "bill_amount",
        "rating",
        "visit_date",
        "time_of_day",
        "age_group",
        "ingest_seq",
    )


def stream_department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the appointment feed into the incrementally updated table of daily department revenue."""
    id_and_order_columns = ["appointment_id", "doctor_id", "received_at", "ingest_seq"]
    columns = [
        *id_and_order_columns,
        "department",
        "status",
        "bill_amount",
        "visit_date",
    ]
    warehouse = replay_dataset(
        spark, data_dir, "raw_appointments", maintain_category_days, columns
    )
    return category_days_table(warehouse, APPOINTMENT_FEED).read().drop(MONTH_COLUMN)
