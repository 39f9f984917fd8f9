"""Publish batches to silver in order, quarantining an entire batch if it fails a quality gate.

A batch's verdict does not depend on the table state, and the upsert keeps the latest version
regardless of order. A backlog is therefore validated in one pass and merged in one step, producing
the same table and counts as publishing its batches sequentially.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.labels import first_match
from wardlake.operators.dedup import latest_per_key
from wardlake.operators.joins import lookup, union_by_name
from wardlake.operators.merge import plan_upsert
from wardlake.operators.quality import check_rules
from wardlake.parallel import run_concurrently
from wardlake.plans.gold import gold_table, rebuild_gold
from wardlake.plans.incremental import BATCH_ID_COLUMN, get_or_create_silver
from wardlake.plans.silver import transform_to_silver, silver_table
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import snapshot_and_clean_up, materialize
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import Warehouse


def batch_verdicts(
    batches_df: DataFrame, cleaned_df: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Return each batch's row count and verdict. `cleaned_df` must be cleaned per batch."""
    bronze_results = (
        check_rules(batches_df, spec.bronze_gate.rules, [BATCH_ID_COLUMN])
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            F.max("rows_checked").alias("batch_rows"),
            F.every("passed").alias("bronze_passed"),
        )
    )
    silver_results = (
        check_rules(
            cleaned_df,
            spec.silver_gate.rules,
            [BATCH_ID_COLUMN],
            batches_df.select(BATCH_ID_COLUMN).distinct(),
        )
        .groupBy(BATCH_ID_COLUMN)
        .agg(F.every("passed").alias("silver_passed"))
    )
    failure_conditions = {
        "failed_bronze": ~F.col("bronze_passed"),
        "failed_silver": ~F.col("silver_passed"),
    }
    verdict = first_match(failure_conditions, "published")
    return bronze_results.join(silver_results, BATCH_ID_COLUMN).select(
        BATCH_ID_COLUMN, "batch_rows", verdict.alias("verdict")
    )


def _compute_batch_changes(
    accepted_df: DataFrame, existing_df: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Count each batch's inserts and updates relative to existing rows and earlier batches."""
    key = spec.rules.key
    version = F.struct(*spec.rules.version_order).alias("version")
    existing_versions = existing_df.select(key, version).join(
        accepted_df, key, "left_semi"
    )
    # Each key has at most one row per batch. The existing row has a null batch ID and sorts first.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(BATCH_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name(
            [accepted_df.select(BATCH_ID_COLUMN, key, version), existing_versions]
        )
        .withColumn("held", F.max("version").over(preceding_window))
        .filter(F.isnotnull(BATCH_ID_COLUMN))
        .groupBy(BATCH_ID_COLUMN)
        .agg(
            F.count_if(F.isnull("held")).alias("inserted_rows"),
            F.count_if(F.col("version") > F.col("held")).alias("updated_rows"),
        )
    )


def publish_batches(
    batches_df: DataFrame, spec: FeedSpec, warehouse: Warehouse
) -> DataFrame:
    """Validate raw rows by `batch_id`, upsert the passing batches and quarantine the rest.

    Returns the rows appended to the batch verdicts table.
    """
    key = spec.rules.key
    version_columns = spec.rules.version_order
    silver = silver_table(warehouse, spec)
    existing_df = silver.read()
    cleaned_df = materialize(
        transform_to_silver(batches_df, spec, within=[BATCH_ID_COLUMN])
    )
    verdicts_df = materialize(batch_verdicts(batches_df, cleaned_df, spec))
    is_published = F.col("verdict") == "published"
    accepted_df = cleaned_df.join(
        verdicts_df.filter(is_published), BATCH_ID_COLUMN, "left_semi"
    )

    def build_report() -> DataFrame:
        # This unpartitioned window holds only one row per batch.
        cumulative_inserts = F.sum("inserted_rows").over(
            Window.orderBy(BATCH_ID_COLUMN)
        )
        counts_df = verdicts_df.join(
            _compute_batch_changes(accepted_df, existing_df, spec),
            BATCH_ID_COLUMN,
            "left",
        ).na.fill(0)
        return materialize(
            counts_df.withColumn(
                "silver_rows", existing_df.count() + cumulative_inserts
            )
        )

    def quarantine_failed_batches() -> None:
        quarantine = warehouse.table("quarantine", f"{spec.table}_batches")
        failed_df = batches_df.join(
            verdicts_df.filter(~is_published).select(BATCH_ID_COLUMN, "verdict"),
            BATCH_ID_COLUMN,
        )
        if quarantine.exists():
            join_keys = [BATCH_ID_COLUMN, *version_columns]
            quarantined_keys = quarantine.read().select(*join_keys).distinct()
            failed_df = lookup(failed_df, quarantined_keys, join_keys, "left_anti")
        quarantine.append(failed_df)

    report_df, upsert, _ = run_concurrently(
        warehouse.spark,
        build_report,
        lambda: plan_upsert(
            silver,
            latest_per_key(accepted_df, [key], version_columns),
            key,
            version_columns,
        ),
        quarantine_failed_batches,
    )
    upsert.commit()
    warehouse.table("gold", f"{spec.gold_prefix}batch_verdicts").append(report_df)
    return report_df


def gated_batch_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish appointment update batches that pass both gates and return each batch's verdict."""
    warehouse = warehouse or Warehouse.temporary(spark)
    get_or_create_silver(spark, data_dir, warehouse)
    batches_df = read_dataset(spark, data_dir, "appointment_updates")
    return snapshot_and_clean_up(
        spark, lambda: publish_batches(batches_df, APPOINTMENT_FEED, warehouse)
    ).rows


def gold_after_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish passing batches, rebuild gold from silver and return the updated doctor rankings."""
    warehouse = warehouse or Warehouse.temporary(spark)
    gated_batch_publish(spark, data_dir, warehouse)
    rebuild_gold(
        silver_table(warehouse, APPOINTMENT_FEED).read(), APPOINTMENT_FEED, warehouse
    )
    return gold_table(warehouse, APPOINTMENT_FEED, "entity_kpis").read()
