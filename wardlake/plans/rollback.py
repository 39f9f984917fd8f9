"""Roll back faulty published batches from the bronze, silver and gold layers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.joins import union_by_name
from wardlake.operators.lineage import LINEAGE_COLUMNS, with_lineage
from wardlake.plans.gold import rebuild_gold
from wardlake.plans.incremental import (
    BATCH_ID_COLUMN,
    merge_updates,
    get_or_create_silver,
)
from wardlake.plans.publishing import batch_verdicts
from wardlake.plans.silver import transform_to_silver, silver_table
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import materialize
from wardlake.sources.changes import CHANGE_TYPE, OLD_PARTITION
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse

# The bronze partition column, its value for the main feed, and the prefix for batch partitions.
DELIVERY = "_delivery"
MAIN_FEED = "main"
BATCH_PREFIX = "batch_"


def batched_bronze_table(warehouse: Warehouse, spec: FeedSpec) -> Table:
    """Return the bronze table, partitioned by batch so a batch can be dropped without a rewrite."""
    return warehouse.table("bronze", f"{spec.table}_by_batch", partition=DELIVERY)


def find_failed_batches(spec: FeedSpec, warehouse: Warehouse) -> list[str]:
    """Return the IDs of the stored batches that fail a quality gate."""
    batches_df = (
        batched_bronze_table(warehouse, spec)
        .read()
        .filter(F.col(DELIVERY) != MAIN_FEED)
    )
    verdicts_df = batch_verdicts(
        batches_df,
        transform_to_silver(batches_df, spec, within=[BATCH_ID_COLUMN]),
        spec,
    )
    return sorted(
        row[BATCH_ID_COLUMN]
        for row in verdicts_df.filter("verdict <> 'published'").collect()
    )


def roll_back_batches(
    batch_ids: Sequence[str], spec: FeedSpec, warehouse: Warehouse
) -> DataFrame:
    """Restore every layer to the state it would have without the given batches.

    Bronze partitions are dropped last, so an interrupted rollback is safe to retry. Returns the
    changes to silver, with each rolled-back row's batch ID and version in the `withdrawn` column.
    """
    bronze = batched_bronze_table(warehouse, spec)
    silver = silver_table(warehouse, spec)
    key = spec.rules.key
    version_columns = spec.rules.version_order
    partitions = [BATCH_PREFIX + batch_id for batch_id in batch_ids]
    remaining_df = (
        bronze.read().filter(~F.col(DELIVERY).isin(partitions)).drop(*LINEAGE_COLUMNS)
    )
    # Silver lacks the batch ID column if no batch has contributed a row yet.
    existing_df = union_by_name(
        [silver.read(), remaining_df.select(BATCH_ID_COLUMN).limit(0)]
    )
    affected_df = existing_df.filter(
        F.col(BATCH_ID_COLUMN).isin(list(batch_ids))
    ).select(
        key,
        F.struct(BATCH_ID_COLUMN, *version_columns).alias("withdrawn"),
        F.col(MONTH_COLUMN).alias(OLD_PARTITION),
    )

    # The main feed sorts after every batch, so it takes precedence when versions are equal.
    tiebreak_spec = replace(
        spec, rules=replace(spec.rules, version_order=(*version_columns, DELIVERY))
    )
    restored_df = transform_to_silver(
        remaining_df.join(affected_df, key, "left_semi"), tiebreak_spec
    )
    change_type = F.when(F.isnull(DELIVERY), "deleted").otherwise("restored")
    changes_df = materialize(
        affected_df.join(restored_df, key, "left")
        .withColumn(CHANGE_TYPE, change_type)
        .drop(DELIVERY)
    )
    if batch_ids:
        silver.amend(changes_df.drop("withdrawn"), [key])
        rebuild_gold(silver.read(), spec, warehouse)
        bronze.replace_partitions(bronze.read().limit(0), partitions)
    return changes_df


def _publish_without_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    spec = APPOINTMENT_FEED
    updates_df = read_dataset(spark, data_dir, "appointment_updates")
    silver = get_or_create_silver(spark, data_dir, warehouse)
    merge_updates(updates_df, spec, warehouse)
    rebuild_gold(silver.read(), spec, warehouse)
    main_df = read_dataset(spark, data_dir, spec.dataset).withColumn(
        DELIVERY, F.lit(MAIN_FEED)
    )
    batches_df = updates_df.withColumn(
        DELIVERY, F.concat(F.lit(BATCH_PREFIX), BATCH_ID_COLUMN)
    )
    batched_bronze_table(warehouse, spec).overwrite(
        with_lineage(union_by_name([main_df, batches_df]), spec.source)
    )


def batch_rollback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll back stored batches that fail a gate and return the action taken for each visit.

    If the warehouse has no batches yet, all of them are first published without validation.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    spec = APPOINTMENT_FEED
    if not batched_bronze_table(warehouse, spec).exists():
        _publish_without_validation(spark, data_dir, warehouse)
    return roll_back_batches(
        find_failed_batches(spec, warehouse), spec, warehouse
    ).select(
        "appointment_id",
        f"withdrawn.{BATCH_ID_COLUMN}",
        F.col("withdrawn.ingest_seq").alias("withdrawn_seq"),
        F.when(F.col(CHANGE_TYPE) == "deleted", "removed")
        .otherwise("restored")
        .alias("action"),
        "ingest_seq",
        "doctor_id",
        "status",
        "bill_amount",
        "event_date",
    )
