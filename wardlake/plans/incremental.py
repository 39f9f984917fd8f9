"""Incrementally update the silver and gold tables as new batches arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start, year_month
from wardlake.functions.money import rounded_sum
from wardlake.operators.joins import lookup
from wardlake.operators.merge import plan_upsert, upsert
from wardlake.plans.gold import gold_table, add_daily_trends, aggregate_daily_totals
from wardlake.plans.silver import transform_to_silver, silver_table
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import materialize, scratch_scope
from wardlake.sources.changes import CHANGE_TYPE, OLD_PARTITION
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import MONTH_COLUMN, Table, TableVersion, Warehouse

log = logging.getLogger(__name__)

BATCH_ID_COLUMN = "batch_id"


def merge_updates(updates_df: DataFrame, spec: FeedSpec, warehouse: Warehouse) -> None:
    """Clean raw updates and upsert them into the silver table."""
    table = silver_table(warehouse, spec)
    rules = spec.rules
    upsert(table, transform_to_silver(updates_df, spec), rules.key, rules.version_order)


def _recompute_daily_totals(silver: Table, daily: Table, spec: FeedSpec) -> DataFrame:
    """Return daily totals, recomputing only the months that changed since the last refresh."""
    silver_df = silver.read()
    current_version = silver.version()
    versions = (
        TableVersion(current_version.edition, n)
        for n in range(current_version.merges, -1, -1)
    )
    synced_version = next(
        (version for version in versions if daily.is_marked(repr(version))), None
    )
    if synced_version is None:
        return aggregate_daily_totals(silver_df, spec)
    changed_months = []
    if synced_version != current_version:
        affected_month = F.explode(
            F.array_compact(F.array(MONTH_COLUMN, OLD_PARTITION))
        )
        changed_months_df = (
            silver.read_changes(synced_version).select(affected_month).distinct()
        )
        changed_months = [month for (month,) in changed_months_df.collect()]
    recomputed_df = aggregate_daily_totals(silver.read_partitions(changed_months), spec)
    unchanged_df = daily.read().filter(~year_month("event_date").isin(changed_months))
    return unchanged_df.select(*recomputed_df.columns).union(recomputed_df)


def refresh_daily(spec: FeedSpec, warehouse: Warehouse) -> DataFrame:
    """Sync the daily gold table with silver, regardless of which jobs modified silver.

    The table is marked with the silver version it reflects. Returns the refreshed rows, with
    `restated` set for days whose metrics changed.
    """
    silver = silver_table(warehouse, spec)
    daily = gold_table(warehouse, spec, "daily_trends")
    new_df = add_daily_trends(_recompute_daily_totals(silver, daily, spec))
    version_tag = repr(silver.version())
    existing_df = daily.read() if daily.exists() else new_df.limit(0)
    metrics = F.struct("daily_records", "daily_revenue")
    flagged_df = materialize(
        lookup(
            new_df,
            existing_df.select("event_date", metrics.alias("before")),
            ["event_date"],
        )
        .withColumn("restated", ~metrics.eqNullSafe(F.col("before")))
        .drop("before")
    )
    if not daily.is_marked(version_tag):
        daily.overwrite(flagged_df.drop("restated"))
        daily.mark(version_tag)
    return flagged_df


def get_or_create_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> Table:
    """Return the silver visits table, building it from the main feed if it does not exist."""
    silver = silver_table(warehouse, APPOINTMENT_FEED)
    if not silver.exists():
        raw_df = read_dataset(spark, data_dir, APPOINTMENT_FEED.dataset)
        silver.overwrite(transform_to_silver(raw_df, APPOINTMENT_FEED), tidy=False)
    return silver


def silver_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the incremental batches into silver and return each visit with its change type."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver = get_or_create_silver(spark, data_dir, warehouse)
    updates_df = transform_to_silver(
        read_dataset(spark, data_dir, "appointment_updates"), APPOINTMENT_FEED
    )
    plan = plan_upsert(
        silver, updates_df, "appointment_id", APPOINTMENT_FEED.rules.version_order
    )
    plan.commit()
    changes_df = plan.changes.rows.select("appointment_id", CHANGE_TYPE)
    return (
        silver.read()
        .join(changes_df, "appointment_id", "left")
        .select(
            "appointment_id",
            "doctor_id",
            "department",
            "status",
            "bill_amount",
            "rating",
            "event_date",
            "age_group",
            "ingest_seq",
            F.coalesce(CHANGE_TYPE, F.lit("unchanged")).alias("change_type"),
        )
    )


def daily_trends_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the incremental batches to silver and the daily gold table, and flag restated days."""
    warehouse = warehouse or Warehouse.temporary(spark)
    get_or_create_silver(spark, data_dir, warehouse)
    if not gold_table(warehouse, APPOINTMENT_FEED, "daily_trends").exists():
        refresh_daily(APPOINTMENT_FEED, warehouse)
    merge_updates(
        read_dataset(spark, data_dir, "appointment_updates"),
        APPOINTMENT_FEED,
        warehouse,
    )
    return refresh_daily(APPOINTMENT_FEED, warehouse)


def merge_batches_sequentially(
    batches_df: DataFrame, spec: FeedSpec, warehouse: Warehouse
) -> None:
    """Clean raw rows and upsert them into silver one batch at a time, as the daily job would."""
    silver = silver_table(warehouse, spec)
    rules = spec.rules
    with scratch_scope():
        cleaned_df = materialize(
            transform_to_silver(batches_df, spec, within=[BATCH_ID_COLUMN])
        )
        for (batch_id,) in sorted(
            cleaned_df.select(BATCH_ID_COLUMN).distinct().collect()
        ):
            upsert(
                silver,
                cleaned_df.filter(F.col(BATCH_ID_COLUMN) == batch_id),
                rules.key,
                rules.version_order,
            )


def compact_table(table: Table) -> tuple[int, int]:
    """Compact a table and return its data file counts before and after compaction."""
    files_before = len(table.read().inputFiles())
    row_count = table.compact()
    files_after = len(table.read().inputFiles())
    log.info(
        "Compacted %d rows of %s from %d files into %d",
        row_count,
        table.name,
        files_before,
        files_after,
    )
    return files_before, files_after


def silver_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the incremental batches in order, compact silver, and return monthly totals."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver = get_or_create_silver(spark, data_dir, warehouse)
    merge_batches_sequentially(
        read_dataset(spark, data_dir, "appointment_updates"),
        APPOINTMENT_FEED,
        warehouse,
    )
    files_before, files_after = compact_table(silver)
    by_month = silver.read().groupBy(month_start("event_date").alias("visit_month"))
    return by_month.agg(
        F.count("*").alias("row_count"),
        rounded_sum("bill_amount").alias("revenue"),
        F.max("ingest_seq").alias("last_ingest_seq"),
        F.lit(files_before).cast("bigint").alias("files_before"),
        F.lit(files_after).cast("bigint").alias("files_after"),
    )
