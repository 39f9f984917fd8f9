"""Run the medallion pipeline on catalog tables and summarize the output."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import MissingColumnsError
from wardlake.functions.money import exact_sum
from wardlake.operators.joins import union_by_name
from wardlake.operators.quality import QualityGateError
from wardlake.plans.bronze import bronze_table
from wardlake.plans.gold import GOLD_TABLES
from wardlake.plans.medallion import MedallionRun, summarize_layers
from wardlake.plans.silver import silver_table
from wardlake.plans.specs import FeedSpec
from wardlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def run_tables(
    names: Iterable[str], spec: FeedSpec, warehouse: Warehouse
) -> dict[str, Exception]:
    """Run the pipeline on each catalog table in order, reading all of its columns.

    Missing rule columns and quality gate failures are logged and do not block the remaining
    tables. Returns the exception for each failed table, keyed by table name.
    """
    failures = {}
    for name in names:
        try:
            MedallionRun(warehouse, spec).execute(partial(warehouse.spark.table, name))
        except (MissingColumnsError, QualityGateError) as exc:
            log.error("The run from %s failed: %s", name, exc)
            failures[name] = exc
    return failures


def summarize_channels(
    spec: FeedSpec, warehouse: Warehouse, channel_col: str = "channel"
) -> DataFrame:
    """Summarize row counts and revenue, by channel in bronze and silver and by status in the log."""

    def count_by(
        name: str, table: Table, group_col: str, *metrics: Column
    ) -> DataFrame:
        grouped = table.read().groupBy(
            F.lit(name).alias("table_name"), F.col(group_col).alias("label")
        )
        return grouped.agg(F.count("*").alias("row_count"), *metrics)

    revenue = exact_sum(spec.amount).alias("revenue")
    gold_df = summarize_layers(warehouse, spec).filter(
        F.col("table_name").isin(*GOLD_TABLES)
    )
    return union_by_name(
        [
            count_by("bronze", bronze_table(warehouse, spec), channel_col),
            count_by("silver", silver_table(warehouse, spec), channel_col, revenue),
            gold_df.drop("records"),
            count_by("run_log", warehouse.table("gold", spec.log_table), "status"),
        ]
    )
