"""Bronze layer: ingest raw data as is and add lineage columns."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import is_blank
from wardlake.operators.joins import lookup, union_by_name
from wardlake.operators.lineage import LINEAGE_COLUMNS, with_lineage
from wardlake.parallel import run_concurrently
from wardlake.plans.specs import APPOINTMENT_FEED, FeedSpec
from wardlake.scratch import ScratchFolder, materialize
from wardlake.sources import csv_exports, inference
from wardlake.sources.csv_exports import EXPORT_COLUMNS
from wardlake.sources.datasets import read_dataset
from wardlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

EXPORT_SOURCE = "clinic_exports"


class BronzeLoad(NamedTuple):
    """A batch of raw rows that overwrites or is appended to the bronze table."""

    rows: DataFrame
    append: bool = False


def bronze_table(warehouse: Warehouse, spec: FeedSpec) -> Table:
    """Return the feed's bronze table."""
    return warehouse.table("bronze", spec.table)


def store_bronze(
    raw_df: DataFrame, spec: FeedSpec, warehouse: Warehouse, append: bool = False
) -> int:
    """Overwrite or append to bronze with the raw rows plus lineage; return the row count."""
    table = bronze_table(warehouse, spec)
    bronze_df = with_lineage(raw_df, spec.source)
    return table.append(bronze_df) if append else table.overwrite(bronze_df)


def _count_non_null(df: DataFrame) -> DataFrame:
    """Return the total and non-null row counts for each non-lineage column."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_rows"),
        )
        for name in df.drop(*LINEAGE_COLUMNS).columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def track_loads(
    loads: Iterable[BronzeLoad], spec: FeedSpec, warehouse: Warehouse
) -> DataFrame:
    """Write loads in order, allowing schema changes, and profile the table after each write.

    The result shows when columns were added or dropped, along with their non-null counts.
    """
    table = bronze_table(warehouse, spec)
    profiles = []
    for write_no, load in enumerate(loads, start=1):
        store_bronze(load.rows, spec, warehouse, load.append)
        profile_df = _count_non_null(table.read()).select(
            F.lit(write_no).alias("write_no"), "*"
        )
        profiles.append(materialize(profile_df))
    return union_by_name(profiles)


def export_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the bronze table for CSV exports and the quarantine table for rejected lines."""
    return (
        warehouse.table("bronze", "exports", partition="_batch_id"),
        warehouse.table("quarantine", "export_lines", partition="_batch_id"),
    )


def load_exports(lines_df: DataFrame, batch_id: str, warehouse: Warehouse) -> None:
    """Load the output of `csv_exports.read_lines`, quarantining lines that violate the schema.

    Each batch overwrites its own partition in both tables, so reloading it is idempotent.
    """
    numbered = csv_exports.number_lines(lines_df)
    valid_df, rejected_df = csv_exports.parse_with_schema(
        csv_exports.with_header(numbered.rows)
    )
    bronze, quarantine = export_tables(warehouse)

    def write(table: Table, df: DataFrame) -> int:
        return table.replace_partitions(
            with_lineage(df, EXPORT_SOURCE, batch_id), [batch_id]
        )

    run_concurrently(
        warehouse.spark,
        lambda: write(bronze, valid_df),
        lambda: write(quarantine, rejected_df),
    )
    numbered.discard()


def scan_raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw appointment feed, including any extra columns."""
    return read_dataset(spark, data_dir, APPOINTMENT_FEED.dataset)


def bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze table with the appointment feed and its lineage columns."""
    warehouse = warehouse or Warehouse.temporary(spark)
    store_bronze(scan_raw_visits(spark, data_dir), APPOINTMENT_FEED, warehouse)
    return bronze_table(warehouse, APPOINTMENT_FEED).read()


def bronze_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpack the archived CSV exports and load those with the standard schema into bronze."""
    warehouse = warehouse or Warehouse.temporary(spark)
    scratch_dir = ScratchFolder(spark, "exports")
    csv_exports.unpack_exports(
        read_dataset(spark, data_dir, "appointment_files"), scratch_dir.path
    )
    load_exports(csv_exports.read_lines(spark, scratch_dir.path), "archive", warehouse)
    scratch_dir.remove()
    bronze, _ = export_tables(warehouse)
    return bronze.read().select("file_name", *EXPORT_COLUMNS, "_layer")


def load_inferred(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite a bronze table with the CSV files under `input_dir`, inferring the schema.

    Returns the inferred type, stored type and non-null count for each file and column.
    """
    lines_df = csv_exports.read_lines(warehouse.spark, input_dir).filter(
        ~is_blank("line")
    )
    numbered = csv_exports.number_lines(lines_df)
    parsed_df = csv_exports.map_fields_by_header(csv_exports.with_header(numbered.rows))
    records = numbered.advance(parsed_df, headers=F.count_if("is_header"))
    candidates_df = materialize(inference.infer_candidate_types(records.rows))
    common_type = inference.narrowest_type_name(F.bit_and("fit")).alias("stored_type")
    types_df = candidates_df.groupBy("column_name").agg(common_type)
    types = dict(sorted(types_df.collect()))

    table = warehouse.table("bronze", "inferred_exports")
    columns = [F.col("file_name").alias("_file_name"), *inference.typed_columns(types)]
    typed_df = records.rows.filter(~F.col("is_header")).select(*columns)
    row_count = table.overwrite(with_lineage(typed_df, EXPORT_SOURCE))
    log.info(
        "Read %d records and wrote %d",
        numbered.count - records.metrics["headers"],
        row_count,
    )
    records.discard()

    counts = F.create_map(
        *[expr for name in types for expr in (F.lit(name), F.count(name))]
    )
    by_file = table.read().groupBy(F.col("_file_name").alias("file_name"))
    counts_df = by_file.agg(counts.cast("map<string, bigint>").alias("filled"))
    return lookup(
        lookup(candidates_df, types_df, ["column_name"]), counts_df, ["file_name"]
    ).select(
        "file_name",
        "column_name",
        inference.narrowest_type_name("fit").alias("file_type"),
        "stored_type",
        F.zeroifnull(F.col("filled")[F.col("column_name")]).alias("filled_rows"),
    )


def csv_inferred_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load archived CSV exports with schema inference; report which files widen a column type."""
    scratch_dir = ScratchFolder(spark, "exports")
    csv_exports.unpack_exports(
        read_dataset(spark, data_dir, "appointment_files"), scratch_dir.path
    )
    report_df = load_inferred(scratch_dir.path, warehouse or Warehouse.temporary(spark))
    scratch_dir.remove()
    return report_df


def standardize_column_names(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Union all archived exports into one table, normalizing header names and column order."""
    archive_df = read_dataset(spark, data_dir, "appointment_files")
    parsed_df = csv_exports.parse_by_header(archive_df, list(EXPORT_COLUMNS))
    return (warehouse or Warehouse.temporary(spark)).publish(
        "bronze", "united_exports", parsed_df
    )
