"""Silver layer: cleaned, deduplicated records with row count reconciliation."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import year_month
from wardlake.functions.text import empty_to_null
from wardlake.operators.cleaning import (
    DERIVED_COLUMNS,
    CleaningRules,
    clean,
    count_invalid,
    get_invalid_rows,
    standardize_labels,
    get_valid_rows,
)
from wardlake.operators.history import build_state_history
from wardlake.parallel import run_concurrently
from wardlake.plans.specs import (
    APPOINTMENT_FEED,
    APPOINTMENT_RULES,
    DATASET_RULES,
    PATIENT_RULES,
    FeedSpec,
)
from wardlake.sources.datasets import from_records, read_dataset
from wardlake.sources.warehouse import MONTH_COLUMN, Table, Warehouse

log = logging.getLogger(__name__)

# A change to any of these columns creates a new version of an appointment.
TRACKED_COLUMNS = ("doctor_id", "status", "bill_amount", "visit_date")
# Datasets whose rows are included in reports even when `patient_id` is null.
PATIENT_EVENTS = ("admissions", "billing", "treatments")


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load. Invalid, duplicate and stored rows sum to `rows_read`."""

    rows_read: int
    invalid_rows: int
    duplicate_rows: int
    stored_rows: int


def silver_table(warehouse: Warehouse, spec: FeedSpec) -> Table:
    """Return the feed's silver table, partitioned by the month of its time column."""
    return warehouse.table("silver", spec.table, partition=MONTH_COLUMN)


def _missing_patient_table(warehouse: Warehouse, dataset: str) -> Table:
    return warehouse.table("silver", f"{dataset}_without_patient")


def read_reportable_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a silver table, adding back the rows excluded only for a null `patient_id`."""
    df = warehouse.table("silver", table_name).read()
    if table_name not in PATIENT_EVENTS:
        return df
    return df.unionByName(_missing_patient_table(warehouse, table_name).read())


def transform_to_silver(
    raw_df: DataFrame, spec: FeedSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Clean `raw_df` and add the silver table's month partition column."""
    return clean(raw_df, spec.rules, within).withColumn(
        MONTH_COLUMN, year_month("event_date")
    )


def check_required_columns(raw_df: DataFrame, spec: FeedSpec) -> None:
    """Raise before any write if a column required by a rule or a gold table is missing."""
    gold_columns = [spec.entity, spec.category, spec.amount, spec.rating, spec.status]
    source_columns = [name for name in gold_columns if name not in DERIVED_COLUMNS]
    spec.rules.present(raw_df, [*spec.rules.columns, *source_columns])


def build_quarantine_rows(
    raw_df: DataFrame, spec: FeedSpec, source_table: str
) -> DataFrame:
    """Return the invalid rows to quarantine, with all their columns and all failure `reasons`."""
    invalid_df = get_invalid_rows(raw_df, spec.rules, wording={spec.amount: "amount"})
    return invalid_df.withColumn("source_table", F.lit(source_table))


def _store_and_count(
    raw_df: DataFrame, rules: CleaningRules, write_fn: Callable[[], int]
) -> LoadCounts:
    """Run `write_fn` and count the rows removed by cleaning.

    The counts come from a separate, column-pruned scan. Observing metrics before the shuffle would
    avoid that scan, but would double-count rows when tasks are retried after an executor is lost.
    """
    if missing_columns := rules.absent_from(raw_df):
        log.info(
            "Skipping the rules for absent columns: %s", ", ".join(missing_columns)
        )
    stored_count, (read_count, invalid_count) = run_concurrently(
        raw_df.sparkSession, write_fn, count_invalid(raw_df, rules).first
    )
    duplicate_count = read_count - invalid_count - stored_count
    log.info(
        "By %s: removed %d invalid rows and %d duplicates",
        rules.key,
        invalid_count,
        duplicate_count,
    )
    return LoadCounts(read_count, invalid_count, duplicate_count, stored_count)


def store_silver(raw_df: DataFrame, spec: FeedSpec, warehouse: Warehouse) -> LoadCounts:
    """Clean a feed and overwrite its silver table, leaving the table unchanged if the gate fails.

    The gate audits the written files before they are published, so the feed is cleaned only once.
    Deduplication and writing run in the same tasks, so full rows are shuffled only once.
    """
    if spec.reject_limit is not None:
        warehouse.table("quarantine", spec.table).overwrite(
            build_quarantine_rows(raw_df, spec, spec.dataset)
        )
    table = silver_table(warehouse, spec)
    silver_df = transform_to_silver(raw_df, spec)
    write_fn = partial(
        table.overwrite, silver_df, audit=spec.silver_gate.check, tidy=False
    )
    return _store_and_count(raw_df, spec.rules, write_fn)


def get_latest_patients(patients_df: DataFrame) -> DataFrame:
    """Return each patient's latest cleaned record and version count, with blanks set to null."""
    latest_df = clean(patients_df, PATIENT_RULES)
    string_columns = {
        name: empty_to_null(name)
        for name, dtype in latest_df.dtypes
        if dtype == "string"
    }
    version_counts = patients_df.groupBy("patient_id").agg(
        F.count_distinct("updated_at").alias("versions")
    )
    return latest_df.withColumns(string_columns).join(version_counts, "patient_id")


def silver_visits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the silver visits table from the raw feed, with the gate in report-only mode."""
    warehouse = warehouse or Warehouse.temporary(spark)
    spec = APPOINTMENT_FEED.reporting_only()
    store_silver(read_dataset(spark, data_dir, spec.dataset), spec, warehouse)
    return silver_table(warehouse, spec).read().drop(MONTH_COLUMN)


def clean_patients(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the latest cleaned record for each patient ID to silver."""
    patients_df = get_latest_patients(read_dataset(spark, data_dir, "patients"))
    return (warehouse or Warehouse.temporary(spark)).publish(
        "silver", "current_patients", patients_df
    )


def appointment_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every state of each appointment with its validity period (SCD Type 2).

    The main silver table has only the latest state; this table supports point-in-time queries.
    """
    rules = APPOINTMENT_RULES
    valid_df = get_valid_rows(read_dataset(spark, data_dir, "raw_appointments"), rules)
    history_df = build_state_history(
        standardize_labels(valid_df, rules),
        rules.key,
        rules.version_order,
        TRACKED_COLUMNS,
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.publish("silver", "appointment_history", history_df)


def six_datasets_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and load all six datasets into silver for SQL queries, and return their row counts.

    Admissions, bill lines and treatments with a null `patient_id` are counted as invalid here.
    They are cleaned and written to separate tables because most reports need them.
    """
    warehouse = warehouse or Warehouse.temporary(spark)

    def load_dataset(dataset: str, rules: CleaningRules) -> dict:
        raw_df = read_dataset(spark, data_dir, dataset)
        if dataset == APPOINTMENT_FEED.dataset:
            table = silver_table(warehouse, APPOINTMENT_FEED)
            silver_df = transform_to_silver(raw_df, APPOINTMENT_FEED)
        else:
            table = warehouse.table("silver", dataset)
            silver_df = clean(raw_df, rules)
        if dataset in PATIENT_EVENTS:
            missing_patient_df = clean(
                raw_df.filter(F.isnull("patient_id")), replace(rules, required=())
            )
            _missing_patient_table(warehouse, dataset).overwrite(missing_patient_df)
        counts = _store_and_count(
            raw_df, rules, partial(table.overwrite, silver_df, tidy=False)
        )
        return {"dataset": dataset, **asdict(counts)}

    return from_records(
        spark,
        run_concurrently(
            spark, *[partial(load_dataset, *entry) for entry in DATASET_RULES.items()]
        ),
        "dataset string, rows_read long, invalid_rows long, duplicate_rows long, stored_rows long",
    )
