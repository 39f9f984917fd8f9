"""Referential integrity checks for orphaned foreign keys across datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import sum_or_zero
from wardlake.operators.joins import union_by_name
from wardlake.plans.specs import DATASET_RULES
from wardlake.sources.datasets import read_dataset

# The parent table referenced by each key column.
PARENT_TABLES = {
    "patient_id": "patients",
    "doctor_id": "doctors",
    "appointment_id": "raw_appointments",
    "admission_id": "admissions",
}
# The foreign key columns of each child table.
FOREIGN_KEYS = {
    "raw_appointments": ("patient_id", "doctor_id"),
    "admissions": ("patient_id", "doctor_id"),
    "billing": ("patient_id", "appointment_id", "admission_id"),
    "treatments": ("patient_id", "doctor_id", "appointment_id", "admission_id"),
}


def count_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
    parent_tables: Mapping[str, str] = PARENT_TABLES,
) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned ids per foreign key.

    Each table is scanned once. Counting each id's occurrences per table replaces all joins,
    so skewed keys cost no more than any others.
    """

    def unpivot_keys(table: str) -> DataFrame:
        primary_keys = [
            column
            for column, parent_table in parent_tables.items()
            if parent_table == table
        ]
        ids = tables[table].unpivot(
            [], [*primary_keys, *foreign_keys.get(table, ())], "column", "id"
        )
        return ids.withColumn("table", F.lit(table))

    def build_check(child_table: str, column: str) -> Column:
        row_count = F.when(F.col("column") == column, F.col(child_table))
        is_orphan = F.isnotnull("id") & (F.col(parent_tables[column]) == 0)
        return F.struct(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(F.when(F.isnull("id"), row_count)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_ids"),
        )

    checks = [
        build_check(child_table, column)
        for child_table in foreign_keys
        for column in foreign_keys[child_table]
    ]
    return (
        union_by_name(map(unpivot_keys, tables))
        .groupBy("column", "id")
        .agg(*[F.count_if(F.col("table") == table).alias(table) for table in tables])
        .agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient, doctor, appointment and admission ids missing from their parent tables.

    Inner joins silently drop these orphaned rows.
    """
    return count_orphans(
        {name: read_dataset(spark, data_dir, name) for name in DATASET_RULES}
    )
