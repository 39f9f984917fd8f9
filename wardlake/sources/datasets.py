"""Schemas and readers for the raw datasets."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlake.functions.columns import resolve_columns
from wardlake.functions.text import column_name

_APPOINTMENT_MESSAGE = """
    appointment_id bigint, doctor_id bigint, patient_id bigint, department string, city string,
    status string, gender string, age string, bill_amount string, rating string,
    wait_time_mins string, visit_date string, tip_amount double, notes string,
    received_at timestamp_ntz, ingest_seq bigint"""
# Not every clinic records these, and unversioned tables lack the versioning columns.
OPTIONAL_MESSAGE_COLUMNS = (
    "age",
    "rating",
    "tip_amount",
    "channel",
    "received_at",
    "ingest_seq",
)
# Limits the bytes read per trigger, so that a backlog is split into several micro-batches.
TRIGGER_BYTES_SETTING = "spark.wardlake.maxBytesPerTrigger"
DEFAULT_TRIGGER_BYTES = 100 * 2**30

SCHEMAS = {
    "raw_appointments": _APPOINTMENT_MESSAGE,
    "appointment_updates": f"{_APPOINTMENT_MESSAGE}, channel string, batch_id string",
    "appointment_files": "file_name string, delivered_at timestamp_ntz, csv_text string",
    "patients": """
        patient_id bigint, full_name string, birth_date string, gender string, city string,
        email string, insurer string, insurance_no string, updated_at timestamp_ntz""",
    "doctors": """
        doctor_id bigint, full_name string, department string, city string,
        supervisor_id bigint, hired_on date""",
    "admissions": """
        admission_id bigint, patient_id bigint, doctor_id bigint, department string,
        admission_type string, diagnosis_code string, transfer_from bigint,
        admitted_at timestamp_ntz, discharged_at timestamp_ntz""",
    "billing": """
        bill_id bigint, patient_id bigint, appointment_id bigint, admission_id bigint,
        department string, payer string, amount decimal(12,2), billed_at timestamp_ntz,
        paid_on date""",
    "treatments": """
        treatment_id bigint, patient_id bigint, doctor_id bigint, appointment_id bigint,
        admission_id bigint, treatment_name string, status string, charge decimal(12,2),
        performed_at timestamp_ntz""",
    "run_logs": """
        run_id string, project string, started string, ended string, secs bigint,
        bronze bigint, silver bigint, gold bigint, dropped bigint, status string, error string""",
}


def _validate_schema(df: DataFrame, name: str) -> DataFrame:
    if name in SCHEMAS:
        resolve_columns(
            df, StructType.fromDDL(SCHEMAS[name]).names, OPTIONAL_MESSAGE_COLUMNS
        )
    return df


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory.

    Raises if a required column is missing. If the files in a directory have different schemas, set
    `spark.sql.parquet.mergeSchema`.
    """
    return _validate_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader limited to the session's configured bytes per trigger."""
    max_bytes = spark.conf.get(TRIGGER_BYTES_SETTING, str(DEFAULT_TRIGGER_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the directory `<data_dir>/<name>.parquet` as a file stream.

    Uses the merged schema of the files present at startup, or the declared one if there are none.
    """
    path = f"{data_dir}/{name}.parquet"
    try:
        existing_df = spark.read.parquet(
            path, recursiveFileLookup=True, mergeSchema=True
        )
        schema = _validate_schema(existing_df, name).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = SCHEMAS[name]
    return (
        rate_limited_reader(spark)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share a header.

    If `schema` is given, every header is validated against it. Otherwise column names are
    standardized and types are inferred, which requires a second pass over the files.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if schema:
        return reader.schema(schema).csv(path)
    inferred_df = reader.csv(path, inferSchema=True)
    return inferred_df.toDF(*map(column_name, inferred_df.columns))


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. from log entries, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
