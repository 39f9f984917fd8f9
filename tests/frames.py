"""Helpers for creating and inspecting small test DataFrames."""

import contextlib
import io
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.sources.datasets import SCHEMAS, from_records


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return from_records(spark, records, struct_type)


def evaluate(spark: SparkSession, expression: Column, data_type: str, values) -> list:
    """Load `values` into column `x` and return the result of `expression` for each one."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def message(ingest_seq: int, **changes) -> dict:
    """Build a valid synthetic message for a completed visit, with `changes` as field overrides."""
    return {
        "appointment_id": ingest_seq,
        "doctor_id": 1,
        "patient_id": 1,
        "department": " eye CARE",
        "status": "Completed ",
        "age": "40",
        "bill_amount": "10.00",
        "visit_date": "2025-03-10 09:00:00",
        "received_at": datetime(2025, 6, 1),
        "ingest_seq": ingest_seq,
    } | changes


def create_raw_df(
    spark: SparkSession, *messages: dict, dataset: str = "raw_appointments"
) -> DataFrame:
    """Create a DataFrame with a raw dataset's schema. Missing columns are null."""
    return from_records(spark, messages, SCHEMAS[dataset])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
