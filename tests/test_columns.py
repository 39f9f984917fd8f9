"""Extra columns pass through, names are case-insensitive, and missing columns fail the run."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.frames import create_raw_df, message
from wardlake.definitions import get_sql_definition
from wardlake.functions.columns import MissingColumnsError
from wardlake.plans.gold import GOLD_TABLES
from wardlake.plans.medallion import MedallionRun, run_summary
from wardlake.plans.specs import APPOINTMENT_FEED
from wardlake.sources.datasets import read_dataset, stream_dataset


def test_column_names_are_case_insensitive(spark, warehouse, small_dir):
    raw_df = read_dataset(spark, small_dir, "raw_appointments")
    MedallionRun(warehouse).execute(raw_df.toDF(*map(str.title, raw_df.columns)))
    for name in GOLD_TABLES:
        assert_matches_sql(
            warehouse.table("gold", name).read(), get_sql_definition(name), small_dir
        )


@pytest.mark.parametrize("column", ["status", "doctor_id"])
def test_missing_column_fails_run_in_report_only_mode(spark, warehouse, column):
    run = MedallionRun(warehouse, APPOINTMENT_FEED.reporting_only())
    with pytest.raises(MissingColumnsError):
        run.execute(create_raw_df(spark, message(1)).drop(column))
    summary_df = run.log.stored_summary().select("bronze", "status", "error")
    assert_rows_equal(summary_df, [(0, "failed", f"Missing columns: {column}")])


def test_extra_column_propagates_to_bronze_silver_and_streams(
    spark, warehouse, tmp_path
):
    raw_df = create_raw_df(spark, message(1)).withColumn("ward", F.lit(" West"))
    raw_df.write.parquet(str(tmp_path / "raw_appointments.parquet"))
    run_summary(spark, str(tmp_path), warehouse)
    for layer in ("bronze", "silver"):
        assert_rows_equal(
            warehouse.table(layer, "appointments").read().select("ward"), [(" West",)]
        )
    assert "ward" in stream_dataset(spark, str(tmp_path), "raw_appointments").columns


def test_read_raises_when_declared_column_is_missing(spark, tmp_path):
    create_raw_df(spark, dataset="billing").drop("payer").write.parquet(
        str(tmp_path / "billing.parquet")
    )
    with pytest.raises(MissingColumnsError, match="payer"):
        read_dataset(spark, str(tmp_path), "billing")
