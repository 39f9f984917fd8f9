"""Tests for the CLI, run on the shared test SparkSession."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import to_arrow_table, write_datasets
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.frames import create_raw_df, message
from wardlake import cli
from wardlake.definitions import get_sql_definition
from wardlake.jobs import JOBS

REPO_ROOT = Path(__file__).parents[1]
EXAMPLES_DIR = REPO_ROOT / "examples"


@pytest.fixture
def wardlake(spark, warehouse, monkeypatch, logged):
    """Provide a function that runs a command on the test warehouse and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.name]
    return lambda *args: cli.main([*map(str, args), *warehouse_args])


def test_list_describes_every_job(capsys, logged):
    assert cli.main(["list"]) == 0
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in job_lines if len(words) > 3] == list(JOBS)


def test_docs_cover_every_job():
    guide = (REPO_ROOT / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(JOBS)


def test_run_accepts_catalog_table_without_version_columns(
    spark, warehouse, wardlake, capsys
):
    raw_df = create_raw_df(spark, message(1), message(1), message(2)).drop(
        "received_at", "ingest_seq"
    )
    warehouse.publish("bronze", "raw_appointments", raw_df)
    assert wardlake("run", "--table", f"{warehouse.name}_bronze.raw_appointments") == 0
    query = f"SELECT total_revenue, tier FROM {warehouse.name}_gold.entity_kpis"
    assert wardlake("sql", query) == 0
    assert "20.0|Gold" in capsys.readouterr().out
    assert wardlake("report", "top_doctors_by_department") == 0
    assert "Eye Care| 2025-03-01" in capsys.readouterr().out


def test_run_accepts_csv_with_inferred_schema(spark, warehouse, wardlake, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "Appointment ID,Doctor ID,Department,Status,Bill amount,Visit date,"
        "City,Gender,Wait time (mins)\n"
        "A1,D1,eye care,Completed,12.5,2025-03-10 09:00:00,Isk,f,5\n"
    )
    assert wardlake("run", "--csv", csv_path) == 0
    doctors_df = spark.table(f"{warehouse.name}_gold.entity_kpis")
    assert_rows_equal(doctors_df, [("D1", 1, 12.5, 12.5, 1, "Gold")])


def test_failed_quality_gate_sets_exit_code_unless_report_only(wardlake, tmp_path):
    data_dir = write_datasets(
        tmp_path, {"raw_appointments": [message(1, appointment_id=None)]}
    )
    assert wardlake("run", "--data", data_dir) == cli.EXIT_GATE_FAILED
    assert wardlake("run", "--data", data_dir, "--report-only") == 0


def test_new_feed_requires_only_config_file(spark, warehouse, wardlake, small_dir):
    assert (
        wardlake(
            "run", "--data", small_dir, "--config", EXAMPLES_DIR / "billing_feed.toml"
        )
        == 0
    )
    payers_df = spark.table(f"{warehouse.name}_gold.billing_entity_kpis")
    expected_sql = """SELECT payer, sum(amount)::DOUBLE FROM bills
        WHERE amount > 0 AND payer IS NOT NULL GROUP BY payer"""
    assert_rows_equal(
        payers_df.select("payer", "total_revenue"),
        fetch_sql_rows(expected_sql, small_dir),
    )


def test_config_file_overrides_database_names(spark, warehouse, wardlake, tmp_path):
    config_path = tmp_path / "site.toml"
    gold_db = f"m_{warehouse.name}"
    log_table = f"o_{warehouse.name}.runs"
    config_path.write_text(
        f'log_table = "{log_table}"\n[databases]\ngold = "{gold_db}"'
    )
    data_dir = write_datasets(tmp_path, {"raw_appointments": [message(1)]})
    assert wardlake("run", "--data", data_dir, "--config", config_path) == 0
    assert (
        spark.table(f"{gold_db}.entity_kpis").count()
        == spark.table(log_table).count()
        == 1
    )


def test_job_writes_table_and_parquet_output(
    spark, warehouse, wardlake, small_dir, tmp_path
):
    assert (
        wardlake(
            "job", "daily_trends", "--data", small_dir, "--output", tmp_path / "out"
        )
        == 0
    )
    for result_df in (
        spark.read.parquet(str(tmp_path / "out")),
        spark.table(f"{warehouse.name}_gold.daily_trends"),
    ):
        assert_matches_sql(result_df, get_sql_definition("daily_trends"), small_dir)


def test_job_without_tables_rejects_warehouse_option(wardlake, small_dir):
    with pytest.raises(SystemExit, match="keeps no tables"):
        wardlake("job", "total_patients", "--data", small_dir)


def test_stream_processes_new_files_incrementally(
    spark, warehouse, wardlake, tmp_path, logged
):
    input_dir = tmp_path / "raw_appointments.parquet"
    input_dir.mkdir()
    for seq in (1, 2):
        rows = [message(seq, appointment_id=1), message(-seq, doctor_id=None)]
        pq.write_table(
            to_arrow_table("raw_appointments", rows), input_dir / f"{seq}.parquet"
        )
        assert wardlake("stream", "silver", "--data", tmp_path) == 0
    assert wardlake("compact", "silver", "appointments") == 0
    assert_rows_equal(
        spark.table(f"{warehouse.name}_silver.appointments").select("ingest_seq"),
        [(2,)],
    )
    assert "Delivery 1: 1 of 2 rows are invalid" in logged.text
