"""Test that streams match batch results despite out-of-order data, duplicates and crashes."""

import random
import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import to_arrow_table
from tests.comparison import assert_rows_equal, run_sql
from tests.frames import message
from wardlake.definitions import get_sql_definition
from wardlake.functions.money import decimals_to_double
from wardlake.plans.silver import silver_table
from wardlake.plans.specs import APPOINTMENT_FEED
from wardlake.sources.csv_exports import EXPORT_COLUMNS
from wardlake.sources.datasets import SCHEMAS, TRIGGER_BYTES_SETTING, stream_dataset
from wardlake.sources.warehouse import MONTH_COLUMN
from wardlake.streaming import (
    billing_match,
    ingest,
    monitors,
    treatment_sessions,
    upsert,
)
from wardlake.streaming.job import StreamJob

FEED_DATASETS = ["raw_appointments"]
# SQL definition name -> (job factory, input datasets, output table getter).
STREAMS = {
    "stream_bronze_ingest": (ingest.land_messages, FEED_DATASETS, ingest.message_table),
    "stream_silver_upsert": (
        upsert.maintain_silver,
        FEED_DATASETS,
        partial(silver_table, spec=APPOINTMENT_FEED),
    ),
    "stream_department_kpis": (
        upsert.maintain_category_days,
        FEED_DATASETS,
        partial(upsert.category_days_table, spec=APPOINTMENT_FEED),
    ),
    "stream_quality_monitor": (
        monitors.monitor_quality,
        ["appointment_updates"],
        monitors.hourly_quality_table,
    ),
    "stream_wait_windows": (
        monitors.monitor_waits,
        FEED_DATASETS,
        monitors.wait_periods_table,
    ),
    "stream_visit_billing_match": (
        billing_match.match_bills,
        [*FEED_DATASETS, "billing"],
        billing_match.match_table,
    ),
    "stream_treatment_sessions": (
        treatment_sessions.maintain_sessions,
        ["treatments"],
        treatment_sessions.session_table,
    ),
}


class LandingDirectory:
    """A streaming source directory that receives Parquet files for one dataset."""

    def __init__(self, spark, root, dataset):
        self.dataset = dataset
        self.folder = root / f"{dataset}.parquet"
        self.folder.mkdir()
        self.stream = stream_dataset(spark, str(root), dataset)

    def deliver(self, *rows):
        pq.write_table(
            to_arrow_table(self.dataset, rows), self.folder / f"{uuid.uuid4()}.parquet"
        )


def crash_before_checkpoint(job):
    """Fail a micro-batch after it writes its tables, so that Spark replays it on restart."""

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise ConnectionError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, apply=apply_then_fail).catch_up()


@pytest.mark.parametrize("definition", STREAMS)
def test_stream_matches_batch_after_reordering_redelivery_and_crash(
    spark, warehouse, tmp_path, awkward_dir, definition
):
    make_job, datasets, get_output_table = STREAMS[definition]
    for unused_dataset in SCHEMAS.keys() - set(datasets):
        pq.write_table(
            to_arrow_table(unused_dataset, []), tmp_path / f"{unused_dataset}.parquet"
        )
    sources = [LandingDirectory(spark, tmp_path, dataset) for dataset in datasets]
    job = make_job(*[source.stream for source in sources], warehouse)
    tables = [
        pq.read_table(f"{awkward_dir}/{dataset}.parquet").to_pylist()
        for dataset in datasets
    ]

    for source, rows in zip(sources, tables, strict=True):
        random.Random(1).shuffle(rows)
        source.deliver(*rows[: len(rows) // 2])
    job.catch_up()
    for source, rows in zip(sources, tables, strict=True):
        source.deliver(*rows[len(rows) // 3 :])
    crash_before_checkpoint(job)
    job.catch_up()

    columns, expected = run_sql(get_sql_definition(definition), str(tmp_path))
    assert_rows_equal(
        decimals_to_double(get_output_table(warehouse).read()).select(*columns),
        expected,
    )


@pytest.mark.parametrize("definition", list(STREAMS)[1:])
def test_late_rows_have_bounded_write_amplification(
    spark, warehouse, tmp_path, small_dir, logged, definition
):
    make_job, datasets, _ = STREAMS[definition]
    sources = [LandingDirectory(spark, tmp_path, dataset) for dataset in datasets]
    job = make_job(*[source.stream for source in sources], warehouse)
    tables = [
        pq.read_table(f"{small_dir}/{dataset}.parquet").to_pylist()
        for dataset in datasets
    ]
    for is_late in (False, True):
        for source, rows in zip(sources, tables, strict=True):
            source.deliver(
                *[row for n, row in enumerate(rows) if (n % 70 == 0) == is_late]
            )
        logged.clear()
        job.catch_up()
    rows_written = sum(
        record.args[0] for record in logged.records if record.msg.startswith("Wrote")
    )
    assert 0 < rows_written <= 5 * sum(len(rows[::70]) for rows in tables)


def test_backlog_is_split_into_multiple_micro_batches(spark, tmp_path):
    session, batch_sizes = spark.newSession(), []
    session.conf.set(TRIGGER_BYTES_SETTING, "1")
    source = LandingDirectory(session, tmp_path, "raw_appointments")
    for ingest_seq in range(3):
        source.deliver(message(ingest_seq))
    checkpoint_dir = str(tmp_path / "progress")
    StreamJob(
        source.stream,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        checkpoint_dir,
    ).catch_up()
    assert batch_sizes == [1, 1, 1]


def test_correction_retracts_previous_version_from_aggregates(
    spark, warehouse, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "raw_appointments")
    job = upsert.maintain_category_days(source.stream, warehouse)
    kpi_table = upsert.category_days_table(warehouse, APPOINTMENT_FEED)
    source.deliver(message(1))
    job.catch_up()
    assert_rows_equal(
        kpi_table.read().select("department", "total_revenue"), [("Eye Care", 10.0)]
    )

    source.deliver(message(2, appointment_id=1, status="cancelled"))
    job.catch_up()
    assert kpi_table.read().isEmpty()


def test_late_treatment_merges_sessions_across_month_boundary(
    spark, warehouse, tmp_path
):
    times = [datetime(2025, 1, 31, 22) + timedelta(hours=hours) for hours in range(4)]
    base_row = {"patient_id": 1, "status": "completed", "charge": Decimal(5)}
    treatments = [
        base_row | {"treatment_id": n, "performed_at": timestamp}
        for n, timestamp in enumerate(times)
    ]
    source = LandingDirectory(spark, tmp_path, "treatments")
    job = treatment_sessions.maintain_sessions(source.stream, warehouse)
    session_table = treatment_sessions.session_table(warehouse)
    late_treatment = treatments.pop(2)
    source.deliver(*treatments)
    job.catch_up()
    assert session_table.read().count() == 2

    source.deliver(late_treatment)
    job.catch_up()
    assert_rows_equal(
        session_table.read().drop(MONTH_COLUMN),
        [(1, times[0], times[-1], 4, Decimal(20))],
    )


def test_visit_is_unmatched_until_billing_line_arrives(spark, warehouse, tmp_path):
    visit_source = LandingDirectory(spark, tmp_path, "raw_appointments")
    billing_source = LandingDirectory(spark, tmp_path, "billing")
    job = billing_match.match_bills(
        visit_source.stream, billing_source.stream, warehouse
    )
    match_table = billing_match.match_table(warehouse)
    visit_source.deliver(message(1, visit_date="2025-01-31 12:00:00"))
    job.catch_up()
    assert_rows_equal(match_table.read().select("ingest_seq", "bill_id"), [(1, None)])

    billing_source.deliver(
        {"bill_id": 8, "appointment_id": 1, "billed_at": datetime(2025, 2, 7, 12)},
        {
            "bill_id": 9,
            "appointment_id": 1,
            "billed_at": datetime(2025, 2, 7, 12, 0, 1),
        },
    )
    job.catch_up()
    assert_rows_equal(match_table.read().select("ingest_seq", "bill_id"), [(1, 8)])


def test_monitor_alerts_on_rows_that_could_fail_quality_gate(
    spark, warehouse, tmp_path, logged
):
    source = LandingDirectory(spark, tmp_path, "appointment_updates")
    missing_doctor_row = message(2, received_at=datetime(2025, 7, 1), doctor_id=None)
    source.deliver(message(1, status="moved"), missing_doctor_row)
    monitors.monitor_quality(source.stream, warehouse).catch_up()
    assert "1 hours hold rows that could fail a gate" in logged.text


def test_wait_window_counts_each_report_once_across_month_boundary(
    spark, warehouse, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "raw_appointments")
    job = monitors.monitor_waits(source.stream, warehouse)
    february_row = message(1, wait_time_mins="10", visit_date="2025-02-01 17:59:59")
    january_row = message(2, wait_time_mins="5", visit_date="2025-01-31 18:00:00")
    for batch in ([february_row, february_row], [january_row], [february_row]):
        source.deliver(*batch)
        job.catch_up()
    windows_df = monitors.wait_periods_table(warehouse).read()
    assert_rows_equal(
        windows_df.select("reports", "avg_wait"), [(1, 10.0), (1, 5.0)] * 3 + [(2, 7.5)]
    )


def test_exports_are_ingested_exactly_once_after_crash(warehouse, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    job = ingest.ingest_exports(str(export_dir), warehouse)
    csv_text = "\n".join([",".join(EXPORT_COLUMNS), "1" + "," * 12, "too,short"])
    (export_dir / "a.csv").write_text(csv_text)
    crash_before_checkpoint(job)
    (export_dir / "b.csv").write_text(csv_text.upper())
    job.catch_up()
    assert_rows_equal(
        ingest.count_export_records(warehouse), [("a.csv", 2, 1, 1), ("b.csv", 2, 0, 2)]
    )
