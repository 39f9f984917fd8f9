"""Tests for CSV ingestion. The malformed records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from wardlake.plans.bronze import export_tables, load_exports
from wardlake.session import shuffle_partitions
from wardlake.sources import csv_exports
from wardlake.sources.datasets import from_records, read_csv
from wardlake.streaming.ingest import ingest_exports

HEADER = ",".join(csv_exports.EXPORT_COLUMNS)


def record(appointment_id, notes=""):
    return f"{appointment_id},2,,Eye Care,Isk,completed,f,40,10.00,,5,2025-03-10 09:00:00,{notes}"


def create_exports_df(spark, exports):
    rows = [{"file_name": name, "csv_text": text} for name, text in exports]
    return from_records(spark, rows, "file_name string, csv_text string")


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def test_every_line_is_loaded_or_quarantined_with_reason(spark, warehouse, inbox):
    lines = [HEADER, record(1, '" a, ""b"""'), "", record("x"), record(3, "a,b"), "4,5"]
    (inbox / "north 1.csv").write_bytes("\r\n".join(lines).encode())
    (inbox / "south.csv").write_text(f"{HEADER.upper()}\n{record(6)}\n")
    for _ in range(2):
        load_exports(csv_exports.read_lines(spark, str(inbox)), "monday", warehouse)

    bronze, quarantine = export_tables(warehouse)
    assert_rows_equal(
        bronze.read().select(
            "file_name", "appointment_id", "patient_id", "notes", "_batch_id"
        ),
        [("north 1.csv", 1, None, ' a, "b"', "monday")],
    )
    assert_rows_equal(
        quarantine.read().select("file_name", "line", "reason"),
        [
            ("north 1.csv", lines[3], "wrong_type"),
            ("north 1.csv", lines[4], "field_count"),
            ("north 1.csv", lines[5], "field_count"),
            ("south.csv", HEADER.upper(), "unknown_header"),
            ("south.csv", record(6), "refused_file"),
        ],
    )


def test_large_file_is_split_into_partitions_sharing_one_header(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    (inbox / "large.csv").write_text("\n".join([HEADER, *map(record, range(1000))]))
    lines_df = csv_exports.read_lines(session, str(inbox))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 5

    numbered_df = csv_exports.number_lines(lines_df).rows
    parsed_df, rejected_df = csv_exports.parse_with_schema(
        csv_exports.with_header(numbered_df)
    )
    assert_rows_equal(parsed_df.select("appointment_id"), [(i,) for i in range(1000)])
    assert rejected_df.isEmpty()


def test_unpack_writes_one_file_per_export_and_one_directory_per_task(spark, inbox):
    exports = {f"{i}.csv": f"{HEADER}\n{record(i)}" for i in range(100)}
    csv_exports.unpack_exports(create_exports_df(spark, exports.items()), str(inbox))
    entries = list(inbox.rglob("*"))
    assert len(entries) <= len(exports) + shuffle_partitions(spark)
    texts = [entry.read_text() for entry in entries if entry.is_file()]
    assert sorted(texts) == sorted(f"{text}\n" for text in exports.values())


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_unpack_preserves_file_names_and_contents_across_file_systems(
    spark, inbox, scheme
):
    mount_key = f"fs.viewfs.mounttable.{scheme}.link./inbox"
    spark._jsc.hadoopConfiguration().set(mount_key, inbox.as_uri())
    output_dir = f"{inbox}/a b" if scheme == "file" else "viewfs://viewfs/inbox/a b"
    names = [
        "_a 100%+é/b=c.csv",
        ".hidden",
        "../up",
        "*[?].csv",
        "a.gz",
        "a._COPYING_",
        "n" * 248,
    ]
    exports = [(name, f"é {name}") for name in names] + [
        ("twice.csv", "1"),
        ("twice.csv", "2"),
    ]
    csv_exports.unpack_exports(
        create_exports_df(spark, [*exports, ("null.csv", None)]), output_dir
    )
    csv_exports.unpack_exports(create_exports_df(spark, exports[:1]), output_dir)

    numbered_df = csv_exports.number_lines(
        csv_exports.read_lines(spark, output_dir)
    ).rows
    lines_df = csv_exports.with_header(numbered_df).select("file_name", "line")
    assert_rows_equal(lines_df, exports + exports[:1])


def test_batch_read_packs_small_files_into_few_partitions(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    for i in range(500):
        (inbox / f"{i}.csv").write_text(f"{HEADER}\n{record(i)}")
    lines_df = csv_exports.read_lines(session, str(inbox)).withColumn(
        "task", F.spark_partition_id()
    )
    numbered = csv_exports.number_lines(lines_df)
    assert numbered.count == 1000
    assert numbered.rows.select("task").distinct().count() <= 3


def test_stream_packs_small_files_into_few_partitions(spark, warehouse, inbox):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    for i in range(500):
        (inbox / f"{i}.csv").write_text(f"{HEADER}\n{record(i)}")
    job = ingest_exports(str(inbox), replace(warehouse, spark=session))
    replace(
        job,
        apply=lambda batch_df, _: partition_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    ).catch_up()
    assert len(partition_counts) == 1 and partition_counts[0] <= 3


def test_finds_header_when_leading_splits_are_filtered_out(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    (inbox / "late.csv").write_text(
        "\n" * 20_000 + "\n".join([HEADER, *map(record, range(300))])
    )
    lines_df = csv_exports.read_lines(session, str(inbox)).filter("line != ''")
    with_header_df = csv_exports.with_header(csv_exports.number_lines(lines_df).rows)
    counts_df = with_header_df.groupBy("header", "is_header").count()
    assert_rows_equal(counts_df, [(HEADER, True, 1), (HEADER, False, 300)])


def test_read_without_schema_normalizes_column_names_and_infers_types(spark, inbox):
    (inbox / "a.csv").write_text('Doctor-ID,Wait time (mins),Notes\n1,2.5,"a, ""b"""\n')
    df = read_csv(spark, str(inbox))
    assert df.dtypes == [
        ("doctor_id", "int"),
        ("wait_time_mins", "double"),
        ("notes", "string"),
    ]
    assert_rows_equal(df, [(1, 2.5, 'a, "b"')])


def test_explicit_schema_is_validated_against_header(spark, inbox):
    (inbox / "a.csv").write_text("id,age\n1,007\n")
    assert_rows_equal(read_csv(spark, str(inbox), "id long, age string"), [(1, "007")])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(inbox), "age string, id long").collect()
