"""Tests for warehouse table overwrites, appends, upserts and catalog recovery."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from wardlake.operators.merge import append_new_keys, plan_upsert, replace_keys, upsert
from wardlake.sources.catalog import CatalogEntry
from wardlake.sources.changes import CHANGE_TYPE
from wardlake.sources.warehouse import Warehouse

SCHEMA = "id int, version int, part int"
EXISTING_ROWS = [(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 1, 30)]
# Steps that can fail after the data files are written. From the second on, the write is committed.
FAILURE_POINTS = [
    "wardlake.storage.touch",
    "wardlake.sources.catalog.CatalogEntry.point_to_folder",
    "pyspark.sql.Catalog.recoverPartitions",
]


@pytest.fixture
def table(spark, warehouse):
    records_table = warehouse.table("silver", "records", partition="part")
    assert records_table.overwrite(create_df(spark, SCHEMA, EXISTING_ROWS)) == len(
        EXISTING_ROWS
    )
    return records_table


def reopen_with_empty_catalog(warehouse):
    """Return a warehouse over the same files with no tables registered in the catalog."""
    return replace(warehouse, name=f"{warehouse.name}_later")


def list_partition_files(warehouse, partition_value):
    return sorted(Path(warehouse.root).rglob(f"part={partition_value}/*.parquet"))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.table("gold", "nothing").read()


def test_self_referencing_overwrite_replaces_rows_and_schema(spark, warehouse):
    table = warehouse.table("gold", "figures")
    table.overwrite(spark.range(3))
    for column in ("a", "b", "c"):
        table.overwrite(table.read().toDF("x").select((F.col("x") + 1).alias(column)))
    assert_rows_equal(spark.sql(f"SELECT c FROM {table.name}"), [(3,), (4,), (5,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    failing_df = spark.range(99).selectExpr(
        "int(raise_error('disk full')) AS id", "1 AS part"
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).table("silver", "records").read(),
        EXISTING_ROWS,
    )


def test_failed_audit_blocks_publish(spark, warehouse, table):
    def failing_audit(staged_df):
        raise ValueError(f"{staged_df.count()} is too few")

    for _ in range(2):
        with pytest.raises(ValueError, match="1 is too few"):
            table.overwrite(create_df(spark, SCHEMA, [(9, 9, 90)]), audit=failing_audit)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).table("silver", "records").read(),
        EXISTING_ROWS,
    )


def test_append_matches_columns_by_name_and_evolves_schema(spark, warehouse, table):
    files_before = list_partition_files(warehouse, 10)
    assert (
        table.append(
            create_df(spark, "note string, part int, id int", [("new", 50, 5)])
        )
        == 1
    )
    expected = [(*row, None) for row in EXISTING_ROWS] + [(5, None, 50, "new")]
    for lake in (warehouse, reopen_with_empty_catalog(warehouse)):
        result = lake.table("silver", "records").read()
        assert_rows_equal(result.select("id", "version", "part", "note"), expected)
    assert list_partition_files(warehouse, 10) == files_before != []


def test_replace_partitions_clears_partition_without_new_rows(spark, warehouse, table):
    table.replace_partitions(
        create_df(spark, SCHEMA, [(7, 1, 30), (8, 1, 40)]), [20, 30, 40]
    )
    expected = [(1, 1, 10), (7, 1, 30), (8, 1, 40)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).table("silver", "records").read(), expected
    )


def test_marker_is_scoped_to_table_version(table):
    table.mark("monday")
    assert table.is_marked("monday") and not table.is_marked("tuesday")
    for _ in range(2):
        table.overwrite(table.read())
        assert not table.is_marked("monday")


def test_open_tables_registers_existing_tables_for_sql(spark, warehouse, table):
    reopened = reopen_with_empty_catalog(warehouse)
    assert reopened.open_tables() == [f"{reopened.name}_silver.records"]
    assert_rows_equal(
        spark.sql(f"SELECT id FROM {reopened.name}_silver.records WHERE part = 20"),
        [(2,)],
    )


def test_temporary_warehouse_cleanup_restores_persistent_catalog(spark, table):
    original_get = spark.conf.get

    def get_hive_conf(key, *default):
        return (
            "hive"
            if key == "spark.sql.catalogImplementation"
            else original_get(key, *default)
        )

    with patch.object(spark.conf, "get", get_hive_conf), patch(
        "atexit.register"
    ) as mock_register:
        temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.publish("gold", "figures", spark.range(1))
    (cleanup,) = mock_register.call_args.args
    cleanup()
    assert not spark.catalog.databaseExists(f"{temp_warehouse.name}_gold")
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_root_path_supports_special_characters(spark, warehouse):
    lake = replace(warehouse, root=f"{warehouse.root}/St. Mary's ward")
    for row_count in (1, 2):
        lake.publish("gold", "figures", spark.range(row_count))
    assert reopen_with_empty_catalog(lake).table("gold", "figures").read().count() == 2


def test_write_rejects_table_registered_under_another_root(
    spark, warehouse, table, tmp_path
):
    conflicting_table = replace(warehouse, root=str(tmp_path / "other")).table(
        "silver", "records", "part"
    )
    for write in (conflicting_table.append, conflicting_table.overwrite):
        with pytest.raises(ValueError, match="is not stored in"):
            write(create_df(spark, SCHEMA, [(9, 9, 90)]))
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_publish_with_same_schema_does_not_drop_table(spark, warehouse):
    warehouse.publish("gold", "figures", spark.range(1))
    with patch.object(CatalogEntry, "_drop") as mock_drop:
        assert warehouse.publish("gold", "figures", spark.range(2)).count() == 2
    assert not any(arg for call in mock_drop.call_args_list for arg in call.args)


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_interrupted_overwrite_then_failed_audit_keeps_committed_rows(
    spark, warehouse, table, step
):
    new_rows = [(7, 1, 70)]
    with patch(step, side_effect=ConnectionError), pytest.raises(ConnectionError):
        table.overwrite(create_df(spark, SCHEMA, new_rows))
    with pytest.raises(ZeroDivisionError):
        table.overwrite(create_df(spark, SCHEMA, [(9, 9, 90)]), audit=lambda _: 1 / 0)
    expected = EXISTING_ROWS if step == FAILURE_POINTS[0] else new_rows
    assert_rows_equal(spark.table(table.name), expected)
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).table("silver", "records").read(), expected
    )


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_interrupted_upsert_or_compaction_recovers_without_rebuild(
    spark, warehouse, table, step
):
    updates = create_df(spark, SCHEMA, [(1, 2, 20)])
    merged_rows = [(1, 2, 20), *EXISTING_ROWS[1:]]
    with patch(step, side_effect=ConnectionError), pytest.raises(ConnectionError):
        upsert(table, updates, "id", ["version"])
    assert_rows_equal(
        table.read(), EXISTING_ROWS if step == FAILURE_POINTS[0] else merged_rows
    )
    upsert(table, updates, "id", ["version"])
    with patch(step, side_effect=ConnectionError), pytest.raises(ConnectionError):
        table.compact()
    assert_rows_equal(table.read(), merged_rows)
    assert_rows_equal(
        reopen_with_empty_catalog(warehouse).table("silver", "records").read(),
        merged_rows,
    )


def test_upsert_across_partitions_writes_only_changed_rows(spark, warehouse, table):
    files_before = set(table.read().inputFiles())
    updates = create_df(spark, SCHEMA, [(1, 2, 20), (3, 0, 30), (4, 1, 40), (5, 1, 30)])
    merge_plan = plan_upsert(table, updates, "id", ["version"])
    assert_rows_equal(
        merge_plan.changes.rows.select("id", CHANGE_TYPE),
        [(1, "updated"), (5, "inserted")],
    )
    assert_rows_equal(table.read(), EXISTING_ROWS)

    merge_plan.commit()
    assert_rows_equal(
        spark.sql(f"FROM {table.name}"), [(1, 2, 20), *EXISTING_ROWS[1:], (5, 1, 30)]
    )
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 2
    )
    upsert(table, updates, "id", ["version"])
    assert set(table.read().inputFiles()) == files_after


def test_compaction_removes_superseded_rows_and_keeps_new_columns(
    spark, warehouse, table
):
    upsert(
        table,
        create_df(spark, f"{SCHEMA}, note string", [(1, 2, 20, "x")]),
        "id",
        ["version"],
    )
    upsert(table, create_df(spark, SCHEMA, [(2, 2, 20)]), "id", ["version"])
    expected = [(1, 2, 20, "x"), (2, 2, 20, None), (3, 1, 30, None), (4, 1, 30, None)]
    assert_rows_equal(table.read().select("id", "version", "part", "note"), expected)
    reopen_with_empty_catalog(warehouse).table("silver", "records").compact()
    assert_rows_equal(table.read().select("id", "version", "part", "note"), expected)
    files = table.read().inputFiles()
    assert len(files) == 2 and spark.read.parquet(*files).count() == len(expected)


def test_replace_keys_overwrites_matches_and_deletes_obsolete_rows(spark, table):
    replacements = create_df(spark, SCHEMA, [(3, 5, 30), (None, 6, 30)])
    for _ in range(2):
        replace_keys(
            table,
            replacements,
            ["id"],
            obsolete=create_df(spark, SCHEMA, EXISTING_ROWS[::2]),
        )
    assert_rows_equal(table.read(), [(2, 1, 20), (3, 5, 30), (None, 6, 30), (4, 1, 30)])


def test_append_new_keys_skips_existing_and_duplicate_keys(spark, table):
    batch = create_df(spark, SCHEMA, [EXISTING_ROWS[2], (5, 1, 30), (5, 1, 30)])
    assert [append_new_keys(table, batch, "id") for _ in range(2)] == [1, 0]
    assert_rows_equal(table.read(), [*EXISTING_ROWS, (5, 1, 30)])
